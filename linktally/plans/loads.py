"""Resumable load that selects stories, cleans them, adds 24 features and upserts them while recording progress.

Stories are ordered by ``(time, id)`` and split into batches. Batches are logical units that determine the z-scores and
the ledger entries; Spark processes all batches in a commit at once. The source is copied once, and only its keys are
sorted globally. Full rows are shuffled only once, into the target's buckets.

The ledger is an append-only table next to the target, named after it with the suffix ``_progress``. Each entry holds
the full run state and is appended only after its rows are committed. Writes are idempotent upserts, so a run
interrupted at any point can resume from its latest entry and produce the same table.
"""

import hashlib
import logging
import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    char_length,
    coalesce,
    col,
    count_if,
    dayofmonth,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    ln,
    log10,
    lower,
    max_by,
    month,
    regexp_replace,
    row_number,
    spark_partition_id,
    split,
    stddev_samp,
    timestamp_micros,
    trim,
    try_divide,
    unix_micros,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from linktally.functions.columns import (
    SCORE_CATEGORY_SQL,
    SCORE_MEANS_SQL,
    TRIMMED_SQL,
    UTC_TIME_SQL,
    VALID_STORIES_SQL,
    WHITESPACE_SQL,
    is_valid_story,
    score_category,
    to_utc_ntz,
)
from linktally.operators.concurrency import prefetch, run_concurrently
from linktally.operators.partitioning import number_rows
from linktally.sources import schemas
from linktally.sources.catalog import (
    LEDGER_SUFFIX,
    NAME,
    Ledger,
    find_ledgers,
    named_table,
)
from linktally.sources.keyed_tables import KeyedTable, Staged, estimate_bucket_count
from linktally.sources.storage import Location, escape_glob, read_matching, scratch_dir

log = logging.getLogger(__name__)

STORY_COLUMNS = ("id", "title", "score", "time", "type", "url", "dead")
# Each keyword gets a flag column. Keywords match anywhere in the title, even inside words.
KEYWORDS = ("ai", "ml", "python", "javascript", "react", "api", "github", "open source")
# Version columns for fetches of the same item: the fetch that sorts higher is newer.
FETCH_ORDER = ("fetched_at", "fetch_id")

WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"

RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"

# A top-k collects k rows per partition in a single task, so larger limits are applied after the full sort instead.
MAX_TOP_K = 1000
# Capped because one row per batch in a commit is collected and broadcast.
MAX_BATCHES_PER_COMMIT = 100_000
COMMITS_OF_A_SMALL_LOAD = 4
# Approximate factor by which adding features increases a story's size.
FEATURE_GROWTH = 2

# Reconciles a target with its source. The three tables are referenced only by name.
AUDIT_SQL = """
WITH wanted AS (
    SELECT id, struct(score, time, url, dead, trim(regexp_replace(title, :white_space, ' ')) AS title) AS source_row
    FROM IDENTIFIER(:source)
    WHERE type = 'story' AND url IS NOT NULL AND time IS NOT NULL AND title <> '' AND score >= 1 AND dead IS NOT TRUE
), stored AS (
    SELECT id, struct(score, time, url, dead, title) AS stored_row FROM IDENTIFIER(:target)
)
SELECT id,
       CASE WHEN stored_row IS NULL THEN 'missing' WHEN source_row IS NULL THEN 'leftover'
            WHEN stored_row = source_row THEN 'current' ELSE 'outdated' END AS state,
       stored_row.score AS stored_score, source_row.score AS source_score,
       (SELECT max_by(total_processed, struct(updated_at, batch_number)) FROM IDENTIFIER(:ledger)) AS total_processed
FROM wanted FULL JOIN stored USING (id)
"""


@dataclass(frozen=True)
class LoadOptions:
    """Options that control what to load and where to start.

    Attributes:
        columns: Source columns to select; ``id`` and ``time`` are always included.
        where: Row filter, defaulting to valid stories. Rows with a null time are never loaded.
        batch_size: Source rows per batch.
        resume_time: With ``resume_id``, start a new run after this cursor, ignoring the ledger.
        auto_resume: If no cursor is given, resume the source's latest run if it is incomplete.
        limit: Stop after this many source rows, leaving the run resumable.
        score_mean: With ``score_deviation``, a fixed scale for the z-scores instead of per-batch statistics.
        batches_per_commit: Number of batches written and recorded together. A failure loses at most these batches and
            any data staged for the next commit. Defaults to a quarter of the load and is capped at 100,000 batches.
    """

    columns: Sequence[str] = STORY_COLUMNS
    where: str | Column | None = None
    batch_size: int = 1000
    resume_time: datetime | None = None
    resume_id: int | None = None
    auto_resume: bool = True
    limit: int | None = None
    score_mean: float | None = None
    score_deviation: float | None = None
    batches_per_commit: int | None = None

    def __post_init__(self) -> None:
        if (
            self.batch_size < 1
            or not 1 <= (self.batches_per_commit or 1) <= MAX_BATCHES_PER_COMMIT
        ):
            raise ValueError(
                f"batch_size must be positive, and batches_per_commit from 1 to {MAX_BATCHES_PER_COMMIT}"
            )
        if (self.resume_time is None) != (self.resume_id is None):
            raise ValueError("A cursor needs both resume_time and resume_id")
        if self.resume_time is not None and self.resume_time.tzinfo is None:
            raise ValueError("resume_time must name its time zone")
        if (self.score_mean is None) != (self.score_deviation is None):
            raise ValueError("A fixed scale needs both score_mean and score_deviation")


def feature_steps(columns: Sequence[str]) -> list[dict[str, Column]]:
    """Return the projections that clean the titles and add the 23 row-level features.

    Features whose source column is missing are skipped. Flags are 0 or 1, and calendar fields are in UTC.
    """
    steps, features = [], {}
    if "title" in columns:
        title = col("title")
        normalized = col("title_normalized")
        steps = [
            {"title": trim(regexp_replace(title, WHITE_SPACE_RUN, " "))},
            {"title_normalized": lower(title)},
        ]
        features |= {
            "title_length": char_length(title),
            "title_word_count": when(title == "", 0).otherwise(
                array_size(split(title, " "))
            ),
            "has_question": title.contains("?").cast("int"),
            "has_exclamation": title.contains("!").cast("int"),
            "has_numbers": title.rlike(r"\p{Nd}").cast("int"),
            **{
                f"has_{word.replace(' ', '_')}": normalized.contains(word).cast("int")
                for word in KEYWORDS
            },
        }
    if "time" in columns:
        posted_at = to_utc_ntz("time")
        hour = F.hour(posted_at)
        weekday = F.weekday(posted_at)
        features |= {
            "hour_of_day": hour,
            "day_of_week": weekday,
            "day_of_month": dayofmonth(posted_at),
            "month": month(posted_at),
            "year": year(posted_at),
            "is_weekend": (weekday >= 5).cast("int"),
            "is_business_hours": ((weekday < 5) & hour.between(9, 17)).cast("int"),
        }
    if "score" in columns:
        features |= {
            "log_score": ln("score"),
            "score_category": score_category(col("score")),
        }
    return [*steps, features]


def add_features(items: DataFrame) -> DataFrame:
    """Clean the titles and add the 23 row-level features. The 24th, the z-score, is computed separately."""
    for step in feature_steps(items.columns):
        items = items.withColumns(step)
    return items


def open_run(
    ledger: DataFrame | None, source_table: str, target_table: str, options: LoadOptions
) -> dict[str, Any]:
    """Return the initial state for a load: the source's latest run if it is resumable, otherwise a new run."""
    now = datetime.now(UTC)
    run = {
        "id": round(now.timestamp() * 1e6),
        "source_table": source_table,
        "target_table": target_table,
        "last_processed_time": options.resume_time,
        "last_processed_id": options.resume_id,
        "total_processed": 0,
        "started_at": now,
        "updated_at": now,
        "status": RUNNING,
        "batch_number": 0,
        "source_rows": None,
        "written_rows": None,
    }
    if ledger is None or not options.auto_resume or options.resume_time is not None:
        return run

    entries = ledger.filter(
        (col("source_table") == source_table)
        & col("status").isin(RUNNING, COMPLETED, FAILED)
    )
    for latest in (
        entries.orderBy(desc("updated_at"), desc("batch_number"))
        .limit(1)
        .toArrow()
        .to_pylist()
    ):
        if latest["status"] != COMPLETED and None not in (
            latest["last_processed_time"],
            latest["last_processed_id"],
        ):
            return latest | {
                "status": RUNNING,
                "source_rows": None,
                "written_rows": None,
            }
    return run


def status_entry(entries: DataFrame, status: str) -> DataFrame:
    """Build a ledger entry that carries the latest state in ``entries`` forward with a new status."""
    null_count = lit(None).cast("bigint")
    updates = {
        "status": lit(status),
        "updated_at": F.now(),
        "source_rows": null_count,
        "written_rows": null_count,
    }
    return entries.orderBy(desc("batch_number")).limit(1).withColumns(updates)


def pending_rows(
    source: DataFrame, run: dict[str, Any], options: LoadOptions
) -> DataFrame:
    """Return the rows a run has yet to load. The filter, cursor and projection are pushed down to the source scan."""
    time = col("time")
    pending = source.filter(
        is_valid_story() if options.where is None else options.where
    ).filter(time.isNotNull())
    cursor_time = run["last_processed_time"]
    cursor_id = run["last_processed_id"]
    if cursor_time is not None:
        pending = pending.filter(
            (time >= cursor_time) & ((time > cursor_time) | (col("id") > cursor_id))
        )
    return pending.select(*dict.fromkeys([*options.columns, "id", "time"]))


def passes_cleaning_filter(columns: Sequence[str]) -> Column:
    """Check for a score >= 1 and a non-empty title, where those columns exist. Whitespace-only titles pass."""
    has_vote = col("score") >= 1 if "score" in columns else lit(True)
    return has_vote & (col("title") != "") if "title" in columns else has_vote


class Batches(NamedTuple):
    """A snapshot of a run's pending rows and their batch assignments."""

    rows: DataFrame  # Includes ``micros`` (epoch microseconds) and ``slice`` (the row's snapshot partition).
    keys: DataFrame  # id, micros, slice, is_kept, kept_score, place, batch_number.
    count: int
    reaches_end: bool  # False if a limit truncates the pending rows.
    size_in_bytes: int


def cut_into_batches(
    pending: DataFrame, run: dict[str, Any], options: LoadOptions
) -> Batches:
    """Snapshot the pending rows in one source scan, then assign batches by sorting their keys."""
    spark = pending.sparkSession
    path = scratch_dir(pending.sparkSession, "pending")
    observation = Observation()
    bound_exprs = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in ("time", "id")
        for agg in (F.min, F.max)
    ]
    rows = pending.observe(observation, F.count("*").alias("rows"), *bound_exprs)
    if options.limit and options.limit <= MAX_TOP_K:
        rows = rows.orderBy("time", "id").limit(options.limit)

    # Each task writes its rows in time order, so a commit can skip Parquet pages outside its time range.
    rows = rows.withColumns(
        {"micros": unix_micros("time"), "slice": spark_partition_id()}
    )
    rows.sortWithinPartitions("slice", "micros").write.partitionBy("slice").parquet(
        path
    )
    rows = spark.read.schema(rows.schema).parquet(path)

    pending_count, *bounds = observation.get.values()
    log.info(
        "%d rows to load, with times from %s to %s and ids from %s to %s",
        pending_count,
        *bounds,
    )
    reaches_end = options.limit is None or options.limit >= pending_count

    is_valid = passes_cleaning_filter(rows.columns)
    valid_score = when(is_valid, col("score") if "score" in rows.columns else 0).alias(
        "kept_score"
    )
    keys = rows.select("id", "micros", "slice", is_valid.alias("is_kept"), valid_score)
    keys, row_count = number_rows(keys, ["micros", "id"], "place")
    if not reaches_end:
        keys = keys.filter(col("place") < options.limit)
        row_count = options.limit

    keys = keys.withColumn(
        "batch_number",
        floor(col("place") / options.batch_size) + (run["batch_number"] + 1),
    )
    return Batches(
        rows,
        keys,
        math.ceil(row_count / options.batch_size),
        reaches_end,
        Location(spark, path).size(),
    )


def measure_batches(keys: DataFrame, options: LoadOptions) -> pa.Table:
    """Compute the row counts, cursor and z-score statistics for each batch, ordered by batch number.

    Batches are assigned before cleaning and score statistics are computed after it. The cursor also advances past
    rows that cleaning drops.
    """
    batch_stats = keys.groupBy("commit", "batch_number").agg(
        F.count("*").alias("source_rows"),
        count_if("is_kept").alias("written_rows"),
        F.min("micros").alias("first_micros"),
        F.max("micros").alias("last_micros"),
        max_by("id", "place").alias("last_processed_id"),
        coalesce(lit(options.score_mean), avg("kept_score")).alias("mean"),
        coalesce(lit(options.score_deviation), stddev_samp("kept_score")).alias(
            "deviation"
        ),
    )
    return batch_stats.toArrow().sort_by("batch_number")


def split_into_commits(
    batches: Batches, options: LoadOptions
) -> Iterator[tuple[Column, DataFrame, pa.Table]]:
    """For each commit, yield a coarse filter that prunes the snapshot, the commit's keys and its batch statistics."""
    spark = batches.keys.sparkSession
    default_size = min(
        batches.count // COMMITS_OF_A_SMALL_LOAD + 1, MAX_BATCHES_PER_COMMIT
    )
    commit_size = options.batches_per_commit or default_size
    commit_count = math.ceil(batches.count / commit_size)
    commits_per_group = MAX_BATCHES_PER_COMMIT // commit_size
    keys = batches.keys.withColumn(
        "commit", floor(col("place") / (options.batch_size * commit_size))
    )
    if commit_count > COMMITS_OF_A_SMALL_LOAD:
        # Partition by commit so that each commit reads only its own keys.
        keys.write.partitionBy("commit").parquet(
            keys_dir := scratch_dir(spark, "commits")
        )
        keys = spark.read.schema(keys.schema).parquet(keys_dir)

    for commit in range(commit_count):
        if commit % commits_per_group == 0:
            group_keys = keys.filter(
                col("commit").between(commit, commit + commits_per_group - 1)
            )
            collect_slices = group_keys.select("commit", "slice").distinct().toArrow
            stats, slices = run_concurrently(
                spark, partial(measure_batches, group_keys, options), collect_slices
            )
        batch_stats, commit_slices = (
            table.filter(pc.field("commit") == commit) for table in (stats, slices)
        )
        time_filter = col("micros").between(
            batch_stats["first_micros"][0].as_py(),
            batch_stats["last_micros"][-1].as_py(),
        )
        partition_filter = col("slice").isin(commit_slices["slice"].to_pylist())
        yield time_filter & partition_filter, keys.filter(
            col("commit") == commit
        ), batch_stats


def plan_commits(
    source: DataFrame,
    run: dict[str, Any],
    options: LoadOptions,
    target: KeyedTable | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each remaining commit in a run, yield the rows to write and the ledger entries to append afterwards.

    Always yields at least one commit, so an empty load still creates its target and completes its run. Rows are
    partitioned to match the buckets of ``target``. A new target's default bucket count is sized for the whole load.
    """
    spark = source.sparkSession
    batches = cut_into_batches(pending_rows(source, run, options), run, options)
    final_status = COMPLETED if batches.reaches_end else RUNNING
    num_buckets = estimate_bucket_count(FEATURE_GROWTH * batches.size_in_bytes)
    if target and (layout := target.snapshot().layout):
        num_buckets = layout.buckets
    elif target:
        num_buckets = target.buckets = target.buckets or num_buckets

    columns = batches.rows.drop("micros", "slice").columns
    steps = feature_steps(batches.rows.columns)
    if "score" in columns:
        steps[-1]["score_zscore"] = try_divide(col("score") - col("mean"), "deviation")

    def apply_feature_steps(rows: DataFrame) -> DataFrame:
        for step in steps:
            rows = rows.withColumns(step)
        return rows.drop("mean", "deviation")

    if batches.count == 0:
        empty_df = (
            batches.rows.limit(0)
            .select(columns)
            .withColumns(dict.fromkeys(["mean", "deviation"], lit(0.0)))
        )
        initial_entry = spark.createDataFrame(
            pa.Table.from_pylist([run]), schemas.LEDGER_ENTRIES
        )
        yield apply_feature_steps(empty_df), status_entry(initial_entry, final_status)

    is_last_batch = col("batch_number") == run["batch_number"] + batches.count
    run_state = {
        name: lit(run[name])
        for name in ("id", "source_table", "target_table", "started_at")
    }
    run_state |= {
        "updated_at": F.now(),
        "status": when(is_last_batch, final_status).otherwise(RUNNING),
    }
    run_state |= {"last_processed_time": timestamp_micros("last_micros")}

    total_written = run["total_processed"]
    for pruning_filter, keys, stats in split_into_commits(batches, options):
        running_totals = total_written + stats["written_rows"].to_numpy().cumsum()
        total_written = running_totals[-1]
        stats = spark.createDataFrame(
            stats.append_column("total_processed", [running_totals])
        )
        # Add features after the shuffle to halve its size. A commit's batch statistics are small enough to broadcast.
        candidates = (
            batches.rows.filter(pruning_filter)
            .select(columns)
            .repartition(num_buckets, "id")
        )
        valid = candidates.join(
            keys.filter(col("is_kept")).select("id", "batch_number"), "id"
        )
        rows = apply_feature_steps(
            valid.join(broadcast(stats), "batch_number").select(
                *columns, "mean", "deviation"
            )
        )
        yield rows, stats.withColumns(run_state).to(
            StructType.fromDDL(schemas.LEDGER_ENTRIES)
        ).coalesce(1)


def run_load(
    source_path: str,
    target: KeyedTable,
    options: LoadOptions = LoadOptions(),
    audit: Callable[[DataFrame], None] | None = None,
    announce: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Load an item table with unique ids into a keyed table, resuming an incomplete run. Returns the target.

    The target and its ledger are created if missing. A load never deletes rows. The next commit is staged while the
    current one is committed and recorded. ``announce`` is a pre-commit hook that receives each commit's ledger entries,
    and ``audit`` is a post-commit hook that receives its rows. An exception marks the run as failed, while an interrupt
    leaves it marked as running. In both cases, a restart retries that commit.
    """
    spark, ledger = target.spark, Ledger(target)
    source = spark.read.schema(schemas.SITE_ITEMS).parquet(source_path)
    run = open_run(
        ledger.read(), source_path, posixpath.basename(target.location.path), options
    )
    is_first_load = not target.exists()
    last_entries = spark.createDataFrame(
        pa.Table.from_pylist([run]), schemas.LEDGER_ENTRIES
    )
    plan = plan_commits(source, run, options, target)
    try:
        with closing(
            prefetch(
                spark, plan, lambda commit: target.stage(commit[0]), Staged.discard
            )
        ) as commits:
            for (rows, entries), staged in commits:
                if announce:
                    announce(entries)
                target.commit(staged, has_new_keys=is_first_load)
                if audit:
                    audit(rows)
                ledger.append(entries)
                last_entries = entries
    except Exception:
        ledger.append(status_entry(last_entries, FAILED))
        raise
    target.compact_if_due()
    return target.read()


def load_items(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    options: LoadOptions = LoadOptions(),
    audit: Callable[[DataFrame], None] | None = None,
    announce: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Load valid stories and their features into the keyed table at ``target_path``. Rerun to resume.

    The table, its parent directory and its ledger are created if missing; see :func:`run_load`.
    """
    return run_load(
        source_path, KeyedTable(spark, target_path), options, audit, announce
    )


def load_named_table(
    spark: SparkSession,
    source_path: str,
    target_name: str,
    database_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load valid stories and their features into ``database.table``. Rerun to resume.

    The database, the table and its ledger ``database.table_progress`` are created if missing, in ``database_dir`` or
    by default in the Spark warehouse. Both tables can be queried by name in SQL after every commit.
    """
    run_load(source_path, named_table(spark, target_name, database_dir), options)
    return spark.table(target_name)


def audit_target(spark: SparkSession, source_name: str, target_name: str) -> DataFrame:
    """Reconcile a target with its source, marking each story ``current``, ``outdated``, ``missing`` or ``leftover``.

    A ``leftover`` row is in the target but no longer qualifies in the source. ``total_processed`` is the number of rows
    written by the latest run. Source and target are catalog table names. The audit is read-only.
    """
    ledger_name = target_name.lower() + LEDGER_SUFFIX
    if ledger_name not in find_ledgers(spark, target_name.rpartition(".")[0]):
        raise FileNotFoundError(f"No load has recorded anything for {target_name}")
    table_names = {"source": source_name, "target": target_name, "ledger": ledger_name}
    return spark.sql(AUDIT_SQL, {**table_names, "white_space": WHITE_SPACE_RUN})


def dry_run_load(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Preview which stories a full load would keep or drop and the features it would add, without writing a target.

    ``limit`` selects only the earliest stories. Dropped stories keep their ``source_title`` and have null features.
    """
    source_path = f"{data_dir}/site_items.parquet"
    source = spark.read.schema(schemas.SITE_ITEMS).parquet(source_path)
    options = LoadOptions(columns=[*STORY_COLUMNS, "author"], limit=limit)
    run = open_run(None, source_path, "", options)
    rows, keys, *_ = cut_into_batches(pending_rows(source, run, options), run, options)
    batched = rows.join(keys.select("id", "batch_number"), "id")

    flagged = batched.withColumns(
        {
            "would_write": passes_cleaning_filter(batched.columns),
            "source_title": col("title"),
        }
    )
    valid_score = when(col("would_write"), col("score"))
    window = Window.partitionBy("batch_number")
    zscore = try_divide(
        valid_score - avg(valid_score).over(window),
        stddev_samp(valid_score).over(window),
    )
    enriched = add_features(flagged).withColumn("score_zscore", zscore)

    features = [name for name in enriched.columns if name not in flagged.columns]
    log.info(
        "%d rows before cleaning and %d after",
        *flagged.agg(F.count("*"), count_if("would_write")).first(),
    )
    log.info("Added columns: %s", ", ".join(features))
    preview = enriched.withColumns(
        {name: when(col("would_write"), col(name)) for name in ["title", *features]}
    )
    return preview.select(
        "id",
        "batch_number",
        "would_write",
        "author",
        "source_title",
        *STORY_COLUMNS[1:],
        *features,
    )


def load_processed_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the main load, writing all valid stories and their 24 features to the ``stories`` table in ``output_dir``.

    The directory is registered in the catalog as ``database``, which defaults to a name derived from its path.
    """
    output_dir = output_dir or scratch_dir(spark, "processed")
    database = (
        database or f"processed_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"
    )
    target = load_named_table(
        spark, f"{data_dir}/site_items.parquet", f"{database}.stories", output_dir
    )
    return target.drop("processed_at")


def load_from_manual_cursor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume_time: datetime = datetime(2023, 1, 15, 10, 30, tzinfo=UTC),
    resume_id: int = 12345,
    auto_resume: bool = False,
) -> DataFrame:
    """Load only the stories after a given cursor, which overrides the stored cursor and need not match a row."""
    target_path = f"{output_dir or scratch_dir(spark, 'processed')}/stories"
    options = LoadOptions(
        resume_time=resume_time, resume_id=resume_id, auto_resume=auto_resume
    )
    target = load_items(spark, f"{data_dir}/site_items.parquet", target_path, options)
    return target.select("id", "time", "score", "title", "score_zscore")


def load_with_row_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 1000,
    resume_time: datetime | None = None,
    resume_id: int | None = None,
) -> DataFrame:
    """Run a trial load of the earliest ``limit`` valid stories, optionally after a cursor. The run can be resumed."""
    target_path = f"{output_dir or scratch_dir(spark, 'processed')}/stories"
    options = LoadOptions(limit=limit, resume_time=resume_time, resume_id=resume_id)
    target = load_items(spark, f"{data_dir}/site_items.parquet", target_path, options)
    return target.select("id", "time", "score", "title", "score_zscore")


def load_leading_id_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    span: int = 5000,
    batch_size: int = 500,
) -> DataFrame:
    """Load valid stories within ``span`` of the lowest id, including their authors, as an example of a custom load."""
    source_path = f"{data_dir}/site_items.parquet"
    target_path = f"{output_dir or scratch_dir(spark, 'processed')}/early_stories"

    # Collect the bound first so that the filter uses a literal, which lets the scan skip files.
    stories = (
        spark.read.schema(schemas.SITE_ITEMS)
        .parquet(source_path)
        .filter(is_valid_story())
    )
    (min_id,) = stories.agg(zeroifnull(F.min("id"))).first()
    in_range = is_valid_story() & (col("id") <= min_id + span)

    options = LoadOptions(
        columns=[*STORY_COLUMNS, "author"], where=in_range, batch_size=batch_size
    )
    target = load_items(spark, source_path, target_path, options)
    return target.select("id", "author", "time", "score", "title", "score_zscore")


def load_with_fixed_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all valid stories with z-scores based on global statistics, comparable across batches and batch sizes."""
    source_path = f"{data_dir}/site_items.parquet"
    target_path = f"{output_dir or scratch_dir(spark, 'processed')}/stories"

    items = spark.read.schema(schemas.SITE_ITEMS).parquet(source_path)
    valid_stories = items.filter(
        is_valid_story() & isnotnull("time") & (col("title") != "")
    )
    mean, stddev = valid_stories.agg(
        zeroifnull(avg("score")), zeroifnull(stddev_samp("score"))
    ).first()

    target = load_items(
        spark,
        source_path,
        target_path,
        LoadOptions(score_mean=mean, score_deviation=stddev),
    )
    return target.select("id", "time", "score", "title", "score_zscore")


def load_progress_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main load and return the run's ledger entries, deduplicated to the latest entry per batch.

    Use :func:`list_recent_runs` to get the run's latest state as a single row.
    """
    target_path = f"{output_dir or scratch_dir(spark, 'processed')}/stories"
    load_items(spark, f"{data_dir}/site_items.parquet", target_path)

    ledger = spark.read.schema(schemas.LEDGER_ENTRIES).parquet(
        escape_glob(target_path + LEDGER_SUFFIX)
    )
    is_latest_run = col("id") == ledger.agg(max_by("id", "updated_at")).scalar()
    latest_first = Window.partitionBy("batch_number").orderBy(desc("updated_at"))
    count_cols = ["source_rows", "written_rows", "total_processed"]
    return (
        ledger.filter(is_latest_run & isnotnull("source_rows"))
        .withColumn("recency", row_number().over(latest_first))
        .filter(col("recency") == 1)
        .select(
            "batch_number",
            *count_cols,
            "last_processed_time",
            "last_processed_id",
            "status",
        )
    )


def recent_runs(entries: DataFrame, n: int) -> DataFrame:
    """Return the latest ledger state of each target's ``n`` most recently updated runs."""
    # Spark also applies both window limits before the shuffles, so a target with many runs does not cause skew.
    run_window = Window.partitionBy("target_table", "id").orderBy(
        desc("updated_at"), desc("batch_number")
    )
    target_window = Window.partitionBy("target_table").orderBy(
        desc_nulls_last("updated_at"), desc("id")
    )
    progress_cols = [
        "status",
        "total_processed",
        "last_processed_time",
        "last_processed_id",
    ]
    return (
        entries.withColumn("recency", row_number().over(run_window))
        .filter(col("recency") == 1)
        .withColumn("recency", row_number().over(target_window))
        .filter(col("recency") <= n)
        .select(
            "id",
            "target_table",
            "recency",
            "source_table",
            *progress_cols,
            "started_at",
            "updated_at",
        )
    )


def list_recent_runs(spark: SparkSession, database: str, n: int = 5) -> DataFrame:
    """List the latest runs of every target with a ledger in ``database``, a catalog database or else a directory.

    Returns an empty DataFrame if there are no ledgers.
    """
    entries = spark.createDataFrame([], schemas.LEDGER_ENTRIES).limit(0)
    if NAME.fullmatch(database) and spark.catalog.databaseExists(f"`{database}`"):
        for name in find_ledgers(spark, database):
            entries = entries.unionByName(spark.table(name), allowMissingColumns=True)
    else:
        entries = read_matching(
            spark, f"{escape_glob(database)}/*{LEDGER_SUFFIX}", schemas.LEDGER_ENTRIES
        )
    return recent_runs(entries, n)


def resume_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the resume cursor for each source and target pair from the run history table.

    Only the pair's most recently updated run is used. It resumes if it is incomplete and both cursor fields are set.
    """
    runs = spark.read.schema(schemas.LOAD_RUNS).parquet(f"{data_dir}/load_runs.parquet")
    latest_first = Window.partitionBy("source_table", "target_table").orderBy(
        desc("updated_at"), desc("id")
    )
    can_resume = (
        (col("status") != COMPLETED)
        & isnotnull("last_processed_time")
        & isnotnull("last_processed_id")
    )
    return (
        runs.filter(col("status").isin(RUNNING, COMPLETED, FAILED))
        .withColumn("recency", row_number().over(latest_first))
        .filter(col("recency") == 1)
        .select(
            "source_table",
            "target_table",
            col("id").alias("run_id"),
            "status",
            can_resume.alias("resumes"),
            when(can_resume, col("last_processed_time")).alias("resume_time"),
            when(can_resume, col("last_processed_id")).alias("resume_id"),
        )
    )


def upsert_refreshed_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert refetched items: new ids are inserted, and existing rows are fully replaced by their latest fetch.

    The table ``items`` in ``output_dir`` starts as a copy of the item table. ``fetch_id`` is null in untouched rows.
    """
    target = KeyedTable(spark, f"{output_dir or scratch_dir(spark, 'refreshed')}/items")
    refreshes = spark.read.schema(schemas.ITEM_REFRESHES).parquet(
        f"{data_dir}/item_refreshes.parquet"
    )
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )

    target.create(refreshes.limit(0).unionByName(items, allowMissingColumns=True))
    target.upsert(refreshes, version=FETCH_ORDER)
    return target.read().select(*items.columns, "fetch_id")


def scores_by_feature_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score statistics with and without each title and calendar flag, across the stories in a full load."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    stories = add_features(
        items.filter(is_valid_story() & isnotnull("time") & (col("title") != ""))
    )
    flags = [name for name in stories.columns if name.startswith(("has_", "is_"))]

    # Pre-aggregate to avoid unpivoting every story: 13 flags have at most 8,192 combinations.
    combinations = stories.groupBy(*flags).agg(
        F.count("*").alias("stories"),
        F.sum("score").alias("score_sum"),
        F.sum(log10("score")).alias("log_score_sum"),
        count_if(col("score_category") == "viral").alias("viral"),
    )
    return (
        combinations.unpivot(
            ["stories", "score_sum", "log_score_sum", "viral"],
            flags,
            "flag",
            "flag_value",
        )
        .groupBy("flag", "flag_value")
        .agg(
            F.sum("stories").alias("total_count"),
            (F.sum("score_sum") / F.sum("stories")).alias("avg_score"),
            (F.sum("log_score_sum") / F.sum("stories")).alias("avg_log_10_score"),
            (F.sum("viral") / F.sum("stories")).alias("viral_share"),
        )
    )


# Equivalent queries in DuckDB SQL.

CLEAN_TITLE_SQL = (
    f"regexp_replace({TRIMMED_SQL.format(text='title')}, '{WHITESPACE_SQL}+', ' ', 'g')"
)

TITLE_FEATURES_SQL = r"""lower(title) AS title_normalized, length(title)::INT AS title_length,
    len(regexp_extract_all(title, '[^ ]+'))::INT AS title_word_count, contains(title, '?')::INT AS has_question,
    contains(title, '!')::INT AS has_exclamation, regexp_matches(title, '\p{Nd}')::INT AS has_numbers, """ + ", ".join(
    f"contains(lower(title), '{keyword}')::INT AS has_{keyword.replace(' ', '_')}"
    for keyword in KEYWORDS
)

TIME_AND_SCORE_FEATURES_SQL = f"""hour({UTC_TIME_SQL})::INT AS hour_of_day,
    (isodow({UTC_TIME_SQL}) - 1)::INT AS day_of_week, day({UTC_TIME_SQL})::INT AS day_of_month,
    month({UTC_TIME_SQL})::INT AS month, year({UTC_TIME_SQL})::INT AS year, (day_of_week >= 5)::INT AS is_weekend,
    (day_of_week < 5 AND hour_of_day BETWEEN 9 AND 17)::INT AS is_business_hours,
    ln(score) AS log_score, {SCORE_CATEGORY_SQL} AS score_category"""

BATCH_ZSCORE_SQL = """(score - avg(score) OVER (PARTITION BY batch_number))
    / nullif(stddev_samp(score) OVER (PARTITION BY batch_number), 0)"""

# Valid stories with a non-null time that match {condition}, in batches of {size}, and the subset that passes cleaning.
BATCHED_STORIES_SQL = f"""(SELECT *, (row_number() OVER (ORDER BY time, id) - 1) // {{size}} + 1 AS batch_number
    FROM {VALID_STORIES_SQL} WHERE time IS NOT NULL AND ({{condition}}))"""
LOADED_STORIES_SQL = f"""(SELECT * REPLACE ({CLEAN_TITLE_SQL} AS title), {BATCH_ZSCORE_SQL} AS score_zscore
    FROM {BATCHED_STORIES_SQL} WHERE title <> '')"""

PROCESSED_ITEMS_SQL = f"""
SELECT id, title, score, time, type, url, dead, {TITLE_FEATURES_SQL}, {TIME_AND_SCORE_FEATURES_SQL}, score_zscore
FROM {LOADED_STORIES_SQL.format(condition="true", size=1000)}"""

LOAD_PREVIEW_SQL = f"""
SELECT s.id, s.batch_number, s.title <> '' AS would_write, s.author, s.title AS source_title, p.title, s.score, s.time,
       s.type, s.url, s.dead, p.* EXCLUDE ({", ".join(STORY_COLUMNS)})
FROM {BATCHED_STORIES_SQL.format(condition="true", size=1000)} s LEFT JOIN ({PROCESSED_ITEMS_SQL}) p ON s.id = p.id"""

_AFTER_CURSOR_SQL = f"({UTC_TIME_SQL}, id) > (TIMESTAMP '2023-01-15 10:30:00', 12345)"
STORIES_AFTER_CURSOR_SQL = f"""
SELECT id, time, score, title, score_zscore FROM {LOADED_STORIES_SQL.format(condition=_AFTER_CURSOR_SQL, size=1000)}"""

EARLIEST_STORIES_SQL = f"""
SELECT id, time, score, title, score_zscore
FROM {LOADED_STORIES_SQL.format(condition="true", size=1000)} WHERE batch_number = 1"""

_IN_LEADING_RANGE_SQL = f"id - 5000 <= (SELECT min(id) FROM {VALID_STORIES_SQL})"
LEADING_ID_RANGE_SQL = f"""
SELECT id, author, time, score, title, score_zscore
FROM {LOADED_STORIES_SQL.format(condition=_IN_LEADING_RANGE_SQL, size=500)}"""

STORIES_ON_FIXED_SCALE_SQL = f"""
SELECT id, time, score, title, (score - avg(score) OVER ()) / nullif(stddev_samp(score) OVER (), 0) AS score_zscore
FROM ({PROCESSED_ITEMS_SQL})"""

PROGRESS_LEDGER_SQL = f"""
SELECT batch_number, source_rows, written_rows,
       sum(written_rows) OVER (ORDER BY batch_number)::BIGINT AS total_processed,
       last_processed_time, last_processed_id,
       CASE WHEN batch_number = max(batch_number) OVER () THEN 'completed' ELSE 'running' END AS status
FROM (SELECT batch_number, count(*) AS source_rows, count(*) FILTER (title <> '') AS written_rows,
             last(time ORDER BY time, id) AS last_processed_time, last(id ORDER BY time, id) AS last_processed_id
      FROM {BATCHED_STORIES_SQL.format(condition="true", size=1000)} GROUP BY ALL)"""

RESUME_CURSORS_SQL = """
SELECT source_table, target_table, id AS run_id, status,
       status <> 'completed' AND last_processed_time IS NOT NULL AND last_processed_id IS NOT NULL AS resumes,
       CASE WHEN resumes THEN last_processed_time END AS resume_time,
       CASE WHEN resumes THEN last_processed_id END AS resume_id
FROM load_runs WHERE status IN ('running', 'failed', 'completed')
QUALIFY row_number() OVER (PARTITION BY source_table, target_table ORDER BY updated_at DESC NULLS LAST, id DESC) = 1"""

NEWEST_FETCHES_SQL = "(SELECT DISTINCT ON (id) * FROM {fetches} ORDER BY id, fetched_at DESC, fetch_id DESC)"
REFRESHED_ITEMS_SQL = f"""
SELECT *, NULL::BIGINT AS fetch_id FROM site_items ANTI JOIN item_refreshes USING (id)
UNION ALL BY NAME SELECT * EXCLUDE (fetched_at) FROM {NEWEST_FETCHES_SQL.format(fetches="item_refreshes")}"""

SCORES_BY_FEATURE_FLAG_SQL = f"""
SELECT flag, flag_value, count(*) AS total_count, {SCORE_MEANS_SQL}, avg((score > 150)::INT) AS viral_share
FROM (UNPIVOT ({PROCESSED_ITEMS_SQL}) ON COLUMNS('^(has|is)_') INTO NAME flag VALUE flag_value) GROUP BY ALL"""
