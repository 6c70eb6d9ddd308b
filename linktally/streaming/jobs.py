"""Streaming jobs that incrementally update tables as files arrive in a directory.

Each job returns its running query. By default it processes the available files and stops; with ``every``, a trigger
interval such as ``"1 minute"``, it keeps running. The checkpoint is stored next to the target and is tied to it, so
restarting with the same target resumes where the job stopped. Targets are keyed tables
(:mod:`linktally.sources.keyed_tables`), compacted whenever they reach ``max_changes`` change commits so that the cost
of a micro-batch does not grow over time.

Spark may replay a micro-batch after a crash, so all writes are idempotent.
No watermarks are used, because late data must never be dropped.
"""

import posixpath
from collections.abc import Callable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    count,
    current_timestamp,
    dayname,
    desc,
    equal_null,
    hour,
    isnotnull,
    isnull,
    lit,
    log10,
    lpad,
    max_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from linktally.functions.columns import WHITESPACE, is_valid_story, to_utc_ntz
from linktally.operators.links import heuristic_domain, with_domain
from linktally.plans.loads import FETCH_ORDER, RUNNING, STORY_COLUMNS, add_features
from linktally.plans.scoring import ScoreModel, score_requests
from linktally.sources import schemas
from linktally.sources.catalog import Ledger
from linktally.sources.keyed_tables import IS_DELETED, MAX_CHANGES, KeyedTable
from linktally.sources.schemas import CSV_READ
from linktally.sources.storage import (
    ensure_checkpoint_dir,
    escape_glob,
    path_exists,
    session_settings,
)

CHECKPOINT_SUFFIX = "_checkpoint"
# Files may arrive in subdirectories. Large backlogs are split into micro-batches to limit the work lost on failure.
ARRIVALS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 256 << 30}
# A stream is recorded in its ledger as a single run that never completes.
STREAM_RUN_ID = 0
# Keep unbounded state in RocksDB on executor disks, and checkpoint only each micro-batch's state changes.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_stream(
    df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    target: KeyedTable,
    every: str | None,
    max_changes: int,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_fn`` and compacts the target as needed."""

    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, batch_id)
        target.compact_if_due(max_changes)

    ensure_checkpoint_dir(df.sparkSession)
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_and_compact)
        .option("checkpointLocation", target.location.path + CHECKPOINT_SUFFIX)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Emit each item's latest fetch as the struct ``newest`` whenever it supersedes all previously seen fetches.

    The aggregation state holds each item's latest fetch and the timestamp of its micro-batch, which Spark preserves
    on replay. Each micro-batch also emits one row with a null ``newest`` and its total fetch count in ``fetches``.
    """
    batch_time = unix_micros(current_timestamp())
    # If a fetch is delivered more than once, keep the first delivery.
    sort_key = struct(*FETCH_ORDER, (-col("arrived")).alias("earliness"))
    return (
        fetches.withColumns({"arrived": batch_time, "increment_time": batch_time})
        .groupingSets([["id"], ["increment_time"]], "id", "increment_time")
        .agg(
            max_by(struct(*fetches.columns, "arrived"), sort_key).alias("newest"),
            count("*").alias("fetches"),
        )
        .filter(col("newest.arrived") == batch_time)
        .select(
            when(isnull("increment_time"), col("newest").dropFields("arrived")).alias(
                "newest"
            ),
            when(isnotnull("increment_time"), col("fetches")).alias("fetches"),
        )
    )


def start_item_load(
    spark: SparkSession,
    arrivals_dir: str,
    baseline_path: str,
    target_path: str,
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
) -> StreamingQuery:
    """Upsert incoming item fetches into the processed story table. An older fetch never replaces a newer one.

    The streaming state tracks each story's latest fetch, so micro-batches read neither the target nor the ledger.

    Per-batch z-scores would depend on how files happen to be batched. They therefore use a fixed mean and standard
    deviation, computed on the first run from the item table at ``baseline_path`` and stored next to the target.
    """
    target = KeyedTable(spark, target_path)
    ledger = Ledger(target)
    stats_path = f"{target.location.path}_scale"
    is_eligible = is_valid_story() & isnotnull("time") & (col("title") != "")

    if not path_exists(spark, f"{stats_path}/_SUCCESS"):
        baseline_df = (
            spark.read.schema(schemas.SITE_ITEMS)
            .parquet(baseline_path)
            .filter(is_eligible)
        )
        stats_df = baseline_df.agg(
            avg("score").alias("mean"), stddev_samp("score").alias("deviation")
        )
        stats_df.write.mode("overwrite").parquet(stats_path)
    mean, stddev = (
        spark.read.schema("mean double, deviation double")
        .parquet(escape_glob(stats_path))
        .first()
    )
    zscore = try_divide(
        col("score") - lit(mean).cast("double"), lit(stddev).cast("double")
    )

    # Progress is tracked by the streaming checkpoint, so the ledger's cursor fields stay null.
    entry = {
        "id": STREAM_RUN_ID,
        "source_table": arrivals_dir,
        "target_table": posixpath.basename(target.location.path),
        "last_processed_time": None,
        "last_processed_id": None,
        "total_processed": 0,
        "started_at": datetime.now(UTC),
        "updated_at": None,
        "status": RUNNING,
        "batch_number": 0,
    }
    if (entries_df := ledger.read()) is not None:
        last_entry_df = (
            entries_df.filter(col("id") == STREAM_RUN_ID)
            .orderBy(desc("batch_number"))
            .limit(1)
        )
        entry.update(*last_entry_df.toArrow().to_pylist())

    def load_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = updates_df.checkpoint()
        stories_df = add_features(
            updates_df.filter(isnotnull("newest")).select("newest.*")
        )
        written_rows = target.upsert(
            stories_df.withColumn("score_zscore", zscore), has_unique_keys=True
        )

        # A replayed micro-batch may already have a ledger entry.
        if entry["batch_number"] <= batch_id:
            (source_rows,) = updates_df.agg(zeroifnull(F.max("fetches"))).first()
            entry.update(
                batch_number=batch_id + 1,
                source_rows=source_rows,
                written_rows=written_rows,
            )
            entry.update(
                total_processed=entry["total_processed"] + written_rows,
                updated_at=datetime.now(UTC),
            )
            ledger.append(
                spark.createDataFrame(
                    pa.Table.from_pylist([entry]), schemas.LEDGER_ENTRIES
                )
            )

    fetches = (
        spark.readStream.schema(schemas.ITEM_REFRESHES)
        .options(**ARRIVALS)
        .parquet(arrivals_dir)
    )
    latest_df = latest_fetches(
        fetches.filter(is_eligible).select(*STORY_COLUMNS, *FETCH_ORDER)
    )
    with session_settings(spark, LARGE_STATE):
        return _start_stream(latest_df, load_batch, target, every, max_changes)


def start_predictions(
    spark: SparkSession,
    arrivals_dir: str,
    model_dir: str,
    rules_path: str,
    target_path: str,
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
) -> StreamingQuery:
    """Score each incoming draft submission exactly once with a saved model.

    Requests are deduplicated against the stored predictions, so a redelivered request adds no row no matter how late
    it arrives, and the stream needs no unbounded state.
    """
    target = KeyedTable(spark, target_path, "request_id")
    model = ScoreModel(spark, model_dir)
    rules_df = spark.read.schema(schemas.SUFFIX_RULES).parquet(rules_path)

    def score_batch(requests_df: DataFrame, _: int) -> None:
        if target.exists():
            requests_df = target.with_stored(
                requests_df.dropDuplicates(["request_id"]), columns=[]
            )
            requests_df = requests_df.filter(isnull("stored.request_id")).drop("stored")
        target.upsert(score_requests(requests_df, rules_df, model))

    requests_df = (
        spark.readStream.schema(schemas.PREDICTION_REQUESTS)
        .options(**ARRIVALS)
        .parquet(arrivals_dir)
    )
    return _start_stream(requests_df, score_batch, target, every, max_changes)


def start_domain_frequencies(
    spark: SparkSession,
    arrivals_dir: str,
    target_path: str,
    rules_path: str | None = None,
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
    quoted_line_breaks: bool = True,
) -> StreamingQuery:
    """Update domain frequencies as ``id,url`` CSV files arrive. Invalid links are counted under the null domain.

    Domains are extracted with the suffix rules at ``rules_path``, or heuristically if none are given. Each file is
    read by a single task unless ``quoted_line_breaks`` is false, which is safe only if no link contains a line break.
    """
    target = KeyedTable(spark, target_path, "domain")

    def update_counts(links_df: DataFrame, batch_id: int) -> None:
        if rules_path:
            links_df = with_domain(
                links_df, spark.read.schema(schemas.SUFFIX_RULES).parquet(rules_path)
            )
        else:
            links_df = links_df.withColumn("domain", heuristic_domain("url"))

        counts_df = links_df.groupBy("domain").agg(count("*").alias("frequency"))
        if target.exists():
            # Each row stores the ID of the last batch that updated it, which prevents double counting on replay.
            counts_df = (
                target.with_stored(counts_df.checkpoint())
                .filter(~equal_null("stored.increment", lit(batch_id)))
                .select(
                    "domain",
                    (col("frequency") + zeroifnull("stored.frequency")).alias(
                        "frequency"
                    ),
                )
            )
        target.upsert(
            counts_df.withColumn("increment", lit(batch_id).cast("bigint")),
            has_unique_keys=True,
        )

    reader = spark.readStream.schema(schemas.URL_EXPORT).options(**ARRIVALS, **CSV_READ)
    links_df = reader.csv(arrivals_dir, multiLine=quoted_line_breaks)
    links_df = links_df.select(btrim("url", lit(WHITESPACE)).alias("url"))
    return _start_stream(links_df, update_counts, target, every, max_changes)


def start_day_hour_summary(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
) -> StreamingQuery:
    """Update story counts and mean scores by weekday and hour (24-hour clock) as items arrive.

    The ``day_hour_summary`` table in ``output_dir`` is keyed by ``hour_of_week``, which is null for undated stories.
    """
    target = KeyedTable(
        spark, f"{output_dir}/day_hour_summary", "hour_of_week", buckets=1
    )
    items_df = (
        spark.readStream.schema(schemas.SITE_ITEMS)
        .options(**ARRIVALS)
        .parquet(arrivals_dir)
    )
    posted_at = to_utc_ntz("time")
    summary_df = (
        items_df.filter(is_valid_story())
        .groupBy(
            (24 * weekday(posted_at) + hour(posted_at)).alias("hour_of_week"),
            dayname(posted_at).alias("day_of_week"),
            lpad(hour(posted_at).cast("string"), 2, "0").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("total_count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
    )
    return _start_stream(
        summary_df,
        lambda df, _: target.upsert(df, has_unique_keys=True),
        target,
        every,
        max_changes,
    )


def start_author_summary(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
) -> StreamingQuery:
    """Update story counts and mean scores per author as scores change and stories are removed.

    The ``item_states`` table holds each item's current contribution, and ``author_summary`` the totals and means.
    Each micro-batch retracts its items' previous contributions and adds the new ones, so an author's full history is
    never re-aggregated. Authors with no remaining stories are deleted from the summary.
    """
    state_table = KeyedTable(spark, f"{output_dir}/item_states")
    summary_table = KeyedTable(spark, f"{output_dir}/author_summary", "author")
    sum_columns = ["total_count", "score_sum", "log_score_sum"]

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        latest_first = Window.partitionBy("id").orderBy(*map(desc, FETCH_ORDER))
        latest_df = batch_df.withColumn(
            "recency", row_number().over(latest_first)
        ).filter(col("recency") == 1)
        null_state = lit(None).cast(batch_df.schema)
        latest_df = (
            state_table.with_stored(latest_df)
            if state_table.exists()
            else latest_df.withColumn("stored", null_state)
        )
        is_newer = struct(*FETCH_ORDER) > struct(
            *(f"stored.{name}" for name in FETCH_ORDER)
        )
        changes_df = latest_df.filter(isnull("stored") | is_newer).checkpoint()

        # Sum logarithms as decimals so that retracting a story subtracts exactly what it added.
        sign = col("sign")
        totals_df = (
            changes_df.select("author", "score", lit(1).alias("sign"))
            .union(changes_df.select("stored.author", "stored.score", lit(-1)))
            .filter(isnotnull("score"))
            .groupBy("author")
            .agg(
                F.sum(sign),
                F.sum(sign * col("score")),
                F.sum((sign * log10("score")).cast("decimal(18, 15)")),
            )
            .toDF("author", *sum_columns)
        )
        if summary_table.exists():
            # Rows and tombstones store the ID of the last batch that updated them, so replays do not double count.
            totals_df = (
                summary_table.with_stored(totals_df)
                .filter(~equal_null("stored.increment", lit(batch_id)))
                .withColumns(
                    {
                        name: col(name) + zeroifnull(f"stored.{name}")
                        for name in sum_columns
                    }
                )
            )
        authors_df = totals_df.select(
            "author",
            "total_count",
            try_divide("score_sum", "total_count").alias("avg_score"),
            try_divide(col("log_score_sum").cast("double"), "total_count").alias(
                "avg_log_10_score"
            ),
            "score_sum",
            col("log_score_sum").cast("decimal(32, 15)"),
            lit(batch_id).cast("bigint").alias("increment"),
            (col("total_count") == 0).alias(IS_DELETED),
        )

        # Write the summary first: until the item states are committed, a replay recomputes the same changes.
        summary_table.upsert(authors_df, has_unique_keys=True)
        state_table.upsert(changes_df.select(*batch_df.columns), has_unique_keys=True)
        state_table.compact_if_due(max_changes)

    fetches = (
        spark.readStream.schema(schemas.ITEM_REFRESHES)
        .options(**ARRIVALS)
        .parquet(arrivals_dir)
    )
    scores_df = fetches.select(
        "id",
        "author",
        when(is_valid_story(), col("score")).alias("score"),
        *FETCH_ORDER,
    )
    return _start_stream(scores_df, update_summary, summary_table, every, max_changes)
