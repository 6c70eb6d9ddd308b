"""Upserts on Parquet, built on native Spark partitions, buckets and views.

A keyed table is a Parquet table bucketed by its key, with one partition per commit. An upsert appends a partition
containing only its own rows, and reads select the latest row per key (merge-on-read). All versions of a key share a
bucket, so neither reads nor joins with incoming rows shuffle the stored data.

A commit is written to a hidden staging directory and then renamed to the next commit number, which only one writer can
claim. Commits are therefore atomic, and a failed writer leaves no stale lock. This requires a file system with atomic
directory renames, such as HDFS, a POSIX mount or an object store with a hierarchical namespace.
"""

import hashlib
import json
import logging
import math
import posixpath
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    current_timestamp,
    desc,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from linktally.sources.storage import Location, escape_glob, find_paths

log = logging.getLogger(__name__)

# Commit kinds: full table, new keys only, upserts of any keys, and compacted changes since the last full commit.
WHOLE = "whole"
INSERTS = "inserts"
CHANGES = "changes"
MERGED = "merged"
# Tombstone column: upserting a row with this set to true deletes its key.
IS_DELETED = "is_deleted"
# Spark only supports bucketing for catalog tables, so table directories are registered in this database.
STORAGE_DATABASE = "linktally_storage"
# Subdirectory that holds staged rows until the commit kind is known.
STAGED_ROWS = "rows"
# Prevents Spark from interpreting a table location as a glob pattern.
LITERAL_PATH = {"__globPaths__": "false"}

BUCKET_BYTES = 256 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
# Lookups of up to this many keys use an IN filter, which enables bucket pruning and Bloom filter skipping.
MAX_LISTED_KEYS = 1000
MAX_CHANGES = 32
MAX_CHANGED_SHARE = 0.25
ATTEMPTS = 5


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent commit invalidates the snapshot a write depended on. The write changed no rows."""


class TableLayout(NamedTuple):
    """Schema and bucketing spec needed to register a table in the catalog. Stored with every full commit."""

    columns: str
    key: str
    buckets: int


class Commit(NamedTuple):
    number: int
    kind: str

    @property
    def folder(self) -> str:
        return f"commit_number={self.number}/commit_kind={self.kind}"

    @property
    def partition(self) -> str:
        return f"PARTITION (commit_number = {self.number}, commit_kind = '{self.kind}')"


class Snapshot(NamedTuple):
    """A table's active commits at a point in time. A table that does not exist has no commits and no layout."""

    commits: list[Commit]
    next_number: int
    layout: TableLayout | None

    @property
    def changes(self) -> list[Commit]:
        return [commit for commit in self.commits if commit.kind in (CHANGES, MERGED)]


class Staged(NamedTuple):
    """Uncommitted rows, written in the table's layout to a staging directory that is hidden from readers."""

    rows: DataFrame
    layout: TableLayout
    location: Location
    row_count: int

    def discard(self) -> None:
        self.location.remove()


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def estimate_bucket_count(size_in_bytes: int) -> int:
    """Estimate the number of buckets for a table of the given size."""
    return min(max(math.ceil(size_in_bytes / BUCKET_BYTES), MIN_BUCKETS), MAX_BUCKETS)


def latest_per_key(df: DataFrame, key: str, version: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    # Spark also applies this window limit before the shuffle, so hot keys do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, [*version, key]))
    )
    return (
        df.withColumn("commit_recency", row_number)
        .filter(col("commit_recency") == 1)
        .drop("commit_recency")
    )


class KeyedTable:
    """A single job's handle for reading and writing the keyed table at ``path``.

    ``buckets`` sets the bucket count whenever this job writes the full table; by default it is estimated from the
    table's size at that time. If a ``name`` such as ``database.table`` is given, a view of that name is updated to
    the current rows after each of the job's commits. Null is treated as a regular key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "id",
        name: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.key = key
        self.name = name
        self.buckets = buckets
        self.location = Location(spark, path)
        self._commits_made = 0
        # Cleanup only ever deletes commits written by this job.
        self._own: set[Commit] = set()
        self._in_catalog: dict[str, set[Commit]] = {}

    def snapshot(self) -> Snapshot:
        """Load the current snapshot by listing the completed commits."""
        pattern = f"{escape_glob(self.location.path)}/commit_number=*"
        used_numbers = [
            int(commit_dir.rpartition("=")[2])
            for commit_dir in find_paths(self.spark, pattern)
        ]
        markers = (
            marker.split("/")[-3:-1]
            for marker in find_paths(self.spark, f"{pattern}/commit_kind=*/_SUCCESS")
        )
        completed = sorted(
            Commit(int(number.partition("=")[2]), kind.partition("=")[2])
            for number, kind in markers
        )

        commits, next_number = [], max(used_numbers, default=-1) + 1
        for commit in (commit for commit in completed if commit.number < next_number):
            if commit.kind in (WHOLE, MERGED):
                commits = [
                    prior
                    for prior in commits
                    if commit.kind == MERGED and prior.kind in (WHOLE, INSERTS)
                ]
            commits.append(commit)
        if not commits:
            return Snapshot([], next_number, None)
        layout = json.loads(
            (self.location / commits[0].folder / "_layout.json").read_text()
        )
        return Snapshot(commits, next_number, TableLayout(**layout))

    def exists(self) -> bool:
        return bool(self.snapshot().commits)

    def _catalog_name(self, layout: TableLayout) -> str:
        digest = hashlib.sha256(
            json.dumps([self.location.path, layout]).encode()
        ).hexdigest()
        return f"{STORAGE_DATABASE}.table_{digest[:24]}"

    def _register(self, snapshot: Snapshot) -> str:
        """Register the snapshot's commits as catalog partitions and return a SQL subquery over all their rows."""
        if not snapshot.commits:
            raise FileNotFoundError(f"No keyed table at {self.location.path}")
        (columns, key, buckets), table = snapshot.layout, self._catalog_name(
            snapshot.layout
        )
        if table not in self._in_catalog:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {STORAGE_DATABASE}")
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table} ({columns}, commit_number int, commit_kind string) USING parquet
                    OPTIONS (__globPaths__ false) PARTITIONED BY (commit_number, commit_kind)
                    CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS LOCATION :path""",
                {"path": self.location.path},
            )
        if missing := sorted(
            set(snapshot.commits) - self._in_catalog.get(table, set())
        ):
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(commit.partition for commit in missing)}"
            )
        self._in_catalog[table] = set(snapshot.commits)
        commit_numbers = ", ".join(str(commit.number) for commit in snapshot.commits)
        return f"(SELECT * FROM {table} WHERE commit_number IN ({commit_numbers}))"

    def _query(self, snapshot: Snapshot, with_deleted: bool) -> str:
        """Build the SQL query that reads a snapshot. Without change commits, this is a plain scan."""
        relation = self._register(snapshot)
        key = quoted(snapshot.layout.key)
        column_names = StructType.fromDDL(snapshot.layout.columns).names
        if snapshot.changes:
            is_change = f"commit_kind IN ('{CHANGES}', '{MERGED}')"
            rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY commit_number DESC) AS commit_recency"
            # A null-safe join cannot use bucketing, so the null key is deduplicated separately.
            relation = f"""(
                WITH settled AS (SELECT * FROM {relation} WHERE {key} IS NOT NULL AND NOT {is_change}),
                     changed AS (SELECT * FROM {relation} WHERE {key} IS NOT NULL AND {is_change})
                SELECT *, 1 FROM settled LEFT ANTI JOIN changed ON settled.{key} = changed.{key}
                UNION ALL SELECT * FROM (SELECT *, {rank_expr} FROM changed) WHERE commit_recency = 1
                UNION ALL SELECT * FROM (SELECT *, {rank_expr} FROM {relation} WHERE {key} IS NULL)
                          WHERE commit_recency = 1)"""
        if with_deleted or IS_DELETED not in column_names:
            return f"SELECT {', '.join(map(quoted, column_names))} FROM {relation}"
        select_list = ", ".join(
            quoted(name) for name in column_names if name != IS_DELETED
        )
        return f"SELECT {select_list} FROM {relation} WHERE NOT {IS_DELETED}"

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Return the latest committed row for each key. Later commits do not affect the result."""
        return self.spark.sql(self._query(self.snapshot(), with_deleted))

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones, with their ``commit_number`` and ``commit_kind``."""
        schema = (
            self.read(with_deleted=True)
            .schema.add("commit_number", "integer")
            .add("commit_kind", "string")
        )
        return self.spark.read.schema(schema).parquet(escape_glob(self.location.path))

    def publish(self) -> None:
        """Point the table's view, if named, at the current snapshot. The view stays available during the update."""
        if not self.name:
            return
        view = ".".join(map(quoted, self.name.split(".")))
        published_snapshot = None
        # Publishing a stale snapshot would hide a concurrent writer's newer commit, so recheck after each update.
        while (snapshot := self.snapshot()) != published_snapshot:
            # Replacing a view drops it first, whereas ALTER VIEW is atomic.
            command = (
                "ALTER" if self.spark.catalog.tableExists(view) else "CREATE OR REPLACE"
            )
            self.spark.sql(
                f"{command} VIEW {view} AS {self._query(snapshot, with_deleted=False)}"
            )
            published_snapshot = snapshot

    def with_stored(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``stored`` struct holding each key's current row or tombstone, or null if there is no match.

        ``df`` must have unique keys. It is evaluated twice and is the only side of the join that is shuffled. The
        table is filtered by value for small key sets and by key range for large ones. If ``columns`` is given, only
        those columns and the key are read.
        """
        return self._with_stored(df, df, self.snapshot(), columns)

    def _with_stored(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        snapshot: Snapshot,
        columns: Sequence[str] | None,
    ) -> DataFrame:
        """Like :meth:`with_stored`, but take the lookup keys from ``keys_df``, which may be cheaper to compute."""
        stored_df = self.spark.sql(self._query(snapshot, with_deleted=True))
        if columns is not None:
            stored_df = stored_df.select(
                *dict.fromkeys([snapshot.layout.key, *columns])
            )
        key = col(snapshot.layout.key)
        keys = keys_df.select(key).limit(MAX_LISTED_KEYS + 1).toArrow()[0].to_pylist()
        key_filter = key.isin([value for value in keys if value is not None])
        has_null = None in keys
        if len(keys) > MAX_LISTED_KEYS:
            min_key, max_key, has_null = keys_df.agg(
                F.min(key), F.max(key), bool_or(key.isNull())
            ).first()
            key_filter = key.between(min_key, max_key)

        lookup_df = stored_df.filter(key_filter).select(
            key.alias("stored_key"), struct("*").alias("stored")
        )
        joined_df = df.repartition(snapshot.layout.buckets, key).join(
            lookup_df, key == col("stored_key"), "left"
        )
        if has_null:
            null_key_row = stored_df.filter(key.isNull()).select(struct("*")).scalar()
            joined_df = joined_df.withColumn(
                "stored", when(key.isNull(), null_key_row).otherwise(col("stored"))
            )
        return joined_df.drop("stored_key")

    def _write(self, df: DataFrame, layout: TableLayout, output_dir: Location) -> int:
        """Write one sorted file per non-empty bucket, with a Bloom filter on the key, and return the row count."""
        table = f"{STORAGE_DATABASE}.staged_{uuid.uuid4().hex}"
        observation = Observation()
        options = {
            f"parquet.bloom.filter.enabled#{layout.key}": True,
            f"parquet.bloom.filter.candidates.number#{layout.key}": 10,
            "parquet.bloom.filter.adaptive.enabled": True,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {STORAGE_DATABASE}")
        (
            df.repartition(layout.buckets, layout.key)
            .observe(observation, count("*").alias("rows"))
            .write.bucketBy(layout.buckets, layout.key)
            .sortBy(layout.key)
            .saveAsTable(
                table, "parquet", path=output_dir.path, **LITERAL_PATH, **options
            )
        )
        # The table is external, so dropping it keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {table}")
        return observation.get["rows"]

    def _claim(self, staging_dir: Location, commit: Commit) -> bool:
        """Claim a commit number by renaming the staging directory. Return False if another writer already has it."""
        target = self.location / posixpath.dirname(commit.folder)
        if not staging_dir.rename(target):
            return False
        # If the target directory already exists, the rename moves the source inside it instead of failing.
        if (nested_dir := target / posixpath.basename(staging_dir.path)).exists():
            nested_dir.rename(staging_dir)
            return False
        self._own.add(commit)
        if commit not in self.snapshot().commits:
            raise ConcurrentWriteError(
                f"A compaction of {self.location.path} may have missed this write"
            )
        return True

    def _stage(
        self,
        df: DataFrame,
        layout: TableLayout,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> Staged:
        """Write rows to a hidden staging directory, deleting it if the write or the audit fails."""
        staging_dir = self.location / f"_staged-{uuid.uuid4().hex}"
        try:
            row_count = self._write(df, layout, staging_dir / STAGED_ROWS)
            if audit:
                audit(
                    self.spark.read.schema(layout.columns).parquet(
                        escape_glob((staging_dir / STAGED_ROWS).path)
                    )
                )
        except BaseException:
            staging_dir.remove()
            raise
        return Staged(df, layout, staging_dir, row_count)

    def _commit(self, staged: Staged, kind: str, base_snapshot: Snapshot | None) -> int:
        """Commit staged rows directly on top of ``base_snapshot``, or on top of the latest commit if it is None."""
        rows_dir = staged.location / STAGED_ROWS
        partition_dir = staged.location / f"commit_kind={kind}"
        try:
            if not (rows_dir.exists() and rows_dir.rename(partition_dir)):
                raise FileNotFoundError(f"Nothing is staged in {staged.location.path}")
            if kind == WHOLE:
                (partition_dir / "_layout.json").write_text(
                    json.dumps(staged.layout._asdict())
                )
            elif not staged.row_count:
                return 0
            for _ in range(ATTEMPTS):
                current = self.snapshot()
                if (
                    current != base_snapshot
                    if base_snapshot
                    else current.layout != staged.layout
                ):
                    break
                if self._claim(staged.location, Commit(current.next_number, kind)):
                    self._commits_made += 1
                    self.publish()
                    return staged.row_count
            raise ConcurrentWriteError(
                f"Another writer has changed {self.location.path}"
            )
        finally:
            staged.discard()

    def _first_layout(self, df: DataFrame) -> TableLayout:
        estimated_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        # Cap the size, since Spark's estimates can be far too high.
        max_bytes = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) * BUCKET_BYTES
        )
        return TableLayout(
            df.schema.toNullable().toDDL(),
            self.key,
            self.buckets or estimate_bucket_count(min(estimated_bytes, max_bytes)),
        )

    def _layout_for(self, df: DataFrame, snapshot: Snapshot) -> TableLayout:
        """Return the existing layout after validating the key and schema, or derive a layout for a new table."""
        if not (layout := snapshot.layout):
            return self._first_layout(df)
        if layout.key != self.key or set(StructType.fromDDL(layout.columns)) != set(
            df.schema.toNullable()
        ):
            raise ValueError(
                f"Rows of {df.dtypes} by {self.key} do not fit {self.location.path}: {layout}"
            )
        return layout

    def _append(self, staged: Staged, has_new_keys: bool) -> int:
        """Commit a blind append. Its kind is chosen after staging, so intervening commits do not force a rewrite."""
        snapshot = self.snapshot()
        if not snapshot.commits:
            return self._commit(staged, WHOLE, snapshot)
        if (
            has_new_keys
            and self._commits_made == snapshot.next_number
            and snapshot.layout == staged.layout
        ):
            return self._commit(staged, INSERTS, snapshot)
        return self._commit(staged, CHANGES, None)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. Keys must be unique; ``processed_at`` is set to null."""
        snapshot = self.snapshot()
        if not snapshot.commits:
            df = df.withColumn("processed_at", lit(None).cast("timestamp"))
            with suppress(ConcurrentWriteError):
                self._commit(self._stage(df, self._first_layout(df)), WHOLE, snapshot)

    def upsert(
        self,
        updates_df: DataFrame,
        version: Sequence[str] = (),
        has_unique_keys: bool = False,
        has_new_keys: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Insert new keys and replace the entire row for existing ones. Write only those rows and return their count.

        The table is created if it does not exist. Without ``version``, the latest commit wins, no stored data is read,
        and updates that share a key must be exact duplicates. With ``version``, the highest version wins, ties keep
        the stored row, and only the stored key and version columns are read. Written rows get a new ``processed_at``.
        If another writer commits first, this write commits after it, and is recomputed if it depended on stored rows.

        ``has_unique_keys`` skips deduplication. ``has_new_keys`` declares that this job has not written any of the
        keys before, which keeps reads a plain scan as long as it has been the only writer. ``audit`` receives the
        staged rows before they become visible and can reject them by raising an exception.
        """
        keys_df = updates_df.select(self.key)
        if not has_unique_keys:
            updates_df = latest_per_key(updates_df, self.key, version)
        updates_df = updates_df.withColumn("processed_at", current_timestamp())

        def try_upsert(snapshot: Snapshot) -> int:
            layout = self._layout_for(updates_df, snapshot)
            if not version:
                return self._append(
                    self._stage(updates_df, layout, audit), has_new_keys
                )
            if not snapshot.commits:
                return self._commit(
                    self._stage(updates_df, layout, audit), WHOLE, snapshot
                )
            is_newer = struct(*version) > struct(
                *(col("stored")[name].alias(name) for name in version)
            )
            changes_df = self._with_stored(
                updates_df, keys_df, snapshot, version
            ).filter(isnull("stored") | is_newer)
            return self._commit(
                self._stage(changes_df.drop("stored"), layout, audit), CHANGES, snapshot
            )

        for _ in range(ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return try_upsert(self.snapshot())
        return try_upsert(self.snapshot())

    def stage(self, updates_df: DataFrame) -> Staged:
        """Stage an upsert without committing it. Keys must be unique. Multiple writes can be staged concurrently."""
        updates_df = updates_df.withColumn("processed_at", current_timestamp())
        return self._stage(updates_df, self._layout_for(updates_df, self.snapshot()))

    def commit(self, staged: Staged, has_new_keys: bool = False) -> int:
        """Commit a staged upsert by renaming its directory, and return the row count.

        The latest commit wins, regardless of staging order. Rows are rewritten only if another writer has changed the
        bucket count or commits at the same time.
        """
        with suppress(ConcurrentWriteError):
            return self._append(staged, has_new_keys)
        return self.upsert(staged.rows, has_unique_keys=True)

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum((self.location / commit.folder).size() for commit in commits)

    def _free(self, snapshot: Snapshot) -> None:
        """Delete commits written by this job that the snapshot no longer references."""
        if superseded := sorted(self._own - set(snapshot.commits)):
            partitions = ", ".join(commit.partition for commit in superseded)
            self._register(snapshot)
            self.spark.sql(
                f"ALTER TABLE {self._catalog_name(snapshot.layout)} DROP IF EXISTS {partitions}"
            )
            for commit in superseded:
                (self.location / posixpath.dirname(commit.folder)).remove()
                self._own.remove(commit)

    def _rewrite(self, snapshot: Snapshot) -> None:
        df = self.spark.sql(self._query(snapshot, with_deleted=True))
        buckets = self.buckets or estimate_bucket_count(self._size(snapshot.commits))
        self._commit(
            self._stage(df, snapshot.layout._replace(buckets=buckets)), WHOLE, snapshot
        )

    def compact(self) -> None:
        """Rewrite the current rows, unchanged, as a single commit.

        Superseded commits written by this job are deleted immediately, so earlier reads must have finished. Commits
        from other jobs are kept; :func:`list_commits` shows which of them are no longer needed.
        """
        if len((snapshot := self.snapshot()).commits) != 1:
            self._rewrite(snapshot)
        self._free(self.snapshot())

    def compact_if_due(self, max_changes: int = MAX_CHANGES) -> None:
        """Compact the change commits into one once there are ``max_changes`` of them, to keep reads fast.

        The full table is rewritten only when they reach a quarter of its size. This job's superseded commits are
        retained until the next compaction, so that in-flight reads can finish.
        """
        snapshot = self.snapshot()
        if len(snapshot.changes) < max(max_changes, 2):
            return
        self._free(snapshot)
        # A write conflict is safe to ignore, since a later call will retry the compaction.
        with suppress(ConcurrentWriteError):
            if self._size(snapshot.changes) >= MAX_CHANGED_SHARE * self._size(
                snapshot.commits
            ):
                self._rewrite(snapshot)
            else:
                latest_df = self.spark.sql(
                    self._query(
                        snapshot._replace(commits=snapshot.changes), with_deleted=True
                    )
                )
                self._commit(self._stage(latest_df, snapshot.layout), MERGED, snapshot)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest committed row for each key in a keyed table."""
    return KeyedTable(spark, table_path).read()


def compact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Compact a keyed table into a single commit, which is faster to read and is plain Parquet to other tools.

    Earlier commits are superseded and can be deleted once their readers have finished.
    """
    table = KeyedTable(spark, table_path)
    table.compact()
    return table.read()


def list_commits(spark: SparkSession, table_path: str) -> DataFrame:
    """List a keyed table's commits with their row and file counts. Commits that are not current can be deleted."""
    table = KeyedTable(spark, table_path)
    versions_df = table.versions()
    current_numbers = [commit.number for commit in table.snapshot().commits]
    return (
        versions_df.groupBy("commit_number", "commit_kind")
        .agg(
            count("*").alias("rows"),
            count_distinct("_metadata.file_path").alias("files"),
        )
        .withColumn("is_current", col("commit_number").isin(current_numbers))
        .orderBy("commit_number")
    )
