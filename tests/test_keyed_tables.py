"""Tests for Parquet upserts: results, read and write volume, compaction, and concurrent writers."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, lit, raise_error, sha2, to_date

from linktally.sources import keyed_tables
from linktally.sources.keyed_tables import (
    ConcurrentWriteError,
    KeyedTable,
    compact_table,
    list_commits,
    read_table,
)
from tests.helpers import (
    collect_column,
    fail_on_call,
    part_files,
    plan,
    count_scanned_rows,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "id bigint, value string"
VERSIONED_SCHEMA = f"{KEY_VALUE_SCHEMA}, version int"


@pytest.fixture
def table(spark, folder) -> KeyedTable:
    return KeyedTable(spark, folder)


def upsert_rows(
    table: KeyedTable, rows: list[tuple], schema: str = KEY_VALUE_SCHEMA, **options
) -> int:
    return table.upsert(table.spark.createDataFrame(rows, schema), **options)


def read_rows(table: KeyedTable) -> set[tuple]:
    rows = collect_tuples(
        read_table(table.spark, table.location.path).drop("processed_at")
    )
    assert len(rows) == len({row[0] for row in rows})
    return set(rows)


def open_in_new_session(table: KeyedTable) -> KeyedTable:
    return KeyedTable(table.spark.newSession(), table.location.path)


def test_upsert_replaces_entire_rows_and_is_idempotent(table):
    upsert_rows(table, [])
    assert read_rows(table) == set()
    upsert_rows(table, [(1, "a"), (2, "b")])
    before = dict(collect_tuples(table.read().select("id", "processed_at")))
    for updates in ([(2, None), (3, "c"), (3, "c")], [(2, None), (3, "c")], []):
        upsert_rows(table, updates)
        assert read_rows(table) == {(1, "a"), (2, None), (3, "c")}
    after = dict(collect_tuples(table.read().select("id", "processed_at")))
    assert after[1] == before[1] and after[2] > before[2]


@pytest.mark.parametrize("max_listed_keys", [1, 1000])
def test_older_version_does_not_overwrite_newer_version(
    table, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(keyed_tables, "MAX_LISTED_KEYS", max_listed_keys)
    upsert_rows(
        table,
        [(1, "unversioned", None), (2, "new", 5), (None, "new", 5)],
        VERSIONED_SCHEMA,
    )
    upsert_rows(
        table,
        [(1, "old", 1), (1, "new", 2), (2, "old", 4), (None, "old", 4)],
        VERSIONED_SCHEMA,
        version=["version"],
    )
    assert read_rows(table) == {(1, "new", 2), (2, "new", 5), (None, "new", 5)}


def test_create_seeds_only_new_table_and_leaves_processed_at_null(spark, table):
    for initial_rows in ([(1, "first"), (2, "first")], [(1, "again"), (3, "again")]):
        table.create(spark.createDataFrame(initial_rows, KEY_VALUE_SCHEMA))
        upsert_rows(table, [(2, "new")])
    stored_df = table.read().select("id", "value", isnotnull("processed_at"))
    assert sorted(collect_tuples(stored_df)) == [(1, "first", False), (2, "new", True)]


def test_small_upsert_writes_only_changed_rows_and_empty_upsert_is_noop(
    spark, table, folder
):
    table.upsert(spark.range(50_000).withColumn("value", lit("old")))
    paths_before = set(Path(folder).rglob("*"))
    assert upsert_rows(table, []) == 0 and set(Path(folder).rglob("*")) == paths_before

    upsert_rows(table, [(7, "new"), (-1, "new")])

    assert paths_before < set(Path(folder).rglob("*"))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(part_files(folder)) - paths_before
        )
        == 2
    )
    assert dict(collect_tuples(table.read().groupBy("value").count())) == {
        "old": 49_999,
        "new": 2,
    }


def test_stored_rows_are_never_shuffled(spark, folder, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(spark, folder, buckets=5)
    for step in (1, 2, 3):
        table.upsert(spark.range(0, 6000, step).withColumn("value", lit(step)))

    joined_df = table.with_stored(spark.range(3000, 9000))

    assert "Exchange" not in plan(table.read())
    assert len(re.findall(r"^\(\d+\) Exchange", plan(joined_df), re.MULTILINE)) == 1
    assert dict(collect_tuples(joined_df.groupBy("stored.value").count())) == {
        1: 1000,
        2: 1000,
        3: 1000,
        None: 3000,
    }


def test_small_lookup_skips_files_with_bucket_pruning_and_bloom_filters(
    spark, table, folder, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Interleave the keys of all five commits so min/max statistics cannot prune any files.
    for offset in range(5):
        table.upsert(
            spark.range(offset, 40_000, 5).withColumn("value", lit("old")),
            has_new_keys=True,
        )

    joined_df = table.with_stored(spark.range(20_001, 20_002))

    assert "SelectedBucketsCount: 1 out of 8" in plan(joined_df)
    assert 0 < count_scanned_rows(joined_df) < 1200 and collect_column(
        joined_df, "stored.value"
    ) == ["old"]
    bloom_filter_sql = f"SELECT bloom_filter_length FROM parquet_metadata('{folder}/*/*/part-*') WHERE path_in_schema = 'id'"
    assert all(
        0 < length < 10_000 for (length,) in duckdb.sql(bloom_filter_sql).fetchall()
    )


def test_compaction_preserves_rows_in_single_plain_parquet_commit(spark, table, folder):
    for rows in ([(1, "a"), (2, "a")], [(2, "b")], [(2, "c"), (3, "c")]):
        upsert_rows(table, rows)
    before = sorted(collect_tuples(table.read()))
    table.compact()

    (commit,) = table.snapshot().commits
    assert (
        sorted(collect_tuples(spark.read.parquet(f"{folder}/{commit.folder}")))
        == sorted(collect_tuples(table.read()))
        == before
    )
    assert sorted(collect_column(table.versions(), "id")) == [1, 2, 3]
    upsert_rows(table, [(3, "d")])
    assert read_rows(table) == {(1, "a"), (2, "c"), (3, "d")}


def test_compaction_retains_files_written_by_other_jobs(spark, table, folder):
    for rows in ([(1, "a"), (2, "a")], [(2, "b")]):
        upsert_rows(table, rows)
    files_before = set(part_files(folder))
    rows_before = sorted(collect_tuples(table.read()))

    assert sorted(collect_tuples(compact_table(spark, folder))) == rows_before

    assert files_before < set(part_files(folder))
    commits_df = list_commits(spark, folder).select("commit_kind", "rows", "is_current")
    assert collect_tuples(commits_df) == [
        ("whole", 2, False),
        ("changes", 1, False),
        ("whole", 2, True),
    ]


def test_failed_compaction_leaves_table_unchanged(table, folder, monkeypatch):
    for rows in ([(1, "a"), (2, "a")], [(2, "b")]):
        upsert_rows(table, rows)
    files_before = set(part_files(folder))
    fail_on_call(monkeypatch, KeyedTable, "_claim", 1)
    with pytest.raises(OSError, match="staged failure"):
        table.compact()
    assert (
        read_rows(table) == {(1, "a"), (2, "b")}
        and set(part_files(folder)) == files_before
    )


def test_small_commits_are_merged_without_rewriting_table_or_breaking_readers(
    spark, table, folder
):
    table.upsert(
        spark.range(30_000).withColumn("value", sha2(col("id").cast("string"), 256))
    )
    for i in range(7):
        upsert_rows(table, [(i // 2, f"change {i}")])
        pre_compaction_df = table.read().filter(col("id") == i // 2)
        table.compact_if_due(max_changes=3)
        assert collect_column(pre_compaction_df, "value") == [f"change {i}"]
        assert (
            len(table.snapshot().commits) <= 3
            and len(list(Path(folder).iterdir())) <= 6
        )

    assert [commit.kind for commit in table.snapshot().commits] == ["whole", "merged"]
    assert table.snapshot().commits[0].number == 0 and table.read().count() == 30_000
    changed_df = (
        table.read().filter(col("value").startswith("change")).select("id", "value")
    )
    assert sorted(collect_tuples(changed_df)) == [
        (0, "change 1"),
        (1, "change 3"),
        (2, "change 5"),
        (3, "change 6"),
    ]


def test_redelivered_rows_are_not_counted_and_keep_their_timestamps(table):
    rows = [(1, "a", 1), (None, "b", 1)]
    assert upsert_rows(table, rows, VERSIONED_SCHEMA, version=["version"]) == 2
    before = set(collect_tuples(table.read()))
    assert upsert_rows(table, rows, VERSIONED_SCHEMA, version=["version"]) == 0
    assert set(collect_tuples(table.read())) == before


def test_table_path_can_contain_glob_characters(spark, folder):
    table = KeyedTable(spark, f"{folder}/g[1]{{x}}* it's 100%/table")
    for key in range(3):
        upsert_rows(table, [(key, "a")])
    assert read_rows(table) == {(0, "a"), (1, "a"), (2, "a")}


def test_incomplete_commit_is_ignored(spark, table, folder):
    upsert_rows(table, [(1, "old"), (2, "old")])
    table.upsert(spark.range(8).withColumn("value", lit("lost")), has_unique_keys=True)
    # Simulate a crash mid-commit on a store without atomic directory renames.
    commit_dir = Path(folder, table.snapshot().commits[-1].folder)
    for file in (commit_dir / "_SUCCESS", part_files(commit_dir)[-1]):
        file.unlink()

    assert read_rows(table) == {(1, "old"), (2, "old")}
    upsert_rows(table, [(2, "new")])
    assert read_rows(table) == {(1, "old"), (2, "new")}


def test_key_matching_is_null_safe(spark, folder):
    table = KeyedTable(spark, folder, "name")
    schema = "name string, count int"
    upsert_rows(table, [(None, 1), ("", 1), ("null", 1)], schema)
    upsert_rows(table, [("", 2)], schema)
    assert read_rows(table) == {(None, 1), ("", 2), ("null", 1)}
    upsert_rows(table, [(None, 2)], schema)
    assert read_rows(table) == {(None, 2), ("", 2), ("null", 1)}


def test_failed_upsert_leaves_table_unchanged(spark, table, setting):
    upsert_rows(table, [(1, None)], "id bigint, day date")
    with pytest.raises(Exception, match="bad row"):
        table.upsert(
            spark.range(3).withColumn("day", raise_error("bad row").cast("date"))
        )
    with pytest.raises(ValueError, match="do not fit"):
        upsert_rows(table, [(1, "a")])
    with pytest.raises(ValueError, match="refused"):
        upsert_rows(
            table,
            [(2, None)],
            "id bigint, day date",
            audit=Mock(side_effect=ValueError("refused")),
        )

    # With this setting, an ancient date triggers the failure inside the write task itself.
    setting("spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION")
    with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
        table.upsert(spark.range(3).withColumn("day", to_date(lit("1000-01-01"))))
    assert read_rows(table) == {(1, None)}


@pytest.mark.parametrize("has_new_keys", [False, True])
def test_upsert_retries_commit_after_concurrent_write(table, has_new_keys):
    def write_concurrently(_):
        if len(table.snapshot().commits) == 1:
            assert read_rows(table) == {(0, "old")}
            upsert_rows(open_in_new_session(table), [(1, "fast"), (2, "fast")])

    upsert_rows(table, [(0, "old")])
    upsert_rows(
        table,
        [(2, "slow"), (3, "slow")],
        audit=write_concurrently,
        has_new_keys=has_new_keys,
    )
    assert read_rows(table) == {(0, "old"), (1, "fast"), (2, "slow"), (3, "slow")}


def test_staged_upserts_are_invisible_until_committed_and_apply_in_commit_order(
    spark, table, folder
):
    first, second, discarded = (
        table.stage(spark.createDataFrame([(1, value), (key, value)], KEY_VALUE_SCHEMA))
        for key, value in ((2, "first"), (3, "second"), (4, "dropped"))
    )
    assert not table.exists()
    assert table.commit(second) == 2 and read_rows(table) == {
        (1, "second"),
        (3, "second"),
    }
    assert table.commit(first) == 2
    discarded.discard()

    assert read_rows(table) == {(1, "first"), (2, "first"), (3, "second")}
    assert not list(Path(folder).glob("_staged-*"))
    with pytest.raises(FileNotFoundError):
        table.commit(discarded)


@pytest.mark.parametrize("other_buckets, writes", [(None, 1), (3, 2)])
def test_commit_conflict_rewrites_rows_only_if_bucket_count_differs(
    spark, table, monkeypatch, other_buckets, writes
):
    monkeypatch.setattr(table, "_write", Mock(wraps=table._write))
    staged = table.stage(
        spark.createDataFrame([(1, "slow"), (2, "slow")], KEY_VALUE_SCHEMA)
    )
    upsert_rows(
        KeyedTable(spark.newSession(), table.location.path, buckets=other_buckets),
        [(0, "fast"), (1, "fast")],
    )

    assert table.commit(staged, has_new_keys=True) == 2
    assert (
        read_rows(table) == {(0, "fast"), (1, "slow"), (2, "slow")}
        and table._write.call_count == writes
    )


def test_versions_are_rechecked_after_concurrent_write(table):
    def write_concurrently(_):
        upsert_rows(
            open_in_new_session(table),
            [(1, "newest", 9)],
            VERSIONED_SCHEMA,
            version=["version"],
        )

    upsert_rows(table, [(1, "old", 1)], VERSIONED_SCHEMA)
    assert (
        upsert_rows(
            table,
            [(1, "newer", 2), (2, "new", 1)],
            VERSIONED_SCHEMA,
            version=["version"],
            audit=write_concurrently,
        )
        == 1
    )
    assert read_rows(table) == {(1, "newest", 9), (2, "new", 1)}


def test_write_is_not_lost_when_compaction_frees_its_commit_number(table):
    def write_and_compact(_):
        upsert_rows(other_writer := open_in_new_session(table), [(2, "fast")])
        other_writer.compact()

    upsert_rows(table, [(1, "old")])
    upsert_rows(table, [(3, "slow")], audit=write_and_compact)
    assert read_rows(table) == {(1, "old"), (2, "fast"), (3, "slow")}


def test_compaction_fails_on_concurrent_write(table, monkeypatch):
    def write_after_concurrent_upsert(*args):
        upsert_rows(open_in_new_session(table), [(3, "c")])
        return KeyedTable._write(table, *args)

    for rows in ([(1, "a")], [(2, "b")]):
        upsert_rows(table, rows)
    monkeypatch.setattr(table, "_write", write_after_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert read_rows(table) == {(1, "a"), (2, "b"), (3, "c")}


def test_concurrent_commits_are_atomic_and_lose_no_rows(table):
    def run_writer(writer_id: int) -> int:
        rows = [(key, f"writer {writer_id}") for key in [*range(20), 100 + writer_id]]
        return upsert_rows(
            open_in_new_session(table), rows, audit=lambda _: commit_barrier.wait(120)
        )

    upsert_rows(table, [(-1, "old")])
    commit_barrier = Barrier(4)
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_writer, range(4))) == [21] * 4

    stored = dict(read_rows(table))
    assert (
        set(stored) == {*range(-1, 20), *range(100, 104)}
        and len({stored[key] for key in range(20)}) == 1
    )
    assert [commit.number for commit in table.snapshot().commits] == [0, 1, 2, 3, 4]


def test_versioned_upsert_reads_only_key_and_version_columns(table, monkeypatch):
    for version in (1, 2):
        upsert_rows(table, [(1, "old", version), (2, "old", version)], VERSIONED_SCHEMA)
    plans, original_write = [], table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, *args: plans.append(plan(df)) or original_write(df, *args),
    )

    upsert_rows(
        table,
        [(1, "stale", 1), (2, "new", 3), (3, "new", None)],
        VERSIONED_SCHEMA,
        version=["version"],
    )

    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", *plans))
    assert "id:bigint,version:int" in read_schemas and read_schemas <= {
        "id:bigint",
        "id:bigint,version:int",
    }
    assert read_rows(table) == {(1, "old", 2), (2, "new", 3), (3, "new", None)}
