"""Tests that streaming results are consistent across restarts, late data, redelivery and crashes between commits."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from linktally.sources.keyed_tables import KeyedTable, read_table
from linktally.streaming import jobs
from tests.awkward_tables import write_tables
from tests.helpers import fail_on_call, make_fetch, make_story, collect_tuples


@pytest.fixture
def arrivals(tmp_path) -> Path:
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


def drop_last_checkpoint_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a post-write crash, so a restart replays that micro-batch."""
    (commits_dir,) = Path(output_dir).glob("*_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_item_load_deduplicates_with_state_store_without_reading_target(
    spark, tables, arrivals, folder, monkeypatch
):
    baseline_path = tables(site_items=[]) + "/site_items.parquet"
    batches = [
        [make_fetch(5, 1), make_fetch(6, 2)],
        [make_fetch(4, 1), make_fetch(6, 2), make_fetch(7, 3)],
        [make_fetch(8, 1, dead=True)],
    ]
    with monkeypatch.context() as patcher:
        patcher.setattr(
            KeyedTable,
            "_query",
            Mock(side_effect=AssertionError("the target was read")),
        )
        for i, batch in enumerate(batches):
            write_tables(arrivals / str(i), item_refreshes=batch)
            query = jobs.start_item_load(
                spark, str(arrivals), baseline_path, f"{folder}/stories"
            )
            query.awaitTermination()

    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    versions_df = KeyedTable(spark, f"{folder}/stories").versions()
    assert sorted(collect_tuples(versions_df.select("id", "fetch_id"))) == [
        (1, 5),
        (2, 6),
        (3, 7),
    ]
    progress_df = spark.read.parquet(f"{folder}/stories_progress").select(
        "batch_number", "source_rows", "written_rows"
    )
    assert sorted(collect_tuples(progress_df)) == [(1, 2, 2), (2, 3, 1), (3, 0, 0)]


def test_commit_count_stays_bounded_across_micro_batches(
    spark, tables, arrivals, folder, monkeypatch
):
    monkeypatch.setattr(
        jobs, "ARRIVALS", {"recursiveFileLookup": True, "maxFilesPerTrigger": 1}
    )
    for i in range(10):
        write_tables(arrivals / str(i), item_refreshes=[make_fetch(i, i % 4)])
    baseline_path = tables(site_items=[]) + "/site_items.parquet"
    target_path = f"{folder}/stories"

    jobs.start_item_load(
        spark, str(arrivals), baseline_path, target_path, max_changes=3
    ).awaitTermination()

    snapshot = KeyedTable(spark, target_path).snapshot()
    assert (
        snapshot.next_number > 10
        and len(snapshot.commits) <= 3
        and len(list(Path(target_path).iterdir())) <= 7
    )
    assert sorted(
        collect_tuples(read_table(spark, target_path).select("id", "fetch_id"))
    ) == [(0, 8), (1, 9), (2, 6), (3, 7)]


def test_author_summary_retracts_superseded_fetches(
    spark, arrivals, folder, monkeypatch
):
    def run_and_collect_summary() -> set[tuple]:
        jobs.start_author_summary(spark, str(arrivals), folder).awaitTermination()
        summary_df = read_table(spark, f"{folder}/author_summary")
        return set(
            collect_tuples(
                summary_df.select(
                    "author", "total_count", "avg_score", "avg_log_10_score"
                )
            )
        )

    first_batch = [
        make_fetch(1, 1, score=7),
        make_fetch(2, 2, score=3),
        make_fetch(3, 3, author="bob"),
        make_fetch(4, 4),
        make_fetch(9, 5, dead=True),
    ]
    write_tables(arrivals / "first", item_refreshes=first_batch)
    assert {row[:2] for row in run_and_collect_summary()} == {("ann", 3), ("bob", 1)}

    author_update = make_fetch(5, 1, author=None, score=100)
    invalidations = [make_fetch(6, 2, dead=True), make_fetch(7, 3, title=None)]
    stale_fetches = [
        make_fetch(10, 4, "2025-06-01", score=50),
        make_fetch(8, 5, score=50),
    ]
    write_tables(
        arrivals / "second",
        item_refreshes=[
            author_update,
            author_update,
            *invalidations,
            *stale_fetches,
            *first_batch,
        ],
    )
    fail_on_call(monkeypatch, KeyedTable, "upsert", 2)
    with pytest.raises(StreamingQueryException, match="staged failure"):
        run_and_collect_summary()
    for _ in range(2):
        assert run_and_collect_summary() == {
            ("ann", 1, 1.0, 0.0),
            (None, 1, 100.0, 2.0),
        }
        drop_last_checkpoint_commit(folder)


def test_domain_frequencies_count_each_file_once(spark, arrivals, folder):
    (arrivals / "first.csv").write_text(
        'id,url\n1,a.example\n1,a.example\n2,"b.example/x\n3,c.example"\n4,\n'
    )
    jobs.start_domain_frequencies(
        spark, str(arrivals), f"{folder}/domains"
    ).awaitTermination()
    drop_last_checkpoint_commit(folder)
    (arrivals / "second [2].csv").write_bytes(b"id,url\r5, www.a.example \r6, \r")
    jobs.start_domain_frequencies(
        spark, str(arrivals), f"{folder}/domains"
    ).awaitTermination()
    frequencies_df = read_table(spark, f"{folder}/domains").select(
        "domain", "frequency"
    )
    assert set(collect_tuples(frequencies_df)) == {
        ("a.example", 3),
        ("b.example", 1),
        (None, 2),
    }


def test_day_hour_summary_includes_late_arriving_stories(spark, arrivals, folder):
    write_tables(
        arrivals / "first",
        site_items=[make_story(1, "2024-01-07 13:00"), make_story(2, None)],
    )
    jobs.start_day_hour_summary(spark, str(arrivals), folder).awaitTermination()

    write_tables(
        arrivals / "second",
        site_items=[make_story(3, "2018-01-07 13:59", score=100), make_story(4, None)],
    )
    query = jobs.start_day_hour_summary(spark, str(arrivals), folder, every="1 second")
    query.processAllAvailable()
    query.stop()

    summary_df = read_table(spark, f"{folder}/day_hour_summary").drop(
        "hour_of_week", "processed_at"
    )
    assert set(collect_tuples(summary_df)) == {
        ("Sun", "13", 2, 50.5, 1.0),
        (None, None, 2, 1.0, 0.0),
    }
