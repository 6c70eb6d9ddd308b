"""Tests for feature engineering, batching and resumable loads into Parquet and an embedded SQL database."""

import math
import sys
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, floor, isnotnull, lit, timestamp_seconds

from linktally.functions.columns import WHITESPACE
from linktally.plans import loads
from linktally.plans.loads import (
    LoadOptions,
    add_features,
    list_recent_runs,
    load_items,
)
from linktally.sources.keyed_tables import read_table
from tests.helpers import (
    collect_column,
    plan,
    count_scanned_rows,
    make_story,
    collect_tuples,
    utc,
)

SMALL_COMMITS = LoadOptions(batch_size=3, batches_per_commit=1)
NOON = utc("2024-01-05 12:00")


@pytest.fixture
def source(tables):
    """Write eight valid stories with one timestamp, so the first batch of three ends at id 0, whose title is empty."""
    stories = [
        make_story(i, score=i * i + 1, title=f"Story {i}" if i else "")
        for i in range(-2, 6)
    ]
    return (
        tables(site_items=[*stories, make_story(50, None), make_story(51, dead=True)])
        + "/site_items.parquet"
    )


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM (no server or open port)."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def source_table(spark, source, database_url):
    """Copy the source stories into Derby and return the JDBC options for reading them."""
    spark.read.parquet(source).write.jdbc(database_url, "raw_items")
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database_url)
    ) as connection:
        # Spark stores strings in Derby as CLOB, which Derby cannot compare.
        connection.createStatement().execute(
            'CREATE VIEW items AS SELECT "id", CAST("type" AS VARCHAR(20)) AS "type", "time", "title", "url", "score", '
            '"dead" FROM raw_items'
        )
    return {"url": database_url, "dbtable": "items", "numPartitions": "2"}


def collect_stored_rows(target_df) -> list[tuple]:
    return sorted(collect_tuples(target_df.drop("processed_at")))


def run_states(spark, folder) -> list[tuple]:
    runs_df = list_recent_runs(spark, folder).orderBy("id")
    return collect_tuples(
        runs_df.select("status", "total_processed", "last_processed_id")
    )


def test_whitespace_handling_matches_python(spark):
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    texts = [f"{c}a{c}{c}b{c}" for c in map(chr, range(0x3100))]
    titles_df = spark.createDataFrame(zip(texts), "title string")
    titles_df = titles_df.withColumn("trimmed", btrim("title", lit(WHITESPACE)))
    assert collect_tuples(add_features(titles_df).select("trimmed", "title")) == [
        (t.strip(), " ".join(t.split())) for t in texts
    ]


def test_keywords_match_substrings(spark):
    row = (
        add_features(spark.createDataFrame([(" She  said HTML5?! ",)], "title string"))
        .first()
        .asDict()
    )
    assert (row["title"], row["title_length"], row["title_word_count"]) == (
        "She said HTML5?!",
        16,
        3,
    )
    active_flags = {
        name for name, value in row.items() if name.startswith("has_") and value
    }
    assert active_flags == {
        "has_question",
        "has_exclamation",
        "has_numbers",
        "has_ai",
        "has_ml",
    }


def test_business_hours_are_weekdays_from_nine_until_six(spark):
    times = [
        "2024-01-05 08:59",
        "2024-01-05 09:00",
        "2024-01-05 17:59",
        "2024-01-05 18:00",
        "2024-01-06 12:00",
    ]
    features_df = add_features(
        spark.createDataFrame([(utc(time),) for time in times], "time timestamp")
    )
    assert collect_column(features_df, "is_business_hours") == [0, 1, 1, 0, 0]
    assert collect_column(features_df, "day_of_week") == [4, 4, 4, 4, 5]


def test_score_categories_have_inclusive_upper_bounds(spark):
    scores_df = spark.createDataFrame(
        [(score,) for score in (1, 5, 6, 15, 16, 50, 51, 150, 151)], "score int"
    )
    categories = [
        category
        for category in ("low", "medium", "high", "very_high")
        for _ in range(2)
    ]
    assert collect_column(add_features(scores_df), "score_category") == [
        *categories,
        "viral",
    ]


def test_drops_null_and_empty_titles_but_keeps_whitespace_only_titles(spark, tables):
    data_dir = tables(
        site_items=[
            make_story(i, title=title) for i, title in enumerate([None, "", "   "])
        ]
    )
    processed_df = loads.load_processed_items(spark, data_dir)
    assert collect_tuples(
        processed_df.select("title", "title_length", "title_word_count")
    ) == [("", 0, 0)]


def test_batches_are_assigned_before_cleaning_and_zscores_computed_after(
    spark, tables, folder
):
    rows = [(1, "a"), (100, ""), (3, "a"), (7, "a"), (7, "a"), (7, "a"), (9, "a")]
    data_dir = tables(
        site_items=[
            make_story(i, score=score, title=title)
            for i, (score, title) in enumerate(rows)
        ]
    )
    processed_df = load_items(
        spark, f"{data_dir}/site_items.parquet", folder, LoadOptions(batch_size=3)
    ).orderBy("id")
    assert collect_column(processed_df, "score_zscore") == pytest.approx(
        [-math.sqrt(0.5), math.sqrt(0.5), None, None, None, None]
    )


def test_cursor_with_id_zero_resumes_at_next_row(spark, tables):
    rows = [
        make_story(0),
        make_story(1),
        make_story(2),
        make_story(3, "2024-01-01"),
        make_story(4, None),
        make_story(-1, "2024-02-01"),
    ]
    resumed_df = loads.load_from_manual_cursor(
        spark, tables(site_items=rows), resume_time=NOON, resume_id=0
    )
    assert sorted(collect_column(resumed_df, "id")) == [-1, 1, 2]


@pytest.mark.parametrize("max_top_k", [0, 1000])
def test_limit_selects_earliest_rows_regardless_of_top_k_threshold(
    spark, tables, monkeypatch, many_partitions, max_top_k
):
    monkeypatch.setattr(loads, "MAX_TOP_K", max_top_k)
    data_dir = tables(
        site_items=[
            make_story(i, f"{NOON - timedelta(seconds=i):%Y-%m-%d %H:%M:%S}")
            for i in range(150)
        ]
    )
    assert sorted(
        collect_column(loads.load_with_row_limit(spark, data_dir, limit=101), "id")
    ) == list(range(49, 150))


def test_restart_recovers_from_crash_between_commit_and_cursor_update(
    spark, source, tmp_path, folder, caplog
):
    expected_df = load_items(
        spark, source, f"{tmp_path}/uninterrupted", LoadOptions(batch_size=3)
    )
    target_path = f"{folder}/stories"

    with pytest.raises(OSError, match="staged failure"):
        load_items(
            spark,
            source,
            target_path,
            SMALL_COMMITS,
            Mock(side_effect=[None, OSError("staged failure")]),
        )
    assert run_states(spark, folder) == [("failed", 2, 0)]
    assert read_table(spark, target_path).count() == 5
    assert not list(Path(target_path).glob("_staged-*"))

    with caplog.at_level("INFO", "linktally"):
        target_df = load_items(spark, source, target_path, SMALL_COMMITS)

    assert "5 rows to load" in caplog.text
    assert collect_stored_rows(target_df) == collect_stored_rows(expected_df)
    assert run_states(spark, folder) == [("completed", 7, 5)]
    progress_df = spark.read.parquet(f"{target_path}_progress").filter(
        isnotnull("source_rows")
    )
    batches_df = progress_df.select(
        "batch_number", "source_rows", "written_rows", "total_processed", "status"
    )
    assert sorted(collect_tuples(batches_df)) == [
        (1, 3, 2, 2, "running"),
        (2, 3, 3, 5, "running"),
        (3, 2, 2, 7, "completed"),
    ]


def test_interrupted_default_load_keeps_its_earlier_commits(spark, tables, folder):
    source = (
        tables(site_items=[make_story(i, score=i % 7 + 1) for i in range(2500)])
        + "/site_items.parquet"
    )
    folder = f"{folder}/g[1]"
    with pytest.raises(KeyboardInterrupt):
        load_items(
            spark,
            source,
            f"{folder}/stories",
            announce=Mock(side_effect=[None, None, KeyboardInterrupt]),
        )
    assert run_states(spark, folder) == [("running", 2000, 1999)]
    assert not list(Path(folder, "stories").glob("_staged-*"))

    is_new = col("processed_at") >= datetime.now(UTC)
    target_df = load_items(spark, source, f"{folder}/stories")
    assert dict(collect_tuples(target_df.groupBy(is_new).count())) == {
        False: 2000,
        True: 500,
    }
    assert run_states(spark, folder) == [("completed", 2500, 2499)]


@pytest.mark.parametrize("limit", [None, 4])
def test_source_is_read_once(spark, source, limit):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items_df = spark.read.parquet(source)
    options = LoadOptions(batch_size=3, limit=limit)
    run = loads.open_run(None, "source", "target", options)
    for commit_df, _ in loads.plan_commits(
        items_df.mapInArrow(count_rows, items_df.schema), run, options
    ):
        commit_df.collect()
    assert rows_read.value == 10


def test_only_keys_are_sorted_and_each_commit_scans_only_its_rows_and_keys(
    spark, monkeypatch
):
    number_rows_spy = Mock(wraps=loads.number_rows)
    monkeypatch.setattr(loads, "number_rows", number_rows_spy)
    time_col = timestamp_seconds(floor(col("id") / 7)).alias("time")
    items_df = spark.range(0, 6000, numPartitions=12).select(
        "id", time_col, lit("A title").alias("title")
    )
    options = LoadOptions(
        columns=["title"], where="true", batch_size=100, batches_per_commit=10
    )

    commit_dfs = [
        df
        for df, _ in loads.plan_commits(
            items_df, loads.open_run(None, "", "", options), options
        )
    ]

    assert {dtype for _, dtype in number_rows_spy.call_args.args[0].dtypes} <= {
        "bigint",
        "int",
        "boolean",
    }
    assert [sorted(collect_column(df, "id")) for df in commit_dfs] == [
        list(range(n, n + 1000)) for n in range(0, 6000, 1000)
    ]
    assert [count_scanned_rows(df) for df in commit_dfs] == [2 * 1000] * 6


def test_dry_run_shows_dropped_rows_without_features(spark, tables, caplog):
    stories = [
        make_story(1, title=" Why  AI? "),
        make_story(2, title="", score=50),
        make_story(3, score=3),
        make_story(4),
    ]
    with caplog.at_level("INFO", "linktally"):
        preview_df = loads.dry_run_load(
            spark, tables(site_items=stories), limit=3
        ).orderBy("id")
    assert collect_tuples(
        preview_df.select(
            "would_write", "source_title", "title", "has_ai", F.round("score_zscore", 3)
        )
    ) == [
        (True, " Why  AI? ", "Why AI?", 1, -0.707),
        (False, "", None, None, None),
        (True, "A title", "A title", 0, 0.707),
    ]
    assert (
        "3 rows before cleaning and 2 after" in caplog.text
        and "score_zscore" in caplog.text
    )


def test_progress_total_accumulates_across_thousands_of_batches(
    spark, tables, folder, many_partitions
):
    titles = ["" if i % 7 == 0 else "a" for i in range(2600)]
    data_dir = tables(
        site_items=[make_story(i, title=title) for i, title in enumerate(titles)]
    )
    load_items(
        spark,
        f"{data_dir}/site_items.parquet",
        folder,
        LoadOptions(batch_size=1, batches_per_commit=1500),
    )
    progress_df = spark.read.parquet(f"{folder}_progress").orderBy("batch_number")
    assert collect_column(progress_df, "total_processed") == list(
        accumulate(map(len, titles))
    )


def test_row_limited_run_is_resumed_by_next_load(spark, source, folder):
    for expected_state in (("running", 3, 1), ("completed", 7, 5)):
        load_items(
            spark, source, f"{folder}/stories", LoadOptions(batch_size=3, limit=4)
        )
        assert run_states(spark, folder) == [expected_state]


@pytest.mark.parametrize(
    ("changes", "prefix", "written"),
    [
        ({"resume_time": NOON, "resume_id": 3}, "", 2),
        ({"auto_resume": False}, "", 7),
        ({}, "file:", 7),
    ],
    ids=["given cursor", "no automatic resuming", "source of another name"],
)
def test_unfinished_run_is_not_resumed(spark, source, folder, changes, prefix, written):
    load_items(spark, source, f"{folder}/stories", LoadOptions(limit=2))
    load_items(
        spark, prefix + source, f"{folder}/stories", replace(LoadOptions(), **changes)
    )
    assert run_states(spark, folder) == [("running", 2, -1), ("completed", written, 5)]


def test_load_after_completed_run_reprocesses_source_without_deleting_rows(
    spark, tables, folder
):
    loads.load_processed_items(
        spark, tables(site_items=[make_story(1), make_story(2)]), folder
    )
    updated_dir = tables(
        site_items=[
            make_story(1, score=9, dead=True),
            make_story(2, score=7),
            make_story(3, "2020-01-01"),
        ]
    )
    is_upserted = col("processed_at") >= datetime.now(UTC)

    target_df = load_items(
        spark, f"{updated_dir}/site_items.parquet", f"{folder}/stories"
    )

    assert sorted(collect_tuples(target_df.select("id", "score", is_upserted))) == [
        (1, 1, False),
        (2, 7, True),
        (3, 1, True),
    ]
    assert run_states(spark, folder) == [("completed", 2, 2)] * 2


def test_empty_source_creates_an_empty_target(spark, tables, folder):
    target_df = loads.load_processed_items(spark, tables(site_items=[]), folder)
    assert collect_stored_rows(target_df) == [] and len(target_df.columns) == 7 + 24
    assert run_states(spark, folder) == [("completed", 0, None)]


def test_run_history_covers_all_progress_tables_in_folder(spark, source, folder):
    assert collect_tuples(list_recent_runs(spark, folder)) == []
    for name, limit in (("a", None), ("a", 1), ("b", None)):
        load_items(
            spark, source, f"{folder}/{name}", LoadOptions(batch_size=3, limit=limit)
        )
    history_df = list_recent_runs(spark, folder).select(
        "target_table", "recency", "status", "total_processed"
    )
    assert sorted(collect_tuples(history_df)) == [
        ("a", 1, "running", 1),
        ("a", 2, "completed", 7),
        ("b", 1, "completed", 7),
    ]
