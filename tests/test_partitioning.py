"""Tests for parallelism and skew handling: global row numbering, lookup joins, and the jobs' physical plans."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linktally.operators.partitioning import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    number_rows,
    prepare_lookup_join,
    ensure_min_partitions,
)
from linktally.plans import dataset, distributions, domains, loads, reports
from tests.helpers import collect_column, plan, collect_tuples

ROWS = [(i, random.Random(i).choice([0, 0, 0, i % 37, -i])) for i in range(3000)]


def test_row_numbers_follow_sort_order_across_partitions_and_ties(
    spark, many_partitions
):
    numbered_df, total = number_rows(
        spark.createDataFrame(ROWS, "id bigint, value bigint"),
        [desc("value"), "id"],
        "place",
    )
    expected = sorted(ROWS, key=lambda row: (-row[1], row[0]))
    assert total == len(ROWS)
    assert collect_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(expected)
    ]
    assert (
        max(collect_column(numbered_df.groupBy(spark_partition_id()).count(), "count"))
        < total / 4
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, total = number_rows(spark.range(0), ["id"], "place")
    assert (collect_tuples(numbered_df), total) == ([], 0)


@pytest.fixture
def skewed_rows(spark):
    """Return rows where a third share a hot key, a third have a null key, and the rest have distinct keys."""
    remainder = col("id") % 3
    return spark.range(0, 9000, 1, 16).select(
        when(remainder == 0, 7).when(remainder == 1, col("id")).alias("key")
    )


@pytest.fixture
def dictionary(spark):
    return spark.range(6000).select("id", -col("id")).toDF("key", "value")


def test_small_lookup_table_is_broadcast(skewed_rows, dictionary):
    query_plan = plan(lookup_join(skewed_rows, dictionary, "key"))
    assert "BroadcastHashJoin" in query_plan and "hashpartitioning" not in query_plan


def test_salted_lookup_matches_left_join(
    skewed_rows, dictionary, no_broadcast, many_partitions
):
    salted_df = lookup_join(skewed_rows, dictionary, "key")
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(skewed_rows.join(dictionary, "key", "left"))
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_lookup_distributes_hot_key_across_partitions(
    skewed_rows, dictionary, no_broadcast, many_partitions, hot_key
):
    key_partitions = collect_tuples(
        lookup_join(skewed_rows, dictionary, "key").select("key", spark_partition_id())
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == hot_key
    )
    assert (
        len(rows_per_partition) >= 4
        and max(rows_per_partition.values()) <= rows_per_partition.total() / 2
    )


def test_only_scans_with_too_few_splits_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    noise_df = spark.range(100_000).select(xxhash64("id").alias("noise"))
    for num_files in {1, parallelism}:
        noise_df.repartition(num_files).write.parquet(f"{tmp_path}/{num_files}")
        assert (
            "RoundRobin"
            in plan(
                ensure_min_partitions(spark.read.parquet(f"{tmp_path}/{num_files}"))
            )
        ) == (num_files < parallelism)


def test_author_summary_prunes_columns_and_pushes_down_filters(spark, small_dir):
    query_plan = plan(reports.author_summary(spark, small_dir))
    assert (
        "EqualTo(type,story)" in query_plan
        and "GreaterThanOrEqual(score,1)" in query_plan
    )
    assert "text:string" not in query_plan and "time:timestamp" not in query_plan
    assert "partial_avg" in query_plan


def test_cursor_filter_is_pushed_down(spark, small_dir, monkeypatch):
    batching_spy = Mock(wraps=loads.cut_into_batches)
    monkeypatch.setattr(loads, "cut_into_batches", batching_spy)
    loads.load_from_manual_cursor(spark, small_dir)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,",
        plan(batching_spy.call_args.args[0]),
    )


@pytest.mark.parametrize("job", [loads.resume_cursors])
def test_latest_row_per_key_applies_window_group_limit_before_shuffle(
    spark, small_dir, job
):
    assert re.search(r"row_number\(\), 1, Partial", plan(job(spark, small_dir)))


def test_clean_posts_avoids_shuffle_and_extracts_host_once(spark, small_dir):
    posts_df, rules_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("posts", "suffix_rules")
    )
    query_plan = plan(dataset.clean_posts(posts_df, rules_df))
    assert ") Exchange" not in query_plan and "Python" not in query_plan
    assert query_plan.count("regexp_extract") == 1


@pytest.mark.parametrize(
    "job",
    [
        dataset.frequency_coverage,
        dataset.shuffle_minibatches,
        distributions.describe_numeric_columns,
        distributions.score_histograms,
        domains.domain_score_summary,
        reports.author_domain_history,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_exchange(
    spark, small_dir, job
):
    forbidden_operators = (
        "Python|InArrow|CartesianProduct|NestedLoop|Arguments: SinglePartition"
    )
    assert not re.search(forbidden_operators, plan(job(spark, small_dir)))


def test_lookup_size_estimate_includes_nested_fields(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "100000")
    nested_col = struct(
        array(struct(repeat(lit("x"), 50_000).alias("text"))).alias("texts")
    )
    assert "salt" in plan(
        lookup_join(
            spark.range(9), spark.range(3).withColumn("entry", nested_col), "id"
        )
    )


def test_repeated_lookup_broadcasts_up_to_cumulative_limit_then_shuffles_only_lookup_side(
    spark, setting
):
    setting(BROADCAST_LIMIT_SETTING, "250")
    df = spark.range(40).select("id", nullif(col("id") % 4, lit(0)).alias("key"))
    join, plans = prepare_lookup_join(df, "key"), []
    for step in range(4):
        joined_df = join(
            spark.range(3).select(
                col("id").alias("key"), (col("id") + step).alias("value")
            ),
            100,
        )
        plans.append(plan(joined_df))
        expected = [
            (row_id, row_id % 4 + step if row_id % 4 in (1, 2) else None)
            for row_id in range(40)
        ]
        assert sorted(collect_tuples(joined_df.select("id", "value"))) == expected
    assert ["SortMergeJoin" in query_plan for query_plan in plans] == [
        False,
        False,
        True,
        True,
    ]
    assert plans[-1].count(") Exchange") == 1
