"""Tests for reports, distributions and sketches against hand-computed or NumPy results."""

from pathlib import Path

import numpy as np
import pytest

from linktally.functions.columns import UTC_TIME_SQL, VALID_STORIES_SQL
from linktally.plans import distributions, reports
from linktally.plans.domains import STORIES_WITH_DOMAIN_SQL
from tests.awkward_tables import SUFFIX_RULES
from tests.comparison import sql_rows
from tests.helpers import (
    collect_column,
    read_csv_records,
    part_files,
    plan,
    make_story,
    collect_tuples,
    utc,
)


def test_twelve_hour_summary_merges_midnight_and_noon_and_starts_on_sunday(
    spark, tables, folder
):
    sunday_stories = [
        make_story(1, "2024-01-07 00:30"),
        make_story(2, "2024-01-07 12:30", score=100),
    ]
    data_dir = tables(
        site_items=[
            make_story(3, "2024-01-05 13:00"),
            make_story(4, None),
            *sunday_stories,
        ]
    )
    reports.day_hour_summary(spark, data_dir, folder)
    assert read_csv_records(Path(folder, "day_hour_summary.csv"))[1:] == [
        ["Sun", "12", "2", "50.5", "1.0"],
        ["Fri", "01", "1", "1.0", "0.0"],
        ["", "", "1", "1.0", "0.0"],
    ]
    assert set(
        collect_column(
            reports.day_hour_summary(spark, data_dir, clock=24), "hour_of_day"
        )
    ) == {"00", "12", "13", None}


def test_period_is_half_open_and_sorted_by_time(spark, tables):
    rows = [
        make_story(1, "2024-06-01", score=-1),
        make_story(2, "2024-01-01"),
        make_story(3, "2025-01-01", dead=False),
        make_story(4, "2023-06-01"),
        make_story(5, "2024-07-01", type="comment", dead=False),
        make_story(6, "2024-07-01", dead=True),
    ]
    data_dir = tables(site_items=rows)
    assert collect_column(reports.stories_in_period(spark, data_dir), "id") == [2, 1]
    assert collect_column(
        reports.stories_in_period(spark, data_dir, literal_precedence=True), "id"
    ) == [4, 2, 1, 5]


def test_authors_are_exported_by_rank_and_by_name(spark, tables, folder):
    author_scores = [
        ("ann", 3),
        ("ann", 1),
        ("ann", 1),
        ("Ann", 2),
        ("../b", 5),
        *[(None, 1)] * 5,
    ]
    data_dir = tables(
        site_items=[
            make_story(i, author=name, score=score)
            for i, (name, score) in enumerate(author_scores)
        ]
    )

    counts_df = reports.author_score_distribution(
        spark, data_dir, folder, ranks=[1, 2, 99], authors=["Ann"]
    )

    assert set(collect_tuples(counts_df)) == {
        ("ann", 1, 1, 2),
        ("ann", 1, 3, 1),
        ("../b", 2, 5, 1),
        ("Ann", None, 2, 1),
    }
    assert len(list(Path(folder).glob("*/author=*"))) == 3
    (export_path,) = Path(folder).glob("*/author=ann-*")
    assert read_csv_records(export_path) == [["score", "count"], ["1", "2"], ["3", "1"]]
    assert collect_column(reports.author_summary(spark, data_dir), "total_count") == [
        5,
        3,
        1,
        1,
    ]


def test_author_history_handles_skew_and_tied_timestamps(spark, tables):
    def make_row(i: int) -> tuple[str | None, int, int]:
        author = "hot" if i % 10 < 7 else str(i % 97) if i % 10 < 9 else None
        return author, 250 if i % 2 == 0 else i * 7 % 500, i * 13 % 101 + 1

    rows = [make_row(i) for i in range(900)]
    stories = [
        make_story(i, f"2024-01-01 00:00:00.{micros:06d}", author=author, score=score)
        for i, (author, micros, score) in enumerate(rows)
    ]
    actual = sorted(
        collect_tuples(
            reports.author_domain_history(
                spark, tables(site_items=stories, suffix_rules=SUFFIX_RULES)
            )
        )
    )
    for (author, time, _), history in zip(rows, actual, strict=True):
        prior_scores = [
            score
            for other_author, other_time, score in rows
            if author and other_author == author and other_time < time
        ]
        expected = (
            (len(prior_scores), np.mean(prior_scores), max(prior_scores))
            if prior_scores
            else (0, None, None)
        )
        assert history[3:6] == pytest.approx(expected)


def test_monthly_table_supports_partition_overwrite_and_pruning(spark, tables, folder):
    rows = [
        make_story(1, "2024-01-31 23:59"),
        make_story(2, "2024-02-01"),
        make_story(3, "2024-03-01", title=""),
        make_story(4, None),
    ]
    for _ in range(2):
        reports.store_items_by_month(spark, tables(site_items=rows), folder)
    other_partition_files = [
        path for path in part_files(folder) if "2024-02" not in str(path)
    ]

    updated_dir = tables(
        site_items=[
            make_story(1, "2024-01-01", score=7),
            make_story(2, "2024-02-01", score=8),
        ]
    )
    monthly_df = reports.store_items_by_month(
        spark, updated_dir, folder, only_month="2024-02"
    )

    assert len(other_partition_files) == 3 and all(
        path.exists() for path in other_partition_files
    )
    stored = sorted(collect_tuples(monthly_df.select("id", "score", "month")))
    assert stored == [
        (1, 1, "2024-01"),
        (2, 8, "2024-02"),
        (3, 1, "2024-03"),
        (4, 1, None),
    ]
    february_df = reports.read_stored_period(
        spark, folder, utc("2024-02-01"), utc("2024-03-01")
    )
    (partition_filters,) = (
        line
        for line in plan(february_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2024-02" in partition_filters and "<= 2024-02" in partition_filters
    assert collect_column(february_df, "id") == [2]


def test_overwriting_month_with_no_source_rows_clears_partition(spark, tables, folder):
    reports.store_items_by_month(
        spark,
        tables(site_items=[make_story(1, "2024-03-05"), make_story(2, "2024-04-05")]),
        folder,
    )
    updated_dir = tables(
        site_items=[make_story(1, "2024-04-01"), make_story(2, "2024-04-05")]
    )
    for month in ("2024-03", "2024-04"):
        monthly_df = reports.store_items_by_month(
            spark, updated_dir, folder, only_month=month
        )
    assert sorted(collect_tuples(monthly_df.select("id", "month"))) == [
        (1, "2024-04"),
        (2, "2024-04"),
    ]


def test_score_statistics_from_quoted_csv_are_weighted_by_count(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_text('"score","count"\n1,"3"\n4,"2"\n200,"1"\n')
    stats_df = distributions.score_distribution_report(spark, str(tmp_path), str(path))
    assert collect_tuples(stats_df) == [
        pytest.approx((6, 1, 200, 211 / 6, 2.5, 5, 500 / 6))
    ]
    assert collect_tuples(
        distributions.log_score_distribution(spark, str(tmp_path), str(path))
    )[0] == (1, 0.0, 3)


@pytest.mark.parametrize("counts", [{1: 9, 2: 4, 5: 2, 9: 1, 17: 3}, {7: 5}])
@pytest.mark.parametrize("bins", [4, 5])
def test_histogram_matches_numpy(spark, tmp_path, counts, bins):
    path = tmp_path / "counts.csv"
    path.write_text(
        "score,count\n"
        + "".join(f"{score},{count}\n" for score, count in counts.items())
    )
    bin_rows = sorted(
        collect_tuples(
            distributions.score_histograms(spark, str(tmp_path), str(path), bins)
        )
    )
    _, _, lower, upper, actual = zip(
        *(row for row in bin_rows if row[0] == f"all_{bins}")
    )
    expected, edges = np.histogram(list(counts), bins, weights=list(counts.values()))
    assert list(actual) == expected.tolist()
    assert [*lower, upper[-1]] == pytest.approx(edges)


def test_summary_statistics_match_numpy_within_and_across_value_ranges(
    spark, tables, many_partitions
):
    rng = np.random.default_rng(1)
    scores = rng.geometric(0.01, 2002)
    times = rng.integers(-(2**31), 2**31, 2002)
    posts = [
        (i, "", "", int(score), int(time), None, "")
        for i, (score, time) in enumerate(zip(scores, times))
    ]

    stats_df = distributions.describe_numeric_columns(
        spark, tables(site_items=[], posts=posts)
    )

    comment_stats, score_stats, time_stats, _, _ = sorted(collect_tuples(stats_df))
    assert comment_stats == ("posts", "comments", 0, *[None] * 7)
    for row, values in ((score_stats, scores), (time_stats, times)):
        quantiles = np.percentile(values, [0, 25, 50, 75, 100])
        assert row[2:] == pytest.approx(
            [len(values), values.mean(), values.std(ddof=1), *quantiles], rel=1e-9
        )


@pytest.mark.parametrize("sample", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_monthly_quantiles_are_within_error_bounds(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    monthly_sql = f"SELECT strftime({UTC_TIME_SQL}, '%Y-%m'), list(score) FROM {VALID_STORIES_SQL} GROUP BY 1"
    scores_by_month = dict(sql_rows(monthly_sql, data_dir))
    monthly_rows = collect_tuples(
        distributions.approx_monthly_score_quantiles(spark, data_dir)
    )
    assert {month: count for month, count, *_ in monthly_rows} == {
        month: len(values) for month, values in scores_by_month.items()
    }
    for month, count, *quantiles in monthly_rows:
        values = np.array(scores_by_month[month])
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert value in values
            assert (values < value).sum() <= (probability + 0.001) * count + 1
            assert (values <= value).sum() >= (probability - 0.001) * count - 1


@pytest.mark.parametrize("sample", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_authors_and_domains_are_within_error_bounds(
    spark, request, sample
):
    data_dir = request.getfixturevalue(sample)
    counts_sql = f"count(*), count(DISTINCT author), count(DISTINCT domain) FROM {STORIES_WITH_DOMAIN_SQL}"
    yearly_sql = f"SELECT year({UTC_TIME_SQL})::TEXT, {counts_sql} WHERE time IS NOT NULL GROUP BY 1"
    exact_rows = sorted(
        sql_rows(f"SELECT 'all', {counts_sql} UNION ALL {yearly_sql}", data_dir)
    )
    approx_rows = sorted(
        collect_tuples(distributions.approx_distinct_authors_domains(spark, data_dir))
    )
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)
