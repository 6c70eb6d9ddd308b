"""Tests for reports using small inputs and hand-calculated expected values."""

import math

import pytest

from linktally.plans import dataset, domains, loads, reports, similarity
from tests.helpers import make_story, collect_tuples, utc

RULES = [
    ("example", "plain", False),
    ("test", "plain", False),
    ("shop.test", "plain", False),
]
DEFAULT_TIMESTAMP = utc("2024-01-05 12:00")


def rows(df) -> set[tuple]:
    """Collect rows into a set, rounding floats to four decimal places and asserting there are no duplicates."""
    rounded_rows = [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in collect_tuples(df)
    ]
    assert len(rounded_rows) == len(set(rounded_rows))
    return set(rounded_rows)


def make_post_row(post_id: int, **overrides) -> tuple:
    defaults = {
        "id": post_id,
        "title": "",
        "url": "a.example",
        "score": 1,
        "time": 0,
        "comments": 0,
        "author": "ann",
    }
    return tuple((defaults | overrides).values())


def test_quality_matrix_counts_empty_fields_as_present(spark, tables):
    items = [
        make_story(1),
        make_story(2, title="", url=""),
        make_story(3, dead=False),
        make_story(4, type=None, score=0, text=""),
    ]
    items += [make_story(5, "2024-01-01 00:00"), make_story(6, None)]
    assert rows(reports.data_quality_matrix(spark, tables(site_items=items))) == {
        ("story", True, True, True, False, True, None, 2),
        ("story", True, True, True, False, True, False, 1),
        (None, False, True, True, True, True, None, 1),
    }


def test_time_and_id_bounds_are_independent(spark, tables):
    items = [
        make_story(9, "2020-01-01"),
        make_story(2),
        make_story(5, None),
        make_story(0, "2025-01-01", dead=True),
    ]
    assert rows(reports.source_bounds(spark, tables(site_items=items))) == {
        ("all", 4, utc("2020-01-01"), utc("2025-01-01"), 0, 9),
        ("valid", 3, utc("2020-01-01"), DEFAULT_TIMESTAMP, 2, 9),
    }


def test_missing_content_returns_first_ten_stories_with_null_title_and_text(
    spark, tables
):
    items = [
        make_story(1, title=""),
        make_story(2, title=None, text=""),
        make_story(3, title=None, type="job"),
    ]
    items += [make_story(i, title=None, dead=True) for i in range(20, 8, -1)]
    assert rows(
        reports.stories_missing_content(spark, tables(site_items=items))
    ) == set(items[-10:])


def test_monthly_summary_uses_utc_month_boundaries(spark, tables):
    items = [
        make_story(1, "2024-03-01 00:00"),
        make_story(2, "2024-03-31 23:59", score=100),
        make_story(3, None, score=10),
    ]
    summary_df = reports.monthly_summary(
        spark, tables(site_items=[*items, make_story(4, score=0)])
    )
    assert rows(summary_df) == {("2024-03", 2, 50.5, 1), (None, 1, 10, 1)}


def test_karma_and_age_aggregate_all_items_per_author(spark, tables):
    comment = make_story(1, "2024-01-02 12:01", type="comment", score=-3)
    items = [
        comment,
        make_story(2, score=10),
        make_story(3, None),
        make_story(4, author=None),
        make_story(5, author="Ann"),
    ]
    created_at = utc("2024-01-02 12:01")
    assert rows(reports.author_karma_and_age(spark, tables(site_items=items))) == {
        (2, "ann", 8, created_at, 2),
        (3, "ann", 8, created_at, None),
        (4, None, None, None, None),
        (5, "Ann", 1, DEFAULT_TIMESTAMP, 0),
    }


def test_top_domain_percentages_are_relative_to_all_valid_urls(spark, tables):
    urls = [
        "b.example",
        " https://www.B.example/x ",
        "c.example",
        "a.example",
        None,
        "nowhere",
    ]
    data_dir = tables(url_export=enumerate(urls), suffix_rules=RULES)
    assert rows(domains.top_domains(spark, data_dir, k=2)) == {
        (1, "b.example", 2, 50),
        (2, "a.example", 1, 25),
    }


def test_domain_methods_differ_on_ports_and_multi_label_or_unknown_suffixes(
    spark, tables
):
    urls = [
        "www.a.example",
        None,
        "a.example:80",
        "x.shop.test",
        "x.shop.test",
        "a.unknown",
    ]
    assert rows(
        domains.domain_method_differences(
            spark, tables(url_export=enumerate(urls), suffix_rules=RULES)
        )
    ) == {
        ("a.example", "a.example:80", 1),
        ("x.shop.test", "shop.test", 2),
        (None, "a.unknown", 1),
    }


def test_domain_median_is_interpolated_for_even_row_count(spark, tables):
    items = [
        *(make_story(i, score=score) for i, score in enumerate([1, 1, 10, 1000])),
        make_story(9, url=""),
    ]
    summary_df = domains.domain_score_summary(
        spark, tables(site_items=items, suffix_rules=RULES)
    )
    assert rows(summary_df) == {
        ("a.example", 4, 253, 1, 5.5, 1000),
        (None, 1, 1, 0, 1, 1),
    }


def test_site_owner_is_case_sensitive_first_path_segment(spark, tables):
    urls = [
        "https://a.example/Kim/x",
        "www.a.example/Kim?y",
        "a.example/kim",
        "a.example#/Kim",
        "nowhere/Kim",
    ]
    items = [
        make_story(i, url=url, score=10**i, author=None if i == 1 else "ann")
        for i, url in enumerate(urls)
    ]
    assert rows(
        domains.site_owner_summary(spark, tables(site_items=items, suffix_rules=RULES))
    ) == {
        ("a.example", "Kim", 2, 1, 5.5, 0.5),
        ("a.example", "kim", 1, 1, 100, 2),
        ("a.example", "", 1, 1, 1000, 3),
    }


def test_file_type_is_extracted_from_url_path_only(spark, tables):
    urls = [
        "https://a.test/x.PDF?y.zip",
        "a.test/y.pdf",
        "ftp://a.test/x.tar.gz",
        "//a.test",
        "a.test/x.backup",
    ]
    items = [make_story(i, url=url, score=10**i) for i, url in enumerate(urls)]
    summary_df = domains.file_type_summary(spark, tables(site_items=items))
    assert rows(summary_df) == {
        ("pdf", 2, 5.5, 0.5),
        ("gz", 1, 100, 2),
        (None, 2, 5500, 3.5),
    }


def test_leading_range_starts_at_first_valid_id(spark, tables):
    items = [
        make_story(1, dead=True),
        make_story(10, None),
        make_story(11),
        make_story(5010, score=3),
        make_story(5011),
    ]
    loaded_df = loads.load_leading_id_range(spark, tables(site_items=items))
    assert rows(loaded_df) == {
        (11, "ann", DEFAULT_TIMESTAMP, 1, "A title", -0.7071),
        (5010, "ann", DEFAULT_TIMESTAMP, 3, "A title", 0.7071),
    }


def test_fixed_scale_uses_global_statistics_across_batches(spark, tables):
    # A batch of ones, a batch of threes and a single two have mean 2 and sample standard deviation 1.
    items = [
        make_story(i, score=score)
        for i, score in enumerate([1] * 1000 + [3] * 1000 + [2])
    ]
    loaded_df = loads.load_with_fixed_scale(spark, tables(site_items=items))
    assert rows(loaded_df.select("score", "score_zscore").distinct()) == {
        (1, -1),
        (2, 0),
        (3, 1),
    }


def test_resume_cursors_use_latest_run_per_source_and_target(spark, tables):
    runs = [
        (1, "a", 7, "2024-02-01", "running"),
        (2, "a", 8, "2024-02-01", "completed"),
        (3, "b", 0, "2024-02-01", "failed"),
        (4, "b", 9, None, "completed"),
        (5, "b", 9, "2024-03-01", "paused"),
        (6, "c", None, "2024-02-01", "running"),
    ]
    run_rows = [
        (
            run_id,
            "s",
            target,
            DEFAULT_TIMESTAMP,
            cursor,
            0,
            None,
            day and utc(day),
            status,
        )
        for run_id, target, cursor, day, status in runs
    ]
    assert rows(loads.resume_cursors(spark, tables(load_runs=run_rows))) == {
        ("s", "a", 2, "completed", False, None, None),
        ("s", "b", 3, "failed", True, DEFAULT_TIMESTAMP, 0),
        ("s", "c", 6, "running", False, None, None),
    }


def test_scores_are_grouped_by_feature_flag_value(spark, tables):
    items = [
        make_story(1, title="Why?", score=1000),
        make_story(2, title="How?", score=10),
        make_story(3),
        make_story(4, title=""),
    ]
    actual = rows(loads.scores_by_feature_flag(spark, tables(site_items=items)))
    assert len(actual) == 14
    assert {
        ("has_question", 1, 2, 505, 2, 0.5),
        ("has_question", 0, 1, 1, 0, 0),
    } < actual
    assert ("is_business_hours", 1, 3, 337, 1.3333, 0.3333) in actual


def test_field_completeness_counts_blank_fields_as_present(spark, tables):
    posts = [
        make_post_row(1, score=None, title=None),
        make_post_row(2, score=-1, url=""),
        make_post_row(3, score=0, title=" "),
        make_post_row(4),
        make_post_row(5),
    ]
    assert rows(dataset.field_completeness(spark, tables(posts=posts))) == {
        (1, 1, 1, 2, 1, 3, 1, 0, 1, 4)
    }


@pytest.fixture
def counted_dir(tables) -> str:
    """Return a data directory where both authors and domains have clean post counts of 4, 3 and 1."""
    author_site_pairs = zip(["null"] * 4 + ["NA"] * 3 + [None], "aaaabbbc")
    posts = [
        make_post_row(i, author=author, url=f"{site}.example")
        for i, (author, site) in enumerate(author_site_pairs)
    ]
    vectors = [("data", 0, [1.0, 0.0, 0.0]), ("ai", 1, [0.0, 1.0, 0.0])]
    return tables(
        posts=[*posts, make_post_row(9, score=-1, url="b.example")],
        suffix_rules=RULES,
        word_vectors=vectors,
    )


def test_frequency_coverage_threshold_is_second_lowest_count(spark, counted_dir):
    expected = {(kind, 3, 8, 3, 2, 7, 0.875) for kind in ("author", "domain")}
    assert rows(dataset.frequency_coverage(spark, counted_dir)) == expected


def test_id_maps_require_three_posts_per_author_and_four_per_domain(spark, counted_dir):
    expected = {
        ("author", "null", 4, 0),
        ("author", "NA", 3, 1),
        ("domain", "a.example", 4, 0),
    }
    assert rows(dataset.build_id_maps(spark, counted_dir)) == expected
    assert rows(dataset.feature_cardinalities(spark, counted_dir)) == {
        (3, 3, 20, 3, 2, 5)
    }


def test_title_vocabulary_coverage_by_year(spark, tables):
    posts = [
        make_post_row(1, title="Data, big-data DATA"),
        make_post_row(2, title="data " * 21),
        make_post_row(3, title=None),
        make_post_row(4, time=None),
    ]
    coverage_df = similarity.title_vocabulary_coverage(
        spark, tables(posts=posts, word_vectors=[("data", 0, [1.0])])
    )
    assert rows(coverage_df) == {
        (1970, 2, 24, 23, 0.9583, 0, 1),
        (None, 1, 0, 0, None, 1, 0),
    }
