"""Test the dataset job, random splits, minibatches and title encoding."""

import math
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from linktally.functions.columns import time_features, tokenize_title
from linktally.operators.partitioning import BROADCAST_LIMIT_SETTING
from linktally.operators.titles import TitleEncoder
from linktally.plans import dataset
from linktally.plans.dataset import CLEAN_POSTS_SQL, with_random_split
from linktally.plans.similarity import with_title_vector
from linktally.sources import schemas
from tests.comparison import assert_matches_sql, sql_rows
from tests.helpers import (
    track_shuffle_bytes,
    collect_column,
    read_csv_records,
    collect_tuples,
    utc,
)

SHARES = {"train": 0.8, "validation": 0.1, "test": 0.1}


def test_rerun_overwrites_the_dataset(spark, small_dir, folder):
    for _ in range(2):
        saved_df = dataset.prepare_training_posts(spark, small_dir, folder)
    assert_matches_sql(saved_df, CLEAN_POSTS_SQL, small_dir)
    for column in ("author", "domain"):
        header, *records = read_csv_records(Path(folder, f"{column}_counts.csv"))
        counts = [int(count) for _, count in records]
        assert header == [column, "count"]
        assert (
            counts == sorted(counts, reverse=True) and sum(counts) == saved_df.count()
        )


@pytest.mark.parametrize("sample", ["medium_dir", "awkward_dir", "empty_dir"])
def test_splits_cover_all_clean_posts_in_expected_proportions(
    spark, request, folder, sample
):
    data_dir = request.getfixturevalue(sample)
    posts = sorted(collect_tuples(dataset.split_posts(spark, data_dir, folder)))
    clean_posts = sql_rows(
        f"SELECT id, domain, score FROM ({CLEAN_POSTS_SQL}) ORDER BY id", data_dir
    )
    assert [post[:3] for post in posts] == clean_posts
    assert len(list(Path(folder, "post_splits.parquet").glob("split=*"))) == (
        3 if clean_posts else 0
    )
    older_posts = posts[: len(posts) // 2]
    for name, share in SHARES.items():
        assert abs(sum(post[3] == name for post in posts) - share * len(posts)) <= 1
        assert abs(
            sum(post[3] == name for post in older_posts) - share * len(older_posts)
        ) <= 2 * math.sqrt(len(older_posts))


@pytest.mark.parametrize("rows", [1, 5, 15, 999])
def test_split_sizes_are_within_one_row(spark, rows):
    sizes = Counter(
        collect_column(with_random_split(spark.range(rows), SHARES, 42), "split")
    )
    assert None not in sizes
    assert all(abs(sizes[name] - share * rows) <= 1 for name, share in SHARES.items())


def test_split_depends_on_seed_but_not_partitioning(spark, many_partitions):
    def run_split(num_partitions, seed):
        return sorted(
            collect_tuples(
                with_random_split(
                    spark.range(500).repartition(num_partitions), SHARES, seed
                )
            )
        )

    assert run_split(1, 42) == run_split(7, 42) != run_split(1, 43)


def test_shares_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="sum to 1"):
        with_random_split(spark.range(5), {"train": 0.8, "test": 0.1}, 42)


def test_each_epoch_is_a_new_permutation(spark, medium_dir):
    ids = [
        post_id
        for (post_id,) in sql_rows(
            f"SELECT id FROM ({CLEAN_POSTS_SQL}) ORDER BY id", medium_dir
        )
    ]
    rows = sorted(collect_tuples(dataset.shuffle_minibatches(spark, medium_dir)))
    assert [row[:2] for row in rows] == [
        (epoch, post_id) for epoch in (1, 2, 3, 4) for post_id in ids
    ]
    assert all(0 <= slot < 128 for *_, slot in rows)
    permutations = np.reshape(
        [batch * 128 + slot for _, _, batch, slot in rows], (4, -1)
    )
    assert (np.sort(permutations) == np.arange(len(ids))).all()
    for first, second in combinations([*permutations, np.arange(len(ids))], 2):
        assert abs(np.corrcoef(first, second)[0, 1]) <= 5 / math.sqrt(len(ids))


def test_tokenize_title_does_not_split_on_removed_characters(spark):
    texts = [
        "State-of-the-art C++ caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "a\tb  !",
        "",
    ]
    tokens_df = spark.createDataFrame(zip(texts), "title string").select(
        tokenize_title("title")
    )
    assert collect_tuples(tokens_df) == [
        (["stateoftheart", "c", "caf"],),
        (["ab"],),
        ([],),
    ]


def test_unknown_words_are_dropped_and_padding_counts_as_zero(spark):
    encoder = TitleEncoder(
        spark.createDataFrame(
            [("b", 1, [0.0, 4.0]), ("a", 0, [2.0, 0.0])], schemas.WORD_VECTORS
        )
    )
    posts_df = spark.createDataFrame(
        [(1, "B zzz a"), (2, "zzz a " * 25 + "b"), (3, None)], "id bigint, title string"
    )
    encoded_df = encoder.with_token_ids(posts_df)
    pooled_df = with_title_vector(posts_df, encoder)
    assert sorted(collect_tuples(encoded_df.drop("title"))) == [
        (1, [1, 0] + [2] * 18),
        (2, [0] * 20),
        (3, [2] * 20),
    ]
    assert sorted(collect_tuples(pooled_df.drop("title"))) == [
        (1, 2, [0.1, 0.2]),
        (2, 20, [2, 0]),
        (3, 0, [0, 0]),
    ]


def test_vocabulary_over_broadcast_limit_gives_same_vectors_and_shuffles_only_rare_words(
    spark, setting
):
    rng = np.random.default_rng(0)
    zipf_weights = 1 / np.arange(1, 401)
    rows = [
        (f"w{index}", index, vector)
        for index, vector in enumerate(rng.normal(size=(400, 300)).tolist())
    ]
    sampled_indices = rng.choice(
        400, (1000, 10), p=zipf_weights / zipf_weights.sum()
    ).tolist()
    edge_case_indices = [[399] * 25, [0] * 20 + [399], [398, 1, 400] * 15, [400]]
    texts = [
        " ".join(f"w{index}" for index in indices)
        for indices in sampled_indices + edge_case_indices
    ] + [None, ""]
    posts_df = spark.createDataFrame(list(enumerate(texts)), "id bigint, title string")
    vectors_df = spark.createDataFrame(rows, schemas.WORD_VECTORS)

    def pool_with_broadcast_limit(limit: int) -> tuple[list[tuple], int]:
        setting(BROADCAST_LIMIT_SETTING, str(limit))
        with track_shuffle_bytes(spark) as shuffle_bytes:
            pooled = sorted(
                collect_tuples(with_title_vector(posts_df, TitleEncoder(vectors_df)))
            )
        return pooled, sum(shuffle_bytes)

    (broadcast_rows, _), (hybrid_rows, hybrid_bytes), (join_rows, join_bytes) = map(
        pool_with_broadcast_limit, (500_000, 450_000, -1)
    )
    assert broadcast_rows == hybrid_rows == join_rows
    assert 0 < hybrid_bytes < join_bytes / 5


def test_time_features_keep_fractional_part_unless_truncated(spark):
    tuesday_df = spark.createDataFrame([(utc("2024-01-02 06:59"),)], "time timestamp")
    ((exact, truncated),) = collect_tuples(
        tuesday_df.select(time_features("time"), time_features("time", truncate=True))
    )
    assert exact == pytest.approx(
        [24, math.cos(2 * math.pi / 7), math.sin(2 * math.pi / 7), 0, 1]
    )
    assert truncated == [24, 0, 0, 0, 1]


def test_filter_map_preserves_nulls_and_integer_precision(spark, tables):
    def increment_id(post):
        return (
            None
            if post["title"] == "drop"
            else {"next": post["score"] and post["id"] + 1}
        )

    scores = {"a": 1, "b": None, "drop": 1}
    posts = [
        (2**62 + i, title, "", score, 0, 0, "")
        for i, (title, score) in enumerate(scores.items())
    ]
    result_df = dataset.filter_map_posts(
        spark, tables(posts=posts), increment_id, "next bigint"
    )
    assert Counter(collect_column(result_df, "next")) == Counter([2**62 + 1, None])
