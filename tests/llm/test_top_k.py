"""Test top-k search against a brute-force reference that scores every query-candidate pair."""

import math
import random

import numpy as np

from linktally.llm import top_k
from tests.comparison import assert_matches_sql

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(queries, candidates, k):
    def quantize_valid_vectors(rows):
        valid_rows = [
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return [
            (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
            for vec_id, vector, _ in valid_rows
        ]

    for query_id, query in dict(quantize_valid_vectors(queries)).items():
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantize_valid_vectors(candidates)
        ]
        clamped = [
            (max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(clamped, key=lambda pair: (-pair[0], pair[1]))[:k], start=1
        ):
            yield query_id, rank, vec_id, score


def test_ties_and_edge_case_vectors_across_shards_and_blocks(spark):
    rng = random.Random(0)
    vectors = [
        None,
        [],
        [0.0] * 4,
        [math.nan],
        [1.0, None],
        [-math.inf],
        [3e5, -2e6],
        [1e30],
        [0.3] * 9,
    ]
    vectors += [
        [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(4)]
        for _ in range(150)
    ]
    rows = [
        (vec_id, vector, "extra")
        for vec_id, vector in [*enumerate(vectors), (None, [9.0]), (12, vectors[12])]
    ]
    queries = rows[:30] + rows[-2:]
    input_dfs = [spark.createDataFrame(data, VECTOR_SCHEMA) for data in (queries, rows)]
    actual = top_k.search_top_k(
        *input_dfs, k=5, shard_rows=30, query_block_rows=8
    ).collect()
    assert sorted(actual) == sorted(brute_force(queries, rows, 5))


def test_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(1, [1.0], ""), (2, [-0.0001], "")], VECTOR_SCHEMA)
    assert sorted(top_k.search_top_k(df, df).collect()) == [
        (1, 1, 2, -1024),
        (2, 1, 1, -1024),
    ]
    assert (
        top_k.search_top_k(df, df.limit(0)).collect()
        == top_k.search_top_k(df.limit(0), df).collect()
        == []
    )


def test_scan_stops_early_when_unseen_candidates_cannot_reach_top_k(monkeypatch):
    candidates = np.arange(1000.0)[:, None] * np.array([1, -1, 2])
    bounds = list(top_k.read_sorted_lists(candidates))
    assert all(
        (low <= candidates).all() and (candidates <= high).all() for low, high in bounds
    )

    bounds_iter = iter(bounds)
    monkeypatch.setattr(top_k, "read_sorted_lists", lambda _: bounds_iter)
    ((_, top_indices),) = top_k.find_top_k_candidates(
        np.array([[1.0, -1, 1]]), candidates, np.array([-1]), np.arange(1000), 3
    )
    assert (
        top_indices.tolist() == [997, 998, 999]
        and len(list(bounds_iter)) == len(bounds) - 1
    )


def test_sample_embeddings_match_sql(spark, medium_dir):
    assert_matches_sql(
        top_k.top_inner_products(spark, medium_dir),
        top_k.TOP_INNER_PRODUCTS_SQL,
        medium_dir,
    )
