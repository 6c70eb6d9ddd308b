"""Exact top-k inner product search using Fagin's no-random-access (NRA) algorithm.

Candidates are partitioned into shards, each with one sorted list per dimension. The lists are scanned from both ends
because query weights can be positive or negative. Unread values lie between the two cursors, which gives every score a
lower and an upper bound. A query terminates once no candidate outside its top k has an upper bound that reaches its
k-th best lower bound, and only the remaining candidates are scored exactly. The per-shard results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

SCALE = 1024
QUERY_ID_STEP = 100

# A task holds one shard, one query block, and the score bounds for QUERIES_PER_STEP queries at a time.
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
QUERIES_PER_STEP = 64

LARGEST_SCORE = 2**63 - 1

# Equivalent brute-force DuckDB query. It requires vectors of equal length.
TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def _quantize_vectors(vectors: pa.ChunkedArray, dim: int, scale: int) -> np.ndarray:
    """Scale and floor vectors into a matrix, truncating or zero-padding each row to ``dim`` components."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.floor(matrix * scale)


def read_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list from both ends, yielding lower and upper component bounds after each step."""
    order = np.argsort(candidates, axis=0)
    sorted_lists = np.take_along_axis(candidates, order, axis=0)
    seen = np.zeros_like(candidates)
    is_seen = np.zeros(candidates.shape, bool)
    dimensions = np.arange(candidates.shape[1])
    front, back = 0, len(sorted_lists)
    while front < back:
        # Start with small steps in case the extreme values decide the result. Later steps read half of the remainder.
        step = max(min(3 * front or len(sorted_lists) // 32, (back - front) // 4), 1)
        for entries in (slice(front, front + step), slice(back - step, back)):
            seen[order[entries], dimensions], is_seen[order[entries], dimensions] = (
                sorted_lists[entries],
                True,
            )
        front, back = front + step, back - step
        yield np.where(is_seen, seen, sorted_lists[front - 1]), np.where(
            is_seen, seen, sorted_lists[back]
        )


def find_top_k_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's row index and its top ``k`` candidate indices, including ties, as soon as it terminates."""
    pending = np.arange(len(queries))
    kth = max(len(candidates) - k, 0)
    for low, high in read_sorted_lists(candidates):
        # Use twice the midpoint and twice the radius to keep all values integral.
        midpoint, radius = (high + low).T, (high - low).T
        is_exhausted = not radius.any()
        unresolved = []
        for rows in np.array_split(pending, math.ceil(len(pending) / QUERIES_PER_STEP)):
            estimate = queries[rows] @ midpoint
            margin = np.abs(queries[rows]) @ radius
            bounds = np.clip(
                [estimate - margin, estimate + margin],
                -2 * LARGEST_SCORE,
                2 * LARGEST_SCORE,
            )
            is_self_match = query_ids[rows, None] == vec_ids
            bounds[:, is_self_match] = -np.inf
            lower, upper = bounds
            can_qualify = (
                upper >= np.partition(lower, kth, axis=1)[:, [kth]]
            ) & ~is_self_match
            for row, candidate_mask in zip(rows, can_qualify):
                if is_exhausted or np.count_nonzero(candidate_mask) <= k:
                    yield row, np.flatnonzero(candidate_mask)
                else:
                    unresolved.append(row)
        if not unresolved:
            return
        pending = np.array(unresolved)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if fewer exist: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component ``x`` is quantized to ``floor(scale * x)``. The score
    is the exact inner product, clamped to the bigint range. Ties go to the smaller id, and self-matches are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors of unequal length are
    compared on their shared dimensions. Duplicate candidates are ranked separately. Queries are deduplicated by id,
    keeping the smallest vector. Other columns are ignored, and empty input gives empty output.
    """
    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda component: F.abs(component) < math.inf
    )
    vec_id = col("vec_id").cast("bigint")
    queries = (
        queries.filter(is_valid)
        .groupBy(vec_id.alias("query_id"))
        .agg(F.min("embedding").alias("query"))
    )
    candidates = candidates.filter(is_valid).select(vec_id, "embedding")
    block_count = max(math.ceil(queries.count() / query_block_rows), 1)
    shard_count = max(math.ceil(candidates.count() / shard_rows), 1)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(block) and len(shard):
            shard = shard.sort_by("vec_id")
            query_ids = block["query_id"].to_numpy()
            vec_ids = shard["vec_id"].to_numpy()
            dim = max(pc.max(pc.list_value_length(block["query"])).as_py(), 1)
            query_vecs = _quantize_vectors(block["query"], dim, scale)
            shard_vecs = _quantize_vectors(shard["embedding"], dim, scale)
            if 4 * dim * np.abs(query_vecs).max() * np.abs(shard_vecs).max() >= 2**53:
                # Fall back to Python integers, since doubles would lose precision on products this large.
                query_vecs, shard_vecs = map(
                    np.vectorize(int, otypes=[object]), (query_vecs, shard_vecs)
                )
            for row, top_rows in find_top_k_candidates(
                query_vecs, shard_vecs, query_ids, vec_ids, k
            ):
                scores = np.clip(
                    shard_vecs[top_rows] @ query_vecs[row],
                    -LARGEST_SCORE,
                    LARGEST_SCORE,
                ).astype(np.int64)
                order = np.argsort(-scores, kind="stable")[:k]
                results += [
                    (query_ids[row], vec_ids[top_rows[idx]], scores[idx])
                    for idx in order
                ]
        return pa.table(
            list(np.array(results, np.int64).reshape(-1, 3).T),
            names=["query_id", "vec_id", "score"],
        )

    # Replicate both sides so that each query block is cogrouped with each shard exactly once.
    query_tiles = queries.withColumns(
        {
            "own_block": pmod(F.hash("query_id"), block_count),
            "visited_shard": explode(sequence(lit(0), lit(shard_count - 1))),
        }
    ).groupBy("own_block", "visited_shard")
    candidate_tiles = candidates.withColumns(
        {
            "visiting_block": explode(sequence(lit(0), lit(block_count - 1))),
            "own_shard": pmod(F.hash("vec_id", "embedding"), shard_count),
        }
    ).groupBy("visiting_block", "own_shard")
    shard_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_top_k(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), embeddings
    )
