"""Group near-duplicate documents by SimHash, using pivot filtering to prune fingerprint comparisons.

By the triangle inequality, if two fingerprints have Hamming distance ``d``, their distances to any third fingerprint
(a pivot) differ by at most ``d``. A table of distances to many pivots therefore prunes nearly every pair, and only the
remaining candidates need an exact comparison.

A single table over the whole corpus would still take quadratic time, so one is built per shard of about a thousand
fingerprints. The shards overlap so that every near-duplicate pair shares at least one shard.
"""

import math
import sys
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linktally.llm.text_arrays import (
    Words,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from linktally.operators.partitioning import lookup_join, ensure_min_partitions
from linktally.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# A random pivot lets 57% of unrelated pairs pass at a distance of 4, so 24 of them let about one in a million pass.
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(24)], np.uint64)
SHARD_ROWS = 1024
ROWS_PER_STEP = 256
LINKS_PER_TASK = 500_000

# Each distinct fingerprint is a graph node, represented by its first row. Nodes and rows sort by id, nulls last.
NODE = "struct<has_no_id:boolean,doc_id:bigint,text_hash:bigint,fingerprint:bigint>"
LINKS = f"high {NODE}, low {NODE}"

# Edges and components are never broadcast. Passing this size forces lookup_join to shuffle and salt its hot keys.
UNBOUNDED = sys.maxsize


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash fingerprint: the bits that are set in more than half of its shingle hashes."""
    words = Words.of(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)[nonempty_indices]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[
            nonempty_indices[2 * bit_counts > shingle_counts[nonempty_indices]]
        ] |= np.uint64(1 << bit)
    return fingerprints


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the ``(left, right)`` pairs and return each element's root, the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def link_by_pivots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Connect a shard's fingerprints within ``max_distance`` and map each to the smallest index in its component."""
    pivot_table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    # For each pivot and distance, build a bitmap of the fingerprints whose pivot distance is within max_distance of it.
    # Each fingerprint looks up one bitmap per pivot, and their intersection is its set of candidates.
    distances = np.arange(65, dtype=np.int8)[:, None]
    index = np.packbits(
        np.abs(pivot_table[:, None, :] - distances) <= max_distance, axis=2
    )

    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), ROWS_PER_STEP):
        bitmaps = index[
            np.arange(len(PIVOTS))[:, None],
            pivot_table[:, start : start + ROWS_PER_STEP],
            start // 8 :,
        ]
        candidates = np.unpackbits(np.bitwise_and.reduce(bitmaps), axis=1).view(bool)
        left, right = np.add(
            np.divmod(np.flatnonzero(candidates), candidates.shape[1]), start
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_sets(roots, left[is_match], right[is_match])
    return roots


def shard_masks(num_shards: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` are equal under at least one of them.

    With the bits split into ``max_distance + k`` interleaved bands, at least ``k`` bands match exactly. Each mask is
    one combination of ``k`` bands, with enough bits to distinguish ``num_shards`` shards.
    """
    mask_bands = next(
        k
        for k in count()
        if num_shards == 1 or k and 2 ** (64 * k // (max_distance + k)) >= num_shards
    )
    num_bands = max_distance + mask_bands
    bands = [
        sum(1 << bit for bit in range(start, 64, num_bands))
        for start in range(num_bands)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, mask_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _star_links(nodes: pa.StructArray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to its root."""
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"high": nodes.take(leaves), "low": nodes.take(roots[leaves])})


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges ``(high, low)`` with the same connected components as the near-duplicate pairs in column ``node``.

    Each shard emits a spanning forest, so the edge count is linear in the size of a near-duplicate cluster. A shard
    skewed by a large cluster is split into parts, and each pair of parts is compared in its own pivot table.
    """
    num_shards = max(math.ceil(nodes.count() / shard_rows), 1)
    masks = array(
        *(lit(mask).cast("bigint") for mask in shard_masks(num_shards, max_distance))
    )
    shard_index = pmod(
        xxhash64(col("node.fingerprint").bitwiseAND(col("mask"))), num_shards
    )
    sharded_nodes = nodes.select(
        "node", posexplode(masks).alias("layer", "mask")
    ).select(
        "node", (col("layer").cast("bigint") * num_shards + shard_index).alias("shard")
    )

    skewed_shards = (
        sharded_nodes.groupBy("shard")
        .agg(ceil(F.count("*") / (4 * shard_rows)).alias("parts"))
        .filter(col("parts") > 2)
        .checkpoint()
    )
    num_parts = coalesce("parts", lit(1))
    tiled_nodes = (
        lookup_join(sharded_nodes, skewed_shards, "shard")
        .withColumn("part", pmod(xxhash64("node.fingerprint"), num_parts))
        .withColumn("partner", explode(sequence(lit(0), num_parts - 1)))
        .filter((col("part") != col("partner")) | col("parts").isNull())
        .select(
            "node",
            "shard",
            least("part", "partner").alias("first_part"),
            greatest("part", "partner").alias("second_part"),
        )
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sorted_nodes = tile["node"].combine_chunks().sort()
        fingerprints = sorted_nodes.field("fingerprint").to_numpy().view(np.uint64)
        return _star_links(sorted_nodes, link_by_pivots(fingerprints, max_distance))

    return tiled_nodes.groupBy("shard", "first_part", "second_part").applyInArrow(
        build_spanning_forest, LINKS
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute connected components, returning one edge ``(high, low)`` per ``high`` to its component's smallest node.

    Alternates small-star and large-star steps (Kiveris et al., 2014), which converges in a few iterations even on long
    paths and never adds edges. Edges are partitioned by ``high``, so the root of a huge component is not a hot key.
    """

    def run_small_star(partition: pa.Table) -> pa.Table:
        """Link each node to the smallest node reachable through this partition's edges."""
        nodes = pa.concat_arrays([*partition["high"].chunks, *partition["low"].chunks])
        _, indices, inverse = np.unique(
            nodes.field("fingerprint").to_numpy(),
            return_index=True,
            return_inverse=True,
        )
        order = pc.sort_indices(
            nodes.take(indices), [(field.name, "ascending") for field in nodes.type]
        ).to_numpy()
        high, low = np.argsort(order)[inverse].reshape(2, -1)
        return _star_links(
            nodes.take(indices[order]), _union_sets(np.arange(len(order)), high, low)
        )

    links = links.checkpoint()
    partition_key = pmod(
        xxhash64("high.fingerprint"), max(math.ceil(links.count() / links_per_task), 1)
    )
    while True:
        links = (
            links.withColumn("task", partition_key)
            .groupBy("task")
            .applyInArrow(run_small_star, LINKS)
            .checkpoint()
        )
        unconverged = (
            links.select(explode(array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
            .filter((col("lowest") < col("node")) & (col("degree") > 1))
            .select(col("node").alias("low"), "lowest")
            .checkpoint()
        )
        if not unconverged.count():
            return links
        # Large-star step: reconnect each node's larger neighbours to its smallest neighbour.
        links = lookup_join(links, unconverged, "low", UNBOUNDED).select(
            "high", coalesce("lowest", "low").alias("low")
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Fingerprints cover the full text after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle.
    Null and blank texts have fingerprint 0, which is matched like any other.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash`` (to distinguish rows sharing an id),
    ``fingerprint`` as a signed integer, ``component_id`` (the group's smallest id, null only if all its ids are null)
    and ``is_first``, which flags the group's first document and its duplicate rows. Other columns are ignored, and
    empty input produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=1 << 20):
            fingerprints = simhash(batch["text"], shingle_words).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    hashed_docs = (
        docs.select(
            col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
        )
        .mapInArrow(
            add_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
        )
        .checkpoint()
    )

    # Deduplicate by fingerprint so that any number of exact duplicates enter the search as a single node.
    node = struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash", "fingerprint"
    ).cast(NODE)
    nodes = (
        hashed_docs.groupBy("fingerprint").agg(F.min(node).alias("node")).checkpoint()
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, shard_rows)
    )

    root_candidates = nodes.union(components.select("high.fingerprint", "low"))
    roots = root_candidates.groupBy("fingerprint").agg(F.min("node").alias("first"))
    return lookup_join(hashed_docs, roots, "fingerprint", UNBOUNDED).select(
        *hashed_docs.columns,
        col("first.doc_id").alias("component_id"),
        (node == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row, with all its columns, of each group found by :func:`group_near_duplicates`."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    # Cast both join keys to one type so the join reuses the window's partitioning and the text is shuffled only once.
    key_type = "struct<doc_id:bigint,text_hash:bigint>"
    keys_to_keep = groups.filter(col("is_first")).select(
        struct("doc_id", "text_hash").cast(key_type).alias("key")
    )
    join_key = struct("doc_id", xxhash64("text")).cast(key_type)
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
            ),
        )
        .filter(col("copy") == 1)
        .join(keys_to_keep.hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate connected component."""
    docs = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    groups = group_near_duplicates(docs)
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
