"""Detect benchmark contamination in a corpus using only built-in Spark functions.

1. Size each item's window to roughly the shortest passage that could count as a copy of it. Compute SimHash
   fingerprints for selected full- and half-size windows of each item, and for windows at every document offset.
2. Split each fingerprint into ``radius + 1`` blocks. Any two within the Hamming radius share at least one block, so
   an equi-join on the blocks finds all such pairs (multi-index hashing).
3. Verify the words around each hit against the item's weighted shingles, using a sliding window and a running total
   to find the passage with the highest matched weight.

The search scans the corpus and shuffles only the words around each hit.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linktally.operators.partitioning import lookup_join, ensure_min_partitions
from linktally.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Character ranges of scripts written without spaces: Thai, Lao, Myanmar, Khmer, Kana and Han.
UNSPACED = r"\x{E01}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{323AF}"
# Matching ignores case and punctuation: words are runs of letters, marks and digits, or single UNSPACED letters.
TERM_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"

# These windows are too short to tolerate an edit, so the whole word sequence is hashed as a single feature.
VERBATIM_SIZES = (1, 2, 3, 4, 5, 7)
SIMHASH_SIZES = (11, 15, 23, 31, 47, 63)
WINDOWS_PER_SIZE = 8
# Short words are hashed with the next word. As unigrams, they are frequent enough to make all windows look similar.
SHORT_WORD_BYTES = 3
RADIUS = 4
# The block join also returns many candidates beyond the radius. Those within this distance are worth verifying.
VERIFIED_DISTANCE = 12

INDEX_ROWS = 1_000_000
# The JVM does not JIT-compile methods over 8,000 bytes, so start a new generated method after this many features.
_FEATURES_PER_METHOD = 12


def _tokenize_text() -> Column:
    return regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(TERM_PATTERN), 0
    ).alias("words")


def _window_offsets(width: Column | int) -> Column:
    """Generate one row per start offset at which a window of ``width`` words fits in ``words``."""
    return explode(
        when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))
    )


def _shingle() -> Column:
    return array_join(
        F.slice("words", col("place") + 1, col("shingle_words")), " "
    ).alias("shingle")


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Add a no-op operator that consumes all columns, which makes Spark generate a separate method for it."""
    return df.selectExpr("inline(array(struct(*)))")


def with_fingerprints(
    df: DataFrame, offsets: Column, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per offset (``place``) in ``words``, with a ``fingerprint_<size>`` column per window size.

    Bit-sliced counters track all 64 bits at once: ``digit_<n>`` holds the n-th binary digit of each bit's count, and
    each step adds two features with a full adder. Longer windows reuse the counts of shorter ones.
    """
    features = expr(
        f"""zip_with(words, slice(words, 2, size(words)),
            (word, next) -> if(octet_length(word) <= {SHORT_WORD_BYTES}, xxhash64(word, next), xxhash64(word)))"""
    )
    keep_cols = [*df.columns, "features", "place"]
    windows = df.withColumn("features", features).withColumn("place", offsets)
    windows, digits = windows.selectExpr(
        *keep_cols, "zeroifnull(get(features, place)) AS digit_0"
    ), ["digit_0"]

    for size in range(
        3, max((size for size in sizes if size in SIMHASH_SIZES), default=0) + 1, 2
    ):
        addends = (
            f"zeroifnull(get(features, place + {size - lag})) AS added_{lag}"
            for lag in (1, 2)
        )
        carry, sums = "(added_1 & added_2 | (added_1 ^ added_2) & digit_0)", [
            "added_1 ^ added_2 ^ digit_0"
        ]
        for digit in digits[1:]:
            sums.append(f"{digit} ^ {carry}")
            carry = f"({digit} & {carry})"
        digits = [f"digit_{i}" for i in range(size.bit_length())]
        counts = (f"{value} AS {digit}" for value, digit in zip([*sums, carry], digits))
        windows = windows.selectExpr("*", *addends).selectExpr(*keep_cols, *counts)
        if size in sizes:
            # Compare each count with the majority threshold, starting from the least significant digit.
            has_majority = "-1L"
            for i, digit in enumerate(digits):
                has_majority = f"({digit} {'&' if (size // 2 + 1) >> i & 1 else '|'} {has_majority})"
            keep_cols.append(f"fingerprint_{size}")
            windows = windows.selectExpr("*", f"{has_majority} AS {keep_cols[-1]}")
        if (size + 1) % _FEATURES_PER_METHOD == 0:
            windows = _split_codegen_method(windows)

    for size in (size for size in sizes if size in VERBATIM_SIZES):
        window_hash = xxhash64(F.slice("words", col("place") + 1, size))
        windows = windows.withColumn(f"fingerprint_{size}", window_hash)
    return windows.drop("features", *digits)


def _block_keys(fingerprint: Column, size: Column, radius: int) -> list[Column]:
    """Build a join key for each of ``radius + 1`` bit blocks. Keys also encode the block index and window size."""
    boundaries = [64 * block_index // (radius + 1) for block_index in range(radius + 2)]
    return [
        shiftleft(
            shiftrightunsigned(shiftleft(fingerprint, 64 - end), 64 - end + start), 12
        ).bitwiseOR(shiftleft(size, 6).bitwiseOR(block_index))
        for block_index, (start, end) in enumerate(pairwise(boundaries))
    ]


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with their offsets, IDF weight and the total weight of lower-ranked ones."""
    shingles = items.withColumn("place", _window_offsets(col("shingle_words"))).select(
        "item", "place", _shingle()
    )
    shingles = shingles.groupBy("item", "shingle").agg(
        collect_list("place").alias("places")
    )
    # Use integer weights so that sums do not depend on summation order.
    idf = F.round(1000 * log1p(items.count() / count("*"))).cast("bigint")
    by_item = Window.partitionBy("item")
    return (
        lookup_join(
            shingles,
            shingles.groupBy("shingle").agg(idf.alias("weight")).checkpoint(),
            "shingle",
        )
        .withColumn("item_weight", F.sum("weight").over(by_item))
        .withColumn(
            "lighter_weight",
            F.sum("weight").over(by_item.orderBy("weight", "shingle")) - col("weight"),
        )
        .checkpoint()
    )


def _select_top_weight_windows(
    items: DataFrame, shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one row per item and window ``size``, with the offsets (``places``) of its highest-weight windows."""
    is_needed = (
        1 - (col("lighter_weight") + col("weight")) / col("item_weight")
        < min_similarity
    )
    offset_weights = transform("places", lambda offset: struct(offset, "weight"))
    item_stats = shingles.groupBy("item").agg(
        count_if(is_needed).alias("needed_shingles"),
        sort_array(flatten(collect_list(offset_weights)))["weight"].alias("weights"),
    )
    # An item's last feature may depend on the following word, so at least one window must end before it.
    min_match_words = col("needed_shingles") + col("shingle_words") - 1
    size_cases = [(size <= min_match_words, size) for size in VERBATIM_SIZES]
    size_cases += [
        (size <= least(min_match_words, F.size("words") - 1), size)
        for size in SIMHASH_SIZES
    ]
    # A single long insertion breaks every full-size window but leaves half of the copy intact.
    half_size = greatest(
        *(when(2 * size <= min_match_words, size) for size in SIMHASH_SIZES)
    )
    sizes = array_compact(
        array(greatest(*(when(*size_case) for size_case in size_cases)), half_size)
    )
    sized_items = items.join(item_stats, "item").withColumn("size", explode(sizes))

    ranked = expr(
        f"""slice(sort_array(transform(sequence(0, size(words) - size), place -> struct(
                aggregate(slice(weights, place + 1, size - shingle_words + 1), 0L, (a, b) -> a + b) AS weight,
                xxhash64(place) AS draw, place)), false), 1, {WINDOWS_PER_SIZE})"""
    )
    # Drop low-weight windows: one that is mostly a shared instruction would match every item that uses it.
    top_offsets = expr(
        "filter(ranked, window -> 2 * window.weight >= ranked[0].weight).place"
    )
    return sized_items.withColumn("ranked", ranked).select(
        *items.columns, "size", top_offsets.alias("places")
    )


def _select_anchor_windows(
    items: DataFrame, shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Add the offsets of each item's rarest shingles, selecting enough that the rest cannot reach the threshold."""
    is_anchor = (col("lighter_weight") + col("weight")) / col(
        "item_weight"
    ) >= min_similarity
    anchors = (
        shingles.filter(is_anchor)
        .groupBy("item")
        .agg(collect_list(array_min("places")).alias("places"))
    )
    return items.withColumn("size", col("shingle_words")).join(anchors, "item")


def _find_candidate_passages(
    docs: DataFrame, windows: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Return ``(doc, item, start, words)`` for document spans with a window fingerprint close to one of the item's."""
    windows = windows.checkpoint()
    # Collects only one row per window size.
    counts = dict(windows.groupBy("size").agg(F.sum(F.size("places"))).collect())
    sizes = sorted(counts) or [SHINGLE_WORDS]
    fingerprint = coalesce(
        *(when(col("size") == size, col(f"fingerprint_{size}")) for size in sizes)
    )
    index = (
        with_fingerprints(windows, explode("places"), sizes)
        .select(
            "item", "max_words", "shingle_words", "size", fingerprint.alias("wanted")
        )
        .withColumn(
            "key", explode(array(_block_keys(col("wanted"), col("size"), radius)))
        )
        .checkpoint()
    )

    # Include the text hash to distinguish different texts that share an id.
    texts = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc"),
        _tokenize_text(),
    )
    keys = [
        key
        for size in sizes
        for key in _block_keys(col(f"fingerprint_{size}"), lit(size), radius)
    ]
    probes = _split_codegen_method(
        with_fingerprints(texts, _window_offsets(sizes[0]), sizes)
    ).withColumn("keys", array(keys))
    probes = _split_codegen_method(probes).withColumn("key", explode_outer("keys"))

    # Pad each hit by one passage length on both sides. Spans are grid-aligned so that neighbouring hits share one.
    start = greatest(
        col("place") - col("place") % col("max_words") - col("max_words"), lit(0)
    )
    span = F.slice("words", start + 1, 3 * col("max_words")).alias("words")
    num_shards = max(math.ceil(sum(counts.values()) * (radius + 1) / index_rows), 1)
    shard_candidates = [
        probes.join(
            broadcast(
                index.filter(pmod(xxhash64("item", "wanted"), num_shards) == shard)
            ),
            "key",
        )
        .filter(
            bit_count(fingerprint.bitwiseXOR(col("wanted")))
            <= max(VERIFIED_DISTANCE, radius)
        )
        .select("doc", "item", "shingle_words", start.alias("start"), span)
        .distinct()
        .checkpoint()
        for shard in range(num_shards)
    ]
    return reduce(DataFrame.union, shard_candidates)


def _select_best_passages(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Select the highest-weight passage for each document and item from their shingle matches."""
    # Sweep the passage start forward. A match enters once it is in range and no earlier occurrence of its shingle
    # remains, so each shingle counts once. It exits when the start moves past it.
    offset = col("place")
    weight = col("weight")
    similarity = col("similarity")
    by_pair = Window.partitionBy("doc", "item")
    by_shingle = by_pair.orderBy("shingle", "place")
    prev_offset = when(
        F.lag("shingle").over(by_shingle) == col("shingle"),
        F.lag(offset).over(by_shingle),
    )
    entry_event = struct(col("entry").alias("first_word"), weight.alias("change"))
    exit_event = struct(offset.alias("first_word"), (-weight).alias("change"))
    prior_events = by_pair.orderBy("first_word", desc("change")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        matches.withColumn("end", offset + col("shingle_words"))
        .withColumn("entry", greatest(col("end") - col("max_words"), prev_offset + 1))
        .select(
            "doc",
            "item",
            "item_id",
            "item_weight",
            "end",
            inline(array(entry_event, exit_event)),
        )
        .withColumn(
            "similarity", F.sum("change").over(prior_events) / col("item_weight")
        )
        .withColumn("n_words", F.max("end").over(prior_events) - col("first_word"))
        .filter((col("change") < 0) & (similarity >= min_similarity))
        .groupBy(col("doc.doc_id").alias("doc_id"), "item_id")
        .agg(
            F.min(struct(-similarity, "n_words", "first_word", similarity)).alias(
                "best"
            )
        )
        .select(
            "doc_id", "item_id", "best.first_word", "best.n_words", "best.similarity"
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    exact: bool = False,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that each document contains.

    Returns one row per ``doc_id`` and ``item_id`` with the best passage's ``first_word`` (zero-based), ``n_words`` and
    ``similarity``, the weighted fraction of the item's five-word shingles found in the passage. Ties go to the
    shortest passage, then the earliest. Shingles are IDF-weighted across items, so shared instructions contribute
    little. A passage may exceed the item's length by a quarter on each side.

    Verbatim copies are always found, as are edited copies with a window within ``radius`` bits of an indexed one.
    Other edited copies are found with high probability. ``exact`` guarantees full recall by looking up each item's
    rarest shingles instead of fingerprints.

    Items with fewer than five words must match in full, so exclude any that occur in ordinary prose. Items with no
    words are skipped and counted in a warning. Null and blank texts match nothing, and long texts are not truncated.
    Null ids are reported as null, duplicate rows count once, extra columns are ignored, and empty input produces empty
    output. The index is broadcast in shards of about ``index_rows`` rows, with one corpus scan per shard. By default,
    a shard fits at least 12,000 items.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (
        benchmark.select("item_id", _tokenize_text())
        .distinct()
        .withColumn("item", monotonically_increasing_id())
        .withColumn("shingle_words", least(F.size("words"), lit(SHINGLE_WORDS)))
        .withColumn(
            "max_words", F.size("words") + 2 * ceil(F.size("words") / 4).cast("int")
        )
        .checkpoint()
    )
    if num_empty_items := items.filter(F.size("words") == 0).count():
        log.warning(
            "%d benchmark items have no word, and are not searched for", num_empty_items
        )
    items = items.filter(F.size("words") > 0)

    shingles = _compute_shingle_weights(items)
    windows = (_select_anchor_windows if exact else _select_top_weight_windows)(
        items, shingles, min_similarity
    )
    spans = _find_candidate_passages(docs, windows, 0 if exact else radius, index_rows)

    key = struct("item", "shingle").alias("key")
    doc_shingles = spans.withColumn(
        "place", _window_offsets(col("shingle_words"))
    ).withColumn("shingle", _shingle())
    doc_shingles = doc_shingles.select(
        "doc", key, (col("start") + col("place")).alias("place")
    )
    weights = shingles.join(items, "item").select(
        key, "item_id", "shingle_words", "max_words", "weight", "item_weight"
    )
    matches = (
        lookup_join(doc_shingles, weights, "key")
        .filter(isnotnull("weight"))
        .select("*", "key.*")
        .drop("key")
    )
    return _select_best_passages(
        matches.repartition("doc", "item").distinct(), min_similarity
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose id is flagged by :func:`find_leaks`, preserving all columns."""
    key = struct("doc_id").alias("key")
    leaked_ids = (
        find_leaks(docs, benchmark)
        .select(key, lit(True).alias("has_leak"))
        .distinct()
        .checkpoint()
    )
    flagged_docs = lookup_join(
        docs.select(key, struct("*").alias("row")), leaked_ids, "key"
    )
    return flagged_docs.filter(col("has_leak").isNull()).select("row.*")


def flag_contaminated(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and best match (smallest id on ties)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(
        ensure_min_partitions(docs),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        exact=exact,
    )
    leak_stats = leaks.groupBy(col("doc_id").alias("leaked_id")).agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, col("doc_id").eqNullSafe(col("leaked_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "item_id",
            "similarity",
        )
        .fillna({"n_items": 0, "similarity": 0.0})
    )
