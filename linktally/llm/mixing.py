"""Mix corpus sources to target weights, interleaving them so that the weights hold throughout the output.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. A golden-ratio low-discrepancy
sequence assigns a source to each slot of the mix, and the source's n-th slot gets its n-th block. Unlike random
sampling, this keeps every contiguous range of slots within a few blocks of the target weights.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from linktally.llm.text_arrays import WORD_PATTERN
from linktally.operators.partitioning import (
    lookup_join,
    number_rows,
    ensure_min_partitions,
)
from linktally.sources.storage import ensure_checkpoint_dir

WEIGHT_CYCLE = (3, 1, 2)
BLOCK_WORDS = 1024

# Approximate rows per window partition ("stretch") for prefix sums, so a large source is spread over many tasks.
STRETCH_ROWS = 4096
POINTS_PER_CELL = 1024


class MixPlan(NamedTuple):
    """A mixing plan made of document references and word ranges. It contains no text."""

    # One row per input row: row_id, doc_id, doc_hash, source, size, source_size, target.
    documents: DataFrame
    # One row per document and block: slot, start (within the block), source_number, row_id, epoch, first_word, words.
    pieces: DataFrame


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return ``(source, weight)``, repeating ``weight_cycle`` over the sources in code point order, nulls last."""
    sources, _ = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("number") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _with_exclusive_prefix_sum(
    df: DataFrame, group: list[str], order: list[str], amount: str, name: str
) -> DataFrame:
    """Add column ``name``: the exclusive prefix sum of ``amount`` per group, ordered by ``stretch``, then ``order``.

    One window runs within each ``stretch`` and another over their subtotals, so no window holds an entire group.
    """
    subtotal_window = (
        Window.partitionBy(*group)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_offsets = (
        df.groupBy(*group, "stretch")
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *group,
            "stretch",
            (F.sum("subtotal").over(subtotal_window) - col("subtotal")).alias(
                "carried"
            ),
        )
    )
    row_window = (
        Window.partitionBy(*group, "stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(name, F.sum(amount).over(row_window) - col(amount))
        .join(partition_offsets, [*group, "stretch"])
        .withColumn(name, col(name) + col("carried"))
        .drop("carried", "stretch")
    )


def _allocate_word_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight, (share * total - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def golden_ratio_stride(slot_count: int) -> int:
    """Return a stride close to ``slot_count`` divided by the golden ratio and coprime with ``slot_count``.

    Smaller continued fraction terms of ``stride / slot_count`` give a more evenly distributed sequence.
    """

    def discrepancy_score(stride: int) -> float:
        term_sum = 0
        divisor = slot_count
        remainder = stride
        while remainder:
            term_sum, divisor, remainder = (
                term_sum + divisor // remainder,
                remainder,
                divisor % remainder,
            )
        return term_sum if divisor == 1 else math.inf

    ideal = round(slot_count * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(ideal - 100, 1), ideal + 100),
        key=lambda s: (discrepancy_score(s), abs(s - ideal)),
    )


def _build_schedule(sources: DataFrame, slot_count: int, window_rows: int) -> DataFrame:
    """Return ``(slot, source_number, block)``, mapping each slot to a source and a block index within that source.

    The sequence is a permutation of the slot indices, so each source gets exactly its allocated number of blocks.
    """
    intervals = _with_exclusive_prefix_sum(
        sources.select(
            "source_number",
            "blocks",
            floor(col("source_number") / STRETCH_ROWS).alias("stretch"),
        ),
        group=[],
        order=["source_number"],
        amount="blocks",
        name="first_point",
    ).withColumn("last_point", col("first_point") + col("blocks") - 1)
    # Bin the intervals into cells to turn the range join on cumulative weights into an equi-join.
    cell_ids = sequence(
        *(
            floor(col(bound) / POINTS_PER_CELL)
            for bound in ("first_point", "last_point")
        )
    )
    cells = intervals.filter(col("blocks") > 0).withColumn("cell", explode(cell_ids))

    point = (
        col("id").cast("decimal(19,0)")
        * golden_ratio_stride(max(slot_count, 1))
        % max(slot_count, 1)
    )
    slots = (
        sources.sparkSession.range(slot_count)
        .select(col("id").alias("slot"), point.cast("bigint").alias("point"))
        .withColumn("cell", floor(col("point") / POINTS_PER_CELL))
        .join(cells, "cell")
        .filter(col("point").between(col("first_point"), col("last_point")))
        .select(
            "slot",
            "source_number",
            floor(col("slot") / window_rows).alias("stretch"),
            lit(1).alias("one"),
        )
    )
    return _with_exclusive_prefix_sum(
        slots.checkpoint(), ["source_number"], ["slot"], "one", "block"
    ).drop("one")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, reading each source at most ``max_epochs`` times.

    ``weights`` has one ``(source, weight)`` row per source. Null is a valid source, and sources without a positive
    weight are excluded. Each source contributes exactly its target, rounded to a whole word, so its last block may be
    partial and its last document truncated. The plan depends on the rows and the seed, not on their partitioning.

    Null and blank texts have size 0 and are never selected. Duplicate rows and rows with a null id each count as a
    document. Long documents span multiple blocks. Other columns are ignored, and empty input produces an empty plan.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Wrap the source in a struct for a null-safe join key. Checkpoint to keep the row ids stable.
    doc_stats = docs.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        xxhash64("source", lit(0), "text").alias("doc_hash"),
        struct("source").alias("source_key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
    ).checkpoint()

    weighted_sources = (
        doc_stats.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(
            weights.select(struct("source").alias("source_key"), "weight"),
            "source_key",
            "left",
        )
        .withColumns(
            {"source": col("source_key.source"), "weight": greatest("weight", lit(0.0))}
        )
    )
    numbered_sources, _ = number_rows(
        weighted_sources, [asc_nulls_last("source")], "source_number"
    )
    sources = (
        _allocate_word_targets(numbered_sources, share, max_epochs)
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", ceil(col("quota") / block_words))
    )
    slot_count, row_count = (
        total or 0
        for total in sources.agg(F.sum("blocks"), F.sum("source_rows")).first()
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    window_rows = min(STRETCH_ROWS, row_count // (2 * shuffle_partitions) + 1)
    documents = lookup_join(doc_stats, sources, "source_key")

    # Shuffle each source independently per epoch. The high bits of the ``draw`` hash select the window partition.
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    window_count = ceil(col("source_rows") / window_rows)
    shuffled = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "doc_hash"))
        .withColumn("stretch", shiftright(shiftright("draw", 32) * window_count, 32))
    )
    doc_offsets = _with_exclusive_prefix_sum(
        shuffled,
        ["source_number", "epoch"],
        ["draw", "doc_id", "row_id"],
        "size",
        "offset",
    )

    block_start = col("block") * block_words
    piece_start = greatest("begin", block_start)
    block_ids = sequence(
        floor(col("begin") / block_words), floor((col("end") - 1) / block_words)
    )
    pieces = (
        doc_offsets.withColumn(
            "begin", col("epoch") * col("source_size") + col("offset")
        )
        .withColumn("end", least(col("begin") + col("size"), "quota"))
        .filter(col("begin") < col("end"))
        .withColumn("block", explode(block_ids))
        .join(
            _build_schedule(sources, slot_count, window_rows),
            ["source_number", "block"],
        )
        .select(
            "slot",
            (piece_start - block_start).alias("start"),
            "source_number",
            "row_id",
            "epoch",
            (piece_start - col("begin")).alias("first_word"),
            (least("end", block_start + block_words) - piece_start).alias("words"),
        )
    )
    return MixPlan(
        documents.select(
            "row_id", "doc_id", "doc_hash", "source", "size", "source_size", "target"
        ),
        pieces,
    )


def store_schedule(plan: MixPlan, path: str) -> MixPlan:
    """Write each slot's document word ranges to Parquet and return a plan backed by the written files.

    Reading the pieces ordered by ``slot`` and ``start`` maintains the target weights throughout.
    """
    pieces = plan.pieces.join(
        plan.documents.select("row_id", "doc_id", "source"), "row_id"
    )
    pieces.write.parquet(path)
    return plan._replace(
        pieces=pieces.sparkSession.read.schema(plan.pieces.schema).parquet(path)
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` selected by the plan, once per epoch that selects them, with their ids unchanged.

    If a source reaches its target mid-document, the text is truncated there and ``n_chars`` is updated if present.
    """
    selections = (
        plan.pieces.groupBy("row_id", "epoch")
        .agg(F.sum("words").cast("int").alias("words"))
        .join(plan.documents, "row_id")
        .select(struct("doc_id", "doc_hash").alias("key"), "words", "size")
    )
    join_key = struct("doc_id", xxhash64("source", lit(0), "text").alias("doc_hash"))
    distinct_docs = (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
            ),
        )
        .filter(col("copy") == 1)
    )

    words_with_whitespace = regexp_extract_all(
        "row.text", lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(F.slice(words_with_whitespace, 1, col("words")), "")
    truncated = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("words") < col("size"), truncated).otherwise(col("row"))
    return (
        distinct_docs.join(selections, "key")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, across all epochs, in a mix 1.5 times the size of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_mix(
        ensure_min_partitions(docs.select("doc_id", "source", "text")),
        assign_round_robin_weights(docs),
    )
    doc_usage = plan.pieces.groupBy("row_id").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return plan.documents.join(doc_usage, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        "first_slot",
    )
