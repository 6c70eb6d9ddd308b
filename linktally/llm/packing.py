"""Pack a corpus into training sequences that need no padding and never span documents (Pouransari et al., 2024).

Each document is split by the binary decomposition of its token count, longest piece first, and each piece becomes a
sequence. Sequences are bucketed by length, and a batch takes a fixed number of tokens from a single bucket.

Tokenizing, splitting and writing the buckets is a single pass with no shuffle. Only assigning sequence ids needs one,
and each epoch's batches can be built from the stored buckets with a new seed without tokenizing again.
"""

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    crc32,
    desc,
    expr,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from linktally.llm.text_arrays import binary_column, lengths_to_offsets
from linktally.llm.tokenizing import PieceCache, PieceTokenizer
from linktally.operators.partitioning import number_rows, ensure_min_partitions
from linktally.sources.storage import escape_glob, scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAX_LENGTH = 4096
BATCH_TOKENS = 2**19
PIECES = "doc_id bigint, text_hash bigint, doc_tokens bigint, start bigint, ids binary, length bigint"


def split_power_of_two_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split token counts into powers of two and return each piece's document index and length, in document order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(lengths, len(token_counts)), piece_counts.ravel()
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = END_ID,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the token ids into pieces of power-of-two length.

    Returns one row per piece: ``doc_id``, ``text_hash`` (to distinguish rows sharing an id), ``doc_tokens``, ``start``
    (the token offset in the document), ``ids`` as little-endian uint32 values, and ``length``.

    A null or empty text yields one piece containing only ``end_id``. A long text yields as many ``max_length`` pieces
    as fit. Duplicate rows and rows with a null id each count as a document. Other columns are ignored, and empty input
    produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest length must be a power of two")
    tokenizer = PieceTokenizer(docs.sparkSession, tokenizer_path)
    # Each Python worker loads a broadcast once, so its copy acts as a cache that persists across that worker's tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = worker_state.value.setdefault("memory", PieceCache())
        for batch, token_ids, token_counts in tokenizer.encode_batches(
            batches, end_id, cache
        ):
            doc_indices, lengths = split_power_of_two_lengths(token_counts, max_length)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "text_hash": batch["text_hash"].take(doc_indices),
                    "doc_tokens": token_counts[doc_indices],
                    "start": offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_indices],
                    "ids": binary_column(token_ids, offsets),
                    "length": lengths,
                }
            )

    text_hash = xxhash64("text").alias("text_hash")
    text = make_valid_utf8("text").alias("text")
    return docs.select(col("doc_id").cast("bigint"), text_hash, text).mapInArrow(
        tokenize_and_split, PIECES
    )


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored pieces. Filters on ``length`` benefit from partition pruning."""
    return spark.read.schema(PIECES).parquet(escape_glob(path))


def store_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write pieces to a new directory, partitioned by ``length``, and return a DataFrame over the written files."""
    pieces.write.partitionBy("length").parquet(path, compression="zstd")
    return read_buckets(pieces.sparkSession, path)


def assign_sequence_ids(
    pieces: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Sort pieces by bucket, longest first, shuffle each bucket, and add a zero-based ``sequence_id`` and ``batch``.

    Batches are numbered per bucket, and ``bucket_batches`` is the bucket's batch count. Every batch except a bucket's
    last holds ``batch_tokens`` tokens, or one sequence if that is longer. The order depends on the seed and the rows,
    not on their partitioning; pieces of duplicate rows tie and end up adjacent. All columns pass through the sort, so
    drop ``ids`` first if only the plan is needed.
    """
    key_cols = ["doc_id", "text_hash", "start"]
    # Break ties on the input partition id so that identical pieces can spread over several range partitions.
    sort_keys = [desc("length"), xxhash64(lit(seed), *key_cols), *key_cols, "origin"]
    sequences, _ = number_rows(
        pieces.withColumn("origin", spark_partition_id()), sort_keys, "sequence_id"
    )

    # Safe to collect: there is only one row per power of two.
    bucket_sizes = dict(
        sorted(sequences.groupBy("length").count().collect(), reverse=True)
    )
    lengths = lit(list(bucket_sizes)).cast("array<bigint>")
    bucket_offset, bucket_size = (
        map_from_arrays(lengths, lit(values).cast("array<bigint>"))[col("length")]
        for values in (
            list(accumulate(bucket_sizes.values(), initial=0))[:-1],
            list(bucket_sizes.values()),
        )
    )
    batch_size = greatest(floor(batch_tokens / col("length")), lit(1))
    batch_id = floor((col("sequence_id") - bucket_offset) / batch_size)
    return sequences.drop("origin").withColumns(
        {"batch": batch_id, "bucket_batches": ceil(bucket_size / batch_size)}
    )


def build_training_batches(
    pieces: DataFrame,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
    short_first: float = 0.0,
) -> DataFrame:
    """Group pieces into batches sorted in training order. Each piece belongs to exactly one batch.

    Returns one row per batch: ``progress`` (between 0 and 1), ``length``, ``batch``, the ``doc_ids`` and ``starts`` of
    its sequences, and their concatenated ``ids``, which form a matrix with ``length`` columns. A row holds at most
    ``batch_tokens`` tokens, or one sequence. Ties on ``progress`` sort the shorter length first. Other columns are
    ignored, and empty input produces empty output.

    Each bucket's batches are spread evenly over the run. A positive ``short_first`` adds a length curriculum: the odds
    of a batch's progress are multiplied by ``(length / MAX_LENGTH) ** short_first``, so short sequences come earlier.
    """
    sequences = assign_sequence_ids(
        pieces.select("doc_id", "text_hash", "start", "ids", "length"),
        batch_tokens,
        seed,
    )
    weighted_position = (col("batch") + 0.5) * F.pow(
        col("length") / MAX_LENGTH, short_first
    )
    progress = weighted_position / (
        weighted_position + col("bucket_batches") - col("batch") - 0.5
    )
    batch_members = sort_array(collect_list(struct("sequence_id", "doc_id", "start")))
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY sequence_id)")
    # Range partition on the grouping keys so that one shuffle serves both the aggregation and the global sort.
    batch_keys = ["progress", "length", "batch"]
    return (
        sequences.withColumn("progress", progress)
        .repartitionByRange(*batch_keys)
        .groupBy(*batch_keys)
        .agg(batch_members.alias("members"), token_ids.alias("ids"))
        .sortWithinPartitions(*batch_keys)
        .select(
            *batch_keys,
            col("members.doc_id").alias("doc_ids"),
            col("members.start").alias("starts"),
            "ids",
        )
    )


def export_training_batches(
    spark: SparkSession,
    buckets_dir: str,
    output_dir: str,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
    short_first: float = 0.0,
) -> DataFrame:
    """Build one epoch's batches from the stored buckets and write them with file names and rows in training order.

    ``output_dir`` must not exist yet. Returns batch and token counts per length, computed from the written files.
    """
    batches = build_training_batches(
        read_buckets(spark, buckets_dir), batch_tokens, seed, short_first
    )
    batches.write.parquet(output_dir, compression="zstd")
    stored = spark.read.schema(batches.schema).parquet(escape_glob(output_dir))
    token_count = F.sum(array_size("starts") * col("length"))
    return (
        stored.groupBy("length")
        .agg(count("*").alias("batches"), token_count.alias("tokens"))
        .orderBy("length")
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as length-bucketed sequences of up to 4096 tokens, and list each piece with its checksum.

    ``tokenizer_dir`` contains the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    pieces = decompose_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    stored = store_buckets(pieces, output_dir or scratch_dir(spark, "buckets"))
    sequences = assign_sequence_ids(
        stored.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    # Each sequence holds exactly one piece, so the offset is always 0.
    offset = lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )
