"""Tokenize a corpus into compact binary files, and read them back.

Token ids are replaced by their frequency rank in the corpus, so that most fit in one byte. The ranks are stored in the
Stream VByte layout (Lemire et al., 2018): one control byte gives the byte lengths of four values, and control and data
bytes are stored separately. Decoding takes two table lookups: control byte to byte positions, and rank to id.

Ranks are known only after the whole corpus is tokenized, so the raw ids are staged in a scratch table. They are then
counted, range-partitioned, sorted, and encoded on write.

A token directory contains two Parquet tables, so that Spark can commit them safely on any file system:

- ``ranks``: ``(rank, token_id, count)`` for every id in the vocabulary.
- ``tokens``: ``(doc_id, n_tokens, control, data, file, start_in_file)``, sorted by ``doc_id`` within and across files.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from linktally.functions.matrices import sum_over_batches
from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from linktally.llm.tokenizing import PieceCache, PieceTokenizer
from linktally.operators.partitioning import ensure_min_partitions
from linktally.sources.storage import escape_glob, scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS = "rank int, token_id int, count bigint"
TOKENS = "doc_id bigint, n_tokens bigint, control binary, data binary, file int, start_in_file bigint"
PLAIN_IDS = "doc_id bigint, text_hash bigint, ids binary"
TOKENS_PER_FILE = 200_000_000
SLICE_BYTES = 1 << 20

# Maps each control byte to a mask of the stored bytes among the 16 bytes of four little-endian 32-bit values.
_STORED_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
STORED_BYTES = (np.arange(4) < _STORED_LENGTHS[:, :, None]).reshape(256, 16)
GROUP_BYTES = _STORED_LENGTHS.sum(axis=1)


def encode_values(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode documents of ``counts`` values as control and data bytes, zero-padding each to a multiple of 4 values."""
    groups = lengths_to_offsets((counts + 3) // 4)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(np.cumsum(counts), -counts % 4), 0
    )
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8).compress(STORED_BYTES.take(control, axis=0).ravel())
    return binary_column(control, groups), binary_column(
        data, lengths_to_offsets(GROUP_BYTES[control])[groups]
    )


def decode_values(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by :func:`encode_values`."""
    control_bytes, groups = flatten_bytes(control)
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[np.flatnonzero(STORED_BYTES.take(control_bytes, axis=0))] = flatten_bytes(
        data
    )[0]
    return np.delete(
        padded.view("<u4"), concat_ranges(4 * groups[:-1] + counts, -counts % 4)
    )


def _stage_raw_token_ids(
    docs: DataFrame, tokenizer: PieceTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize all texts into a scratch table with schema :data:`PLAIN_IDS`, then destroy the tokenizer broadcast."""
    spark = docs.sparkSession
    # Each Python worker loads a broadcast once, so state stored in its copy persists across that worker's tasks.
    worker_state = spark.sparkContext.broadcast({})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_state.value.setdefault("memory", PieceCache())
        for batch, ids, counts in tokenizer.encode_batches(batches, end_id, cache):
            packed = binary_column(ids.astype(id_type), lengths_to_offsets(counts))
            yield batch.drop_columns("text").append_column("ids", packed)

    text_hash = xxhash64("text").alias("text_hash")
    text = make_valid_utf8("text").alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text_hash, text)
    path = scratch_dir(spark, "ids")
    texts.mapInArrow(tokenize, PLAIN_IDS).write.parquet(path, compression="zstd")
    worker_state.destroy()
    tokenizer.tokenizer.destroy()
    return spark.read.schema(PLAIN_IDS).parquet(escape_glob(path))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    n_files: int | None = None,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new token directory in ascending ``doc_id`` order.

    The ids match tokenizing the whole text without special tokens. Texts are read once and never shuffled. Only their
    ids are shuffled, into ``n_files`` files. The default is one file per shuffle partition, or more if files would
    exceed about 200 million tokens.

    A null or empty text produces only ``end_id``. A null ``doc_id`` sorts first. Rows that share an id, including exact
    duplicates, are all written, ordered by text hash. Other columns are ignored, and empty input gives an empty table.
    """
    spark = docs.sparkSession
    tokenizer = PieceTokenizer(spark, tokenizer_path)
    vocab_size = max(len(tokenizer.token_bytes), end_id + 1)
    id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    staged_ids = _stage_raw_token_ids(docs, tokenizer, end_id, id_type)

    def count_ids(ids: pa.Array) -> np.ndarray:
        slices = slice_batches([pa.record_batch({"ids": ids})], "ids", SLICE_BYTES)
        return sum(
            np.bincount(
                flatten_bytes(part["ids"])[0].view(id_type), minlength=vocab_size
            )
            for part in slices
        )

    # The driver receives only one count per vocabulary id.
    counts = sum_over_batches(
        staged_ids.select("ids"), count_ids, (vocab_size,)
    ).astype(np.int64)
    rank_to_id = np.argsort(-counts, kind="stable").astype(np.int32)
    id_to_rank = np.argsort(rank_to_id).astype("<u4")
    ranks = {
        "rank": np.arange(vocab_size, dtype=np.int32),
        "token_id": rank_to_id,
        "count": counts[rank_to_id],
    }
    spark.createDataFrame(pa.table(ranks), RANKS).coalesce(1).write.parquet(
        f"{path}/ranks"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "ids", SLICE_BYTES):
            ids, offsets = flatten_bytes(batch["ids"])
            starts = tokens_written + offsets // id_type.itemsize
            n_tokens = np.diff(starts)
            tokens_written = starts[-1]
            control, data = encode_values(id_to_rank.take(ids.view(id_type)), n_tokens)
            encoded = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "control": control,
                "data": data,
            }
            yield pa.record_batch(
                {**encoded, "file": batch["file"], "start_in_file": starts[:-1]}
            )

    n_files = n_files or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(counts.sum()) // TOKENS_PER_FILE,
    )
    # Including the source partition id lets even identical rows spread across several files.
    sort_keys = ["doc_id", "text_hash", "origin"]
    (
        staged_ids.withColumn("origin", spark_partition_id())
        .repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids", spark_partition_id().alias("file"))
        .mapInArrow(encode_partition, TOKENS)
        .write.parquet(f"{path}/tokens", compression="zstd")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all preceding documents, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.schema(RANKS).parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")
    tokens = spark.read.schema(TOKENS).parquet(f"{path}/tokens")

    # Collecting one count per file is safe, since the driver already holds the file listing.
    sizes = dict(tokens.groupBy("file").sum("n_tokens").collect())
    file_starts = lengths_to_offsets(
        [sizes.get(file, 0) for file in range(max(sizes, default=0))]
    )

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", SLICE_BYTES):
            n_tokens = batch["n_tokens"].to_numpy()
            ids = rank_to_id.take(
                decode_values(batch["control"], batch["data"], n_tokens)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": file_starts[batch["file"].to_numpy()]
                    + batch["start_in_file"].to_numpy(),
                    "n_tokens": n_tokens,
                    "ids": binary_column(ids, lengths_to_offsets(n_tokens)),
                }
            )

    return tokens.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token directory, read it back, and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` contains the byte-level vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or scratch_dir(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids and return each document's offset, token count and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return export_tokens(
        ensure_min_partitions(docs.select("doc_id", "text")), output_dir
    )
