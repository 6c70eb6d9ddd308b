"""Deduplicate exact substrings across a corpus, using fixed-size blocks as anchors.

A duplicate span of ``window`` words always covers a full block of half that length in the earlier text, regardless of
block alignment. It is therefore enough to index the non-overlapping blocks, probe the index with every block-length
rolling window, and extend the hits.

Documents are shuffled once, into shards. Later shuffles exchange only short hashes between shards and index buckets,
packed into one message per shard and bucket. Hashes are deduplicated within each shard to limit skew: a passage shared
by a third of the corpus adds only one entry per shard to its bucket, and occurrences are never compared pairwise.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    trim,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from linktally.llm.text_arrays import Words, binary_column, flatten_bytes

WINDOW_WORDS = 20
SHARD_BYTES = 6 << 20
BYTES_PER_ROW = 64

MESSAGES = "address int, sender int, records binary"
CLEANED = "doc_id bigint, text binary, n_words bigint, n_removed bigint, repeats array<struct<start:bigint,end:bigint>>"

# An anchor is a 30-bit hash plus two low flag bits. A collision only causes an unnecessary extension.
IS_BLOCK = 1
OCCURS_AGAIN = 2
ANCHOR_BITS = 0xFFFFFFFC
# 128-bit digest of an extended window: the prefix selects the bucket, and only the remainder is shuffled.
DIGEST = np.dtype([("route", "<u4"), ("rest", "V12")])
EXTENSION = np.dtype([("digest", "V12"), ("doc_id", "<i8"), ("start", "<u4")])

LAST_ID = 2**63 - 1


def _pack_messages(records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
    """Group records by destination address and pack each group into one message."""
    order = np.argsort(addresses, kind="stable")
    targets, offsets = np.unique(addresses[order], return_index=True)
    packed = binary_column(records[order], np.append(offsets, len(order)))
    return pa.table(
        {
            "address": targets.astype(np.int32),
            "sender": np.full(len(targets), sender, np.int32),
            "records": packed,
        }
    )


def _unpack_messages(
    messages: pa.Table, record_type: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all messages and the sender of each record."""
    payload, offsets = flatten_bytes(messages["records"])
    records = payload.view(record_type)
    return records, np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // records.itemsize
    )


def _first_occurrence_mask(digests: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of each digest."""
    codes = (
        binary_column(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` selecting the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a span of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Duplicates are
    detected on the original input, so the first occurrence is always kept. Spans are compared by 128-bit digest.

    Returns one row per input row: ``doc_id``, ``text`` with duplicates removed and otherwise unchanged, ``n_words``,
    ``n_removed``, and ``repeats``, the maximal ranges of removed word indices (end exclusive).

    A null text has no words and stays null. A null ``doc_id`` sorts last. Rows that share an id are ordered by
    checksum, and identical rows are deduplicated against each other. Other columns are ignored, and empty input gives
    empty output. A task holds about ``shard_bytes`` of text at a time, or all copies of one row if that is larger.
    """
    block_size = (window + 1) // 2
    (size,) = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + BYTES_PER_ROW)
    ).first()
    shard_count = max(
        math.ceil((size or 0) / shard_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = [
        ("doc_id", "ascending"),
        ("checksum", "ascending"),
        ("text", "ascending"),
    ]

    def compute_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling window's start index and a 64-bit key: bucket in the high half, anchor in the low."""
        starts = words.window_starts(block_size)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.phrases(starts, starts + block_size)),
            np.uint64,
            len(starts),
        )
        return starts, ((hashes >> 32) % shard_count) << 32 | hashes & ANCHOR_BITS

    def emit_anchors(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        starts, anchors = compute_anchors(words)
        distinct_anchors, counts = np.unique(anchors, return_counts=True)
        records = distinct_anchors.astype("<u4")
        records[counts > 1] |= OCCURS_AGAIN
        block_anchors = anchors[
            np.searchsorted(starts, words.window_starts(block_size, stride=block_size))
        ]
        records[np.searchsorted(distinct_anchors, block_anchors)] |= IS_BLOCK
        return _pack_messages(records, distinct_anchors >> 32, key[0].as_py())

    def probe_index(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        """Emit each indexed block anchor that occurs more than once to every shard containing it."""
        records, senders = _unpack_messages(messages, "<u4")
        anchors = records & ANCHOR_BITS
        _, codes = np.unique(anchors, return_inverse=True)
        is_indexed = np.bincount(codes, records & IS_BLOCK) > 0
        is_repeated = np.bincount(codes, 1 + (records & OCCURS_AGAIN)) > 1
        is_hit = (is_indexed & is_repeated)[codes]
        return _pack_messages(anchors[is_hit], senders[is_hit], key[0].as_py())

    def extend_hits(
        key: tuple[pa.Scalar, ...], shard: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Extend each hit to ``window`` words, for every possible alignment of a block within a window."""
        shard_id = key[0].as_py()
        shard = shard.sort_by(sort_keys)
        words = Words.of(shard["text"])
        starts, anchors = compute_anchors(words)
        hit_anchors, buckets = _unpack_messages(messages, "<u4")
        is_hit = pc.is_in(
            pa.array(anchors), pa.array(buckets.astype(np.uint64) << 32 | hit_anchors)
        )
        hits = starts[is_hit.to_numpy(zero_copy_only=False)]

        windows = words.window_starts(window)
        windows = windows[
            _range_coverage_mask(
                np.maximum(hits - block_size + 1, 0), hits + 1, words.firsts[-1]
            )[windows]
        ]
        digests = np.fromiter(
            map(xxh3_128_digest, words.phrases(windows, windows + window)),
            "V16",
            len(windows),
        )
        records = np.empty(len(windows), EXTENSION)
        records["digest"], records["start"] = digests.view(DIGEST)["rest"], windows
        doc_ids = shard["doc_id"].fill_null(LAST_ID).to_numpy()
        records["doc_id"] = doc_ids[
            np.searchsorted(words.firsts, windows, side="right") - 1
        ]

        # Duplicates within the shard need no global check. Route them through a negative address unique to this shard.
        is_first = _first_occurrence_mask(digests)
        local_duplicates = records["start"][~is_first]
        return pa.concat_tables(
            [
                _pack_messages(
                    records[is_first],
                    digests.view(DIGEST)["route"][is_first] % shard_count,
                    shard_id,
                ),
                _pack_messages(
                    local_duplicates,
                    np.full(len(local_duplicates), -1 - shard_id),
                    shard_id,
                ),
            ]
        )

    def find_duplicate_windows(
        key: tuple[pa.Scalar, ...], messages: pa.Table
    ) -> pa.Table:
        """Emit all but the earliest extended window for each digest."""
        bucket = key[0].as_py()
        if bucket < 0:
            return _pack_messages(*_unpack_messages(messages, "<u4"), bucket)
        records, senders = _unpack_messages(messages, EXTENSION)
        order = np.lexsort((senders, records["doc_id"]))
        duplicate_idx = np.sort(
            order[~_first_occurrence_mask(records["digest"][order])]
        )
        return _pack_messages(
            records["start"][duplicate_idx], senders[duplicate_idx], bucket
        )

    def deduplicate_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge overlapping duplicate windows into maximal spans and remove each with its leading whitespace."""
        shard = shard.sort_by(sort_keys)
        words = Words.of(shard["text"])
        starts = _unpack_messages(messages, "<u4")[0].astype(np.int64)
        is_removed = _range_coverage_mask(starts, starts + window, words.firsts[-1])

        texts = shard["text"].to_pylist()
        repeats = [[] for _ in texts]
        for row in np.unique(np.searchsorted(words.firsts, starts, side="right") - 1):
            doc_slice = slice(words.firsts[row], words.firsts[row + 1])
            edges = np.flatnonzero(
                np.diff(is_removed[doc_slice], prepend=False, append=False)
            )
            split_offsets = [
                0,
                *np.append(0, words.ends[doc_slice])[edges],
                len(texts[row]),
            ]
            texts[row] = b"".join(
                [texts[row][start:end] for start, end in pairwise(split_offsets)][::2]
            )
            repeats[row] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": pa.array(texts, pa.binary()),
                "n_words": words.counts,
                "n_removed": pa.array(
                    [sum(end - start for start, end in spans) for spans in repeats],
                    pa.int64(),
                ),
                "repeats": pa.array(
                    repeats,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
            }
        )

    # Shard by checksum range so that rows with the same id, or a null id, spread across shards and stay ordered.
    # All three passes over the shards reuse the same shuffle files.
    doc_id = col("doc_id").cast("bigint")
    checksum = crc32(concat_ws(" ", doc_id, "text"))
    shards = docs.select(
        doc_id,
        col("text").cast("binary"),
        checksum.alias("checksum"),
        shiftright(checksum * shard_count, 32).cast("int").alias("shard"),
    ).groupBy("shard")

    hits = (
        shards.applyInArrow(emit_anchors, MESSAGES)
        .groupBy("address")
        .applyInArrow(probe_index, MESSAGES)
    )
    extensions = shards.cogroup(hits.groupBy("address")).applyInArrow(
        extend_hits, MESSAGES
    )
    duplicates = extensions.groupBy("address").applyInArrow(
        find_duplicate_windows, MESSAGES
    )
    cleaned = shards.cogroup(duplicates.groupBy("address")).applyInArrow(
        deduplicate_shard, CLEANED
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word spans and return each document's word counts and a digest of the remaining words."""
    cleaned = remove_duplicate_spans(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
