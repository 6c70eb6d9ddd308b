"""Test that packing emits every token exactly once, in sequences with power-of-two lengths."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linktally.llm import packing, tokenizing
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u0301\u0338!.,;<=>|_*#-éİΣß🙂語",
    "'s",
    "'",
    "The",
    "word",
    "42",
    "e",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "\u1112\u1161",
    "ж",
    "\u0958",
    "\u2014",
    "\U00020000",
]


def vocabulary_path(name=packing.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, max_length):
    """Yield ``(doc_id, doc_tokens, start, length, ids)`` per piece, greedily taking the largest power of two that fits."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(2 ** ((len(ids) - start).bit_length() - 1), max_length)
            yield doc_id, len(ids), start, length, np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered_bytes", [2000, 10**9])
def test_cached_piece_encoding_matches_full_text_encoding(
    spark, monkeypatch, name, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += (
        [generate_text(i, 50) for i in range(300)]
        + [None] * 100
        + texts[:100]
        + texts[:100]
    )
    tokenizer = tokenizing.PieceTokenizer(spark, vocabulary_path(name))
    slices = tokenizer.encode_batches(
        pa.table({"text": texts}).to_batches(100), end_id=2
    )

    actual = [
        text_ids.tolist()
        for _, ids, counts in slices
        for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert tokenizer.is_separable
    assert actual == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_cache_persists_across_tasks_stays_bounded_and_retains_hot_pieces(
    spark, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    tokenizer = tokenizing.PieceTokenizer(spark, vocabulary_path())
    cache = tokenizing.PieceCache()
    encode_spy = Mock(wraps=tokenizer.encode)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path())
    monkeypatch.setattr(tokenizer, "encode", encode_spy)
    for task in range(40):
        text = "the usual words " + " ".join(f"rare{task}x{i}" for i in range(10))
        ((_, ids, _),) = tokenizer.encode_batches(
            [pa.record_batch({"text": [text]})], 2, cache
        )
        assert ids.tolist() == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]
        assert sum(column.nbytes for column in cache.entries[:2]) < 3000
    assert [len(call.args[0]) for call in encode_spy.call_args_list] == [13] + [10] * 39


def test_edge_case_rows_round_trip_through_length_buckets(
    spark, folder, many_partitions
):
    rows = [(i, generate_text(i, i)) for i in range(60)]
    rows += [
        (70, None),
        (71, ""),
        (None, "no id"),
        (72, generate_text(1, 20_000)),
        (73, "one id"),
        (73, "two texts"),
    ]
    rows += [(74, "a repeated row")] * 50
    buckets_df = packing.store_buckets(
        packing.decompose_documents(
            documents(spark, rows), vocabulary_path(), max_length=64
        ),
        folder,
    )
    sequences = packing.assign_sequence_ids(buckets_df, batch_tokens=128).collect()

    actual = [
        (row.doc_id, row.doc_tokens, row.start, row.length, bytes(row.ids))
        for row in sequences
    ]
    assert Counter(actual) == Counter(reference_pieces(rows, 64))
    assert {bucket.name for bucket in Path(folder).glob("length=*")} == {
        f"length={2**exponent}" for exponent in range(7)
    }
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [-row.length for row in sequences] == sorted(
        -row.length for row in sequences
    )
    for length, count in Counter(row.length for row in sequences).items():
        batch_ids = [row.batch for row in sequences if row.length == length]
        assert batch_ids == [position * length // 128 for position in range(count)]

    assert (
        packing.assign_sequence_ids(
            buckets_df.repartition(5), batch_tokens=128
        ).collect()
        == sequences
    )
    assert (
        packing.assign_sequence_ids(buckets_df, batch_tokens=128, seed=1).collect()
        != sequences
    )


@pytest.mark.parametrize("short_first", [0.0, 1.0])
def test_exported_batches_contain_every_piece_once_in_training_order(
    spark, folder, many_partitions, short_first
):
    rows = [
        *((i, generate_text(i, i)) for i in range(150)),
        (200, None),
        (None, "no id"),
    ]
    rows += [(201, "a repeated row")] * 20
    pieces_df = packing.decompose_documents(
        documents(spark, rows), vocabulary_path(), max_length=32
    )
    packing.store_buckets(
        pieces_df.withColumn("progress", lit("clashing")), f"{folder}/buckets"
    )
    report_df = packing.export_training_batches(
        spark, f"{folder}/buckets", f"{folder}/epoch", 64, short_first=short_first
    )
    batches = [
        row
        for file in sorted(Path(folder, "epoch").glob("part-*"))
        for row in pq.read_table(file).to_pylist()
    ]

    actual = Counter()
    for batch in batches:
        token_matrix = np.frombuffer(batch["ids"], "<u4").reshape(-1, batch["length"])
        assert token_matrix.size <= 64
        actual.update(
            zip(
                batch["doc_ids"], batch["starts"], map(bytes, token_matrix), strict=True
            )
        )
    assert actual == Counter(
        (doc_id, start, ids) for doc_id, _, start, _, ids in reference_pieces(rows, 32)
    )
    assert sum(row.tokens for row in report_df.collect()) == sum(
        len(batch["ids"]) // 4 for batch in batches
    )

    progress = [batch["progress"] for batch in batches]
    assert progress == sorted(progress) and 0 < progress[0] and progress[-1] < 1
    mean_positions = []
    for length in (4, 32):
        positions, batch_ids = zip(
            *(
                (i, batch["batch"])
                for i, batch in enumerate(batches)
                if batch["length"] == length
            )
        )
        assert list(batch_ids) == list(range(len(batch_ids)))
        mean_positions.append(np.mean(positions) / len(batches))
    assert (
        mean_positions[0] + 0.2 < mean_positions[1]
        if short_first
        else np.allclose(mean_positions, 0.5, atol=0.05)
    )


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert packing.pack_documents(spark, folder, f"{folder}/buckets").collect() == []
    assert (
        packing.export_training_batches(
            spark, f"{folder}/buckets", f"{folder}/epoch"
        ).collect()
        == []
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose_documents(
            documents(spark, []), vocabulary_path(), max_length=3000
        )


def test_sample_documents_match_reference_tokenizer(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (*piece, zlib.crc32(ids), 0)
        for *piece, ids in reference_pieces(zip(docs["doc_id"], docs["text"]), 4096)
    ]
    packed_df = packing.pack_documents(spark, small_dir)
    pieces = packed_df.select(
        "doc_id", "doc_tokens", "start", "length", "ids_crc32", "offset"
    ).collect()
    assert sorted(pieces) == sorted(expected)
