"""Test substring deduplication against a brute-force reference that tracks every sliding window."""

import hashlib
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from linktally.llm.substring_dedup import deduplicate_substrings, remove_duplicate_spans
from tests.llm.corpus import documents, generate_text, split_words


def reading_order(row):
    return (
        row[0] is None,
        row[0],
        zlib.crc32(" ".join(str(value) for value in row if value is not None).encode()),
    )


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=reading_order):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window):
    actual = remove_duplicate_spans(documents(spark, rows), window).collect()
    summary = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in actual
    )
    assert summary == Counter(brute_force_dedup(rows, window))
    return {row.doc_id: row for row in actual}


@pytest.mark.parametrize("window", [7, 20])
def test_removes_duplicates_at_every_alignment_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (i - 20, " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 90))))
        for i in range(150)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_edge_case_rows_and_duplicates_of_exact_window_length(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "again " * 50),
        (5, generate_text(5, 60_000)),
        (None, generate_text(5, 30)),
    ]
    rows += [(6, generate_text(6, 25))] * 2 + [
        (7, generate_text(6, 19)),
        (8, f"First\nline {generate_text(6, 25)}\n\nlast line "),
    ]
    for offset in range(11):
        passage = generate_text(100 + offset, 20)
        rows += [
            (100 + offset, f"{generate_text(200 + offset, offset)} {passage}"),
            (300 + offset, f"x {passage} y"),
        ]
    rows_by_id = assert_matches_brute_force(spark, rows, 20)
    assert (rows_by_id[1].text, rows_by_id[3].text, rows_by_id[4].text) == (
        None,
        " \t\n",
        "again ",
    )
    assert rows_by_id[8].text == "First\nline\n\nlast line " and rows_by_id[
        8
    ].repeats == [(2, 27)]
    assert rows_by_id[7].n_removed == 0 and all(
        rows_by_id[300 + offset].text == "x y" for offset in range(11)
    )


def test_duplicate_and_null_ids_do_not_skew_partitions(spark, many_partitions):
    rows = [
        ([None, 7, i][i % 3], f"{generate_text(i, 5)} {generate_text(i % 50, 30)}")
        for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, 20)
    deduplicated_df = remove_duplicate_spans(documents(spark, rows)).withColumn(
        "task", spark_partition_id()
    )
    partition_counts_df = deduplicated_df.groupBy("doc_id", "task").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 50


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(zip(docs["doc_id"], docs["text"]), 20)
    digests = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    assert sorted(deduplicate_substrings(spark, small_dir).collect()) == digests
