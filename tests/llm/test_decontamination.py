"""Tests that decontamination detects injected benchmark items without flagging clean documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from linktally.llm import decontamination
from tests.llm.corpus import documents, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items):
    """Compute the similarity of every leak by checking each item at each offset of each document."""

    def get_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingle_counts = Counter(
        shingle for _, item in items for shingle in get_shingles(item.split())
    )
    docs = [(doc_id, text.split(), get_shingles(text.split())) for doc_id, text in rows]
    leaks = {}
    for item_id, item in items:
        weights = {
            shingle: round(1000 * math.log1p(len(items) / shingle_counts[shingle]))
            for shingle in get_shingles(item.split())
        }
        window_size = len(item.split()) + 2 * math.ceil(len(item.split()) / 4)
        for doc_id, words, doc_shingles in docs:
            if doc_shingles.isdisjoint(weights):
                continue
            windows = (
                get_shingles(words[start : start + window_size])
                for start in range(len(words))
            )
            max_overlap = max(
                sum(weights.get(shingle, 0) for shingle in window) for window in windows
            )
            if (similarity := max_overlap / sum(weights.values())) >= 0.8:
                leaks[doc_id, item_id] = similarity
    return leaks


@pytest.mark.parametrize("index_rows", [1_000_000, 300])
def test_detects_copies_of_any_length_at_any_offset(spark, index_rows):
    items = {
        length: generate_text(length, length)
        for length in [5, 8, 9, 13, 14, 19, 28, 29, 39, 59, 74, 300]
    }
    rows, expected = [], set()
    for length, item in items.items():
        for offset in range(16):
            prefix = generate_text(1000 + offset, offset, "north")
            suffix = generate_text(length, offset % 2 * 30, "north")
            rows.append(
                (len(rows), f"{prefix} {item.upper().replace(' ', ',\n')}. {suffix}")
            )
            expected.add((len(rows) - 1, length, offset, length, 1.0))
    rows += [(-i, generate_text(5000 + i, 200)) for i in range(1, 40)]
    benchmark = spark.createDataFrame(list(items.items()), BENCHMARK_SCHEMA)
    result = decontamination.find_leaks(
        documents(spark, rows), benchmark, index_rows=index_rows
    )
    assert set(result.collect()) == expected


def test_handles_edge_case_rows_edits_and_near_misses(spark, folder):
    item = generate_text(1, 54).split()
    instruction = generate_text(2, 30, "east")
    edited = [*item[:25], "other", *item[26:]]
    items = [(1, " ".join(item))] * 2 + [
        (2, None),
        (3, ""),
        (4, "la mi"),
        (None, generate_text(3, 20)),
    ]
    items += [(10 + i, f"{instruction} {generate_text(10 + i, 6)}") for i in range(20)]
    rows = [
        (1, None),
        (2, ""),
        (3, "la mi"),
        (4, " ".join(edited)),
        (5, " ".join(item[::-1])),
        (6, instruction),
    ]
    rows += [
        (7, f"{generate_text(7, 50_000)} {generate_text(1, 54)}"),
        (8, generate_text(3, 20)),
        (8, generate_text(3, 20)),
        (None, generate_text(1, 54)),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, BENCHMARK_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    result = decontamination.flag_contaminated(spark, folder).collect()
    assert len(result) == len(rows)
    flagged = {
        row.doc_id: (row.n_items, row.item_id, row.similarity)
        for row in result
        if row.contaminated
    }
    assert flagged == {
        3: (1, 4, 1.0),
        4: (1, 1, 0.9),
        7: (1, 1, 1.0),
        8: (1, None, 1.0),
        None: (1, 1, 1.0),
    }


def test_detects_edited_copies_regardless_of_index_batch_size(spark):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, rng.randint(35, 90))) for item_id in range(200)
    ]
    rows = []
    for item_id, item in items:
        words = item.split()
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = ["other"] * num_inserted
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(item_id, 10 + item_id % 20, "north"),
                        *words,
                        generate_text(item_id, 9, "east"),
                    ]
                ),
            )
        )
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    result, *batched_results = (
        sorted(decontamination.find_leaks(docs, benchmark, index_rows=limit).collect())
        for limit in (1_000_000, 8_000, 5_000)
    )
    assert batched_results == [result, result]
    assert all(row.doc_id == row.item_id for row in result) and len(result) == len(rows)


def assert_matches_brute_force(spark, rows, items):
    """Assert that exact and fingerprint search both match the brute-force reference, and return the leaks."""
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    exact_leaks, fingerprint_leaks = (
        {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
        for leaks in (
            decontamination.find_leaks(docs, benchmark, exact=exact)
            for exact in (True, False)
        )
    )
    assert fingerprint_leaks == exact_leaks == brute_force(rows, items)
    return exact_leaks


def test_detects_all_copies_with_middle_word_replaced(spark):
    items = [
        (item_id, generate_text(item_id, 29 + item_id % 17)) for item_id in range(340)
    ]
    rows = []
    for item_id, item in items:
        # These edits are synthetic test data.
        words = item.split()
        words[len(words) // 2] = "other"
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(item_id, item_id % 20, "north"),
                        *words,
                        generate_text(item_id, 9, "east"),
                    ]
                ),
            )
        )

    assert len(assert_matches_brute_force(spark, rows, items)) == len(rows)


def test_detects_copies_with_truncated_shared_instruction(spark):
    items = [
        (item_id, f"{generate_text(0, 40, 'east')} {generate_text(item_id, 20)}")
        for item_id in range(200)
    ]
    rows = [
        (item_id, " ".join([generate_text(item_id, 50, "north"), *item.split()[35:]]))
        for item_id, item in items
    ]

    assert len(assert_matches_brute_force(spark, rows, items)) == len(rows)


def test_match_window_allows_for_inserted_words(spark):
    items = [(length, generate_text(length, length)) for length in (29, 40)]
    rows = []
    for (length, item), num_inserted in zip(items, (2, 4)):
        # These edits are synthetic test data.
        words = item.split()
        words[length // 2 : length // 2] = ["other"] * num_inserted
        rows.append(
            (
                length,
                " ".join(
                    [
                        generate_text(1, 30, "north"),
                        *words,
                        generate_text(2, 30, "north"),
                    ]
                ),
            )
        )

    result = decontamination.find_leaks(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert sorted(result.collect()) == [
        (29, 29, 30, 31, 21 / 25),
        (40, 40, 30, 44, 32 / 36),
    ]


def test_scores_match_brute_force_with_deleted_inserted_and_repeated_words(spark):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.randint(10, 90))) for item_id in range(100)
    ]
    items += [
        (100, f"{generate_text(100, 8)} " * 4),
        (101, f"{items[0][1]} {generate_text(101, 5)}"),
    ]
    rows = []
    for _, item in items * 5:
        # These edits are synthetic test data.
        words = item.split()
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            count = rng.randint(0, 25)
            words[position : position + rng.randint(0, 2)] = rng.choice(
                [["other"] * count, words[:count]]
            )
        rows.append((len(rows), " ".join(words)))

    assert 0 < len(assert_matches_brute_force(spark, rows, items)) < len(rows)


@pytest.mark.parametrize("exact", [False, True])
def test_handles_short_unsegmented_and_tied_items(spark, folder, caplog, exact):
    # The benchmark items and documents are synthetic test data.
    question = "一辆火车每小时行驶六十公里，三个小时以后它一共行驶了多少公里？"
    items = [
        (1, question),
        (2, "Name the largest moon"),
        (3, "Xylophone"),
        (5, generate_text(1, 20)),
        (4, generate_text(1, 20)),
    ]
    rows = [
        (1, f"请看下面的题目{question}答案如下"),
        (2, "So, name the LARGEST moon!"),
        (3, "a xylophone"),
        (4, generate_text(1, 20)),
    ]
    rows += [
        (5, "name the largest planet, the moon"),
        (6, "xylophones"),
        (7, "火车每小时都有，一共三个小时。"),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*items, (6, "?!")], BENCHMARK_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    result = (
        decontamination.flag_contaminated(spark, folder, exact)
        .filter("contaminated")
        .drop("contaminated")
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, 1.0),
        (2, 1, 2, 1.0),
        (3, 1, 3, 1.0),
        (4, 2, 4, 1.0),
    ]
    assert "1 benchmark items have no word" in caplog.text


def test_simhash_matches_bitwise_majority_and_codegen_fits_jit_limit(spark, capsys):
    words = generate_text(1, 80).split()
    sizes = decontamination.SIMHASH_SIZES
    hashes = [
        row[0]
        for row in spark.createDataFrame(zip(words), "word string")
        .select(xxhash64("word"))
        .collect()
    ]
    words_df = spark.createDataFrame([(words,)], "words array<string>")
    offsets = explode(sequence(lit(0), lit(17)))
    windows = decontamination.with_fingerprints(
        words_df, offsets, [*decontamination.VERBATIM_SIZES, *sizes]
    )

    for row in windows.collect():
        for size in sizes:
            bit_counts = [
                sum(value >> bit & 1 for value in hashes[row.place : row.place + size])
                for bit in range(64)
            ]
            expected = sum(
                (2 * count > size) << bit for bit, count in enumerate(bit_counts)
            )
            assert row[f"fingerprint_{size}"] % 2**64 == expected
    windows.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_empty_corpus_has_no_leaks(spark):
    benchmark = spark.createDataFrame([(1, generate_text(1, 30))], BENCHMARK_SCHEMA)
    assert decontamination.find_leaks(documents(spark, []), benchmark).collect() == []


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [(1, generate_text(1, 30)), (None, None)])
    clean_docs = decontamination.drop_contaminated(
        docs, spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert set(clean_docs.collect()) == set(docs.collect())
