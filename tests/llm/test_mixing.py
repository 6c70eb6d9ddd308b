"""Test source mixing: per-source targets, block sizes and even interleaving."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from linktally.llm import mixing
from tests.llm.corpus import documents, generate_text, split_words

# The sources have 10, 400, 100, 0 and 90 words, with weights 3, 1, 2, 3 and 1.
# With a 900-word budget, every source except "b" is capped at twice its size.
ROWS = [
    (1, generate_text(1, 10), None, "B"),
    (2, None, None, "B"),
    (3, " ", None, "é"),
    (None, generate_text(2, 90), None, None),
]
ROWS += [(4, generate_text(4, 50), None, "c")] * 2 + [
    (5, generate_text(5, 190), None, "b")
]
ROWS += [(10 + i, generate_text(i, 7), None, "b") for i in range(30)]
TARGETS = {"B": 20, "b": 500, "c": 200, "é": 0, None: 180}


def test_redistributes_excess_share_of_capped_sources(spark, folder):
    documents(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    actual = mixing.mix_sources(spark, folder).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in ROWS)
    assert {row.source: row.target for row in actual} == pytest.approx(TARGETS)
    assert {
        source: sum(row.taken for row in actual if row.source == source)
        for source in TARGETS
    } == TARGETS
    assert all(row.size <= row.taken <= 2 * row.size for row in actual)


def test_sampled_rows_match_word_targets_regardless_of_input_order(spark):
    results = []
    for rows in (ROWS, ROWS[::-1]):
        docs_df = documents(spark, rows)
        sampled_df = mixing.apply_mix(
            docs_df,
            mixing.plan_mix(
                docs_df, mixing.assign_round_robin_weights(docs_df), block_words=16
            ),
        )
        assert sampled_df.columns == docs_df.columns
        results.append(Counter(sampled_df.collect()))
    assert results[0] == results[1]
    word_counts = Counter(
        row.source for row in results[0].elements() for _ in split_words(row.text)
    )
    assert word_counts == +Counter(TARGETS)
    texts = {row[0]: row[1] for row in ROWS}
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in results[0]
    )


def test_every_schedule_prefix_approximates_source_weights(spark, many_partitions):
    rows = [(i, generate_text(i, 1 + i % 39), None, "abcd"[i % 4]) for i in range(624)]
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), ("c", 1.0)], "source string, weight double"
    )
    pieces = mixing.plan_mix(
        documents(spark, rows), weights_df, share=0.5, block_words=10
    ).pieces.toPandas()
    slots = pieces.groupby("slot").agg(
        words=("words", "sum"), source=("source_number", "max")
    )
    assert list(slots.index) == list(range(624)) and set(slots.words) == {10}
    for source, share in enumerate([5 / 8, 2 / 8, 1 / 8, 0]):
        assert (
            np.abs((slots.source == source).cumsum() - share * (slots.index + 1)).max()
            < 4
        )


def test_golden_ratio_stride_is_coprime_with_count():
    assert all(
        math.gcd(mixing.golden_ratio_stride(count), count) == 1
        for count in [*range(1, 200), 30030, 10**12]
    )


def test_targets_match_iterative_redistribution(spark, folder):
    rng = random.Random(0)
    sources = [*sorted(f"s{i}" for i in range(11)), None]
    rows = [
        (
            i,
            generate_text(i, rng.randint(1, 40)),
            None,
            sources[int(13 ** rng.random()) - 1],
        )
        for i in range(300)
    ]
    sizes = Counter(source for _, text, _, source in rows for _ in split_words(text))
    weights, targets = dict(zip(sources, [3, 1, 2] * 4)), {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                source
                for source in weights
                if weights[source] * words_per_weight > 2 * sizes[source]
            ]
        ):
            break
        targets |= {source: 2 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    targets |= {source: weight * words_per_weight for source, weight in weights.items()}

    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    actual = mixing.mix_sources(spark, folder).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )
    assert all(
        row.size == len(split_words(rows[row.doc_id][1])) and row.taken <= 2 * row.size
        for row in actual
    )


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert mixing.mix_sources(spark, folder).collect() == []
