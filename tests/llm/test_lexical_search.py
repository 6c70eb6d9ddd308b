"""Test BM25 search against a brute-force reference that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linktally.llm import lexical_search
from linktally.llm.lexical_search import (
    Bm25,
    PostingList,
    Segment,
    Statistics,
    search_documents,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents

QUERY_SCHEMA = "query_id bigint, text string"


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def brute_force(rows, queries, k, k1=12, b=25):
    term_freqs = [(doc_id, Counter(extract_terms(text))) for doc_id, text in rows]
    doc_count = sum(bool(tf) for _, tf in term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    for query_id, query in set(queries):
        scored = []
        for doc_id, tf in term_freqs:
            length_norm = k1 * (100 - b + b * tf.total() * doc_count // total_terms)
            score = sum(
                math.floor(
                    1000 * math.log((2 * doc_count + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
                for term in extract_terms(query)
                if term in tf
            )
            scored += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        for rank, (score, is_null_id, doc_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, None if is_null_id else doc_id, -score


def skewed_text(rng, num_words):
    return " ".join(f"W{int(3000 ** rng.random())}" for _ in range(num_words))


@pytest.mark.parametrize(
    ("short_share", "bm25", "block_bytes"),
    [(0.05, Bm25(), 2500), (0, Bm25(20, 100), 10**6), (1, Bm25(0, 0), 10**6)],
)
def test_ties_and_edge_cases_across_slices_and_blocks(
    spark, setting, monkeypatch, short_share, bm25, block_bytes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 1000)
    monkeypatch.setattr(lexical_search, "STRIDE", 7)
    monkeypatch.setattr(lexical_search, "TASKS_PER_MERGE", 2)
    rng = random.Random(0)
    rows = [(i, skewed_text(rng, rng.randint(1, 60))) for i in range(400)]
    rows += [(2000 - i, "tied TEXT") for i in range(200)] + [
        (None, "tied text"),
        (None, "alone"),
        rows[3],
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " _-! "),
        (-4, skewed_text(rng, 50_000)),
        (-(2**63), "alone"),
    ]
    rows += [(-5, "Émile émile\xa0x\x00語_42"), (-5, "ÉMILE")]
    queries = [(i, skewed_text(rng, rng.randint(1, 30))) for i in range(15)]
    queries += [
        (20, "Tied tied alone"),
        (20, "Tied tied alone"),
        (20, "w1"),
        (None, "Émile 語"),
        (21, None),
    ]
    queries += [(22, ""), (23, "unheard"), (24, rows[3][1])]

    result_df = search_documents(
        documents(spark, rows),
        spark.createDataFrame(queries, QUERY_SCHEMA),
        5,
        bm25,
        short_share,
        block_bytes,
    )
    expected = brute_force(rows, queries, 5, bm25.k1_tenths, bm25.b_percent)
    assert Counter(map(tuple, result_df.drop("text_hash").collect())) == Counter(
        expected
    )


def test_long_posting_lists_are_pruned_once_accumulators_set_a_threshold(monkeypatch):
    texts = ["common rare" if i % 1000 == 0 else "common" for i in range(10_000)]
    batch = pa.record_batch({"doc_id": range(10_000), "text": texts})
    postings = lexical_search.invert(batch["text"], pa.array([b"common", b"rare"]))
    segment = Segment(
        batch["doc_id"],
        postings,
        Statistics(10_000, 10_010, np.array([9, 900])),
        Bm25(),
    )
    seek_targets = []
    seek = PostingList.seek
    top_hits = []
    monkeypatch.setattr(
        PostingList,
        "seek",
        lambda self, targets: seek_targets.extend(targets) or seek(self, targets),
    )

    segment.search(np.array([0, 1]), np.array([1, 1]), 3, top_hits, short_share=0.05)

    assert sorted(-negated_id for _, _, negated_id in top_hits) == [0, 1000, 2000]
    assert set(seek_targets) == set(range(0, 10_000, 1000))


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_input_returns_no_rows(spark, rows, queries):
    assert (
        search_documents(
            documents(spark, rows), spark.createDataFrame(queries, QUERY_SCHEMA)
        ).collect()
        == []
    )


def test_sample_documents_match_sql(spark, medium_dir):
    ranked_df = lexical_search.rank_for_benchmark(spark, medium_dir)
    assert_matches_sql(ranked_df, lexical_search.RANKED_DOCUMENTS_SQL, medium_dir)
