"""Tests that searching a persisted index matches brute-force scoring of every document."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from linktally.llm import lexical_index
from linktally.llm.lexical_index import (
    add_to_index,
    index_documents,
    query_index,
    read_posting_lists,
    search_index,
)
from linktally.llm.lexical_search import RANKED_DOCUMENTS_SQL, Bm25
from tests.comparison import assert_matches_sql
from tests.helpers import plan, collect_tuples
from tests.llm.corpus import documents
from tests.llm.test_lexical_search import QUERY_SCHEMA, brute_force, skewed_text


@pytest.mark.parametrize(
    ("max_listed_terms", "bm25"), [(1000, Bm25()), (1, Bm25(20, 100))]
)
def test_incremental_index_matches_brute_force_on_edge_case_rows(
    spark, folder, monkeypatch, max_listed_terms, bm25
):
    monkeypatch.setattr(lexical_index, "MAX_LISTED_TERMS", max_listed_terms)
    rng = random.Random(0)
    rows = [(doc_id, skewed_text(rng, rng.randint(1, 60))) for doc_id in range(200)]
    rows += [(2000 - i, "tied TEXT") for i in range(50)] + [
        (None, "tied text"),
        (None, "alone"),
        rows[3],
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " _-! "),
        (-4, skewed_text(rng, 50_000)),
        (-5, "Émile 語_42"),
    ]
    queries = [
        (query_id, skewed_text(rng, rng.randint(1, 30))) for query_id in range(10)
    ]
    queries += [(20, "Tied tied alone")] * 2 + [
        (None, "Émile 語"),
        (21, None),
        (22, ""),
        (23, "unheard"),
    ]
    for batch in (rows[:100], rows[100:]):
        add_to_index(documents(spark, batch), folder, segment_bytes=2000)

    result = search_index(
        folder, spark.createDataFrame(queries, QUERY_SCHEMA), 5, bm25, block_bytes=1500
    )
    expected = brute_force(rows, queries, 5, bm25.k1_tenths, bm25.b_percent)
    assert Counter(collect_tuples(result.drop("text_hash"))) == Counter(expected)


@pytest.mark.parametrize(
    ("rows", "query"), [([], "a"), ([(1, None)], "a"), ([(1, "a")], "")]
)
def test_empty_index_or_query_returns_no_results(spark, folder, rows, query):
    add_to_index(documents(spark, rows), folder)
    assert collect_tuples(query_index(spark, folder, query)) == []


def test_sample_index_matches_sql_and_pushes_down_term_filter(
    spark, medium_dir, folder
):
    assert index_documents(spark, medium_dir, folder).first().documents > 0
    queries = spark.read.parquet(f"{medium_dir}/benchmark.parquet").withColumnRenamed(
        "item_id", "query_id"
    )
    ranked = (
        search_index(folder, queries)
        .drop("text_hash")
        .withColumnRenamed("query_id", "item_id")
    )
    assert_matches_sql(ranked, RANKED_DOCUMENTS_SQL, medium_dir)
    assert "PushedFilters: [In(term" in plan(
        read_posting_lists(spark, folder, pa.array([b"word"]))
    )
