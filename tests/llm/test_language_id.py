"""Tests for language identification: Viterbi versus brute force, mixed-language spans and held-out accuracy."""

import random
import tracemalloc
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linktally.llm import language_id
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, language), language)
        for doc_id in range(10)
        for language in SYLLABLES
    ]
    rows += [(None, None, "north"), (1, "no label", None)]
    return language_id.fit_languages(documents(spark, rows), max_languages=3)


def test_viterbi_finds_optimal_path():
    offsets = np.array([0, 0, 6, 7, 12, 12, 18])
    scores = np.random.default_rng(0).integers(-5, 1, (18, 3)).astype(np.float32)
    labels = language_id.viterbi(scores, offsets, penalty=2)

    def score_path(start, path):
        switches = np.count_nonzero(np.diff(path))
        return (
            sum(scores[position, label] for position, label in enumerate(path, start))
            - 2 * switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == best_score


def test_labels_mixed_language_and_edge_case_texts(spark, model):
    south = generate_text(90, 40)
    north = generate_text(91, 15, "north")
    east = generate_text(92, 1, "east")
    texts = [
        f"{south}. 🙂 {north.upper()} {east}",
        None,
        "",
        "12 \u0301 ?!",
        "語語",
        "ri\u0301a",
    ]
    texts += [f"{north} {generate_text(93, 30_000)}", f"{south} en {south}"]
    labeller = language_id.make_language_labeller(model)
    predictions = dict(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", labeller("text"))
        .collect()
    )

    spans = [
        (texts[0][start:end].lower(), lang) for start, end, lang in predictions[0].spans
    ]
    assert spans == [(south, "south"), (north, "north"), (east, "east")]
    assert predictions[0].lang_pred == "south" and 0.6 < predictions[0].score < 0.8
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0, [])
    assert predictions[4] == ("east", 0, [(0, 2, "und")])
    assert [span[:2] for span in predictions[5].spans] == [(0, 4)]
    assert predictions[6].lang_pred == "south" and len(predictions[6].spans) == 2
    assert len(predictions[7].spans) == 1


def test_drops_only_documents_with_unidentified_language(spark, model):
    rows = [
        (1, generate_text(1, 20) + " " + generate_text(2, 20, "north")),
        (2, "lami"),
        (2, "lami"),
        (3, "123"),
        (4, None),
        (5, "語"),
    ]
    docs = documents(spark, rows)
    identified_docs = language_id.drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns and sorted(
        row.doc_id for row in identified_docs.collect()
    ) == [1, 2, 2]
    assert {row.lang for row in identified_docs.collect() if row.doc_id == 2} == {
        "south"
    }


def test_rarest_language_is_learned_and_retained(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20), f"south {doc_id % 100}")
        for doc_id in range(200)
    ]
    docs = documents(spark, [*rows, (200, generate_text(200, 5, "east"), "east")])
    model = language_id.fit_languages(docs)
    assert len(model.languages) == 101
    assert language_id.drop_unidentified(docs, model).count() == 201


def test_fit_learns_all_labels_or_raises_above_max_languages(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50, language), language)
        for doc_id, language in enumerate(SYLLABLES)
    ]
    docs = documents(spark, [*rows, (3, "la", "a stray label")])
    assert language_id.fit_languages(docs, max_languages=4).languages == [
        "a stray label",
        *sorted(SYLLABLES),
    ]
    with pytest.raises(ValueError, match="at most 3 languages"):
        language_id.fit_languages(docs, max_languages=3)


@pytest.mark.parametrize("length", [14, 40, 500])
def test_chunked_labelling_matches_unchunked(model, length):
    rng = random.Random(length)
    for _ in range(20):
        parts = [
            generate_text(rng.random(), rng.randint(1, 9), rng.choice(list(SYLLABLES)))
            for _ in range(8)
        ]
        text = " ".join(rng.sample([*parts, "12 " * 20, "語"], 10))
        (unchunked,), (chunked,) = model.label(
            pa.array([text]), 60
        ), model.label_in_stretches(text, 60, length)
        assert chunked.as_py() == unchunked.as_py() | {
            "score": pytest.approx(unchunked["score"].as_py())
        }


def test_memory_is_bounded_for_long_text_and_many_languages(model):
    indices = np.arange(100) % 3
    weights, is_written_in = (
        np.ascontiguousarray(table[:, indices])
        for table in (model.weights, model.is_written_in)
    )
    model = replace(
        model,
        languages=[model.languages[i] for i in indices],
        weights=weights,
        is_written_in=is_written_in,
    )
    text = generate_text(1, 40_000)
    tracemalloc.start()
    (prediction,) = model.label_in_stretches(text, 12, 5_000).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        prediction["spans"] == [{"start": 0, "end": len(text), "lang": "south"}]
        and peak_bytes < 40_000 * 100 * 4 / 2
    )


def test_no_documents(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert language_id.identify_languages(spark, folder).collect() == []


def test_predicts_undetermined_without_training_labels(spark, folder):
    documents(spark, [(1, "some text"), (None, "more", "north")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert [
        row.lang_pred for row in language_id.identify_languages(spark, folder).collect()
    ] == ["und", "und"]


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    result = (
        language_id.identify_languages(spark, medium_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    assert (
        len(result) == len(ground_truth)
        and result.score.between(0, 1).all()
        and 0.15 < result.held_out.mean() < 0.25
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97
