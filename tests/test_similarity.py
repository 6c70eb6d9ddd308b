"""Tests for nearest neighbours, title similarity and topic clustering against brute-force NumPy results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from linktally.operators.titles import TitleEncoder
from linktally.plans import similarity
from tests.helpers import collect_tuples, utc


def to_unit_vectors(rows: list[tuple]) -> dict:
    """Map each row's key (first field) to its L2-normalised vector (last field), skipping zero vectors."""
    return {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, *_, vector in rows
        if any(vector)
    }


def validate_and_measure_recall(spark, data_dir: str) -> float:
    vectors = to_unit_vectors(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/word_vectors.parquet").select(
                "word", "vector"
            )
        )
    )
    word_index = {word: i for i, word in enumerate(vectors)}
    matrix = np.stack(list(vectors.values()))
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    top3_thresholds = np.partition(cosines, -3, axis=1)[:, -3]

    pairs = sorted(collect_tuples(similarity.approx_word_neighbours(spark, data_dir)))
    assert len({(word, neighbour) for word, _, neighbour, _ in pairs}) == len(pairs)
    assert pairs == sorted(pairs, key=lambda pair: (pair[0], -pair[3], pair[2]))
    exact_cosines = np.array(
        [
            cosines[word_index[word], word_index[neighbour]]
            for word, _, neighbour, _ in pairs
        ]
    )
    assert np.allclose([pair[3] for pair in pairs], exact_cosines)
    return (
        exact_cosines >= top3_thresholds[[word_index[pair[0]] for pair in pairs]] - 1e-9
    ).sum() / (3 * len(vectors))


def test_neighbour_recall_on_clustered_vectors(spark, small_dir):
    assert validate_and_measure_recall(spark, small_dir) >= 0.93


def test_neighbour_recall_on_unclustered_vectors_with_duplicates(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 40)
    vectors = np.random.default_rng(5).normal(size=(600, 24))
    vectors[:200], vectors[-1] = vectors[0], 0
    rows = [(f"w{i}", i, vector.tolist()) for i, vector in enumerate(vectors)]
    assert validate_and_measure_recall(spark, tables(word_vectors=rows)) >= 0.93


def test_unclustered_vectors_are_shuffled_per_block_and_not_per_cell(
    spark, tables, monkeypatch, caplog
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 4000)
    vectors = np.random.default_rng(6).normal(size=(3000, 100))
    data_dir = tables(
        word_vectors=[(f"w{i}", i, vector.tolist()) for i, vector in enumerate(vectors)]
    )
    with caplog.at_level("INFO", "linktally"):
        assert validate_and_measure_recall(spark, data_dir) >= 0.93
    (cells_searched, _), (num_copies, _) = (
        record.args for record in caplog.records if record.name == similarity.__name__
    )
    assert cells_searched > 30 and num_copies <= 3 * len(vectors)


@pytest.mark.parametrize(("words", "pairs"), [(0, 0), (1, 0), (2, 2)])
def test_neighbour_search_handles_tiny_vocabularies(spark, tables, words, pairs):
    data_dir = tables(
        word_vectors=[("ai", 0, [1.0, 0.0]), ("data", 1, [1.0, 1.0])][:words]
    )
    assert similarity.approx_word_neighbours(spark, data_dir).count() == pairs
    assert similarity.nearest_words(spark, data_dir).count() == pairs
    assert similarity.nearest_words(spark, data_dir, ["unknown"]).count() == 0


def title_unit_vectors(spark, data_dir: str, table: str, key_col: str) -> dict:
    titles_df = spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        key_col, "title"
    )
    encoder = TitleEncoder(spark.read.parquet(f"{data_dir}/word_vectors.parquet"))
    return to_unit_vectors(
        collect_tuples(similarity.with_title_vector(titles_df, encoder, key_col))
    )


@pytest.mark.parametrize("sample", ["medium_dir", "awkward_dir", "empty_dir"])
def test_similarity_to_top_titles(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    post_vectors = title_unit_vectors(spark, data_dir, "posts", "id")
    request_vectors = title_unit_vectors(
        spark, data_dir, "prediction_requests", "request_id"
    )
    ranked_posts = sorted(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/posts.parquet")
            .select(-col("score"), "id")
            .dropna()
        )
    )
    top_post_ids = [post_id for _, post_id in ranked_posts if post_id in post_vectors][
        :100
    ]

    actual = sorted(
        collect_tuples(similarity.similarity_to_top_titles(spark, data_dir))
    )

    requests_df = (
        spark.read.parquet(f"{data_dir}/prediction_requests.parquet")
        .select("request_id")
        .distinct()
    )
    assert [row[:1] for row in actual] == sorted(collect_tuples(requests_df))
    for request_id, max_similarity, nearest_post_id in actual:
        if request_id in request_vectors:
            cosines = {
                post_id: post_vectors[post_id] @ request_vectors[request_id]
                for post_id in top_post_ids
            }
            assert (
                max_similarity
                == pytest.approx(max(cosines.values()))
                == cosines[nearest_post_id]
            )
        else:
            assert max_similarity is None and nearest_post_id is None


@pytest.mark.parametrize(
    ("last_title", "expected"), [("data", (1, 1.0, 29)), ("zzz", (1, None, None))]
)
def test_top_title_selection_skips_all_out_of_vocabulary_titles(
    spark, tables, last_title, expected
):
    data_dir = tables(
        word_vectors=[("data", 0, [1.0])],
        posts=[
            (i, "zzz" if i < 29 else last_title, None, -i, None, None, None)
            for i in range(30)
        ],
        prediction_requests=[(1, "Data", "", "", None, utc("2025-01-01"))],
    )
    assert collect_tuples(
        similarity.similarity_to_top_titles(spark, data_dir, n=2)
    ) == [expected]


@pytest.mark.parametrize("sample", ["medium_dir", "awkward_dir"])
def test_topic_clustering_converges(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    post_vectors = title_unit_vectors(spark, data_dir, "posts", "id")
    ids, topics, distances = map(
        np.array, zip(*collect_tuples(similarity.title_topics(spark, data_dir)))
    )
    assert sorted(ids) == sorted(post_vectors)
    points = np.stack([post_vectors[post_id] for post_id in ids])
    unique_topics, topic_indices = np.unique(topics, return_inverse=True)
    centroid_distances = np.stack(
        [
            np.linalg.norm(points - points[topics == topic].mean(axis=0), axis=1)
            for topic in unique_topics
        ],
        1,
    )

    assert 15 <= len(unique_topics) and set(unique_topics) <= set(range(20))
    assert np.allclose(
        distances, centroid_distances[np.arange(len(ids)), topic_indices]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99
    assert (
        np.square(distances).sum()
        <= 0.75 * np.square(points - points.mean(axis=0)).sum()
    )


def test_title_topics_handles_empty_input(spark, empty_dir):
    assert collect_tuples(similarity.title_topics(spark, empty_dir)) == []
