"""Tests for the k-NN quality classifier. Low-quality samples are corrupted synthetic text."""

import numpy as np
import pytest

from barwright.llm.quality_votes import QualityModel, fit_quality_model, score_quality
from tests.llm.corpus import collect_in_id_order, make_corpus_from_texts, generate_text
from tests.rows import values

LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}


def sample_text(number: int) -> str:
    text = generate_text(number, 30 + number % 90)
    corrupted_texts = [
        text.replace(" ", "### "),
        text.upper(),
        f"{text.split()[0]} " * 50,
    ]
    return corrupted_texts[number % 10] if number % 10 < 3 else text


def test_classifies_held_out_documents(spark):
    docs_df = make_corpus_from_texts(spark, map(sample_text, range(400)))
    labels_df = values(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(300)]
    )
    model = fit_quality_model(docs_df, labels_df, max_examples=200)
    scores = collect_in_id_order(score_quality(docs_df, model), "score")
    assert model.voters.shape == (200, 48)
    assert [score >= 0.5 for score in scores[300:]] == [
        n % 10 >= 3 for n in range(300, 400)
    ]
    assert (
        collect_in_id_order(score_quality(docs_df.repartition(5), model), "score")
        == scores
    )


def test_votes_are_weighted_by_cosine_similarity():
    rng = np.random.default_rng(1)
    train_vectors, query_vectors = np.abs(rng.normal(size=(2, 40, 6)))
    train_vectors /= np.linalg.norm(train_vectors, axis=1, keepdims=True)
    labels = rng.integers(0, 2, 40)
    expected = []
    for vector in query_vectors:
        similarities = train_vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest] ** 4))
    assert QualityModel(np.eye(6), train_vectors, labels).scores(
        query_vectors, 5
    ) == pytest.approx(expected)


def test_score_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(2), np.array([[1.0, 0]] * 4 + [[0, 1]]), np.array([1, 0, 0, 0, 1])
    )
    assert list(model.scores(np.array([[2.0, 1.0], [-1.0, -1.0]]), neighbours=1)) == [
        0.25,
        0.4,
    ]


def test_fit_ignores_invalid_and_unmatched_labels(spark):
    docs_df = make_corpus_from_texts(
        spark, [generate_text(seed, 30) for seed in range(3)]
    )
    labels_df = values(
        spark, LABELS_SCHEMA, [(0, 1), (0, 0), (1, None), (2, 7), (9, 1), (None, 1)]
    )
    assert list(fit_quality_model(docs_df, labels_df).labels) == [0.5]
    empty_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert (
        collect_in_id_order(score_quality(docs_df, empty_model), "score") == [0.5] * 3
    )
