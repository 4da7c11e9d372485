"""Tests for multi-index hashing against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from barwright.llm.binary_codes import MultiIndexHashTables, fit_quantizer
from barwright.llm.neighbours import build_index
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.rows import values

EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def make_clustered_vectors(
    clusters: int, noise: float, count: int = 3000
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(clusters, 48))
    return centroids[np.arange(count) % clusters] + rng.normal(0, noise, (count, 48))


@pytest.mark.parametrize("count", [1, 50, 3000])
def test_probing_returns_exactly_the_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    query = rng.random(128) < 0.5
    codes = query ^ (rng.random((count, 128)) < rng.random((count, 1)))
    tables = MultiIndexHashTables(codes)
    distances = (codes != query).sum(axis=1)
    for radius in (0, 1, 5, 11, 12, 13, 40, 64, 128, 500):
        assert list(tables.within(query, radius)) == list(
            np.flatnonzero(distances <= radius)
        )


def test_clustered_vectors_yield_few_rerank_candidates():
    vectors = make_clustered_vectors(clusters=100, noise=0.3)
    quantizer = fit_quantizer(vectors, 128, neighbours=5, recall=0.98)
    codes = quantizer.bits(vectors)
    assert len(
        MultiIndexHashTables(codes).within(codes[0], quantizer.radius)
    ) < 0.02 * len(vectors)


@pytest.mark.parametrize(("clusters", "noise"), [(100, 0.3), (3000, 0.0), (1, 0.2)])
def test_recall_is_at_least_90_percent_across_shards_and_blocks(spark, clusters, noise):
    vectors = dict(enumerate(make_clustered_vectors(clusters, noise)))
    embeddings = values(spark, EMBEDDINGS_SCHEMA, vectors.items())
    queries = embeddings.filter("vec_id % 50 = 0")
    index = build_index(embeddings, max_sample=1000, tile_values=128 * 50)
    expected = [
        (query_id, rank, *neighbour)
        for query_id in range(0, 3000, 50)
        for rank, neighbour in enumerate(
            plain.find_exact_neighbours(vectors, query_id, 5), 1
        )
    ]
    assert_same_rows(index.search_exactly(queries), expected)
    assert index.recall(queries) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [3.0, 4.0]),
        (8, [3.0, 4.0]),
        (7, [-1e300, 0.0]),
        (None, [1.0, 0]),
    ]
    rows += [(0, [1.0, 0.0]), (8, [3.0, 4.0]), *enumerate(invalid_vectors, 50)]
    embeddings = with_conflicting_columns(values(spark, EMBEDDINGS_SCHEMA, rows))
    neighbours = build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"))
    assert_same_rows(neighbours, [(0, 1, 8, 0.6), (0, 2, 9, 0.6), (0, 3, 7, -1.0)])


def test_handles_many_duplicate_vectors_and_outlier_query(spark):
    vectors = make_clustered_vectors(clusters=40, noise=0.05, count=1200)
    vectors[800:] = vectors[0]
    index = build_index(values(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)))
    outlier = np.random.default_rng(2).normal(size=48)
    neighbours = index.search(
        values(spark, EMBEDDINGS_SCHEMA, [(801, vectors[0]), (-1, outlier)])
    ).collect()
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 801] == [
        0,
        800,
        802,
        803,
        804,
    ]
    assert len(neighbours) == 10


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        embeddings = values(spark, EMBEDDINGS_SCHEMA, rows)
        assert build_index(embeddings).search(embeddings).collect() == []
