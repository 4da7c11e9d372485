"""Tests for text statistics, robust covariance estimation and rule-based quality filtering."""

from random import Random

import numpy as np
import pytest

from barwright.llm.quality_rules import drop_low_quality, judge_quality
from barwright.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    quantize_coordinates,
)
from barwright.llm.text_statistics import compute_text_statistics
from tests.llm import plain
from tests.llm.corpus import (
    make_corpus,
    make_doc,
    make_corpus_from_texts,
    generate_text,
)
from tests.rows import values

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a\n", "é😀 ", "<#>\t", " \r\n", "\xa0", "\x0b"]
    texts = ["".join(rng.choices(fragments[: 3 + n % 6], k=n)) for n in range(120)]
    texts += [None, "w " * 8, "w " * 9, "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8"]
    stats_df = (
        compute_text_statistics(make_corpus_from_texts(spark, texts), "doc_id")
        .orderBy("doc_id")
        .select(*BASE_METRICS)
    )
    assert stats_df.collect() == [plain.statistics(text) for text in texts]
    assert [row[-1] for row in stats_df.tail(3)] == [0, 9, 16]


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_mcd_recovers_inlier_mean_and_covariance_per_scope(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal([0, 0, 5], covariance, 4000)
    # Multivariate outliers: each coordinate is within the normal range on its own.
    outliers = rng.normal([1.8, -1.8, 5], 0.5, (700, 3))
    points_by_scope = {
        1: np.vstack([inliers, outliers]),
        2: inliers + 10,
        3: inliers[:5],
    }
    rows = [
        (scope, *point) for scope, points in points_by_scope.items() for point in points
    ]
    points = values(spark, {"scope": "int", **dict.fromkeys("abc", "double")}, rows)
    points = points.select(
        "scope", quantize_coordinates(points.a, points.b, points.c).alias("x")
    )

    estimates = sorted(
        fit_mcd(points, [0.01] * 3, support=0.75, min_points=30).collect()
    )
    assert [row.scope for row in estimates] == [1, 2]
    for row, shift in zip(estimates, (0, 10), strict=True):
        assert row.center == pytest.approx(inliers.mean(axis=0) + shift, abs=0.06)
        estimated_covariance = np.linalg.inv(np.reshape(row.precision, (3, 3)))
        assert estimated_covariance == pytest.approx(
            np.cov(inliers.T), rel=0.08, abs=0.06
        )


def test_quality_baseline_is_per_peer_group_and_ignores_duplicates(spark):
    def make_table_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    docs = [make_doc(n, generate_text(n, 40 + 9 * n)) for n in range(80)]
    docs += [make_doc(n, make_table_text(n), source="tables") for n in range(100, 135)]
    docs += [make_doc(n, make_table_text("copied")) for n in range(200, 500)]
    docs += [
        make_doc(500, generate_text(1, 90).upper()),
        make_doc(600, generate_text(600, 20_000)),
    ]
    docs += [
        make_doc(700, generate_text(700, 90), source=None),
        make_doc(701, generate_text(701, 90).upper(), lang=None),
    ]
    docs += [
        make_doc(800, generate_text(800, 19)),
        make_doc(801, generate_text(801, 20)),
    ]
    expected_ids = {*range(80), *range(100, 135), 600, 700, 801}

    results = judge_quality(make_corpus(spark, docs)).collect()
    assert {row.doc_id for row in results if row.kept} == expected_ids
    assert [
        row.doc_id for row in results if row.base_failed or row.distance is None
    ] == [800]
    filtered_df = drop_low_quality(make_corpus(spark, docs).repartition(3))
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(expected_ids)


def test_rejects_near_duplicate_outliers_but_keeps_high_variance_source(spark):
    def make_text_with_symbols(seed, symbol_count):
        return generate_text(seed, 200).replace(" ", "* ", symbol_count)

    docs = [make_doc(n, generate_text(n, 200)) for n in range(100)]
    docs += [
        make_doc(n, make_text_with_symbols("copied", 180) + f" {n}")
        for n in range(100, 150)
    ]
    docs += [
        make_doc(n, make_text_with_symbols(n, (n - 200) ** 2 // 55), source="forum")
        for n in range(200, 300)
    ]
    rejected_df = judge_quality(make_corpus(spark, docs)).filter("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(100, 150))
