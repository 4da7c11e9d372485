"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

from random import Random

import pytest

from barwright.llm.line_dedup import dedup_lines
from tests.llm import plain
from tests.llm.corpus import collect_in_id_order, make_corpus_from_texts, generate_text


def run_line_dedup(spark, texts, **thresholds):
    return collect_in_id_order(
        dedup_lines(make_corpus_from_texts(spark, texts), **thresholds), "text"
    )


def test_removes_long_duplicate_sequences_and_keeps_short_ones(spark):
    at_threshold = generate_text(1, 50, per_line=50)
    below_threshold = generate_text(2, 49, per_line=49)
    cases = {
        f"a\nb\nc\nd\n{at_threshold}\n1\n{below_threshold}": None,
        "w\nb\nc\ny": None,
        "x\n\n b \r\n\nc\nd\n\nz": "x\n\n\nz",
        f"u\n{at_threshold}\nv\n{below_threshold}": f"u\nv\n{below_threshold}",
        "k\nk\nk\nk\nk": "k",
    }
    assert run_line_dedup(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_detects_duplicate_sequence_whose_lines_first_occur_separately(spark):
    result = dedup_lines(
        make_corpus_from_texts(spark, ["a\n1\nb\n2\nc", "a\nb\nc", "z\na\nb\nc"])
    )
    assert collect_in_id_order(result, "removed_lines") == [[], [], [1, 2, 3]]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(1, 50), (2, 50), (3, 6), (5, 12)]
)
def test_matches_reference_on_random_corpora(spark, min_lines, min_words):
    rng = Random(min_lines)
    lines = ["", " ", *(f"line{i} " * (1 + i % 7) for i in range(14))]
    weights = [1 / rank for rank in range(2, len(lines) + 2)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 25))) for _ in range(150)
    ]
    expected = plain.reference_dedup_lines(texts, min_lines, min_words)
    assert expected != texts
    assert (
        run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
        == expected
    )


def test_long_document_avoids_quadratic_runtime(spark):
    text = "\n".join(map(str, range(150_000)))
    assert run_line_dedup(spark, [text, f"new\n{text}"]) == [text, "new"]
