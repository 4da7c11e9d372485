"""Edge-case tests for every corpus operator and pipeline stage.

Covers nulls, empty and long texts, duplicates, column name collisions and empty input.
"""

from collections import Counter

import pytest

from barwright.llm import bpe
from barwright.llm.language import fit_language_model, identify_languages
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.mixing import mix_sources
from barwright.llm.personal_data import find_personal_data
from barwright.llm.quality_rules import judge_quality
from barwright.llm.quality_votes import fit_quality_model, score_quality
from barwright.llm.secret_ledger import BlobLedger
from barwright.llm.simhash import near_duplicate_groups
from barwright.sources.workspace import Workspace
from corpus_pipeline import STAGES
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_corpus,
    make_doc,
    generate_text,
    with_conflicting_columns,
)

DUPLICATED_TEXT = generate_text("twice", 60)
# The trailing email address and password are dummy test values.
LONG_TEXT = generate_text("long", 200_000) + " me@example.org password=made-up"
EDGE_CASE_DOCS = [
    make_doc(1, DUPLICATED_TEXT),
    make_doc(1, DUPLICATED_TEXT),
    make_doc(2, DUPLICATED_TEXT, lang=None, source=None),
    make_doc(3, None),
    make_doc(4, ""),
    make_doc(5, " \n\t\r\n"),
    make_doc(6, LONG_TEXT),
    make_doc(None, generate_text("unnamed", 60)),
    dict.fromkeys(make_doc(0, "")),
]

OPERATORS = {
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "simhash": near_duplicate_groups,
    "votes": lambda docs: score_quality(
        docs,
        fit_quality_model(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS label", "text")
        ),
    ),
    "lines": dedup_lines,
    "rules": judge_quality,
    "mixing": lambda docs: mix_sources(docs, [1], budget=2, max_epochs=2).account(),
    "secrets": lambda docs: BlobLedger(
        docs.sparkSession, Workspace(docs.sparkSession, "ledger").root
    ).scan(docs),
    "personal": find_personal_data,
    "bpe": lambda docs: bpe.encode(docs, bpe.read_ranks(plain.vocabulary_path())),
}

# Maps each operator to an output column and its expected values by document ID.
EXPECTED = {
    "language": ("lang_pred", {2: "north", 3: "und", 4: "und", 5: "und", 6: "north"}),
    "simhash": ("component_id", {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6}),
    "votes": ("score", {3: 0.5, 4: 0.5, 5: 0.5}),
    "lines": (
        "text",
        {1: DUPLICATED_TEXT, 2: "", 3: None, 4: "", 5: " \n\t\r\n", 6: LONG_TEXT},
    ),
    "rules": ("kept", {1: True, 2: True, 3: False, 4: False, 5: False, 6: True}),
    "mixing": ("taken", {1: 120, 2: 120, 3: 0, 4: 0, 5: 0, 6: 400_004}),
    "secrets": (
        "spans",
        {3: [], 4: [], 6: [("assign", len(LONG_TEXT) - 16, len(LONG_TEXT))]},
    ),
    "personal": (
        "spans",
        {3: [], 4: [], 6: [("email", len(LONG_TEXT) - 31, len(LONG_TEXT) - 17, 0.85)]},
    ),
    "bpe": ("ids", {3: [], 4: [], 5: [220, 198, 197, 201, 198]}),
}

# Document IDs expected in each stage's output.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [1, 1, 2, 6, None],
    "line_dedup": [row["doc_id"] for row in EDGE_CASE_DOCS],
    "simhash_near_dedup": [1, 3, 6, None],
    "byte_bpe": [row["doc_id"] for row in EDGE_CASE_DOCS],
}


@pytest.fixture(scope="module")
def odd(spark):
    return Workspace(spark, "odd").store(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCS)), "documents"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_edge_case_row(odd, name):
    rows = OPERATORS[name](odd).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row["doc_id"] for row in EDGE_CASE_DOCS
    )
    column, expected = EXPECTED[name]
    assert all(
        row[column] == expected[row.doc_id] for row in rows if row.doc_id in expected
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    result = OPERATORS[name](make_corpus(spark, []))
    assert result.collect() == [] and EXPECTED[name][0] in result.columns


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_retains_expected_edge_case_rows(spark, odd, name, stage):
    result = stage(spark, odd, "")
    rows = result.collect()
    id_counts = Counter(row.doc_id for row in rows)
    if name == "source_mixing":
        assert (
            set(id_counts) == {1, 2, 6, None}
            and id_counts[2] == 2
            and 2 <= id_counts[1] <= 4
        )
    else:
        assert id_counts == Counter(EXPECTED_RETAINED_IDS[name])
    if name != "byte_bpe":
        assert result.dtypes == odd.dtypes
        assert all(
            row[column] == column for row in rows for column in CONFLICTING_COLUMNS
        )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name, stage):
    empty_docs = Workspace(spark, "empty").store(make_corpus(spark, []), "documents")
    assert stage(spark, empty_docs, "").collect() == []
