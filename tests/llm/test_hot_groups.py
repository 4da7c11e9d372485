"""Tests that salting skewed sources, lines and duplicate clusters does not change results."""

import pytest

from barwright.llm.hamming import find_hamming_pairs
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.mixing import mix_sources
from barwright.llm.quality_rules import drop_low_quality, judge_quality
from barwright.llm.secret_ledger import BlobLedger
from barwright.llm.simhash import near_duplicate_groups
from barwright.sources.workspace import Workspace
from tests.llm.corpus import make_corpus, make_doc, generate_text

# The password is a dummy test value.
DUPLICATED_TEXT = generate_text("copied", 300) + " password=made-up"

OPERATORS = {
    "simhash": near_duplicate_groups,
    "lines": dedup_lines,
    "rules": judge_quality,
    "filter": drop_low_quality,
    "mixing": lambda docs: mix_sources(docs, [5, 2], 1.5, 2, block_words=64).account(),
    "secrets": lambda docs: BlobLedger(
        docs.sparkSession, Workspace(docs.sparkSession, "ledger").root
    ).scan(docs),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Build a skewed corpus: 1/3 exact duplicates, 1/3 near-duplicates, 3/4 with a null source."""

    def make_skewed_doc(doc_id):
        text = [
            DUPLICATED_TEXT,
            f"{DUPLICATED_TEXT} edit{doc_id}",
            generate_text(doc_id, 60),
        ][doc_id % 3]
        return make_doc(doc_id, text, source=None if doc_id % 4 else "web")

    return Workspace(spark, "crowded").store(
        make_corpus(spark, map(make_skewed_doc, range(120))), "documents"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_output_matches_unsalted(request, crowded, name):
    unsalted = sorted(OPERATORS[name](crowded).collect())
    request.getfixturevalue("small_tasks")
    assert unsalted and sorted(OPERATORS[name](crowded).collect()) == unsalted


def test_finds_all_hamming_pairs_in_skewed_bucket(spark, small_tasks):
    pairs = find_hamming_pairs(
        spark.range(40).toDF("fingerprint"), 2, max_paired=16
    ).collect()
    expected = {(a, b) for b in range(40) for a in range(b) if (a ^ b).bit_count() <= 2}
    assert {tuple(sorted(pair)) for pair in pairs} == expected
