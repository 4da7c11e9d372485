"""Tests for source mixing: target allocation, scheduling and block packing."""

from collections import Counter, defaultdict

import pytest

from barwright.llm.mixing import mix_sources
from tests.llm import plain
from tests.llm.corpus import make_corpus, make_doc

SOURCES = ["B"] * 20 + ["a"] * 400 + ["b"] * 150 + ["é"] * 120 + [None] * 200
DOCS = [
    make_doc(n, "w " * (n * 7 % 60), source=source) for n, source in enumerate(SOURCES)
]
BLOCK_SIZE = 32


def build_mix_plan(spark, num_partitions=1):
    return mix_sources(
        make_corpus(spark, DOCS).repartition(num_partitions),
        (5, 2, 1),
        1.5,
        2,
        BLOCK_SIZE,
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return build_mix_plan(spark)


@pytest.fixture(scope="module")
def pieces(mixture):
    return mixture.pieces.orderBy("slot", "slot_offset").collect()


def test_sampled_word_counts_match_capped_source_targets(mixture):
    rows = mixture.account().collect()
    source_sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = plain.targets(
        source_sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}, 1.5, 2
    )
    assert (
        targets["B"] == 2 * source_sizes["B"] and targets["a"] < 2 * source_sizes["a"]
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    for row in rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
        assert row.source_size == source_sizes[row.source]


def test_each_slot_holds_one_full_block_except_last_per_source(pieces):
    words_by_slot = Counter()
    sources_by_slot = defaultdict(set)
    for piece in pieces:
        assert piece.slot_offset == words_by_slot[piece.slot]
        assert piece.n_words > 0 and piece.first_word + piece.n_words <= piece.size
        words_by_slot[piece.slot] += piece.n_words
        sources_by_slot[piece.slot].add(piece.source)
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert all(len(sources) == 1 for sources in sources_by_slot.values())
    assert sum(num_words != BLOCK_SIZE for num_words in words_by_slot.values()) <= len(
        set(SOURCES)
    )


def test_every_schedule_prefix_approximates_final_proportions(pieces):
    schedule = list({piece.slot: piece.source for piece in pieces}.values())
    total_counts = Counter(schedule)
    running_counts = Counter()
    assert len(schedule) > 1000
    for prefix_len, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - prefix_len * total_counts[source] / len(schedule)
            )
            < 5
        )


def test_mix_is_independent_of_partitioning(spark, many_tasks, pieces):
    actual = build_mix_plan(spark, 5).pieces.orderBy("slot", "slot_offset").collect()
    assert [(row.key, row.n_words) for row in actual] == [
        (row.key, row.n_words) for row in pieces
    ]


def test_document_repeat_counts_match_sampled_epochs(mixture):
    sampled_rows = mixture.account().filter("taken > 0").collect()
    expected = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in sampled_rows}
    )
    assert Counter(row.doc_id for row in mixture.documents().collect()) == expected


def test_weight_mapping_excludes_unlisted_sources(spark):
    docs = make_corpus(
        spark, [make_doc(1, "w " * 100, source=name) for name in ("a", "b", None)]
    )
    allocation = mix_sources(docs, {"a": 3, None: 1}, budget=0.4).account()
    assert dict(allocation.select("source", "taken").collect()) == {
        "a": 90,
        "b": 0,
        None: 30,
    }


def test_empty_source_budget_is_redistributed(spark):
    docs = make_corpus(
        spark, [make_doc(1, None, source="a"), make_doc(2, "w " * 10, source="b")]
    )
    allocation = mix_sources(docs, (5, 2), budget=1.5, max_epochs=2).account()
    assert sorted(allocation.select("doc_id", "target", "taken").collect()) == [
        (1, 0, 0),
        (2, 15, 15),
    ]
