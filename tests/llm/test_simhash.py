"""Tests for SimHash fingerprints, Hamming pairs and groups against brute-force references."""

from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import batches
from barwright.llm.hamming import find_hamming_pairs
from barwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from barwright.sources.workspace import Workspace
from tests.llm import plain
from tests.llm.corpus import (
    make_corpus,
    make_doc,
    collect_in_id_order,
    make_corpus_from_texts,
    generate_text,
)
from tests.rows import values


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the physical plan of each DataFrame passed to ``Workspace.store``, keyed by name."""
    plans, original_store = {}, Workspace.store

    def store_spy(workspace, df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return original_store(workspace, df, name)

    monkeypatch.setattr(Workspace, "store", store_spy)
    return plans


@given(
    st.text("aBÉé \n\t\x0b\x1c\xa0", max_size=40), st.integers(1, 4), st.integers(1, 50)
)
def test_fingerprint_matches_reference_for_any_slice_size(
    text, shingle_size, slice_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "SLICE_BYTES", slice_bytes)
        assert fingerprint(text.encode(), shingle_size) % 2**64 == plain.fingerprint(
            text, shingle_size
        )


@pytest.mark.parametrize(
    ("distance", "max_paired"), [(0, 9), (1, 9), (2, 500), (2, 2), (5, 40)]
)
def test_finds_all_hamming_pairs_for_any_bucket_size_limit(spark, distance, max_paired):
    rng = Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
        for centre in centres
        for bits in [range(64), range(56, 64)] * 60
    }
    signed_df = values(
        spark, {"fingerprint": "bigint"}, [(n - (n >> 63 << 64),) for n in fingerprints]
    )
    actual_pairs = (
        find_hamming_pairs(signed_df, distance, max_paired).distinct().collect()
    )
    all_pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= distance}
    assert {
        tuple(sorted(value % 2**64 for value in pair)) for pair in actual_pairs
    } == expected
    assert distance == 0 or len(expected) > 100


def test_hamming_pair_search_does_not_broadcast(spark, tmp_path, stored_plans):
    spark.range(16).toDF("fingerprint").write.parquet(f"{tmp_path}/prints")
    pairs_df = find_hamming_pairs(
        spark.read.parquet(f"{tmp_path}/prints"), 2, max_paired=15
    )
    stored_df = Workspace(spark, "links").store(pairs_df, "links")
    assert len({frozenset(pair) for pair in stored_df.collect()}) == 16 * (4 + 6) // 2
    assert not [name for name, plan in stored_plans.items() if "Broadcast" in plan]


def test_near_duplicate_grouping_does_not_broadcast(spark, stored_plans):
    groups_df = near_duplicate_groups(
        make_corpus_from_texts(
            spark, [generate_text(1, 40), generate_text(2, 40), generate_text(1, 40)]
        )
    )
    stored_df = Workspace(spark, "groups").store(groups_df, "members")
    assert collect_in_id_order(stored_df, "component_id") == [0, 1, 0]
    assert not [name for name, plan in stored_plans.items() if "Broadcast" in plan]


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text("chain", 600).split()
    texts = []
    for step in range(80):
        words[step * 7] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [texts[0].title(), *(generate_text(seed, 40) for seed in range(20))]
    Random(1).shuffle(texts)
    fingerprints = dict(enumerate(map(plain.fingerprint, texts)))
    expected = plain.components(fingerprints, 2)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 2
        for node, root in expected.items()
    )

    docs_df = make_corpus_from_texts(spark, texts)
    assert (
        dict(near_duplicate_groups(docs_df).drop("fingerprint").collect()) == expected
    )
    assert collect_in_id_order(drop_near_duplicates(docs_df), "doc_id") == sorted(
        set(expected.values())
    )


def test_different_texts_with_same_id_are_distinct_documents(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    docs_df = make_corpus(
        spark,
        [
            make_doc(7, text_a),
            make_doc(7, text_b),
            make_doc(3, text_b),
            make_doc(None, text_a),
        ],
    )
    deduplicated = drop_near_duplicates(docs_df).select("doc_id", "text").collect()
    assert sorted(deduplicated) == [(3, text_b), (7, text_a)]
