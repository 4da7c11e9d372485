"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from random import Random
from unicodedata import category

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import bpe
from tests.llm import plain
from tests.llm.corpus import collect_in_id_order, make_corpus_from_texts, generate_text
from tests.rows import values


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def codecs(request):
    ranks = bpe.read_ranks(plain.vocabulary_path(request.param))
    return bpe.BpeTokenizer(ranks), plain.load_tiktoken_encoding(request.param)


def assert_codecs_agree(codecs, texts):
    tokenizer, reference = codecs
    token_ids = tokenizer.encode(texts)
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("'sll a1\n\r\t\x1c\x85\xa0 ²<|>"), max_size=5))
def test_arbitrary_text_matches_tiktoken(codecs, texts):
    assert_codecs_agree(codecs, texts)


def test_unicode_pre_tokenization_matches_tiktoken(codecs):
    # Whether a recently assigned code point is a letter depends on each library's Unicode version.
    code_points = [cp for cp in range(0x34000) if category(chr(cp)) not in ("Cn", "Cs")]
    assert_codecs_agree(
        codecs,
        [" ".join(f"{chr(cp)}'s" for cp in code_points[i::64]) for i in range(64)],
    )


def test_very_long_pre_tokens(codecs):
    letters = "".join(Random(1).choices("etaoinshr", k=30_000))
    assert_codecs_agree(
        codecs, ["a" * 30_001, "=" * 20_000, " " * 5000, letters, "<|endoftext|>"]
    )
    tokenizer, _ = codecs
    assert len(tokenizer.encode(["ab" * 250_000]).flatten()) <= 250_000


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("abc", min_size=2, max_size=4), unique=True, min_size=5, max_size=30
    ),
    st.lists(st.text("abc ", min_size=5, max_size=40), max_size=5),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    reference = plain.build_encoding(ranks)
    assert_codecs_agree((bpe.BpeTokenizer(ranks), reference), texts)


def test_newly_enabled_lower_rank_merge_takes_priority():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aba": 256, b"ab": 5000}
    reference = plain.build_encoding(ranks)
    assert reference.encode_ordinary("abab") == [256, ord("b")]
    assert_codecs_agree((bpe.BpeTokenizer(ranks), reference), ["abab", "ababab"])


def test_pre_token_in_vocabulary_skips_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert bpe.BpeTokenizer(ranks).encode(["abc", "abcd"]).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_rank_queue_pops_in_rank_and_position_order(entries):
    queue = bpe.RankQueue(300_000)
    queue.push(*np.array(entries, int).reshape(-1, 2).T)
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions]
    assert popped == sorted(entries)


def test_decode_round_trips_and_returns_null_for_invalid_ids(spark):
    ranks = bpe.read_ranks(plain.vocabulary_path())
    texts = ["Hello wörld 😀\n", "", generate_text(1, 99)]
    decoded = bpe.decode(bpe.encode(make_corpus_from_texts(spark, texts), ranks), ranks)
    assert collect_in_id_order(decoded, "decoded") == [text.encode() for text in texts]

    edge_case_rows = enumerate([None, [64, None], [64, -1], [10**6], [64]])
    decoded = bpe.decode(
        values(spark, {"doc_id": "int", "ids": "array<int>"}, edge_case_rows), ranks
    )
    assert collect_in_id_order(decoded, "decoded") == [None] * 4 + [b"a"]
