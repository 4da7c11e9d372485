"""Byte-level BPE with a given vocabulary, using a hierarchical-bitmap priority queue for merges.

The distinct pre-tokens in a batch of texts share one linked list and one queue, and all merges of
the same rank are applied together. The cost of a merge is independent of its position, so a
million-byte pre-token takes no longer per byte than an ordinary word.
"""

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barwright.llm.batches import map_texts
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger slices deduplicate more pre-tokens. A task needs about 20 times this much memory.
SLICE_BYTES = 8 << 20
SLICE_ROWS = 100_000

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some of the 256 bytes"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each input row into ``(doc_id, ids)``, including duplicates and null ``doc_id``.

    Each match of ``pattern`` is encoded independently, with no special tokens. Unless the match is
    already a token, pairs merge lowest rank first, with ties broken left to right. Null and empty
    texts produce no token ids, and long texts are not truncated. Other columns are ignored, and
    empty input returns an empty result. ``with_decoded`` adds the output column of :func:`decode`
    in the same pass.
    """
    tokenizer = BpeTokenizer(ranks, pattern)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = tokenizer.encode(batch["text"].to_pylist())
        return [ids, tokenizer.decode(ids)] if with_decoded else [ids]

    added_ddl = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return map_texts(docs, ["doc_id"], encode_batch, added_ddl, SLICE_BYTES, SLICE_ROWS)


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``(doc_id, decoded)``: ``ids`` as bytes, or null if any id is null or unknown."""
    tokenizer = BpeTokenizer(ranks)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.select("doc_id", decode_ids("ids").alias("decoded"))


class RankQueue:
    """Priority queue of positions with one bucket per rank, indexed by a tree of 64-bit words.

    A leaf bit marks a non-empty bucket, and a higher-level bit marks a non-zero child word.
    """

    def __init__(self, rank_count: int):
        self._rank_count = rank_count
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-rank_count // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, ignoring ranks of ``rank_count`` or higher."""
        order = np.argsort(ranks, kind="stable")[
            : np.count_nonzero(ranks < self._rank_count)
        ]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(ranks, prepend=-1)), len(ranks)]
        ):
            rank = int(ranks[start])
            self._buckets.setdefault(rank, []).append(positions[start:end])
            for words in self._levels:
                rank, bit = divmod(rank, 64)
                words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, sorted in ascending order."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class BpeTokenizer:
    """Encoder and decoder for one vocabulary. Its few megabytes are serialized with the tasks.

    The maximum rank plus one is a sentinel, used as the id of the separator between pre-tokens
    and as the rank of a pair that is not in the vocabulary.
    """

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._none = max(tokens_by_rank) + 1
        self._tokens = pa.array(map(tokens_by_rank.get, range(self._none)), pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, self._none)]
        ).T.copy()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        matches = [pa.array(self._pattern.findall(text), pa.binary()) for text in texts]
        pretokens = (
            pa.chunked_array(matches, pa.binary()).combine_chunks().dictionary_encode()
        )
        ids = self._ids_of(pretokens.dictionary).take(pretokens.indices)
        text_offsets = np.cumsum([0, *map(len, matches)])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, self._none)
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids.values, None))
        token_lists = pa.ListArray.from_arrays(
            ids.offsets.to_numpy(), tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _ids_of(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token, using one flat array of their bytes delimited by sentinels."""
        lengths = pc.binary_length(pretokens).to_numpy()
        starts = np.cumsum(np.append(0, lengths))
        ids = self._byte_ids[np.frombuffer(b"".join(pretokens.to_pylist()), np.uint8)]
        vocab_ids = (
            pc.index_in(pretokens, self._tokens).fill_null(self._none).to_numpy()
        )
        is_token = vocab_ids < self._none
        ids[np.repeat(is_token, lengths)] = self._none
        ids[starts[:-1][is_token]] = vocab_ids[is_token]
        ids = np.insert(ids, starts, self._none)
        self._merge(ids)
        is_valid = ids < self._none
        offsets = np.cumsum(is_valid)[starts + np.arange(len(starts))]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[is_valid].astype(np.int32)
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Apply all merges in place. Each token is indexed by the position of its first byte.

        ``pair_rank`` is the rank of merging a token with the next one. A queue entry with a
        different rank has been invalidated by another merge.
        """
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        pair_rank = np.append(self._rank_of(ids[:-1], ids[1:]), self._none)
        queue = RankQueue(self._none)
        queue.push(pair_rank, np.arange(len(ids)))
        while queue:
            rank, pending = queue.pop()
            pending = pending[pair_rank[pending] == rank]
            if not len(pending):
                continue
            left = _drop_overlapping_pairs(pending, next_pos[pending])
            right = next_pos[left]
            after = next_pos[right]
            adjacent = np.append(False, after[:-1] == left[1:])
            before = np.where(adjacent, np.append(0, left[:-1]), prev_pos[left])
            rank_before = self._rank_of(np.where(adjacent, rank, ids[before]), rank)
            rank_after = self._rank_of(rank, ids[after])

            # In unusual vocabularies a merge can create a lower-rank pair, which must merge next.
            creates_lower_rank = np.minimum(rank_before, rank_after) < rank
            ready = slice(
                creates_lower_rank.argmax() + 1 if creates_lower_rank.any() else None
            )
            left = left[ready]
            right = right[ready]
            before = before[ready]
            after = after[ready]
            ids[left], ids[right], pair_rank[right] = rank, self._none, self._none
            next_pos[left], prev_pos[after] = after, left
            pair_rank[left] = rank_after[ready]
            pair_rank[before] = rank_before[ready]
            requeue = np.concatenate(
                [left, before[~adjacent[ready]], pending[pending > right[-1]]]
            )
            queue.push(pair_rank[requeue], requeue)

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._none
        )


def _drop_overlapping_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. ``aaaa``), starting from the left."""
    indices = np.arange(len(left))
    is_run_start = np.append(True, right[:-1] != left[1:])
    return left[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
