"""Near-duplicate detection by clustering SimHash fingerprints within a small Hamming distance."""

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from barwright.llm.batches import map_texts, get_utf8_texts, iter_word_blocks
from barwright.llm.documents import document_key, join_by_document_key
from barwright.llm.hamming import find_hamming_pairs
from barwright.operators.components import find_connected_components
from barwright.operators.salting import SaltedJoiner
from barwright.session import pickle_module_by_value
from barwright.sources.workspace import Workspace

pickle_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row, including duplicates.

    Fingerprints cover the full text and are linked within Hamming distance ``max_distance``. Null
    texts and texts with no words have fingerprint zero and are linked normally. ``component_id``
    is the smallest id in the connected component. Rows with null ids are also linked, and a
    component of only such rows has a null id. Other columns are ignored, and empty input gives
    an empty result.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    hashed = workspace.store(_compute_fingerprints(docs, shingle_words), "documents")
    clusters = _cluster_fingerprints(hashed, max_distance, workspace).select(
        "fingerprint", "group", "key.doc_id"
    )
    clusters = workspace.store(clusters, "groups")
    component_ids = clusters.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    # Use sort-merge joins: both sides grow with the corpus, even if their files are small.
    labelled = SaltedJoiner(clusters, ["group"], ["fingerprint"]).join(
        component_ids.hint("merge")
    )
    members = SaltedJoiner(
        hashed.select("key.doc_id", "fingerprint"), ["fingerprint"], ["doc_id"]
    )
    return members.join(labelled.select("fingerprint", "component_id").hint("merge"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily among rows with the same id and text.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, workspace
    )
    canonical_keys = clusters.groupBy("group").agg(F.min("key").alias("key"))
    return join_by_document_key(
        docs, ["text"], canonical_keys, "inner", distinct=True
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle.
    """
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for block in iter_word_blocks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + block
        shifted = (words[shift:] for shift in range(shingle_words))
        bit_counts += _count_bits(zip(*shifted, strict=False))
        shingle_count += max(0, len(words) - shingle_words + 1)
    if words and not shingle_count:
        bit_counts = _count_bits([words])
        shingle_count = 1
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def _count_bits(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8))
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(key, fingerprint)`` for each input row."""
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word: {shingle_words}")

    def fingerprint_batch(batch: pa.RecordBatch) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in get_utf8_texts(batch)]]

    return map_texts(
        docs, [document_key("text")], fingerprint_batch, "fingerprint long"
    )


def _cluster_fingerprints(
    hashed: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return ``(key, fingerprint, group)`` for the smallest document key of each fingerprint.

    Duplicates are combined on the map side, so their number does not affect later stages.
    """
    distinct = hashed.groupBy("fingerprint").agg(F.min("key").alias("key"))
    distinct = workspace.store(distinct, "fingerprints")
    roots = find_connected_components(find_hamming_pairs(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return with_roots.select(
        "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )
