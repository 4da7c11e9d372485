"""A weighted k-nearest-neighbour (k-NN) classifier for document quality.

Documents are compared using latent semantic analysis (LSA): a truncated SVD of weighted term
counts. Terms are hashed words, hashed word shapes such as ``Aa,`` or ``a###``, and a few repetition
features.
"""

import string
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from barwright.llm.batches import map_texts, get_utf8_texts, iter_word_blocks
from barwright.llm.documents import hash_sample
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

WORD_TERMS = 2048
SHAPE_TERMS = 512
# Minimum number of times a bigram must occur in a text to count towards each repetition feature.
REPEAT_LEVELS = (2, 4, 8, 16)
TERMS = WORD_TERMS + SHAPE_TERMS + len(REPEAT_LEVELS)
TIE_TOLERANCE = 1e-9
# Weight votes by cosine similarity to this power, so a few close neighbours outweigh many far ones.
VOTE_POWER = 4

_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    _LOWER + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LOWER) + b"A" * 26 + b"9" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: the LSA projection and the training set's unit vectors and labels."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    def scores(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """Score each row by weighted vote, using its exact cosine similarity to every example."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        similarities = _normalize_rows(terms @ self.projection) @ self.voters.T
        kth = -min(neighbours, len(self.labels))
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
        rows, cols = np.nonzero(
            (similarities >= cutoff - TIE_TOLERANCE) & (similarities > 0)
        )
        weights = similarities[rows, cols] ** VOTE_POWER
        total_weights = np.bincount(rows, weights, len(terms))
        positive_weights = np.bincount(rows, weights * self.labels[cols], len(terms))
        prior = np.full(len(terms), self.labels.mean())
        return np.divide(
            positive_weights, total_weights, out=prior, where=total_weights > 0
        ).round(9)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000, dimensions: int = 48
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents with a ``label`` of 0 or 1.

    The limit bounds the model size, about 3 MB by default. Null labels, other label values and
    labels for unknown ids are ignored. An id with multiple labels uses their mean. For an id with
    multiple texts, one is chosen deterministically.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = broadcast(
        hash_sample(valid_labels, max_examples, valid_labels.count(), "doc_id")
    )
    examples = map_texts(
        docs.select("doc_id", "text").join(sampled, "doc_id"),
        ["doc_id", "label"],
        lambda batch: [
            [row.astype(np.float16).tobytes() for row in _build_term_matrix(batch)]
        ],
        "terms binary",
    )
    table = (
        examples.groupBy("doc_id", "label").agg(F.min("terms").alias("terms")).toArrow()
    )
    table = table.sort_by("doc_id")
    terms = np.empty((table.num_rows, TERMS), np.float32)
    for row, packed in zip(terms, table["terms"], strict=True):
        row[:] = np.frombuffer(packed.as_py(), np.float16)
    projection = _fit_lsa_projection(terms, dimensions)
    train_vectors = _normalize_rows((terms @ projection).astype(float))
    return QualityModel(
        projection.astype(float), train_vectors, table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Return ``(doc_id, score)`` for each input row, including duplicate rows and null ids.

    The score is the mean label of the training examples nearest to the full text, weighted by
    cosine similarity. Examples tied with the k-th neighbour are included. A text with no similar
    example, such as a null or empty one, gets the mean of all labels, or 0.5 if there are none.
    Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            QualityModel(**broadcast_model.value).scores(
                _build_term_matrix(batch), neighbours
            )
        ]

    return map_texts(docs, ["doc_id"], score_batch, "score double")


def count_terms(text: bytes) -> np.ndarray:
    """Return the term count vector for a text."""
    word_hashes = _hash_words(text.lower())
    char_classes = np.frombuffer(b" " + text.translate(_SHAPES), np.uint8)
    shape_hashes = _hash_words(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )
    _, bigram_counts = np.unique(
        word_hashes[:-1] << 32 | word_hashes[1:], return_counts=True
    )
    return np.concatenate(
        [
            np.bincount(word_hashes % WORD_TERMS, minlength=WORD_TERMS),
            np.bincount(shape_hashes % SHAPE_TERMS, minlength=SHAPE_TERMS),
            [
                bigram_counts[bigram_counts >= min_count].sum()
                for min_count in REPEAT_LEVELS
            ],
        ]
    )


def _build_term_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Build a normalized document-term matrix, taking square roots to dampen frequent terms."""
    return _normalize_rows(
        np.sqrt([count_terms(text) for text in get_utf8_texts(batch)])
    )


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(
        map(crc32, chain.from_iterable(iter_word_blocks(text))), np.int64
    )


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the TF-IDF matrix, scaled by the IDF weights.

    The SVD uses the randomized power iteration of Halko, Martinsson and Tropp (2011).
    """
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    idf = idf.astype(np.float32)
    tfidf = _normalize_rows(terms * idf)
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, dimensions + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    components = np.linalg.svd(tfidf @ basis, full_matrices=False).Vh[:dimensions]
    return idf[:, None] * (basis @ components.T)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
