"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained on a bounded sample; prediction is a single pass over the full texts with no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    substring,
)

from barwright.llm.batches import map_texts
from barwright.llm.documents import uniform_hash
from barwright.operators.joins import broadcast_if_small
from barwright.session import pickle_module_by_value
from barwright.sources.workspace import checkpoint_rows

pickle_module_by_value(__name__)

UNDETERMINED = "und"
BUCKET_BITS = 18
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4
BLOCK_CHARS = 1 << 14
# Each training document yields one excerpt of each length, at a pseudorandom offset.
EXCERPT_CHARS = (8, 12, 16, 24, 32, 64, 128, 512)
LEARNING_RATE = 1.0
CALIBRATION_STRIDE = 5

_SEPARATORS = (string.punctuation + string.digits + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[str, int]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, about 17 MB regardless of corpus size.

    Logits are scaled by ``sharpness * subwords ** growth``, because averaging embeddings discards
    the number of subwords behind a prediction. ``seen`` marks the buckets observed in training.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_seen_share: float = 0.0

    def evidence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen in training."""
        sums = np.zeros((len(texts), DIMENSIONS))
        counts, seen_counts = np.zeros((2, len(texts)))
        for row, text in enumerate(texts):
            for buckets in iter_subword_blocks(text):
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, 0
                )
                counts[row] += len(buckets)
                seen_counts[row] += np.count_nonzero(self.seen.take(buckets))
        counts = np.maximum(counts, 1)
        return sums / counts[:, None] @ self.weights, counts, seen_counts / counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated softmax, with scaling capped at the longest calibrated length."""
        counts = np.minimum(counts, MAX_SUBWORD_LENGTH * max(EXCERPT_CHARS))
        return _softmax(logits * (self.sharpness * counts**self.growth)[:, None])

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float, bool]]:
        """Return each text's most likely language, its probability and a rejection flag."""
        unknown = (UNDETERMINED, 0.0, True)
        if not self.languages:
            return [unknown] * len(texts)
        logits, counts, seen_share = self.evidence(texts)
        scores = self.probabilities(logits, counts).max(axis=1)
        rejected_mask = (scores < self.min_score) | (seen_share < self.min_seen_share)
        return [
            (
                (self.languages[label], score, rejected)
                if any(map(str.isalpha, text))
                else unknown
            )
            for text, label, score, rejected in zip(
                texts,
                logits.argmax(axis=1),
                scores.tolist(),
                rejected_mask.tolist(),
                strict=True,
            )
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 2000,
    precision: float = 0.995,
    epochs: int = 3,
) -> LanguageModel:
    """Train on at most ``max_documents`` rows, sampled about equally from each ``lang``.

    Rows with a null language or no letters are ignored. A fifth of the sample is held out to
    calibrate the scores and choose the threshold at which accepted predictions reach
    ``precision``. Allow a few hundred documents per language.
    """
    sample = _sample_excerpts(labelled_docs, max_documents)
    languages = sorted(sample)
    training, calibration = [], []
    for label, language in enumerate(languages):
        for doc_number, excerpts in enumerate(sample[language], 1):
            examples = training if doc_number % CALIBRATION_STRIDE else calibration
            examples += [
                (text, label) for text in excerpts if any(map(str.isalpha, text))
            ]
    model = _train_model(languages, training, epochs)
    return _calibrate_model(model, calibration, precision) if calibration else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` per row, including duplicates and null ids.

    Predictions use the full text and ignore other columns. A prediction is ``rejected`` if its
    score is below the calibrated threshold or too few of its subwords were seen in training. The
    result is ``und`` with score 0 if the text is null or has no letters, or the model had no
    training data. Ties go to the first language by code point. Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batch: pa.RecordBatch) -> list[tuple]:
        predictions = LanguageModel(**broadcast_model.value).predict(
            batch["text"].to_pylist()
        )
        return list(zip(*predictions, strict=True))

    return map_texts(
        docs, ["doc_id"], predict, "lang_pred string, score double, rejected boolean"
    )


def iter_subword_blocks(text: str) -> Iterator[np.ndarray]:
    """Yield blocks of hash bucket ids for the character n-grams of each space-padded word."""
    normalized = f" {text} ".lower().encode().translate(_TO_SPACES).decode()
    for start in range(0, len(normalized), BLOCK_CHARS):
        block = normalized[start : start + BLOCK_CHARS + MAX_SUBWORD_LENGTH - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        in_word = code_points != _SPACE
        hashes = code_points * _HASH_MULTIPLIER
        ngram_hashes = [hashes[:BLOCK_CHARS][in_word[:BLOCK_CHARS]]]
        is_subword = in_word[:-1] | in_word[1:]
        for offset in range(1, MAX_SUBWORD_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes[:BLOCK_CHARS][is_subword[:BLOCK_CHARS]])
            is_subword = is_subword[:-1] & in_word[offset:-1]
        yield np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


def _sample_excerpts(
    labelled_docs: DataFrame, max_documents: int
) -> dict[str, list[list[str]]]:
    """Sample excerpts by language. ``turn`` estimates a row's random rank within its language."""
    docs = labelled_docs.select("doc_id", "lang", make_valid_utf8("text").alias("text"))
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = checkpoint_rows(labelled_docs.groupBy("lang").count().dropna())
    approx_rank = uniform_hash("doc_id", "text") * col("count")
    excerpts = array(*map(_excerpt, EXCERPT_CHARS))
    candidates = (
        docs.join(broadcast_if_small(lang_counts), "lang")
        .filter(approx_rank < _estimate_rank_cutoff(lang_counts, 2 * max_documents))
        .select(approx_rank.alias("turn"), "lang", excerpts.alias("excerpts"))
    )
    sample: dict[str, list[list[str]]] = {}
    for row in candidates.orderBy("turn", "lang").take(max_documents):
        sample.setdefault(row.lang, []).append(row.excerpts)
    return sample


def _estimate_rank_cutoff(lang_counts: DataFrame, sample_size: int) -> int:
    """Estimate the per-language rank cutoff for ``sample_size`` rows, to bound the final sort."""
    cutoffs = [1 << power for power in range(sample_size.bit_length() + 1)]
    totals = lang_counts.agg(
        *(F.sum(least("count", lit(limit))) for limit in cutoffs)
    ).first()
    return cutoffs[sum((total or 0) < sample_size for total in totals[:-1])]


def _excerpt(length: int) -> Column:
    num_offsets = greatest(F.length("text") - length + 1, lit(1))
    start = (uniform_hash("doc_id", lit(length)) * num_offsets).cast("int")
    return substring("text", start + 1, length)


def _train_model(
    languages: list[str], examples: list[Example], epochs: int
) -> LanguageModel:
    """Train with SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, len(languages)), np.float32)
    seen = np.zeros(len(embeddings), bool)
    ngram_bags = []
    for text, label in examples:
        buckets, counts = np.unique(
            np.concatenate([*iter_subword_blocks(text)]), return_counts=True
        )
        ngram_bags.append((buckets, (counts / counts.sum()).astype(np.float32), label))
        seen[buckets] = True
    order = np.concatenate([rng.permutation(len(ngram_bags)) for _ in range(epochs)])
    for step, index in enumerate(order):
        buckets, frequencies, label = ngram_bags[index]
        vectors = embeddings.take(buckets, 0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = vectors - frequencies[:, None] * (weights @ error)
        weights -= hidden[:, None] * error
    return LanguageModel(languages, embeddings, weights, seen)


def _calibrate_model(
    model: LanguageModel, examples: list[Example], precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then both thresholds, on held-out examples."""
    texts, labels = zip(*examples, strict=True)
    logits, counts, seen_share = model.evidence(texts)

    def log_loss(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(logits, counts)[
            range(len(labels)), labels
        ]
        return -np.log(true_label_probs + 1e-6).sum()

    grid = product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 6))
    model = min((replace(model, sharpness=a, growth=b) for a, b in grid), key=log_loss)

    scores = model.probabilities(logits, counts).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    is_correct = (logits.argmax(axis=1) == labels)[descending_order]
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(
        1, len(is_correct) + 1
    )
    threshold = scores[descending_order][meets_precision].min(initial=1.0)
    return replace(
        model,
        min_score=float(np.clip(threshold, model.min_score, precision)),
        min_seen_share=float(np.quantile(seen_share, 1 - precision)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
