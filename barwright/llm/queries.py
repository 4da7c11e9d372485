"""Corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from barwright.llm import bpe
from barwright.llm.language import fit_language_model, identify_languages
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.mixing import Mixture, mix_sources
from barwright.llm.neighbours import build_index
from barwright.llm.personal_data import find_personal_data
from barwright.llm.quality_rules import judge_quality
from barwright.llm.quality_votes import fit_quality_model, score_quality
from barwright.llm.secret_ledger import BlobLedger
from barwright.llm.simhash import near_duplicate_groups
from barwright.operators.skew import repartition_across_cores
from barwright.sources import files
from barwright.sources.tables import table_path
from barwright.sources.workspace import Workspace

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
GOOD_QUALITY_THRESHOLD = 0.3
ROW_GROUP_BYTES = 128 << 20


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(0, 5)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and report the removed lines."""
    cleaned = dedup_lines(read_documents(spark, sf_dir))
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    return judge_quality(read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_documents(spark, sf_dir)).account()


def secret_findings(
    spark: SparkSession, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass a ``ledger`` directory to reuse earlier scans."""
    ledger_path = ledger or Workspace(spark, "secret_ledger").root
    findings = BlobLedger(spark, ledger_path).scan(read_documents(spark, sf_dir))
    return _build_span_report(findings, ["assign", "access", "hex"])


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans in each document and their scores."""
    findings = find_personal_data(read_documents(spark, sf_dir))
    scores = col("spans.score").alias("scores")
    return _build_span_report(findings, ["email", "ip", "card", "phone"], scores)


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(read_documents(spark, sf_dir), tokenizer_dir).drop(
        "ids"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return build_index(embeddings, neighbours=5).search(
        embeddings.filter("vec_id % 50 = 0")
    )


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the corpus, repartitioning across all cores if it may be a single row group."""
    path = table_path(sf_dir, "documents")
    docs = spark.read.parquet(path)
    if (
        len(docs.inputFiles()) == 1
        and files.size_in_bytes(spark, path) <= ROW_GROUP_BYTES
    ):
        return repartition_across_cores(docs, "doc_id")
    return docs


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Mix sources to 150% of the corpus, cycling weights 5, 2 and 1, for at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and add digests for auditing the token ids and the round trip.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode(docs, ranks, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _build_span_report(
    findings: DataFrame, base_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Count and hash the spans of ``base_kinds``, and list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *extra_cols,
    )
