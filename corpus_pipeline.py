"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, whatever
their names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barwright.llm.line_dedup import remove_duplicate_lines
from barwright.llm.quality_rules import drop_low_quality
from barwright.llm.queries import (
    read_documents,
    build_standard_mix,
    tokenize_with_digests,
)
from barwright.llm.simhash import drop_near_duplicates
from barwright.sources.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and outlier texts. Duplicates are kept or dropped together."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars``. Rows left empty are kept."""
    deduped_docs = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest ID. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, at most twice each. Rows with no words are dropped."""
    return build_standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs for every row, including duplicates. Null and empty texts have no tokens."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared workspace."""
    workspace = Workspace(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    prev_stage_name = None
    for stage_name, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir), stage_name)
        if prev_stage_name:
            workspace.remove(prev_stage_name)
        prev_stage_name = stage_name
    return docs
