"""Incremental secret scanning that skips content already scanned with the same rule.

Each version of each path is a blob, addressed by the SHA-256 of its text. The ledger records the
rule versions applied to each blob and their findings. It stores only offsets, never the secrets.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    collect_set,
    element_at,
    flatten,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from barwright.llm.batches import map_texts
from barwright.llm.documents import text_or_empty
from barwright.llm.secret_rules import RULES, Rule
from barwright.operators.joins import possibly_having_key
from barwright.operators.salting import SaltedJoiner
from barwright.sources import files
from barwright.sources.workspace import Workspace

FINDINGS_SCHEMA = "findings array<struct<rule: string, start: int, end: int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, {FINDINGS_SCHEMA}"


class BlobLedger:
    """An append-only Parquet table of completed scans.

    Each row is self-contained, so interrupted or concurrent runs leave the ledger valid: missing
    blobs are scanned on the next run and duplicate entries are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        files.make_folder(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan run, with the rule versions applied."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def scan(
        self,
        history: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan ``history`` incrementally and return findings for all of its rows.

        The ``path`` columns identify where a ``text`` occurs, e.g. repository, file and revision.
        The result has one row per input row, including duplicates and null paths, with the path
        columns, ``blob``, and ``spans`` of kind, start and end. Offsets are in code points, end
        exclusive. Spans are sorted by start, with ties broken by the order of ``rules``. Null text
        is treated as empty, long texts are not truncated, other columns are ignored, and empty
        input gives an empty result.
        """
        workspace = Workspace(self.spark, "secret_scan")
        blob = unhex(sha2(text_or_empty(), 256)).alias("blob")
        versions = history.select(struct(*path).alias("path"), blob, "text")
        occurrences = workspace.store(versions.drop("text"), "sightings")
        pending = workspace.store(self._pending(occurrences, rules), "pending")
        if pending_count := pending.count():
            texts = versions.select("blob", xxhash64("path").alias("place"), "text")
            # When most versions need no scan, prefilter their texts before the shuffle.
            if 2 * pending_count < occurrences.count():
                texts = possibly_having_key(texts, pending, ["place"])
            unscanned = texts.join(pending, ["blob", "place"]).dropDuplicates(
                ["blob", "place"]
            )
            _scan_blobs(unscanned, rules).write.mode("append").parquet(self.path)
        workspace.remove("pending")
        findings = SaltedJoiner(occurrences, ["blob"], ["path"]).join(
            self._findings(), "left"
        )
        return findings.select(
            "path.*", lower(F.hex("blob")).alias("blob"), _current_rule_spans(rules)
        )

    def _pending(self, occurrences: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's unapplied rule versions and the hash of one path to read it from.

        Joining on the path hash avoids skew from sending all copies of a common blob to one task.
        """
        blobs = occurrences.groupBy("blob").agg(F.min(xxhash64("path")).alias("place"))
        applied = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("met"))
        )
        required = _rule_versions(rules)
        unapplied = coalesce(array_except(required, "met"), required).alias("rules")
        pending = blobs.join(applied, "blob", "left").select("blob", "place", unapplied)
        return pending.filter(size("rules") > 0)

    def _findings(self) -> DataFrame:
        merged = array_distinct(flatten(collect_set("findings"))).alias("findings")
        return self.entries().filter(size("findings") > 0).groupBy("blob").agg(merged)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    by_version = {rule.version: rule for rule in rules}

    def scan_text(text: str, versions: list[str]) -> list[tuple]:
        return [
            (name, *span)
            for name in versions
            for span in by_version[name].spans_in(text)
        ]

    def scan_batch(batch: pa.RecordBatch) -> list[list]:
        return [
            list(map(scan_text, batch["text"].to_pylist(), batch["rules"].to_pylist()))
        ]

    return map_texts(blobs, ["blob", "rules"], scan_batch, FINDINGS_SCHEMA)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _current_rule_spans(rules: Sequence[Rule]) -> Column:
    """Return sorted spans for the current rule versions, excluding those of retired versions."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(finding: Column) -> Column:
        rule_index = (
            array_position(_rule_versions(rules), finding["rule"])
            .cast("int")
            .alias("number")
        )
        return struct(
            finding["start"].alias("start"), rule_index, finding["end"].alias("end")
        )

    def to_output_span(span: Column) -> Column:
        kind = element_at(kinds, span["number"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = transform(coalesce("findings", array()), to_sort_key)
    current_spans = F.filter(spans, lambda span: span["number"] > 0)
    return transform(sort_array(current_spans), to_output_span).alias("spans")
