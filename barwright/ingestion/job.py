"""Ingestion job: filter and clean vendor data, then write it to the raw lake."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from barwright.ingestion.cleaning import to_lake_rows, clean_lines
from barwright.ingestion.frames import (
    number_downloads,
    explode_frames,
    find_unusable_frames,
)
from barwright.ingestion.write_log import (
    WRITE_LOG_SCHEMA,
    build_write_log,
    filter_written_partitions,
)
from barwright.notifications.announce import announce
from barwright.operators.joins import ValueFilter, null_safe_join, anti_join
from barwright.operators.picking import has_huge_download, select_download_per_partition
from barwright.plans.objects import plan_output_objects
from barwright.plans.request import IngestRequest, WriteMode
from barwright.schemas import LAKE_SCHEMA, conform_to_schema, no_rows
from barwright.sources.journal import read_journal
from barwright.sources.lake import RawLake
from barwright.sources.workspace import checkpoint_rows, write_run

_SKIPPED_SCHEMA = {"symbol": "string", "reason": "string", "frame_id": "bigint"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion run: the selected ``bars`` and the ``skipped`` symbols and frames.

    If the write log or notifications are enabled, ``record`` holds one log entry per partition.
    """

    request: IngestRequest
    bars: DataFrame
    skipped: DataFrame
    record: DataFrame

    def read_lake(self) -> DataFrame:
        """Read the current contents of the target lake."""
        return self._read_days(None, None)

    def read_range(self) -> DataFrame:
        """Read the rows of the target lake within the requested date range."""
        return self._read_days(self.request.start, self.request.end)

    def objects(self) -> DataFrame:
        """Return the target partitions of the selected bars, as listed by a dry run."""
        return plan_output_objects(self.bars, self.read_range(), self.request.prefix)

    def _read_days(self, start: date | None, end: date | None) -> DataFrame:
        spark = self.bars.sparkSession
        path = self.request.lake_path
        return (
            RawLake(spark, path).read_days(start, end)
            if path
            else no_rows(spark, LAKE_SCHEMA)
        )


def ingest_quotes(lines: DataFrame, request: IngestRequest) -> IngestResult:
    """Ingest lines from any number of downloads as if the downloads were loaded sequentially.

    Each partition gets its latest download when overwriting, and its earliest otherwise.
    """
    lines = _filter_requested_symbols(lines, request)
    bars = _filter_date_range(clean_lines(lines), request)
    keep_latest = request.write_mode is not WriteMode.SKIP_EXISTING
    return _run_ingest(
        request,
        bars,
        select_download_per_partition(bars, keep_latest, has_huge_download(lines)),
        [],
    )


def ingest_frames(frames: DataFrame, request: IngestRequest) -> IngestResult:
    """Ingest vendor frames as a single batch, without deduplicating their lines."""
    frames = _filter_requested_symbols(frames, request)
    bars = _filter_date_range(clean_lines(explode_frames(frames)), request)
    bars_with_download_no = null_safe_join(
        bars, number_downloads(frames), ["fetch_id"], "left"
    )
    return _run_ingest(
        request, bars, bars_with_download_no, [find_unusable_frames(frames)]
    )


def _run_ingest(
    request: IngestRequest,
    bars: DataFrame,
    bars_to_write: DataFrame,
    findings: list[DataFrame],
) -> IngestResult:
    spark = bars.sparkSession
    if request.write_mode is WriteMode.NONE:
        log.info("Dry run or no destination: nothing is written")
        skipped = _report_findings(request, bars, findings)
        return IngestResult(request, bars, skipped, no_rows(spark, WRITE_LOG_SCHEMA))

    lake = RawLake(spark, request.lake_path, request.layout)
    expired = lake.expired(bars).selectExpr(
        "ticker_symbol AS symbol", "'expired_days' AS reason"
    )
    skipped = _report_findings(request, bars, [*findings, expired.distinct()])
    if bars.isEmpty():
        log.warning("No bar is left to land")
        return IngestResult(request, bars, skipped, no_rows(spark, WRITE_LOG_SCHEMA))
    write_log = _write_and_notify(
        to_lake_rows(lake.admitted(bars_to_write)), lake, request
    )
    return IngestResult(request, bars, skipped, write_log)


def _write_and_notify(
    bars: DataFrame, lake: RawLake, request: IngestRequest
) -> DataFrame:
    """Write the bars, publish notifications, then persist the write log.

    This order lets a rerun recover from a failure at any step.
    """
    overwrite = request.write_mode is not WriteMode.SKIP_EXISTING
    write_log = existing_log = no_rows(lake.spark, WRITE_LOG_SCHEMA)
    if request.log_path:
        existing_log = read_journal(lake.spark, request.log_path, WRITE_LOG_SCHEMA)
    if request.log_path or request.messages_path:
        bars = checkpoint_rows(conform_to_schema(bars, lake.schema))
        write_log = checkpoint_rows(
            build_write_log(bars, lake.read_keys(bars), existing_log, overwrite)
        )

    if overwrite:
        lake.replace_partitions(bars)
    else:
        lake.add_missing(bars, lambda: lake.read_days(request.start, request.end))
    if request.messages_path and not filter_written_partitions(write_log).isEmpty():
        bucket = request.local_output or request.destination
        announce(
            filter_written_partitions(write_log),
            request.messages_path,
            bucket,
            request.prefix,
        )
    return write_run(write_log, request.log_path) if request.log_path else write_log


def _report_findings(
    request: IngestRequest, bars: DataFrame, findings: list[DataFrame]
) -> DataFrame:
    """Return all skipped symbols and frames, logging one warning per skip reason.

    The full list is also written to the report path, if one is set.
    """
    spark = bars.sparkSession
    if request.tickers is not None:
        received_symbols = bars.select(col("ticker_symbol").alias("symbol"))
        missing_symbols = anti_join(
            _to_symbols_df(spark, request.tickers).distinct(),
            received_symbols,
            ["symbol"],
        )
        findings = [*findings, missing_symbols.withColumn("reason", lit("no_rows"))]
    skipped = no_rows(spark, _SKIPPED_SCHEMA)
    for finding in findings:
        skipped = skipped.unionByName(finding, allowMissingColumns=True)
    if request.report_path:
        skipped = write_run(skipped, request.report_path)
    summary = skipped.groupBy("reason").agg(F.count("*"), F.min("symbol"))
    for reason, count, example_symbol in summary.collect():
        log.warning("Skipped %d as %s, for example %r", count, reason, example_symbol)
    return skipped


def _filter_requested_symbols(df: DataFrame, request: IngestRequest) -> DataFrame:
    if request.tickers is None:
        return df
    return ValueFilter(_to_symbols_df(df.sparkSession, request.tickers)).filter(
        df, "symbol"
    )


def _filter_date_range(bars: DataFrame, request: IngestRequest) -> DataFrame:
    if request.start:
        bars = bars.filter(col("dt") >= request.start.isoformat())
    if request.end:
        bars = bars.filter(col("dt") <= request.end.isoformat())
    return bars


def _to_symbols_df(
    spark: SparkSession, tickers: Sequence[str] | DataFrame
) -> DataFrame:
    if not isinstance(tickers, DataFrame):
        tickers = spark.range(1).select(
            explode(lit(list(tickers)).cast("array<string>"))
        )
    return tickers.toDF("symbol").dropna()
