"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import logging
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barwright.ingestion.job import IngestResult, ingest_frames, ingest_quotes
from barwright.maintenance import compaction, migration, retention
from barwright.notifications import dispatch as dispatching
from barwright.notifications.dead_letters import dead_letters
from barwright.plans.request import (
    IngestRequest,
    WriteMode,
    resolve_date_range,
    build_scheduled_request,
)
from barwright.quality.reconcile import reconcile_refined_table
from barwright.refining.end_to_end import refine_from_notifications
from barwright.refining.job import run_refine
from barwright.refining.serving import process_pending_requests
from barwright.registry import discover_queries, get_optional_parameters
from barwright.sources import files
from barwright.sources.frame_files import read_frame_files
from barwright.sources.lake import RawLake, read_lake, run_on_lake
from barwright.sources.message_files import stream_message_files, read_message_files
from barwright.sources.refined_table import RefinedTable
from barwright.sources.tables import read_with_table_schema
from barwright.sources.vendor_files import read_export
from barwright.sources.workspace import write_run
from barwright.streaming.inputs import read_parquet_stream
from barwright.streaming.lake import LandQuotes, RefineOnUpload

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Clean vendor downloads and load them into the raw lake."""
    start, end = options.start, options.end
    if not options.all_days:
        start, end = resolve_date_range(start, end, options.today)
    request = IngestRequest(
        destination=options.destination,
        tickers=None if options.all_tickers else options.tickers,
        start=start,
        end=end,
        overwrite=options.overwrite,
        dry_run=options.dry_run,
        prefix=options.prefix,
        local_output=options.local_output,
        layout=options.layout,
        report_path=options.report,
    )
    result = _run_ingest(spark, options, request)
    if request.write_mode is WriteMode.NONE:
        _output_all_rows(result.objects(), options)


def scheduled(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the last week of bars in the raw lake for the watchlist symbols."""
    _run_ingest(spark, options, _build_scheduled_request(spark, options))


def nightly(spark: SparkSession, options: Namespace) -> None:
    """Run the scheduled ingest, then refine uploads notified by it or by interrupted runs."""
    request = _run_ingest(
        spark, options, _build_scheduled_request(spark, options)
    ).request
    refine_from_notifications(
        request.messages_path, request.lake_path, _build_refined_table(spark, options)
    )


def dispatch(spark: SparkSession, options: Namespace) -> None:
    """Write a refine request for each new upload notification that references an object."""
    if options.format == "documents":
        messages = read_message_files(spark, options.messages)
    else:
        messages = read_with_table_schema(
            spark, options.messages, "upload_notifications"
        )
    requests = dispatching.dispatch(messages, options.job_name, options.requests)
    log.info("Requested %d refine runs", requests.count())
    if options.dead_letters:
        write_run(dead_letters(messages), options.dead_letters)


def refine(spark: SparkSession, options: Namespace) -> None:
    """Refine the whole raw lake and publish it as a catalog table."""
    target_args = options.output_path, options.database, options.table, options.layout
    run_refine(spark, options.raw_path, *target_args)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Process all pending refine requests in one batch, writing only changed data."""
    requests = read_with_table_schema(spark, options.requests, "refine_requests")
    process_pending_requests(
        requests, options.raw_path, _build_refined_table(spark, options)
    )


def drift(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the refined table against the raw lake and list mismatched rows."""
    table = _build_refined_table(spark, options)
    table.register()
    _write_or_show(
        reconcile_refined_table(table.read(), read_lake(spark, options.raw_path)),
        options,
    )


def follow_uploads(spark: SparkSession, options: Namespace) -> None:
    """Stream upload notifications and refresh the affected tickers in the refined table."""
    path = options.messages
    files_per_batch = options.files_per_batch
    if options.format == "documents":
        messages = stream_message_files(spark, path, files_per_batch)
    else:
        messages = read_parquet_stream(
            spark, path, "upload_notifications", files_per_batch
        )
    job = RefineOnUpload(options.raw_path, _build_refined_table(spark, options))
    job.start(messages, options.every).awaitTermination()


def follow_quotes(spark: SparkSession, options: Namespace) -> None:
    """Stream vendor quotes into the raw lake, keeping the latest download of each bar."""
    lines = read_parquet_stream(
        spark, options.input, "vendor_quotes", options.files_per_batch
    )
    job = LandQuotes(RawLake(spark, options.raw_path, options.layout), options.messages)
    job.start(lines, options.every).awaitTermination()


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing raw lake partitions from a legacy lake."""
    lake = RawLake(spark, options.raw_path, options.layout)
    added_rows = run_on_lake(
        spark, options.legacy_path, lambda legacy: migration.migrate(legacy, lake)
    )
    log.info("Added %d rows", added_rows.count())


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of the raw lake, partitioned by month, and verify it."""
    compaction_args = options.output_path, options.rows_per_file
    run_on_lake(
        spark, options.raw_path, lambda raw: compaction.compact(raw, *compaction_args)
    )


def purge(spark: SparkSession, options: Namespace) -> None:
    """Expire old raw rows, rebuild the refined table and print the directories no longer in use."""
    table = _build_refined_table(spark, options)
    lake = RawLake(spark, options.raw_path)
    expired = retention.purge_and_rebuild(lake, table, options.keep_from)
    for root, directories in ((lake.root, expired.raw), (table.root, expired.refined)):
        for directory in directories:
            print(files.join(root, directory))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named job, audit or analysis over a directory of input tables."""
    query_fn = discover_queries()[options.name]
    parameters = dict(options.parameters)
    if unsupported_parameters := sorted(
        parameters.keys() - get_optional_parameters(query_fn)
    ):
        raise ValueError(
            f"{options.name} does not take: {', '.join(unsupported_parameters)}"
        )
    _write_or_show(query_fn(spark, options.tables, **parameters), options)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _output_all_rows(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
        return
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():
        print(*row, sep="\t")


def _build_scheduled_request(spark: SparkSession, options: Namespace) -> IngestRequest:
    watchlist = options.tickers or read_with_table_schema(
        spark, options.watchlist, "watchlist"
    ).select("symbol")
    return build_scheduled_request(
        watchlist,
        options.destination,
        start=options.start,
        end=options.end,
        today=options.today,
        prefix=options.prefix,
        layout=options.layout,
        report_path=options.report,
    )


def _run_ingest(
    spark: SparkSession, options: Namespace, request: IngestRequest
) -> IngestResult:
    """Read the vendor input in the selected format and ingest it.

    With ``--local-output``, the write log and notifications are written only if their paths are
    set explicitly.
    """
    base_path = None if request.local_output else request.destination
    request = replace(
        request,
        log_path=options.log or (base_path and files.join(base_path, "loads")),
        messages_path=options.messages
        or (base_path and files.join(base_path, "messages")),
    )
    path = options.input
    if options.format == "frames":
        result = ingest_frames(
            read_with_table_schema(spark, path, "vendor_frames"), request
        )
    elif options.format == "csv-per-symbol":
        result = ingest_frames(read_frame_files(spark, path), request)
    elif options.format == "quotes":
        result = ingest_quotes(
            read_with_table_schema(spark, path, "vendor_quotes"), request
        )
    else:
        lines = read_export(
            spark, path, options.format, options.symbol, options.date_format
        )
        result = ingest_quotes(lines, request)
    for action, count in result.record.groupBy("action").count().collect():
        log.info("Partitions %s: %d", action, count)
    return result


def _build_refined_table(spark: SparkSession, options: Namespace) -> RefinedTable:
    return RefinedTable(
        spark, options.output_path, options.database, options.table, options.layout
    )
