"""The nightly pipeline: ingest quotes, emit upload notifications, dispatch requests and refine."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from barwright.defaults import REFINE_JOB_NAME
from barwright.ingestion.job import IngestResult, ingest_quotes
from barwright.notifications.dispatch import (
    DISPATCHED_REQUESTS_SCHEMA,
    dispatch,
    get_requested_partitions,
)
from barwright.plans.request import IngestRequest, WriteMode
from barwright.refining.incremental import refresh_partitions
from barwright.refining.job import publish_lake
from barwright.refining.serving import serving
from barwright.schemas import UPLOAD_NOTIFICATIONS_SCHEMA
from barwright.sources import files
from barwright.sources.journal import read_journal
from barwright.sources.lake import read_lake
from barwright.sources.refined_table import RefinedTable

log = logging.getLogger(__name__)


def run_nightly_pipeline(
    lines: DataFrame, request: IngestRequest, target: RefinedTable
) -> IngestResult:
    """Ingest vendor lines and refresh the published table from the resulting notifications.

    Each stage reads the previous stage's persisted output, so a run that fails at any point can be
    retried.
    """
    if not request.messages_path:
        raise ValueError("A night needs a folder for its upload messages")
    ingest_result = ingest_quotes(lines, request)
    if request.write_mode is not WriteMode.NONE:
        refine_from_notifications(request.messages_path, request.lake_path, target)
    return ingest_result


def run_end_to_end(
    lines: DataFrame, request: IngestRequest, messages_path: str, target: RefinedTable
) -> DataFrame:
    """Run the full pipeline on vendor lines and return the published table's rows."""
    run_nightly_pipeline(lines, replace(request, messages_path=messages_path), target)
    return target.read()


def refine_from_notifications(
    messages_path: str, raw_path: str, target: RefinedTable
) -> None:
    """Dispatch new upload notifications as refine requests and process all pending requests.

    Requests are stored under ``messages_path``. The first run refines the whole lake. Later runs
    refresh each requested ticker from its earliest requested date, so every write to the lake must
    have a notification in ``messages_path``.
    """
    spark = target.spark
    requests_path = files.join(messages_path, "_requests")
    notifications = read_journal(spark, messages_path, UPLOAD_NOTIFICATIONS_SCHEMA)
    dispatch(notifications, REFINE_JOB_NAME, requests_path)
    with serving(
        read_journal(spark, requests_path, DISPATCHED_REQUESTS_SCHEMA), target
    ) as pending:
        if target.was_published_whole():
            target.register()
            refresh_partitions(raw_path, get_requested_partitions(pending), target)
        elif pending.isEmpty():
            log.warning("No upload was announced; the refine job is not started")
        else:
            publish_lake(read_lake(spark, raw_path), target)
