"""Named streaming jobs. Each replays input tables in micro-batches and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import PARTITIONED_BAR_SCHEMA
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout
from barwright.sources.refined_table import RefinedTable
from barwright.sources.tables import table_path
from barwright.sources.workspace import Workspace
from barwright.streaming.board import LatestQuotes
from barwright.streaming.inputs import replay_table
from barwright.streaming.lake import LandQuotes, RefineOnUpload
from barwright.streaming.latency import NotificationLatency, union_latency_events
from barwright.streaming.uploads import DispatchRate, UploadBursts, UploadLedger


def stream_land_quotes(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Stream vendor lines into a raw lake and return its contents."""
    workspace = Workspace(spark, "stream_land_quotes")
    job = LandQuotes(RawLake(spark, workspace.path("raw"), layout))
    lake_df = job.catch_up(replay_table(workspace, sf_dir, "vendor_quotes"))
    return lake_df.select("fetch_id", "line_no", *PARTITIONED_BAR_SCHEMA)


def stream_refine_on_upload(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Refresh each ticker as its upload notifications arrive and return the refined table."""
    workspace = Workspace(spark, "stream_refine_on_upload")
    table = RefinedTable.in_workspace(workspace, layout)
    job = RefineOnUpload(table_path(sf_dir, "raw_bars"), table)
    return job.catch_up(replay_table(workspace, sf_dir, "upload_notifications"))


def stream_upload_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each object in each notification message."""
    return _run_upload_stream(spark, sf_dir, UploadLedger, "upload_ledger")


def stream_dispatch_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of deliveries that start a refine run, are ignored or are duplicates."""
    return _run_upload_stream(spark, sf_dir, DispatchRate, "dispatch_rate")


def stream_upload_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each bucket's uploads into bursts that a single refine run could process."""
    return _run_upload_stream(spark, sf_dir, UploadBursts, "upload_bursts")


def stream_latest_quote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's latest close, volume, moving average and delta."""
    workspace = Workspace(spark, "stream_latest_quote")
    job = LatestQuotes(spark, workspace.path("board"))
    return job.catch_up(replay_table(workspace, sf_dir, "raw_bars"))


def stream_notification_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landed file's notification latency, null if none was sent within one hour."""
    workspace = Workspace(spark, "stream_notification_latency")
    events = union_latency_events(
        replay_table(workspace, sf_dir, "raw_bars"),
        replay_table(workspace, sf_dir, "upload_notifications"),
    )
    return NotificationLatency(spark, workspace.path("latency")).catch_up(events)


def _run_upload_stream(
    spark: SparkSession,
    sf_dir: str,
    job_type: type[UploadLedger | DispatchRate | UploadBursts],
    name: str,
) -> DataFrame:
    workspace = Workspace(spark, f"stream_{name}")
    job = job_type(spark, workspace.path(name))
    return job.catch_up(replay_table(workspace, sf_dir, "upload_notifications"))
