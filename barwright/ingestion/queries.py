"""Named ingestion jobs over a directory of input tables. Each job writes to its own workspace."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.defaults import SCHEDULED_DAY
from barwright.ingestion.frames import build_header_mapping
from barwright.ingestion.job import ingest_frames, ingest_quotes
from barwright.ingestion.replay import replay_runs
from barwright.operators.joins import semi_join, anti_join
from barwright.plans.request import IngestRequest, build_scheduled_request
from barwright.schemas import PARTITIONED_BAR_SCHEMA
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout
from barwright.sources.tables import read_table
from barwright.sources.workspace import Workspace


def ingest_vendor_frames(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Ingest all vendor responses, in any header format, into a new lake and return its rows."""
    workspace = Workspace(spark, "ingest_vendor_frames")
    request = IngestRequest(
        destination=workspace.root,
        layout=layout,
        report_path=workspace.path("skipped"),
    )
    result = ingest_frames(read_table(spark, sf_dir, "vendor_frames"), request)
    return result.read_lake().select(*PARTITIONED_BAR_SCHEMA)


def ingest_skip_existing(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Ingest vendor quotes into a copy of the lake, skipping existing (day, ticker) partitions."""
    return _ingest_into_copy(spark, sf_dir, layout, overwrite=False)


def ingest_overwrite(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Overwrite every (day, ticker) partition the vendor delivered, in a copy of the lake."""
    return _ingest_into_copy(spark, sf_dir, layout, overwrite=True)


def ingest_write_log(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Return the write logs of a skip-existing load, then an overwrite, on a copy of the lake."""
    workspace = Workspace(spark, "ingest_write_log")
    request = IngestRequest(
        destination=workspace.root,
        layout=layout,
        log_path=workspace.path("loads"),
        messages_path=workspace.path("messages"),
    )
    lake = RawLake(spark, request.lake_path, layout)
    lake.overwrite_folders(read_table(spark, sf_dir, "raw_bars"))
    quotes = read_table(spark, sf_dir, "vendor_quotes")
    overwrites = read_table(spark, sf_dir, "ingestion_runs").filter("overwrite_flag")
    loads = [
        ingest_quotes(anti_join(quotes, overwrites, ["run_id"]), request),
        ingest_quotes(
            semi_join(quotes, overwrites, ["run_id"]), replace(request, overwrite=True)
        ),
    ]
    skip_log, overwrite_log = (
        load.record.select(lit(load_no).alias("load_no"), "*")
        for load_no, load in enumerate(loads, 1)
    )
    return skip_log.union(overwrite_log)


def ingest_scheduled_week(
    spark: SparkSession, sf_dir: str, today: date = SCHEDULED_DAY
) -> DataFrame:
    """Ingest the last week of watchlist quotes into a new lake partitioned by day and ticker."""
    workspace = Workspace(spark, "ingest_scheduled_week")
    request = build_scheduled_request(
        read_table(spark, sf_dir, "watchlist").select("symbol"),
        destination=workspace.root,
        today=today,
        report_path=workspace.path("skipped"),
    )
    result = ingest_quotes(read_table(spark, sf_dir, "vendor_quotes"), request)
    return result.read_lake().select(*PARTITIONED_BAR_SCHEMA)


def ingest_replay_runs(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Rebuild all destinations from the run log and return the winning fetch for each object."""
    return replay_runs(
        read_table(spark, sf_dir, "ingestion_runs"),
        read_table(spark, sf_dir, "vendor_quotes"),
        Workspace(spark, "ingest_replay_runs").path("lakes"),
        layout,
    )


def vendor_heading_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map bar fields to source headers in each response, to find missing or ambiguous headers."""
    return build_header_mapping(read_table(spark, sf_dir, "vendor_frames"))


def _ingest_into_copy(
    spark: SparkSession, sf_dir: str, layout: Layout, overwrite: bool
) -> DataFrame:
    request = IngestRequest(
        destination=Workspace(spark, "ingest").root,
        overwrite=overwrite,
        layout=layout,
    )
    lake = RawLake(spark, request.lake_path, request.layout)
    lake.overwrite_folders(read_table(spark, sf_dir, "raw_bars"))
    ingest_quotes(read_table(spark, sf_dir, "vendor_quotes"), request)
    return lake.read().select(*PARTITIONED_BAR_SCHEMA)
