"""Named refine jobs over a directory of input tables. Each publishes to its own workspace."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, lit, sign

from barwright.defaults import (
    FIRST_NIGHTLY_RUN_DATE,
    FIRST_PUBLISHED_AT,
    RANGE_END,
    RANGE_START,
)
from barwright.functions import clock, naming
from barwright.maintenance.changes import apply_changes
from barwright.operators.joins import broadcast_if_small, null_safe_join
from barwright.plans.request import IngestRequest
from barwright.quality.rules import get_distinct_valid_bars
from barwright.refining.daily import refine, refine_range
from barwright.refining.end_to_end import run_end_to_end, run_nightly_pipeline
from barwright.refining.incremental import label_changes, merge_new_rows
from barwright.refining.job import publish_lake, run_refine
from barwright.refining.point_in_time import compute_first_published_values
from barwright.refining.serving import process_pending_requests
from barwright.schemas import REFINED_SCHEMA
from barwright.sources.catalog import get_workspace_database
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout
from barwright.sources.refined_table import RefinedTable
from barwright.sources.tables import read_table, table_path
from barwright.sources.workspace import Workspace


def refine_daily_bars(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Refine the raw lake, publish it in the catalog and return the published rows."""
    return _publish(spark, sf_dir, "raw_bars", layout)


def refine_legacy_lake(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Refine and publish the legacy lake, which has only slugs and stores dates as strings."""
    return _publish(spark, sf_dir, "legacy_bars", layout)


def quotes_end_to_end(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Ingest all vendor quotes, emit upload notifications and publish the refined table."""
    workspace = Workspace(spark, "quotes_end_to_end")
    return run_end_to_end(
        read_table(spark, sf_dir, "vendor_quotes"),
        IngestRequest(destination=workspace.root, overwrite=True, layout=layout),
        workspace.path("messages"),
        RefinedTable.in_workspace(workspace, layout),
    )


def nightly_ingest_refresh(
    spark: SparkSession,
    sf_dir: str,
    layout: Layout = Layout.DAY,
    start: date = FIRST_NIGHTLY_RUN_DATE,
) -> DataFrame:
    """Run two nightly loads after an initial load and return the histories of the tickers each wrote."""
    workspace = Workspace(spark, "nightly")
    request = IngestRequest(
        workspace.root,
        overwrite=True,
        layout=layout,
        messages_path=workspace.path("messages"),
    )
    table = RefinedTable.in_workspace(workspace, layout)
    lines = read_table(spark, sf_dir, "vendor_quotes")
    line_night_no = sign(datediff(col("fetched_at").cast("date"), lit(start))) + 1
    close_cols = [*table.key, "closing_price"]
    trend_cols = ["close_ma_5", "close_delta"]

    nightly_results, previous_snapshot = [], None
    for night_no in range(3):
        ingest_result = run_nightly_pipeline(
            lines.filter(line_night_no == night_no), request, table
        )
        snapshot_cols = (
            close_cols if previous_snapshot is None else close_cols + trend_cols
        )
        snapshot = workspace.store(
            table.read().select(snapshot_cols), f"night_{night_no}"
        )
        snapshot = snapshot.withColumn("slug", naming.slug(col("ticker")))
        if previous_snapshot is not None:
            slugs = broadcast_if_small(
                ingest_result.record.selectExpr("ticker AS slug").distinct()
            )
            histories = null_safe_join(snapshot, slugs, ["slug"], "left_semi")
            previous_closes = null_safe_join(
                previous_snapshot, slugs, ["slug"], "left_semi"
            ).drop("slug")
            histories = null_safe_join(
                histories, previous_closes.hint("merge"), table.key, "left"
            )
            night_col = lit(night_no).alias("night_no")
            nightly_results.append(
                histories.select(night_col, *close_cols, "earlier_close", *trend_cols)
            )
        previous_snapshot = snapshot.select(
            *table.key, "slug", col("closing_price").alias("earlier_close")
        )
    return nightly_results[0].union(nightly_results[1])


def refresh_from_manifests(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Publish the lake, apply changes to it, process the stored requests and return the diff."""
    workspace = Workspace(spark, "refresh_from_manifests")
    lake = RawLake(spark, workspace.path("raw"), layout)
    lake.overwrite_folders(read_table(spark, sf_dir, "raw_bars"))
    table = RefinedTable.in_workspace(workspace, layout)
    publish_lake(lake.read(), table)

    apply_changes(read_table(spark, sf_dir, "lake_changes"), lake)
    requests = read_table(spark, sf_dir, "refine_requests")
    return label_changes(process_pending_requests(requests, lake.root, table))


def refine_late_arrivals(
    spark: SparkSession,
    sf_dir: str,
    layout: Layout = Layout.DAY,
    published_at: datetime = FIRST_PUBLISHED_AT,
) -> DataFrame:
    """Publish the lake as of ``published_at``, merge late arrivals and return the affected rows."""
    raw = read_table(spark, sf_dir, "raw_bars")
    is_late = col("landed_at") >= clock.timestamp_literal(published_at)
    table = RefinedTable.in_workspace(Workspace(spark, "refine_late_arrivals"), layout)
    table.replace_all(refine(raw.filter(~is_late)))
    return merge_new_rows(raw, is_late, table)


def sync_refined_catalog(
    spark: SparkSession,
    sf_dir: str,
    layout: Layout = Layout.DAY,
    published_at: datetime = FIRST_PUBLISHED_AT,
) -> DataFrame:
    """Migrate a table published without ``close_delta`` and count added rows and deltas per day."""
    raw = read_table(spark, sf_dir, "raw_bars")
    workspace = Workspace(spark, "sync_refined_catalog")

    old_schema = {
        name: dtype for name, dtype in REFINED_SCHEMA.items() if name != "close_delta"
    }
    old_table = RefinedTable.in_workspace(workspace, layout, old_schema)
    old_table.replace_all(
        refine(raw.filter(col("landed_at") < clock.timestamp_literal(published_at)))
    )
    existing_keys = workspace.store(
        old_table.read().select("ticker", "dt", lit(True).alias("held")), "held"
    )

    new_table = RefinedTable.in_workspace(workspace, layout)
    new_table.replace_all(refine(raw))
    return (
        null_safe_join(
            spark.table(new_table.entry.name), existing_keys, ["ticker", "dt"], "left"
        )
        .groupBy("dt")
        .agg(
            count("*").alias("tickers"),
            count_if(col("held").isNull()).alias("tickers_added"),
            count("close_delta").alias("with_delta"),
        )
    )


def refined_watchlist_range(
    spark: SparkSession, sf_dir: str, start: date = RANGE_START, end: date = RANGE_END
) -> DataFrame:
    """Return the watchlist's refined rows for a date range, using prior history for the lookback."""
    symbols = read_table(spark, sf_dir, "watchlist").select("symbol")
    return refine_range(read_table(spark, sf_dir, "raw_bars"), symbols, start, end)


def refine_as_first_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's close, moving average and delta as first published, before any revision."""
    return compute_first_published_values(read_table(spark, sf_dir, "vendor_quotes"))


def refine_validated_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine only the raw bars that pass every quality rule, after removing exact duplicates."""
    return refine(get_distinct_valid_bars(read_table(spark, sf_dir, "raw_bars")))


def _publish(
    spark: SparkSession, sf_dir: str, lake_name: str, layout: Layout
) -> DataFrame:
    workspace = Workspace(spark, f"refined_{lake_name}")
    return run_refine(
        spark,
        raw_path=table_path(sf_dir, lake_name),
        output_path=workspace.path("refined"),
        database=get_workspace_database(spark),
        table=workspace.name,
        layout=layout,
    )
