"""Named, read-only planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, size

from barwright.ingestion.cleaning import clean_lines
from barwright.plans.backfill import plan_backfill
from barwright.plans.objects import plan_output_objects
from barwright.plans.refresh import plan_refresh
from barwright.plans.runs import merge_date_ranges, resolve_runs
from barwright.sources.tables import read_table


def resolve_run_arguments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged run's effective arguments after applying defaults and validation."""
    return resolve_runs(read_table(spark, sf_dir, "ingestion_runs")).select(
        "run_id",
        "start_date",
        "end_date",
        "status",
        size(array_distinct("symbols")).cast("bigint").alias("symbol_count"),
        "write_mode",
        "destination",
    )


def requested_range_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the merged date ranges requested per symbol, with run and requested-day counts."""
    return merge_date_ranges(read_table(spark, sf_dir, "ingestion_runs"))


def ingest_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the objects that ingesting all vendor quotes would write, flagging existing ones."""
    bars = clean_lines(read_table(spark, sf_dir, "vendor_quotes"))
    return plan_output_objects(bars, read_table(spark, sf_dir, "raw_bars"))


def plan_refresh_from_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the tickers invalidated by upload notifications, with their refresh start dates."""
    notifications = read_table(spark, sf_dir, "upload_notifications")
    return plan_refresh(notifications, read_table(spark, sf_dir, "raw_bars"))


def plan_gap_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which lake gaps can be backfilled from past downloads and which need a new one."""
    bars = clean_lines(read_table(spark, sf_dir, "vendor_quotes"))
    return plan_backfill(read_table(spark, sf_dir, "raw_bars"), bars)
