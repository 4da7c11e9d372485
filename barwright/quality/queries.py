"""Named audits over a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from barwright.defaults import FIRST_PUBLISHED_AT, SCHEDULED_DAY
from barwright.functions import clock
from barwright.ingestion.cleaning import clean_lines
from barwright.quality import lake, reconcile, restatement, revisions, rules, vendor
from barwright.refining.daily import refine
from barwright.sources.tables import read_table
from barwright.sources.workspace import Workspace


def quarantine_vendor_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write accepted and rejected vendor lines separately and return the rejects with a reason."""
    workspace = Workspace(spark, "quarantine_vendor_rows")
    lines = read_table(spark, sf_dir, "vendor_quotes")
    accepted_path = workspace.path("accepted")
    quarantine_path = workspace.path("quarantine")
    quarantined = vendor.quarantine_lines(lines, accepted_path, quarantine_path)
    return quarantined.select("fetch_id", "line_no", "symbol", "reason", "bad_text")


def vendor_coercion_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values lost or changed by numeric coercion, per symbol and field."""
    return vendor.profile_numeric_coercion(read_table(spark, sf_dir, "vendor_quotes"))


def fetch_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each symbol requested by a run returned usable bars."""
    runs = read_table(spark, sf_dir, "ingestion_runs")
    return vendor.classify_downloads(runs, read_table(spark, sf_dir, "vendor_quotes"))


def quote_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each version of a bar's close, adjusted close and volume, with its validity period."""
    return revisions.build_revision_history(read_table(spark, sf_dir, "vendor_quotes"))


def revision_lag_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the lag from trade date to vendor revision, to help size the lookback window."""
    return revisions.count_revisions_by_age(quote_revision_history(spark, sf_dir))


def restate_adjusted_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate each symbol's adjusted closes on a common basis, regardless of download date."""
    return restatement.restate_closes(read_table(spark, sf_dir, "vendor_quotes"))


def slug_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find symbols that share a partition directory and can therefore overwrite each other."""
    lines = read_table(spark, sf_dir, "vendor_quotes")
    return lake.find_slug_collisions(lines, read_table(spark, sf_dir, "raw_bars"))


def reconcile_vendor_with_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bars whose latest vendor close is missing or different in the lake."""
    bars = clean_lines(read_table(spark, sf_dir, "vendor_quotes"))
    return reconcile.reconcile_vendor_closes(
        bars, read_table(spark, sf_dir, "raw_bars")
    )


def reconcile_uploads_with_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile lake partitions with upload notifications to find missing messages and files."""
    notifications = read_table(spark, sf_dir, "upload_notifications")
    return reconcile.reconcile_uploads(
        notifications, read_table(spark, sf_dir, "raw_bars")
    )


def refined_table_drift(
    spark: SparkSession, sf_dir: str, published_at: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Find the missing rows and stale columns of a refined table built at ``published_at``."""
    raw = read_table(spark, sf_dir, "raw_bars")
    published = refine(
        raw.filter(col("landed_at") < clock.timestamp_literal(published_at))
    )
    return reconcile.reconcile_refined_table(published, raw)


def duplicate_bar_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report ticker-days with duplicate raw rows and their excess volume in the refined table."""
    return lake.find_duplicate_days(read_table(spark, sf_dir, "raw_bars"))


def validate_raw_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid and invalid raw rows separately and return one row per rule violation."""
    workspace = Workspace(spark, "validate_raw_bars")
    raw = read_table(spark, sf_dir, "raw_bars")
    invalid = rules.quarantine_bars(
        raw, workspace.path("passing"), workspace.path("quarantine")
    )
    return invalid.select(
        "bar_id",
        explode("broken_rules").alias("rule_name"),
        col("ticker_symbol").alias("ticker"),
        "trade_date",
    )


def missing_session_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trading days missing within each ticker's history, as ranges to backfill."""
    return lake.find_session_gaps(read_table(spark, sf_dir, "raw_bars"))


def ticker_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the coverage, freshness and timeliness of each ticker's data."""
    return lake.compute_freshness(read_table(spark, sf_dir, "raw_bars"))


def session_completeness(
    spark: SparkSession, sf_dir: str, today: date = SCHEDULED_DAY
) -> DataFrame:
    """Count the listed tickers present in the lake on each day, to detect failed runs."""
    return lake.compute_completeness(read_table(spark, sf_dir, "raw_bars"), today)
