"""Reconciliation of the lake with vendor data, upload notifications and the published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    isnan,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from barwright.notifications.records import extract_notified_partitions
from barwright.operators.differences import diff_by_key
from barwright.refining.daily import refine
from barwright.schemas import FETCH_ORDER, PARTITION_KEY, REFINED_SCHEMA

# Differences of up to half a cent are treated as rounding error.
CLOSE_TOLERANCE = 0.005


def reconcile_vendor_closes(bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the latest vendor closes that are missing or different in the lake."""
    symbol = col("ticker_symbol").alias("symbol")
    line_no_desc = bitwise_not("line_no").alias("line")
    latest = F.max(struct(*FETCH_ORDER, line_no_desc, "close_price"))
    vendor = bars.groupBy(symbol, "trade_date").agg(
        latest["close_price"].alias("vendor_close")
    )
    lake = raw.groupBy(symbol, "trade_date").agg(
        min_by("close_price", "bar_id").alias("lake_close"), lit(True).alias("in_lake")
    )
    lake_close = col("lake_close")
    vendor_close = col("vendor_close")
    differs = (lake_close != vendor_close) & (
        F.abs(lake_close - vendor_close) > CLOSE_TOLERANCE
    )
    finding = when(isnull("in_lake"), "missing_in_lake").when(
        lake_close.isNull() | isnan(lake_close) | differs, "close_differs"
    )
    return (
        vendor.join(lake, ["symbol", "trade_date"], "left")
        .select(
            "symbol", "trade_date", finding.alias("finding"), vendor_close, lake_close
        )
        .filter(col("finding").isNotNull())
    )


def reconcile_uploads(notifications: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the status of each partition that has a notification or landed since the first one."""
    notified = (
        extract_notified_partitions(notifications)
        .groupBy(*PARTITION_KEY)
        .agg(
            count_distinct("message_id").alias("messages"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    landed = raw.groupBy(*PARTITION_KEY).agg(F.max("landed_at").alias("landed_at"))
    first_sent_at = notifications.select(F.min("sent_at")).scalar()
    status = (
        when(isnull("landed_at"), "not_in_lake")
        .when(isnull("last_sent_at"), "unannounced")
        .when(col("last_sent_at") < col("landed_at"), "stale_notice")
        .otherwise("ok")
    )
    return (
        notified.join(landed, list(PARTITION_KEY), "full")
        .filter(col("messages").isNotNull() | (col("landed_at") >= first_sent_at))
        .fillna(0, ["messages"])
        .withColumn("status", status)
    )


def reconcile_refined_table(published: DataFrame, raw: DataFrame) -> DataFrame:
    """Find a refined table's ``missing``, ``stale`` and ``orphaned`` rows relative to the lake."""
    old = col("old")
    new = col("new")
    key_cols = ("ticker", "trade_date")
    finding = (
        when(old.isNull(), "missing").when(new.isNull(), "orphaned").otherwise("stale")
    )
    stale_cols = (
        when(~old[name].eqNullSafe(new[name]), name) for name in REFINED_SCHEMA
    )
    return diff_by_key(published, refine(raw), key_cols).select(
        *(coalesce(new, old)[name].alias(name) for name in key_cols),
        finding.alias("finding"),
        when(finding == "stale", concat_ws(",", *stale_cols)).alias("stale_columns"),
    )
