"""Incremental refresh planning from a backlog of upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from barwright.notifications.records import extract_notified_partitions


def plan_refresh(notifications: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the refresh start date and number of days to rewrite for each notified ticker slug.

    Averages and deltas only look back, so days before the earliest notified date cannot change.
    """
    notified = (
        extract_notified_partitions(notifications)
        .groupBy("ticker")
        .agg(
            F.min("dt").alias("refresh_from"),
            F.max("dt").alias("last_dt"),
            count_distinct("dt").alias("named_days"),
            count_distinct("message_id").alias("messages"),
        )
    )
    return (
        notified.join(lake.select("ticker", "dt").distinct(), "ticker", "left")
        .groupBy(*notified.columns)
        .agg(count_if(col("dt") >= col("refresh_from")).alias("days_to_rewrite"))
    )
