"""Publish upload notifications for storage that does not emit its own."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    sort_array,
    transform,
    trunc,
    xxhash64,
)

from barwright.defaults import KEY_PREFIX
from barwright.functions import clock, naming, payloads
from barwright.operators.skew import repartition_across_cores
from barwright.schemas import UPLOAD_NOTIFICATIONS_SCHEMA
from barwright.sources.journal import append_to_journal


def announce(bars: DataFrame, path: str, bucket: str, prefix: str = KEY_PREFIX) -> None:
    """Append messages for the partitions of ``bars`` to the journal that refine jobs consume."""
    append_to_journal(
        build_upload_messages(bars, bucket, prefix), path, UPLOAD_NOTIFICATIONS_SCHEMA
    )


def build_upload_messages(
    bars: DataFrame, bucket: str, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Build upload messages with one record per partition of ``bars``.

    A message covers one ticker and month, so it has at most 31 records.
    """
    slug = naming.key_safe_slug(col("ticker"))
    object_keys = transform("days", lambda day: naming.object_key(day, slug, prefix))
    sent_at = clock.now()
    ticker_months = bars.groupBy("ticker", trunc("dt", "month").alias("month")).agg(
        sort_array(collect_set("dt")).alias("days")
    )
    return repartition_across_cores(ticker_months, "ticker", "month").select(
        xxhash64(lit(bucket), "ticker", "month", sent_at).alias("message_id"),
        sent_at.alias("sent_at"),
        payloads.build_notification_payload(lit(bucket), object_keys).alias("payload"),
    )
