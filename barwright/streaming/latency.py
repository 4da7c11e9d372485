"""Latency between a file landing and its upload notification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from barwright.functions import clock
from barwright.notifications.records import extract_notified_partitions
from barwright.operators.carry import carry_across_ranges, carry_forward
from barwright.operators.skew import MAX_GROUP_ROWS, apply_by_group_size
from barwright.schemas import PARTITION_KEY
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.layouts import PartitionPeriod
from barwright.streaming.job import EventLog, StreamJob

DEADLINE_MINUTES = 60

LATENCY_SCHEMA = {
    "dt": "date",
    "ticker": "string",
    "landed_at": "timestamp_ntz",
    "notified_at": "timestamp_ntz",
    "latency_ms": "bigint",
}

_MATCH_KEY = ("ticker", "dt")
_EVENT_SCHEMA = {
    "dt": "date",
    "ticker": "string",
    "at": "timestamp_ntz",
    "is_notice": "boolean",
}


def union_latency_events(raw_bars: DataFrame, notifications: DataFrame) -> DataFrame:
    """Union landings and notifications into one event stream for :class:`NotificationLatency`."""
    landing_events = raw_bars.select(*PARTITION_KEY, "landed_at", lit(False))
    notification_events = extract_notified_partitions(notifications).select(
        *PARTITION_KEY, "sent_at", lit(True)
    )
    return landing_events.union(notification_events).toDF(*_EVENT_SCHEMA)


class NotificationLatency(StreamJob):
    """Matches each landed file to its first notification within one hour.

    Both event types are logged by trading day, and a lake partition is recomputed whenever it
    receives a new event, so events can arrive in either order and arbitrarily late. ``period``
    must be at least a day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        self.table = PartitionedTable(
            spark, root, LATENCY_SCHEMA, _MATCH_KEY, period.folders("dt")
        )
        self.log = EventLog(
            spark, root, _EVENT_SCHEMA, _MATCH_KEY, period.folders("dt")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_EVENT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(compute_latencies(self.log.add(batch_df)))


def compute_latencies(
    events: DataFrame, max_ticker_events: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the latency from each landing to the next notification for its partition.

    Latency is null if no notification was sent by the deadline. Notification times are
    backward-filled onto earlier landings, which avoids a many-to-many join when a partition has
    repeated uploads and notifications.
    """
    backward_fill_args = PARTITION_KEY, [desc("at"), desc("is_notice")], "notice"
    matched_df = apply_by_group_size(
        events.withColumn("notice", when(col("is_notice"), col("at"))),
        "ticker",
        small=lambda df: carry_forward(df, *backward_fill_args).distinct(),
        large=lambda df: carry_across_ranges(df.distinct(), *backward_fill_args),
        max_rows=max_ticker_events,
    )
    landed_at = col("at")
    next_sent_at = col("notice")
    notified_at = when(
        next_sent_at <= landed_at + clock.minutes_interval(DEADLINE_MINUTES),
        next_sent_at,
    )
    return (
        matched_df.filter(~col("is_notice"))
        .select(
            *PARTITION_KEY,
            landed_at,
            notified_at,
            clock.millis_between(landed_at, notified_at)
        )
        .toDF(*LATENCY_SCHEMA)
    )
