"""Streaming jobs that record and aggregate upload notifications.

A redelivered message has the same ``sent_at`` as the original. Messages are partitioned by that
timestamp, so deduplicating a redelivery reads only one partition, however late it arrives.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from barwright.functions import clock
from barwright.notifications.dispatch import outcomes
from barwright.notifications.records import (
    extract_valid_records,
    with_partition_columns,
)
from barwright.operators.joins import null_safe_join
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.layouts import PartitionPeriod
from barwright.sources.workspace import checkpoint_rows
from barwright.streaming.job import EventLog, StreamJob

BURST_GAP_MINUTES = 5

LEDGER_SCHEMA = {
    "message_id": "bigint",
    "record_pos": "int",
    "sent_at": "timestamp_ntz",
    "bucket_name": "string",
    "object_key": "string",
    "dt": "date",
    "ticker": "string",
}

HOURLY_COUNTS_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "deliveries": "bigint",
    "redeliveries": "bigint",
    "started": "bigint",
    "ignored": "bigint",
    "object_count": "bigint",
}

BURSTS_SCHEMA = {
    "bucket_name": "string",
    "first_sent_at": "timestamp_ntz",
    "last_sent_at": "timestamp_ntz",
    "messages": "bigint",
    "object_count": "bigint",
}

_DELIVERY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "message_id": "bigint",
    "object_count": "bigint",
    "deliveries": "bigint",
    "batch_id": "bigint",
}

_MESSAGE_KEY = ("sent_at", "message_id")
_UPLOAD_SCHEMA = {
    name: LEDGER_SCHEMA[name] for name in (*_MESSAGE_KEY, "record_pos", "bucket_name")
}


class UploadLedger(StreamJob):
    """Stores each message's valid records once, deduplicating redeliveries."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        self.table = PartitionedTable(
            spark, root, LEDGER_SCHEMA, _MESSAGE_KEY, period.folders("sent_at")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_partition_columns(extract_valid_records(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_missing(
            batch_df.distinct(), lambda: self.table.read_keys(batch_df)
        )


class DispatchRate(StreamJob):
    """Counts run-triggering, ignored and duplicate deliveries per hour of ``sent_at``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        partitioning = period.folders("hour_start")
        self.table = PartitionedTable(
            spark, root, HOURLY_COUNTS_SCHEMA, ["hour_start"], partitioning
        )
        self.log = EventLog(spark, root, _DELIVERY_SCHEMA, ["hour_start"], partitioning)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = clock.floor_minutes(col("sent_at"), 60).alias("hour_start")
        return outcomes(stream_df).select(hour_start, "message_id", "object_count")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        logged_deliveries = self.log.add(
            delivery_counts.withColumn("batch_id", lit(batch_id))
        )
        self.table.upsert(_aggregate_hourly_counts(logged_deliveries.distinct()))


class UploadBursts(StreamJob):
    """Sessionizes each bucket's uploads into bursts, split by gaps of more than five minutes.

    Messages in the same five-minute slot always belong to the same burst. Each batch's new messages
    are pre-aggregated into slots (at most 288 per bucket per day) and merged only with bursts that
    overlap or adjoin their time range. Bursts are partitioned by end time, so earlier partitions
    are pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        key_cols = ["bucket_name", "last_sent_at"]
        batch_schema = {"batch_id": "bigint"}
        self.table = PartitionedTable(
            spark,
            root,
            BURSTS_SCHEMA | batch_schema,
            key_cols,
            period.folders("last_sent_at"),
        )
        self.log = EventLog(
            spark,
            root,
            _UPLOAD_SCHEMA | batch_schema,
            _MESSAGE_KEY,
            period.folders("sent_at"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_valid_records(stream_df).select(*_UPLOAD_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_uploads = self.log.add(
            batch_df.distinct().withColumn("batch_id", lit(batch_id))
        )
        uploads = logged_uploads.groupBy(*_UPLOAD_SCHEMA).agg(
            F.min("batch_id").alias("batch_id")
        )
        slots = checkpoint_rows(
            _aggregate_time_slots(uploads.filter(col("batch_id") == batch_id))
        )

        max_gap = clock.minutes_interval(BURST_GAP_MINUTES)
        time_bounds = slots.groupBy("bucket_name").agg(
            (F.min("first_sent_at") - max_gap).alias("since"),
            (F.max("last_sent_at") + max_gap).alias("until"),
        )
        lower_bound = time_bounds.agg(F.min("since").cast("string")).first()[0]
        if lower_bound is None:
            return
        self.table.finish_pending()
        candidate_bursts = (
            null_safe_join(
                self.table.read_periods(lower_bound, date.max.isoformat()),
                time_bounds,
                ["bucket_name"],
            )
            .filter("last_sent_at >= since AND first_sent_at <= until")
            .drop("since", "until")
        )
        self.table.replace_selection(
            candidate_bursts, _merge_bursts(candidate_bursts, slots, batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def _aggregate_hourly_counts(delivery_counts: DataFrame) -> DataFrame:
    deliveries = col("deliveries")
    object_count = col("object_count")
    return delivery_counts.groupBy("hour_start").agg(
        F.sum(deliveries).alias("deliveries"),
        (F.sum(deliveries) - count_distinct("message_id")).alias("redeliveries"),
        F.sum(when(object_count > 0, deliveries).otherwise(0)).alias("started"),
        F.sum(when(object_count == 0, deliveries).otherwise(0)).alias("ignored"),
        F.sum(object_count * deliveries).alias("object_count"),
    )


def _aggregate_time_slots(uploads: DataFrame) -> DataFrame:
    slot_start = clock.floor_minutes(col("sent_at"), BURST_GAP_MINUTES)
    slots = uploads.groupBy("bucket_name", slot_start).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count_distinct("message_id").alias("messages"),
        count("*").alias("object_count"),
    )
    return slots.select(*BURSTS_SCHEMA)


def _merge_bursts(bursts: DataFrame, slots: DataFrame, batch_id: int) -> DataFrame:
    """Merge slots into bursts. Each burst stores its latest batch ID, so replays are idempotent."""
    bucket_window = Window.partitionBy("bucket_name").orderBy("first_sent_at")
    prev_max_end = F.max("last_sent_at").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("first_sent_at")
    is_slot = isnull("batch_id")
    is_burst_start = prev_max_end.isNull() | (
        start > prev_max_end + clock.minutes_interval(BURST_GAP_MINUTES)
    )

    def sum_counts(col_name: str) -> Column:
        stored_total = F.sum(when(~is_slot, col(col_name)))
        return (
            when(F.max("batch_id") == batch_id, stored_total)
            .otherwise(F.sum(col_name))
            .alias(col_name)
        )

    return (
        bursts.unionByName(slots, allowMissingColumns=True)
        .withColumn("opening", when(is_burst_start, start))
        .withColumn("first_sent_at", F.max("opening").over(bucket_window))
        .groupBy("bucket_name", "first_sent_at")
        .agg(
            F.max("last_sent_at").alias("last_sent_at"),
            sum_counts("messages"),
            sum_counts("object_count"),
            F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id"),
        )
    )
