"""Explode upload messages into one row per record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, when

from barwright.functions import naming, payloads
from barwright.functions.evaluation import with_pushdown_barrier


def extract_valid_records(notifications: DataFrame) -> DataFrame:
    """Return the records that have a bucket and a key, including redeliveries.

    ``record_pos`` is the 1-based position among all records of the message, valid or not.
    """
    objects = payloads.parse_notification_objects(col("payload"))
    return (
        notifications.select(
            "message_id", "sent_at", posexplode(objects).alias("at", "object")
        )
        .filter(payloads.is_complete(col("object")))
        .select(
            "message_id",
            (col("at") + 1).alias("record_pos"),
            "sent_at",
            col("object.bucket").alias("bucket_name"),
            col("object.key").alias("object_key"),
        )
    )


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add ``dt`` and ``ticker`` from the object key. Both are null if it has no valid partition."""
    partition_path = col("folders")
    return (
        records.select(
            "*",
            with_pushdown_barrier(
                folders=naming.extract_partition_path(col("object_key"))
            ),
        )
        .select(
            "*", with_pushdown_barrier(dt=naming.extract_partition_date(partition_path))
        )
        .withColumn(
            "ticker",
            when(isnotnull("dt"), naming.extract_partition_slug(partition_path)),
        )
        .drop("folders")
    )


def extract_notified_partitions(notifications: DataFrame) -> DataFrame:
    """Return one row per record that references a lake partition, regardless of bucket."""
    partition_records = with_partition_columns(
        extract_valid_records(notifications)
    ).filter(col("dt").isNotNull())
    return partition_records.select("message_id", "sent_at", "dt", "ticker")
