"""Dead-letter handling for messages and records that cannot trigger a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from barwright.functions import naming, payloads
from barwright.functions.evaluation import with_pushdown_barrier


def dead_letters(notifications: DataFrame) -> DataFrame:
    """Return one row per invalid record, or one with ``record_pos`` 0 per invalid message.

    Each row has the first matching rejection reason and the original payload. Messages with errors
    are deduplicated before their records are exploded, so a payload is shuffled only once.
    """
    objects = col("objects")
    message_reason = when(objects.isNull(), "unreadable").otherwise("no_records")
    record_errors = transform(
        objects,
        lambda record, index: _error_struct(
            index + 1, _rejection_reason(record), record["key"]
        ),
    )
    errors = when(
        array_size(objects) > 0,
        F.filter(record_errors, lambda error: error["reason"].isNotNull()),
    ).otherwise(array(_error_struct(lit(0), message_reason, lit(None).cast("string"))))
    return (
        notifications.select(
            "*",
            with_pushdown_barrier(
                objects=payloads.parse_notification_objects(col("payload"))
            ),
        )
        .select(
            "message_id", "sent_at", "payload", with_pushdown_barrier(faults=errors)
        )
        .filter(size("faults") > 0)
        .dropDuplicates(["message_id"])
        .select("message_id", inline("faults"), "sent_at", "payload")
    )


def _rejection_reason(record: Column) -> Column:
    bucket, key = record["bucket"], record["key"]
    has_partition_date = exists(
        array(naming.extract_partition_path(key)),
        lambda path: naming.extract_partition_date(path).isNotNull(),
    )
    return (
        when(bucket.isNull() | (bucket == ""), "no_bucket")
        .when(key.isNull() | (key == ""), "no_key")
        .when(naming.is_undecodable(key), "undecodable_key")
        .when(~has_partition_date, "not_a_partition")
    )


def _error_struct(record_pos: Column, reason: Column, key: Column) -> Column:
    return struct(
        record_pos.alias("record_pos"), reason.alias("reason"), key.alias("object_key")
    )
