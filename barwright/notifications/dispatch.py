"""Dispatch a refine request for every upload message that references a valid object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, size, to_json, when

from barwright.functions import payloads
from barwright.functions.evaluation import with_pushdown_barrier
from barwright.notifications.records import with_partition_columns
from barwright.operators.joins import anti_join
from barwright.schemas import PARTITION_KEY, REFINE_REQUESTS_SCHEMA
from barwright.sources.journal import append_to_journal, read_journal

OUTCOME_STARTED = "started"
OUTCOME_IGNORED = "ignored"

# A request reuses the ID of the message that triggered it.
DISPATCHED_REQUESTS_SCHEMA = {
    **REFINE_REQUESTS_SCHEMA,
    "job_name": "string",
    "object_count": "bigint",
}


def outcomes(notifications: DataFrame) -> DataFrame:
    """Return each delivery's status and, if it starts a run, the JSON manifest of its objects."""
    object_count = size("objects").cast("bigint")
    objects = payloads.parse_valid_objects(col("payload"))
    return notifications.select("*", with_pushdown_barrier(objects=objects)).select(
        "message_id",
        "sent_at",
        when(object_count > 0, OUTCOME_STARTED)
        .otherwise(OUTCOME_IGNORED)
        .alias("status"),
        object_count.alias("object_count"),
        when(object_count > 0, to_json("objects")).alias("manifest"),
    )


def dispatch(
    notifications: DataFrame, job_name: str | None, requests_path: str
) -> DataFrame:
    """Write a refine request per ``started`` delivery, skipping previously dispatched messages.

    Returns the new requests.
    """
    spark = notifications.sparkSession
    dispatched_ids = read_journal(
        spark, requests_path, DISPATCHED_REQUESTS_SCHEMA
    ).select("request_id")
    new_notifications = anti_join(
        notifications, dispatched_ids.toDF("message_id"), ["message_id"]
    )
    write_refine_requests(outcomes(new_notifications), job_name, requests_path)
    return anti_join(
        read_journal(spark, requests_path, DISPATCHED_REQUESTS_SCHEMA),
        dispatched_ids,
        ["request_id"],
    )


def write_refine_requests(
    outcomes_df: DataFrame, job_name: str | None, requests_path: str
) -> None:
    """Write a refine request for each :func:`outcomes` row with status ``started``."""
    if not job_name:
        raise ValueError("The name of the refine job is not configured")
    requests = outcomes_df.filter(col("status") == OUTCOME_STARTED).withColumn(
        "job_name", lit(job_name)
    )
    column_mapping = {"message_id": "request_id", "sent_at": "requested_at"}
    append_to_journal(
        requests.withColumnsRenamed(column_mapping),
        requests_path,
        DISPATCHED_REQUESTS_SCHEMA,
    )


def get_requested_partitions(requests: DataFrame) -> DataFrame:
    """Return the lake partitions in the requests' manifests, ignoring malformed manifests."""
    object_keys = explode(payloads.parse_manifest_keys(col("manifest"))).alias(
        "object_key"
    )
    return (
        with_partition_columns(requests.select(object_keys))
        .select(*PARTITION_KEY)
        .dropna()
    )


def get_requested_slugs(requests: DataFrame) -> DataFrame:
    """Return the distinct slugs from :func:`get_requested_partitions` as a ``ticker`` column."""
    return get_requested_partitions(requests).select("ticker").distinct()
