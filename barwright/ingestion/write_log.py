"""Write log recording whether a load created, replaced or skipped each incoming partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from barwright.operators.joins import null_safe_join
from barwright.schemas import FETCH_ORDER, PARTITION_KEY

CREATED = "created"
REPLACED = "replaced"
SKIPPED = "skipped"

WRITE_LOG_SCHEMA = {
    "dt": "date",
    "ticker": "string",
    "fetch_id": "bigint",
    "action": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
}


def build_write_log(
    incoming: DataFrame, lake: DataFrame, existing_log: DataFrame, overwrite: bool
) -> DataFrame:
    """Build the log entries for writing ``incoming`` to ``lake``, given ``existing_log``.

    A load writes its log last. If the lake already contains the incoming fetch but it has no log
    entry, an earlier attempt wrote the data and was interrupted. The partition is then logged as
    created by this load, so that its notification is still published.
    """
    fetch = F.min(struct(*FETCH_ORDER))
    incoming_stats = incoming.groupBy(*PARTITION_KEY).agg(
        fetch.alias("download"), count("*").alias("offered")
    )
    lake_stats = lake.groupBy(*PARTITION_KEY).agg(
        fetch.alias("holder"), count("*").alias("held")
    )
    df = incoming_stats.join(lake_stats, list(PARTITION_KEY), "left").select(
        "*", "download.fetch_id"
    )
    is_new = isnull("held")
    if not overwrite:
        join_keys = [*PARTITION_KEY, "fetch_id"]
        logged_fetches = existing_log.select(
            *join_keys, lit(True).alias("known")
        ).distinct()
        df = null_safe_join(df, logged_fetches, join_keys, "left")
        is_new |= (col("holder") == col("download")) & isnull("known")
    return df.select(
        *PARTITION_KEY,
        "fetch_id",
        when(is_new, CREATED)
        .otherwise(REPLACED if overwrite else SKIPPED)
        .alias("action"),
        when(is_new, 0).otherwise(col("held")).alias("rows_before"),
        when(is_new | overwrite, col("offered"))
        .otherwise(col("held"))
        .alias("rows_after"),
    )


def filter_written_partitions(write_log: DataFrame) -> DataFrame:
    """Return the log entries for partitions that were created or replaced."""
    return write_log.filter(col("action") != SKIPPED)
