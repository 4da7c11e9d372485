"""Preview of the storage objects that a load would write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from barwright.defaults import KEY_PREFIX
from barwright.functions import naming
from barwright.schemas import FETCH_ORDER, PARTITION_KEY


def plan_output_objects(
    bars: DataFrame, lake: DataFrame, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Return one row per partition of ``bars``, flagging those that already exist in ``lake``.

    ``fetch_count`` is the number of downloads that contain the partition, and ``row_count`` is its
    row count in the latest of them.
    """
    incoming = (
        bars.groupBy(*PARTITION_KEY, *FETCH_ORDER)
        .count()
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("fetch_count"),
            max_by("count", struct(*FETCH_ORDER)).alias("row_count"),
        )
    )
    existing = lake.select(*PARTITION_KEY).distinct().withColumn("found", lit(True))
    return incoming.join(existing, list(PARTITION_KEY), "left").select(
        *PARTITION_KEY,
        naming.object_key(col("dt"), col("ticker"), prefix).alias("object_key"),
        "fetch_count",
        "row_count",
        col("found").isNotNull().alias("already_exists"),
    )
