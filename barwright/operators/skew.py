"""Skew detection and repartitioning for groups that are too large for one task."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from barwright.sources.workspace import checkpoint_rows

# A group of up to this many rows may be sorted by a single task.
MAX_GROUP_ROWS = 250_000
MAX_HOT_KEYS = 1000

type Step = Callable[[DataFrame], DataFrame]


def build_hot_key_filter(df: DataFrame, key_col: str, max_rows: int) -> Column | None:
    """Return a predicate matching every key with more than ``max_rows`` rows.

    Returns None if there are no hot keys. The count reads only ``key_col`` and uses map-side
    aggregation. If there are too many hot keys to list, or one is null, all rows match.
    """
    counts = df.groupBy(key_col).count()
    hot_keys = [
        row[0] for row in counts.filter(col("count") > max_rows).take(MAX_HOT_KEYS + 1)
    ]
    if not hot_keys:
        return None
    if len(hot_keys) > MAX_HOT_KEYS or None in hot_keys:
        return lit(True)
    return col(key_col).isin(hot_keys) & col(key_col).isNotNull()


def apply_by_group_size(
    df: DataFrame,
    key_col: str,
    small: Step,
    large: Step,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``small`` to the groups that fit in one task, and ``large`` to all others.

    Both must produce the same result. This limits the overhead of the distributed implementation
    to the groups that need it.
    """
    is_hot_key = build_hot_key_filter(df, key_col, max_rows)
    if is_hot_key is None:
        return small(df)
    return small(df.filter(~is_hot_key)).unionByName(large(df.filter(is_hot_key)))


def assign_range_buckets(
    df: DataFrame, *order: Column | str, ranges: int | None = None
) -> DataFrame:
    """Range-partition into roughly equal buckets and add the ascending bucket id ``range_no``.

    The result is checkpointed because the boundaries are sampled and could change if recomputed
    after an executor loss. If ``ranges`` is omitted, the session determines the bucket count.
    """
    bucketed = (
        df.repartitionByRange(ranges, *order)
        if ranges
        else df.repartitionByRange(*order)
    )
    return checkpoint_rows(bucketed.withColumn("range_no", spark_partition_id()))


def compute_num_partitions(spark: SparkSession, row_count: int, max_rows: int) -> int:
    """Return a partition count that uses all cores and averages at most ``max_rows`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / max_rows))


def repartition_by_row_count(
    df: DataFrame, row_count: int, max_rows: int, *keys: str
) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, averaging at most ``max_rows`` per task.

    Adaptive execution sizes tasks by compressed bytes and never exceeds the session's number of
    partitions. Narrow rows that are then sorted or hashed several times take far more memory.
    """
    return df.repartition(
        compute_num_partitions(df.sparkSession, row_count, max_rows), *keys
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, so AQE does not coalesce it."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
