"""Exact ranks and running sums within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, zeroifnull

from barwright.operators.skew import assign_range_buckets


def rank_with_totals(
    df: DataFrame, group_col: str, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add the row number ``place``, and ``running_total`` and ``group_total`` of ``value_col``.

    Rows are range-partitioned by group and sort order. Each bucket is ranked independently, then
    offset by the row count and sum of the preceding buckets in its group.
    """
    bucketed = assign_range_buckets(df, group_col, *order_by)
    group_window = Window.partitionBy(group_col)
    preceding_buckets = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(group_col, "range_no")
        .agg(count("*").alias("rows"), F.sum(value_col).alias("total"))
        .select(
            group_col,
            "range_no",
            zeroifnull(F.sum("rows").over(preceding_buckets)).alias("rows_before"),
            zeroifnull(F.sum("total").over(preceding_buckets)).alias("total_before"),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy(group_col, "range_no").orderBy(*order_by)
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.join(offsets, [group_col, "range_no"]).select(
        *df.columns,
        (col("rows_before") + row_number().over(bucket_window)).alias("place"),
        (col("total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Scales to groups of any size."""
    with_ones = df.withColumn("one", lit(1))
    ranked = rank_with_totals(with_ones, group_col, [*map(col, order_by)], "one")
    return ranked.select(*df.columns, "place")
