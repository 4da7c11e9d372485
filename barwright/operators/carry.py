"""Forward-fill values across ordered events.

This supports as-of lookups without a join: updates and lookups are sorted together, so the cost
scales with the sum of their row counts rather than the product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, last, lead

from barwright.operators.joins import null_safe_join
from barwright.operators.skew import assign_range_buckets

type Order = Sequence[Column | str]


def carry_forward(
    events: DataFrame, key: Sequence[str], order: Order, value: str
) -> DataFrame:
    """Forward-fill nulls in ``value`` per key. Each key's events are sorted in a single task."""
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return events.withColumn(value, last(value, ignorenulls=True).over(running_window))


def carry_across_ranges(
    events: DataFrame, key: Sequence[str], order: Order, value: str
) -> DataFrame:
    """Forward-fill like :func:`carry_forward`, but split hot keys across tasks.

    Events are bucketed into ranges and filled within each range. Remaining nulls take the last
    non-null value from the preceding ranges.
    """
    range_key = [*key, "range_no"]
    partially_filled_df = carry_forward(
        assign_range_buckets(events, *key, *order), range_key, order, value
    )
    is_last = (
        lead("range_no").over(Window.partitionBy(*range_key).orderBy(*order)).isNull()
    )
    range_window = Window.partitionBy(*key).orderBy("range_no")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over_df = (
        partially_filled_df.withColumn("is_last", is_last)
        .filter("is_last")
        .select(
            *range_key,
            last(value, ignorenulls=True).over(preceding_window).alias("inherited"),
        )
    )
    filled_df = null_safe_join(
        partially_filled_df, carry_over_df, range_key
    ).withColumn(value, coalesce(value, "inherited"))
    return filled_df.select(events.columns)
