"""Row-level diffs between two keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed rows as ``old`` and ``new`` structs, with null for a missing side.

    Each side must have at most one row per key. Null equals null, and NaN equals NaN.
    """
    old_structs = old_df.select(struct(*old_df.columns).alias("old"))
    new_structs = new_df.select(struct(*old_df.columns).alias("new"))
    join_condition = [col("old")[key].eqNullSafe(col("new")[key]) for key in keys]
    return old_structs.join(new_structs, join_condition, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
