"""Salted joins for skewed keys, with or without adaptive query execution."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
)

from barwright.functions.identity import row_hash
from barwright.operators.joins import null_safe_join
from barwright.operators.skew import MAX_GROUP_ROWS, MAX_HOT_KEYS

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
SAMPLE_ROWS_PER_TASK = 50
SALTS_PER_PARTITION = 4


class SaltedJoiner:
    """Join a large DataFrame to any number of others on ``keys``, detecting its hot keys once.

    ``df`` should be materialized. Its join keys are sampled to find those too large for one task.
    Their rows are salted with a hash of ``spread_by``, which is deterministic across task retries,
    and the matching rows of the other side are replicated for every salt. Sampling affects only
    the partitioning, never the join result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._spread_by = list(spread_by)
        self._parts = _estimate_hot_key_salts(df.select(row_hash(keys).alias("hash")))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as :func:`null_safe_join`. Key types must match on both sides."""
        left_types, right_types = (
            side.select(self._keys).dtypes for side in (self._rows, other)
        )
        if left_types != right_types:
            raise ValueError(
                f"Keys of different types hash apart: {left_types}, {right_types}"
            )
        if not self._parts:
            return null_safe_join(self._rows, other, self._keys, how)
        num_salts = self._part_count()
        salted = self._rows.withColumn(
            "_salt", pmod(F.hash(*self._spread_by), num_salts)
        )
        replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        return null_safe_join(salted, replicated, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _part_count(self) -> Column:
        entries = ", ".join(
            f"{key}L, {num_salts}" for key, num_salts in self._parts.items()
        )
        hot_key_salts = try_element_at(expr(f"map({entries})"), row_hash(self._keys))
        return coalesce(hot_key_salts, lit(1))


def _estimate_hot_key_salts(key_hashes: DataFrame) -> dict[int, int]:
    """Estimate the number of salts for each key hash that needs more than one.

    Only the ``MAX_HOT_KEYS`` largest keys are considered; any other key has less than
    ``1 / MAX_HOT_KEYS`` of the rows. Hot keys share a fixed salt budget, so replication does not
    grow with the input.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_TASK / MAX_GROUP_ROWS)
    hot_threshold = fraction * MAX_GROUP_ROWS
    counts = key_hashes.sample(fraction, seed=0).groupBy("hash").count()
    hot_keys = counts.filter(col("count") > hot_threshold).orderBy(
        desc("count"), "hash"
    )
    sizes = dict(hot_keys.take(MAX_HOT_KEYS))
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max(
        hot_threshold, sum(sizes.values()) / (SALTS_PER_PARTITION * num_partitions)
    )
    return {
        key: math.ceil(size / bucket_size)
        for key, size in sizes.items()
        if size > bucket_size
    }
