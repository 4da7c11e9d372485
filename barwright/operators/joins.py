"""Skew-tolerant joins that never assume either side is small."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)

from barwright.functions.identity import row_hash
from barwright.sources.workspace import checkpoint_rows

MAX_LITERAL_VALUES = 1000
MAX_BROADCAST_ROWS = 1_000_000
NUM_SALT_BUCKETS = 64
# Sized for a false positive rate of about 1% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Null-safe keys also help with skew. Spark reshuffles ``right`` for them, even if it was
    just aggregated by the same keys, and adaptive query execution (AQE) can split a hot key of
    ``left`` across tasks only when both join inputs are plain shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def possibly_having_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Semi join using a Bloom filter, without shuffling ``left``. May return false positives.

    Key types must match on both sides. Each key sets three bits in one word of the filter. At most
    ``num_words`` (index, bitmask) pairs are broadcast; more keys only add false positives.
    """
    return _bloom_filter_join(left, right, keys, num_words, "left_semi")


def bloom_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the exact complement of :func:`possibly_having_key`, without shuffling ``left``."""
    return _bloom_filter_join(left, right, keys, num_words, "left_anti")


def _bloom_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_words: int, how: str
) -> DataFrame:
    key_hash = row_hash(keys)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bitmask = lit(0)
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return left.join(broadcast(bloom_filter), might_contain, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is within ``max_rows``. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df


def isin_strings(column: str, values: Collection[str]) -> Column:
    """Build ``isin`` with one JVM call instead of one per value. Hex literals need no escaping."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS string)" for value in sorted(values)
    )
    return expr(f"{column} IN ({literals})") if values else lit(False)


class ValueFilter:
    """A reusable membership filter built from a single-column DataFrame of strings.

    The strategy is chosen once, by size. A short list becomes an ``IN`` predicate, which prunes
    partitions and row groups at the scan. A longer one uses a semi join.
    """

    def __init__(self, values_df: DataFrame, max_literals: int = MAX_LITERAL_VALUES):
        non_null_df = values_df.dropna()
        head = [row[0] for row in non_null_df.take(max_literals + 1)]
        if len(head) <= max_literals:
            self._values = set(head)
        elif non_null_df.count() <= MAX_BROADCAST_ROWS:
            self._values = broadcast(non_null_df)
        else:
            self._values = non_null_df.distinct()

    @property
    def literals(self) -> set[str] | None:
        """The values collected to the driver, or ``None`` if there were too many."""
        return None if isinstance(self._values, DataFrame) else self._values

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` matches one of the values."""
        if isinstance(self._values, DataFrame):
            return null_safe_join(df, self._values.toDF(column), [column], "left_semi")
        return df.filter(isin_strings(column, self._values))


def join_on_low_cardinality_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on a key with too few distinct values to parallelise well, such as a date.

    ``right`` is counted and broadcast if it is small. Otherwise ``left`` is salted with a hash of
    its ``spread_by`` column, and ``right`` is replicated for each salt bucket.
    """
    right = checkpoint_rows(right)
    if right.count() <= max_broadcast_rows:
        return left.join(broadcast(right), key)
    salted_left = left.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS))
    )
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_left.join(replicated_right, [key, "_salt"]).drop("_salt")
