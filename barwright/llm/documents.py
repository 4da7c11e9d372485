"""Word and document key definitions shared by all corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from barwright.functions.identity import row_hash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for each array element."""
    return transform(array(value), func)[0]


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), deterministic across runs and retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def hash_sample(df: DataFrame, size: int, total_rows: int, *key_cols: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes out of ``total_rows``.

    A threshold filters out nearly all other rows first, so the sort does not grow with the input.
    """
    key_hash = uniform_hash(*key_cols)
    return (
        df.filter(key_hash * total_rows < 2 * size + 100).orderBy(key_hash).limit(size)
    )


def document_key(*content_cols: str) -> Column:
    """Build a ``key`` column that distinguishes documents even with null or duplicate ids.

    Keys sort by id, nulls last, and then by a hash of ``content_cols``.
    """
    is_id_null = col("doc_id").isNull().alias("unnamed")
    return struct(is_id_null, "doc_id", row_hash(content_cols).alias("digest")).alias(
        "key"
    )


def join_by_document_key(
    docs: DataFrame,
    content_cols: Sequence[str],
    results: DataFrame,
    how: str,
    distinct: bool = False,
) -> DataFrame:
    """Join documents, each packed into a ``row`` struct, to ``results`` on :func:`document_key`.

    ``results`` grows with the corpus, so it is never broadcast, and the texts are shuffled exactly
    once at any scale. ``distinct`` deduplicates documents by key within that same shuffle.
    """

    def to_join_columns(key: Column) -> list[Column]:
        return [xxhash64(key["doc_id"]).alias("id_hash"), key["digest"].alias("digest")]

    join_keys = ["id_hash", "digest"]
    df = docs.select(
        *to_join_columns(document_key(*content_cols)), struct("*").alias("row")
    )
    results = results.select("*", *to_join_columns(col("key"))).hint("shuffle_hash")
    return (df.dropDuplicates(join_keys) if distinct else df).join(
        results, join_keys, how
    )
