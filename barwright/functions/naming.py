"""Encode and parse symbols and dates in partition paths and object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    regexp_extract,
    replace,
    substr,
    substring,
    try_url_decode,
    when,
)

from barwright.defaults import KEY_PREFIX
from barwright.functions.cells import parse_iso_date

_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_PARTITION_PATH_PATTERN = r"/dt=(\d{4}-\d\d-\d\d/ticker=[^/]++)/data\.parquet\z"
_EMPTY_SLUG = "%00"
_ISO_DATE_LENGTH = len("yyyy-MM-dd")


def slug(symbol: Column) -> Column:
    """Convert a symbol to its partition value. Not reversible: ``A.B`` and ``A_B`` collide."""
    return replace(replace(symbol, lit("."), lit("_")), lit("^"), lit("idx_"))


def is_index(symbol: Column) -> Column:
    """Check whether the symbol is a market index, which is quoted but not traded."""
    return symbol.startswith("^")


def object_key(
    partition_date: Column, ticker: Column, prefix: str = KEY_PREFIX
) -> Column:
    """Build the key that identifies a partition to external systems, regardless of lake layout."""
    partition_path = concat(
        lit("/dt="), partition_date.cast("string"), lit("/ticker="), ticker
    )
    return concat(lit(prefix), partition_path, lit("/data.parquet"))


def key_safe_slug(ticker: Column) -> Column:
    """Escape a slug for use in an object key, where it cannot be empty or contain a slash."""
    return when(ticker == "", _EMPTY_SLUG).otherwise(
        replace(ticker, lit("/"), lit("%2F"))
    )


def candidate_slugs(key_slug: Column) -> Column:
    """Return a key's slug and, if different, its unescaped form (see :func:`key_safe_slug`)."""
    unescaped_slug = replace(replace(key_slug, lit("%2F"), lit("/")), lit(_EMPTY_SLUG))
    return array_distinct(array(key_slug, unescaped_slug))


def is_undecodable(key: Column) -> Column:
    """Check whether the URL-encoded key has a ``%`` that is not followed by two hex digits."""
    return key.rlike(_INVALID_ESCAPE_PATTERN)


def extract_partition_path(key: Column) -> Column:
    """Extract ``<date>/ticker=<slug>`` from a URL-encoded object key; empty or null on failure."""
    decoded_key = when(~is_undecodable(key), try_url_decode(key))
    return regexp_extract(decoded_key, _PARTITION_PATH_PATTERN, 1)


def extract_partition_date(partition_path: Column) -> Column:
    """Extract the date from an :func:`extract_partition_path` result; null if it is invalid."""
    return parse_iso_date(substring(partition_path, 1, _ISO_DATE_LENGTH))


def extract_partition_slug(partition_path: Column) -> Column:
    """Extract the slug from an :func:`extract_partition_path` result."""
    return substr(partition_path, lit(_ISO_DATE_LENGTH + len("/ticker=") + 1))
