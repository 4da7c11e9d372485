"""Map vendor column headers to bar fields.

Numeric fields match by case-insensitive prefix, so ``Close_ABC3.ZQ`` and ``CLOSE`` both map to the
close price. If several headers match, the first is used. The date header must match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat_ws,
    lower,
    nullifzero,
    transform,
)

DATE_HEADER = "Date"

# Lowercase header prefix for each numeric field.
HEADER_PREFIXES = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adj_close_price": "adj close",
    "volume": "volume",
}


def flatten(headers: Column) -> Column:
    """Flatten each multi-level header by joining its non-empty levels with ``_``."""
    return transform(headers, lambda levels: concat_ws("_", array_remove(levels, "")))


def matches(header_names: Column, field: str) -> Column:
    """Return a boolean array marking the flattened headers that match the field."""
    if field == "trade_date":
        return transform(header_names, lambda name: name == DATE_HEADER)
    return transform(
        header_names, lambda name: lower(name).startswith(HEADER_PREFIXES[field])
    )


def first_match_position(match_flags: Column) -> Column:
    """Return the 1-based position of the first true flag from :func:`matches`, or null if none."""
    return nullifzero(array_position(match_flags, True)).cast("int")


def find_header_index(header_names: Sequence[str], field: str) -> int | None:
    """Return the 0-based index of the first schema header that matches the field, or None."""
    if field == "trade_date":
        match_flags = [name == DATE_HEADER for name in header_names]
    else:
        match_flags = [
            name.lower().startswith(HEADER_PREFIXES[field]) for name in header_names
        ]
    return match_flags.index(True) if any(match_flags) else None
