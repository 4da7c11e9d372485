"""Numbers that identify or order rows."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import isnull, shiftleft, xxhash64


def make_bar_id(source: Column, place: Column) -> Column:
    """A ``bar_id`` from two ``int`` values: the number of a download or file, and a row's place.

    One bigint instead of two columns keeps the choice of a day's first row a hash aggregate.
    """
    return shiftleft(source.cast("int").cast("bigint"), 32) + (
        place.cast("bigint") + 2**31
    )


def row_hash(names: Collection[str]) -> Column:
    """A 64-bit hash of some columns. Null flags are hashed too, since the hash skips nulls."""
    return xxhash64(*names, *map(isnull, names))
