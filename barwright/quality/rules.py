"""Static data quality rules for raw bars."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    isnull,
    least,
    when,
)

from barwright.functions import naming
from barwright.functions.numbers import is_finite_positive, nan_to_null
from barwright.schemas import BAR_SCHEMA, PRICE_COLUMNS
from barwright.sources.workspace import write_run


def violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. Comparisons with null or NaN are not violations."""
    opening, high, low, close, _ = (nan_to_null(col(price)) for price in PRICE_COLUMNS)
    trade_date = col("trade_date")
    volume = col("volume")
    return {
        "no_date": trade_date.isNull(),
        "misfiled": (trade_date != col("dt"))
        | (col("ticker") != naming.slug(col("ticker_symbol"))),
        "incomplete": isnull("open_price") | isnull("close_price"),
        "bad_price": reduce(
            or_, (~is_finite_positive(col(price)) for price in PRICE_COLUMNS)
        ),
        "high_below_low": high < low,
        "outside_range": (greatest(opening, close) > high)
        | (least(opening, close) < low),
        "bad_volume": volume.isNull() | (volume < 0),
    }


def get_valid_bars(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass every rule."""
    return raw.filter(~_violates_any_rule())


def get_distinct_valid_bars(raw: DataFrame) -> DataFrame:
    """Return valid rows without exact duplicates, which occur when a run lists a symbol twice."""
    return get_valid_bars(raw).groupBy(*BAR_SCHEMA).agg(F.min("bar_id").alias("bar_id"))


def get_invalid_bars(raw: DataFrame) -> DataFrame:
    """Return each invalid row once, with the rules it violates listed in ``broken_rules``."""
    violations = (
        when(condition, name) for name, condition in violation_conditions().items()
    )
    return raw.filter(_violates_any_rule()).withColumn(
        "broken_rules", array_compact(array(*violations))
    )


def quarantine_bars(raw: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid and invalid rows to separate paths and return the invalid rows."""
    write_run(get_valid_bars(raw), valid_path)
    return write_run(get_invalid_bars(raw).hint("rebalance"), quarantine_path)


def _violates_any_rule() -> Column:
    return reduce(or_, violation_conditions().values()).eqNullSafe(True)
