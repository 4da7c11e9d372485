"""Cleaned daily time series used by all indicators and models.

Each series has one row per ``ticker`` and ``trade_date``. As in the refined table, a day's prices
come from its first raw row. Days with an invalid price are dropped, with no fallback to other rows.
The input may be raw bars or the refined table; the latter avoids a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    size,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from barwright.functions.numbers import is_finite_positive, log_ratio
from barwright.operators.history import previous
from barwright.refining.daily import aggregate_daily_bars

# Minimum sample size. Statistics based on fewer returns are unreliable and are not reported.
MIN_RETURNS = 20


def daily_bars(rows: DataFrame) -> DataFrame:
    """Return unadjusted daily bars with a finite, positive close, filling null volume with 0."""
    return (
        _get_daily_rows(rows)
        .filter(is_finite_positive(col("closing_price")))
        .withColumn("volume_total", zeroifnull("volume_total"))
    )


def get_adjusted_prices(rows: DataFrame) -> DataFrame:
    """Return the dividend- and split-adjusted close as ``price``."""
    prices = _get_daily_rows(rows).select(
        "ticker", "trade_date", col("adjusted_close").alias("price")
    )
    return prices.filter(is_finite_positive(col("price")))


def log_returns(rows: DataFrame) -> DataFrame:
    """Compute log returns between consecutive adjusted prices, dropping each ticker's first row."""
    lag_columns = {
        "previous_date": previous("trade_date"),
        "previous_price": previous("price"),
    }
    return (
        get_adjusted_prices(rows)
        .withColumns(lag_columns)
        .filter(col("previous_price").isNotNull())
        .withColumn("log_return", log_ratio(col("price"), col("previous_price")))
        .drop("previous_price")
    )


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Build a sparse vector for each ticker with at least ``MIN_RETURNS`` returns.

    The columns are ``id`` (ticker), ``axes`` (epoch days) and ``values`` (log returns).
    """
    points = collect_list(struct(unix_date("trade_date").alias("day"), "log_return"))
    return (
        returns.groupBy(col("ticker").alias("id"))
        .agg(sort_array(points).alias("points"))
        .filter(size("points") >= MIN_RETURNS)
        .select(
            "id",
            col("points.day").alias("axes"),
            col("points.log_return").alias("values"),
        )
    )


def _get_daily_rows(rows: DataFrame) -> DataFrame:
    is_refined = "closing_price" in rows.columns
    daily_rows = (
        rows.drop("close_ma_5", "close_delta")
        if is_refined
        else aggregate_daily_bars(rows)
    )
    return daily_rows.filter(col("trade_date").isNotNull()).drop("dt")
