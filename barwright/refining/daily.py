"""Refine raw bars into one row per ticker and day, with the close's moving average and delta.

This takes two shuffles. The first aggregates each day's rows map-side, so duplicates cannot cause
task skew. The second partitions by ticker, whose history has only one row per day at that point.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, min_by

from barwright.functions.cells import leading_date
from barwright.functions.identity import row_hash
from barwright.operators.history import ticker_history_window, trailing_window
from barwright.operators.joins import ValueFilter
from barwright.schemas import REFINED_SCHEMA
from barwright.sources.lake import check_required_columns

MOVING_AVERAGE_ROWS = 5

# Maps each raw price column to its published name.
REFINED_PRICE_COLUMNS = {
    "open_price": "opening_price",
    "high_price": "high_price",
    "low_price": "low_price",
    "close_price": "closing_price",
    "adj_close_price": "adjusted_close",
}


def refine(raw: DataFrame) -> DataFrame:
    """Build refined rows from raw bars. Rows with a null date become the ticker's first row."""
    return with_trend_columns(aggregate_daily_bars(raw)).select(*REFINED_SCHEMA)


def refine_range(
    raw: DataFrame, symbols: DataFrame, start: date, end: date
) -> DataFrame:
    """Refine the given symbols and date range, producing the same values as a full refresh.

    The moving average depends on earlier days, so only ``symbols`` and ``end`` can prune the scan.
    """
    trade_date = col("trade_date")
    symbol_bars = ValueFilter(symbols).filter(standardise_bars(raw), "ticker_symbol")
    refined = refine(
        symbol_bars.filter(trade_date.isNull() | (trade_date <= end.isoformat()))
    )
    return refined.filter(trade_date >= start.isoformat())


def standardise_bars(raw: DataFrame) -> DataFrame:
    """Ensure raw bars have a ``ticker_symbol``, a date-typed ``trade_date`` and a ``bar_id``.

    A missing ``ticker_symbol`` column defaults to the partition's slug. A missing ``bar_id`` column
    defaults to a hash of the prices, so deduplication never depends on task completion order.
    """
    if error := check_required_columns(raw.columns):
        raise ValueError(error)
    dtypes = {name.lower(): dtype for name, dtype in raw.dtypes}
    if "ticker_symbol" not in dtypes:
        raw = raw.withColumn("ticker_symbol", col("ticker").cast("string"))
    if dtypes["trade_date"] != "date":
        raw = raw.withColumn(
            "trade_date", leading_date(col("trade_date").cast("string"))
        )
    if "bar_id" not in dtypes:
        raw = raw.withColumn("bar_id", row_hash(REFINED_PRICE_COLUMNS))
    return raw


def aggregate_daily_bars(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first row's prices, the total volume and any ``extra_aggs`` per symbol and day.

    Raw rows are already daily bars, so high and low come from the first row rather than max/min.
    """
    return (
        standardise_bars(raw)
        .groupBy(col("ticker_symbol").alias("ticker"), "trade_date")
        .agg(
            *(
                min_by(price, "bar_id").alias(name)
                for price, name in REFINED_PRICE_COLUMNS.items()
            ),
            F.sum("volume").cast("bigint").alias("volume_total"),
            *extra_aggs,
        )
        .withColumn("dt", col("trade_date").cast("string"))
    )


def with_trend_columns(daily_bars: DataFrame) -> DataFrame:
    """Add ``close_ma_5`` and ``close_delta``. Both look back over rows, not calendar days."""
    close = col("closing_price")
    return daily_bars.withColumns(
        {
            "close_ma_5": avg(close).over(trailing_window(MOVING_AVERAGE_ROWS)),
            "close_delta": close - lag(close).over(ticker_history_window()),
        }
    )
