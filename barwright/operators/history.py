"""Window helpers for per-ticker time series.

They expect at most one row per ticker and day. The size of a window partition is then bounded by
the number of days, however many raw rows the ticker has.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import collect_list, lag, row_number, sort_array, struct


def ticker_history_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Aggregates over it are cumulative."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a per-ticker rolling window of up to ``num_rows`` rows, ending at the current row."""
    return ticker_history_window().rowsBetween(1 - num_rows, 0)


def previous(column: str) -> Column:
    """Return the column's value in the ticker's previous row, regardless of date gaps."""
    return lag(column).over(ticker_history_window())


def ticker_row_number() -> Column:
    """Return the 1-based row number within the ticker's history."""
    return row_number().over(ticker_history_window())


def collect_in_date_order(*columns: str) -> Column:
    """Collect ``(trade_date, *columns)`` structs into a sorted array, for recursive formulas."""
    return sort_array(collect_list(struct("trade_date", *columns)))
