"""The trading calendar, inferred from the data.

A table with one row per day is small regardless of input size: a century has fewer than
37,000 days. It is therefore safe to sort it in a single partition and to broadcast it.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, count, lag, lead, row_number


def trade_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only with one row per ``trade_date``."""
    return Window.orderBy("trade_date")


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct trade dates, numbered from 1, with their previous and next sessions."""
    trade_dates = (
        df.select("trade_date").filter(col("trade_date").isNotNull()).distinct()
    )
    session_no = row_number().over(trade_date_window()).cast("bigint")
    unbounded_window = trade_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return broadcast(
        trade_dates.select(
            "trade_date",
            session_no.alias("session_no"),
            (count("*").over(unbounded_window) - session_no).alias("sessions_left"),
            lag("trade_date").over(trade_date_window()).alias("session_before"),
            lead("trade_date").over(trade_date_window()).alias("session_after"),
        )
    )
