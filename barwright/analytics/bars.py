"""Resampling, forward filling and corporate action adjustments for daily bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from barwright.functions.numbers import is_finite_positive, nan_to_null
from barwright.operators.calendar import build_trading_calendar
from barwright.operators.history import ticker_history_window, previous
from barwright.refining.daily import with_trend_columns

PERIODS = ("week", "month", "quarter", "year")

# Ratios of consecutive adjustment factors within these bounds are price rounding noise.
NO_ADJUSTMENT_BOUNDS = (0.997, 1.003)
SPLIT_THRESHOLD = 0.8


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly, quarterly and yearly bars with a single shuffle by ticker."""
    periods = array(
        *(struct(lit(period), trunc("trade_date", period)) for period in PERIODS)
    )
    period_window = Window.partitionBy("ticker", "period_kind").orderBy("period_start")
    return (
        bars.repartition("ticker")
        .select("*", inline(periods).alias("period_kind", "period_start"))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            min_by("opening_price", "trade_date").alias("opening_price"),
            F.max(nan_to_null(col("high_price"))).alias("high_price"),
            F.min(nan_to_null(col("low_price"))).alias("low_price"),
            max_by("closing_price", "trade_date").alias("closing_price"),
            F.sum("volume_total").alias("volume_total"),
            count("*").alias("bars"),
        )
        .withColumn(
            "close_delta",
            col("closing_price") - lag("closing_price").over(period_window),
        )
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes for every session from a ticker's first bar through its last.

    Each bar is repeated until the next one, which avoids a cross join of tickers and dates.
    """
    calendar = build_trading_calendar(bars).select("trade_date", "session_no")
    gap_size = zeroifnull(
        lead("session_no").over(ticker_history_window()) - col("session_no") - 1
    )
    stale_sessions = col("stale_sessions")
    return (
        bars.join(calendar, "trade_date")
        .withColumn("missed", gap_size)
        .withColumn("stale_sessions", explode(sequence(lit(0), "missed")))
        .withColumnRenamed("trade_date", "source_date")
        .withColumn("session_no", col("session_no") + stale_sessions)
        .join(calendar, "session_no")
        .select(
            "ticker",
            "trade_date",
            "source_date",
            "closing_price",
            stale_sessions,
            when(stale_sessions == 0, col("volume_total"))
            .otherwise(0)
            .alias("volume_total"),
        )
    )


def detect_corporate_actions(bars: DataFrame) -> DataFrame:
    """Detect dividends and splits from jumps in the ratio of adjusted close to close."""
    step = col("step")
    event_kind = (
        when(step < SPLIT_THRESHOLD, "split")
        .when(step < 1, "dividend")
        .otherwise("reverse")
    )
    return (
        _with_adjustment_factor(bars)
        .select(
            "ticker",
            "trade_date",
            previous("trade_date").alias("previous_date"),
            "factor",
            try_divide(previous("factor"), "factor").alias("step"),
        )
        .filter(~step.between(*NO_ADJUSTMENT_BOUNDS))
        .withColumn("event_kind", event_kind)
    )


def back_adjust_bars(bars: DataFrame) -> DataFrame:
    """Back-adjust bars so that splits and dividends do not distort the moving average and delta.

    Volume is adjusted inversely to preserve the traded value.
    """
    price_columns = ("opening_price", "high_price", "low_price")
    adjusted_bars = _with_adjustment_factor(bars).select(
        "ticker",
        "trade_date",
        "factor",
        *((col(name) * col("factor")).alias(name) for name in price_columns),
        col("adjusted_close").alias("closing_price"),
        try_divide("volume_total", "factor").alias("adjusted_volume"),
    )
    return with_trend_columns(adjusted_bars)


def _with_adjustment_factor(bars: DataFrame) -> DataFrame:
    valid_bars = bars.filter(is_finite_positive(col("adjusted_close")))
    return valid_bars.withColumn("factor", col("adjusted_close") / col("closing_price"))
