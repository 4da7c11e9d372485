"""Per-ticker price and volume signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from barwright.functions.evaluation import with_pushdown_barrier
from barwright.functions.numbers import is_above_with_tolerance, is_below_with_tolerance
from barwright.operators.history import (
    ticker_history_window,
    trailing_window,
    ticker_row_number,
    previous,
)

SHORT_MA_WINDOW = 5
LONG_MA_WINDOW = 20
HORIZONS = (1, 5, 20)
MIN_STREAK = 3
SPIKE_BASELINE_WINDOW = 20
SPIKE_FACTOR = 3


def detect_crossovers(bars: DataFrame) -> DataFrame:
    """Detect bars where the short moving average crosses the long one. Touching does not count."""
    moving_averages = {
        "close_ma_5": _full_window_average(SHORT_MA_WINDOW),
        "close_ma_20": _full_window_average(LONG_MA_WINDOW),
    }
    return (
        bars.withColumns(moving_averages)
        .withColumn(
            "direction", _classify_side("close_ma_5", "close_ma_20", "up", "down")
        )
        .filter(col("direction").isNotNull())
        .withColumn("crossed", col("direction") != previous("direction"))
        .filter("crossed")
        .select("ticker", "trade_date", "direction", "closing_price", *moving_averages)
    )


def compute_forward_growth(bars: DataFrame) -> DataFrame:
    """Summarise forward growth per horizon for closes above or below the short moving average."""
    lead_closes = (
        struct(
            lit(horizon).alias("horizon"),
            lead("closing_price", horizon)
            .over(ticker_history_window())
            .alias("later_close"),
        )
        for horizon in HORIZONS
    )
    close = col("closing_price")
    later_close = col("later_close")
    return (
        bars.withColumns(
            {
                "average": _full_window_average(SHORT_MA_WINDOW),
                "outlooks": array(*lead_closes),
            }
        )
        .withColumn(
            "side", _classify_side("closing_price", "average", "above", "below")
        )
        .select("ticker", "side", close, inline("outlooks"))
        .filter(col("side").isNotNull() & later_close.isNotNull())
        .groupBy("ticker", "side", "horizon")
        .agg(
            count("*").alias("signals"),
            count_if(later_close > close).alias("gains"),
            avg(later_close / close).alias("mean_growth"),
            F.min(later_close / close).alias("worst_growth"),
            F.max(later_close / close).alias("best_growth"),
        )
    )


def detect_streaks(bars: DataFrame, min_bars: int = MIN_STREAK) -> DataFrame:
    """Detect streaks of consecutive gains or losses.

    An unchanged close ends a streak; a missing day does not.
    """
    close = col("closing_price")
    previous_close = col("close_before")
    direction_changed = ~col("direction").eqNullSafe(previous("direction"))
    is_last = lead("trade_date").over(ticker_history_window()).isNull()
    return (
        bars.withColumns(
            {"close_before": previous("closing_price"), "is_last": is_last}
        )
        .withColumn(
            "direction",
            when(close > previous_close, "up").when(close < previous_close, "down"),
        )
        .withColumn("turn_date", when(direction_changed, col("trade_date")))
        .withColumn("start_date", F.max("turn_date").over(ticker_history_window()))
        .filter(col("direction").isNotNull())
        .groupBy("ticker", "start_date", "direction")
        .agg(
            F.max("trade_date").alias("end_date"),
            count("*").alias("bars"),
            min_by(previous_close, "trade_date").alias("from_close"),
            max_by(close, "trade_date").alias("to_close"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "direction",
            "bars",
            "from_close",
            "to_close",
            "ongoing",
        )
    )


def detect_volume_spikes(bars: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Detect bars with volume above ``factor`` times the exact median of the previous 20 bars."""
    recent_volumes = collect_list("volume_total").over(
        ticker_history_window().rowsBetween(-SPIKE_BASELINE_WINDOW, -1)
    )
    lower, upper = (
        get("ranked", SPIKE_BASELINE_WINDOW // 2 + offset).cast("double")
        for offset in (-1, 0)
    )
    volume = col("volume_total")
    median = col("median_volume")
    delta = col("closing_price") - previous("closing_price")
    return (
        bars.withColumns({"recent": recent_volumes, "close_delta": delta})
        .filter(size("recent") == SPIKE_BASELINE_WINDOW)
        .select("*", with_pushdown_barrier(ranked=sort_array("recent")))
        .withColumn("median_volume", (lower + upper) / 2)
        .filter((median > 0) & (volume > median * factor))
        .withColumn("volume_ratio", volume / median)
        .select("ticker", "trade_date", volume, median, "volume_ratio", "close_delta")
    )


def _full_window_average(window_size: int) -> Column:
    """Return the mean close of the last ``window_size`` bars; null until the window is full."""
    return when(
        ticker_row_number() >= window_size,
        avg("closing_price").over(trailing_window(window_size)),
    )


def _classify_side(
    value_column: str, reference_column: str, above_label: str, below_label: str
) -> Column:
    pair = col(value_column), col(reference_column)
    return when(is_above_with_tolerance(*pair), above_label).when(
        is_below_with_tolerance(*pair), below_label
    )
