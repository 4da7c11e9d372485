"""Recursive indicators (EMA, MACD and RSI), which cannot be expressed with window frames.

Spark collects each ticker's daily closes into an array. The recurrence is then vectorised across
all tickers in an Arrow batch, advancing one bar per step.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    try_divide,
    when,
)

from barwright.operators.history import (
    ticker_history_window,
    collect_in_date_order,
    ticker_row_number,
    previous,
)
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9
RSI_PERIOD = 14


def compute_macd(bars: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs, their difference (MACD) and its signal line."""

    @arrow_udf(
        "array<struct<ema_12: double, ema_26: double, macd: double, macd_signal: double>>"
    )
    def compute_macd_lines(closes: pa.Array) -> pa.Array:
        values, offsets = _flatten_list_array(closes)
        fast = _compute_ema(values, offsets, 2 / (FAST_SPAN + 1))
        slow = _compute_ema(values, offsets, 2 / (SLOW_SPAN + 1))
        signal = _compute_ema(fast - slow, offsets, 2 / (SIGNAL_SPAN + 1))
        return _build_list_array(
            offsets, ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=signal
        )

    series = bars.groupBy("ticker").agg(
        collect_in_date_order("closing_price").alias("days")
    )
    return _explode_to_daily_rows(series, compute_macd_lines("days.closing_price"))


def compute_rsi(bars: DataFrame) -> DataFrame:
    """Compute Wilder's RSI, seeded with the simple mean gain and loss of the first 14 deltas."""

    @arrow_udf("array<struct<avg_gain: double, avg_loss: double>>")
    def compute_wilder_averages(gains: pa.Array, losses: pa.Array) -> pa.Array:
        (gain_values, offsets), (loss_values, _) = _flatten_list_array(
            gains
        ), _flatten_list_array(losses)
        return _build_list_array(
            offsets,
            avg_gain=_compute_ema(gain_values, offsets, 1 / RSI_PERIOD),
            avg_loss=_compute_ema(loss_values, offsets, 1 / RSI_PERIOD),
        )

    def clip_and_seed(change: Column) -> Column:
        clipped = greatest(change, lit(0.0))
        return when(
            ticker_row_number() == RSI_PERIOD,
            avg(clipped).over(ticker_history_window()),
        ).otherwise(clipped)

    delta = col("delta")
    series = (
        bars.withColumn("delta", col("closing_price") - previous("closing_price"))
        .filter(delta.isNotNull())
        .withColumns(
            {
                "gain": clip_and_seed(delta),
                "loss": clip_and_seed(-delta),
                "delta_no": ticker_row_number(),
            }
        )
        .filter(col("delta_no") >= RSI_PERIOD)
        .groupBy("ticker")
        .agg(collect_in_date_order("gain", "loss").alias("days"))
    )
    rsi = try_divide(100 * col("avg_gain"), col("avg_gain") + col("avg_loss"))
    smoothed = _explode_to_daily_rows(
        series, compute_wilder_averages("days.gain", "days.loss")
    )
    return smoothed.withColumn("rsi_14", coalesce(rsi, lit(50.0)))


def _explode_to_daily_rows(series: DataFrame, results: Column) -> DataFrame:
    result_arrays = series.select("ticker", "days.trade_date", results.alias("result"))
    daily_rows = result_arrays.select(
        "ticker", inline(arrays_zip("trade_date", "result"))
    )
    return daily_rows.select("ticker", "trade_date", "result.*")


def _compute_ema(values: np.ndarray, offsets: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA of each series delimited by ``offsets``, seeded with its first value."""
    ema = values.copy()
    indices, ends = offsets[:-1], offsets[1:]
    while len(indices):
        has_next = indices + 1 < ends
        indices = indices[has_next] + 1
        ends = ends[has_next]
        ema[indices] = ema[indices - 1] + alpha * (values[indices] - ema[indices - 1])
    return ema


def _flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def _build_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    struct_array = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, struct_array)
