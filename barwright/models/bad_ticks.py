"""Detect likely vendor errors among bars that pass the static validation rules.

An error is a transient spike, whereas a split, a dividend or real news causes a lasting level
shift. Each metric of a bar is therefore scored by how far it lies outside the medians of the
preceding and following five days, which are robust to errors lasting up to three days.
Calibration has two steps: each ticker's median absolute daily change sets its scale, and the
tail of the score distribution across all tickers sets the outlier threshold.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from barwright.operators.history import ticker_history_window, previous
from barwright.operators.joins import null_safe_join
from barwright.quality.rules import get_valid_bars
from barwright.sources.workspace import checkpoint_rows

HALF_WINDOW_DAYS = 5

# Minimum scale per metric, in log space, so that tiny moves in a flat series are not flagged.
MIN_UNITS = {
    "close": 0.01,
    "open": 0.01,
    "high": 0.01,
    "low": 0.01,
    "adj_close": 0.005,
    "volume": 0.3,
}

# The score tail decays roughly exponentially between these quantiles, which errors are too rare
# to affect. The threshold is the score extrapolated to this tail probability, plus one.
TAIL_QUANTILES = (0.9, 0.98)
OUTLIER_TAIL_PROBABILITY = 1e-7

_TICKER_DAY_KEY = ["ticker", "trade_date"]


def detect_outlier_bars(raw: DataFrame) -> DataFrame:
    """Return one row per outlier bar, with the ``field`` that most exceeds its threshold.

    ``off_by`` is the ratio of that field to the nearer median, about 10 or 0.1 for a misplaced
    decimal point. ``confirmed`` is false on a ticker's first and last day, where an error is
    indistinguishable from a real jump. Every valid row is scored, but baselines use only the
    first row of each day.
    """
    bars = get_valid_bars(raw).select(
        "bar_id",
        col("ticker_symbol").alias("ticker"),
        "trade_date",
        col("close_price").alias("closing_price"),
        *(metric.alias(field) for field, metric in _outlier_metrics().items()),
    )
    baselines = checkpoint_rows(_compute_baselines(bars))
    findings = [
        struct(
            (_outlier_score(field) / threshold).alias("severity"),
            lit(field).alias("field"),
            exp(_deviation(field)).alias("off_by"),
            _outlier_score(field).alias("score"),
            lit(threshold).alias("fence"),
        )
        for field, threshold in _fit_thresholds(baselines).items()
    ]
    return (
        null_safe_join(bars, baselines.drop(*MIN_UNITS), _TICKER_DAY_KEY)
        .withColumn("worst", greatest(*findings))
        .filter(col("worst.severity") > 1)
        .select("bar_id", *_TICKER_DAY_KEY, "closing_price", "worst.*", "confirmed")
        .drop("severity")
    )


def _outlier_metrics() -> dict[str, Column]:
    """Return log metrics. Prices other than close are intra-bar ratios, to isolate a bad field."""
    log_open = log("open_price")
    log_close = log("close_price")
    return {
        "close": log_close,
        "open": log_open - log_close,
        "high": log("high_price") - greatest(log_open, log_close),
        "low": log("low_price") - least(log_open, log_close),
        "adj_close": log("adj_close_price") - log_close,
        "volume": log1p("volume"),
    }


def _compute_baselines(bars: DataFrame) -> DataFrame:
    """Compute each metric's first value, before/after medians and scale per ticker and day."""
    daily_bars = bars.groupBy(_TICKER_DAY_KEY).agg(
        *(min_by(field, "bar_id").alias(field) for field in MIN_UNITS)
    )
    neighbours = collect_list(struct(*MIN_UNITS))
    sides = {
        "before": neighbours.over(
            ticker_history_window().rowsBetween(-HALF_WINDOW_DAYS, -1)
        ),
        "after": neighbours.over(
            ticker_history_window().rowsBetween(1, HALF_WINDOW_DAYS)
        ),
    }
    changes = {}
    baseline_cols = {"confirmed": (size("before") > 0) & (size("after") > 0)}
    for field, min_scale in MIN_UNITS.items():
        changes[f"{field}_change"] = F.abs(col(field) - previous(field))
        median_change = percentile_approx(f"{field}_change", 0.5).over(
            Window.partitionBy("ticker")
        )
        baseline_cols[f"{field}_unit"] = greatest(median_change, lit(min_scale))
        baseline_cols |= {
            f"{field}_{side}": _median(col(side)[field]) for side in sides
        }
    return (
        daily_bars.withColumns(sides | changes)
        .withColumns(baseline_cols)
        .drop(*sides, *changes)
    )


def _median(values: Column) -> Column:
    """Return the lower median. Nulls sort last in descending order, so need not be removed."""
    middle = (size(array_compact(values)) / 2).cast("int")
    return get(sort_array(values, asc=False), middle)


def _deviation(field: str) -> Column:
    medians = f"{field}_before", f"{field}_after"
    return col(field) - least(greatest(field, least(*medians)), greatest(*medians))


def _outlier_score(field: str) -> Column:
    return F.abs(_deviation(field)) / col(f"{field}_unit")


def _fit_thresholds(baselines: DataFrame) -> dict[str, float]:
    inner_tail, outer_tail = (1 - quantile for quantile in TAIL_QUANTILES)
    multiplier = math.log(outer_tail / OUTLIER_TAIL_PROBABILITY) / math.log(
        inner_tail / outer_tail
    )

    def estimate_threshold(field: str) -> Column:
        tail = percentile_approx(_outlier_score(field), TAIL_QUANTILES)
        return (zeroifnull(tail[1] + multiplier * (tail[1] - tail[0])) + 1).alias(field)

    return baselines.agg(*map(estimate_threshold, MIN_UNITS)).first().asDict()
