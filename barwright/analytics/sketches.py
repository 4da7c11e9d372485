"""Approximate aggregates using mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from barwright.functions.cells import leading_date

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def estimate_monthly_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quantiles of returns for each month."""
    estimates = percentile_approx(
        "log_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return returns.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("return_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_refetch_counts(vendor_quotes: DataFrame) -> DataFrame:
    """Count vendor rows and estimate distinct symbols and bars by fetch day, month and overall.

    Rows without a valid trade date are excluded. Sketches are built once per day, then merged for
    the monthly and overall estimates.
    """
    bar_hash = xxhash64("symbol", "trade_date")
    daily_sketches = (
        vendor_quotes.withColumn("trade_date", leading_date(col("date_text")))
        .filter(col("trade_date").isNotNull())
        .groupBy(col("fetched_at").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("symbol"), DISTINCT_PRECISION).alias("symbols"),
            hll_sketch_agg(bar_hash, DISTINCT_PRECISION).alias("bars"),
        )
    )
    day = col("day").cast("string")
    return (
        daily_sketches.withColumn(
            "period_label", explode(array(day, day.substr(1, 7), lit("all")))
        )
        .groupBy("period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("distinct_symbols"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("distinct_bars"),
        )
    )
