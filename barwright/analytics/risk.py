"""Risk metrics: volatility, drawdown, beta and correlation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_samp,
    regr_intercept,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from barwright.analytics.series import MIN_RETURNS
from barwright.defaults import INDEX_SYMBOL
from barwright.functions.numbers import correlation, is_non_constant
from barwright.operators.history import (
    ticker_history_window,
    trailing_window,
    ticker_row_number,
    previous,
)
from barwright.operators.joins import ValueFilter, join_on_low_cardinality_key

VOLATILITY_WINDOW = 20
SESSIONS_PER_YEAR = 252


def volatility(returns: DataFrame) -> DataFrame:
    """Compute annualised volatility over the last 20 returns; null until the window is full."""
    daily_vol = stddev_samp("log_return").over(trailing_window(VOLATILITY_WINDOW))
    annual_vol = when(
        ticker_row_number() >= VOLATILITY_WINDOW,
        daily_vol * math.sqrt(SESSIONS_PER_YEAR),
    )
    return returns.select(
        "ticker", "trade_date", "log_return", annual_vol.alias("volatility_20")
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    trade_date = col("trade_date")
    price = col("price")
    peak = col("peak")
    drawdown = struct((price / peak).alias("ratio"), "trade_date", "peak_date", "peak")
    has_recovered = (trade_date > col("worst.trade_date")) & (
        price >= col("worst.peak")
    )
    has_drawdown = col("worst.ratio") < 1
    return (
        prices.withColumn("peak", F.max(price).over(ticker_history_window()))
        .withColumn(
            "new_peak_date", when(~peak.eqNullSafe(previous("peak")), trade_date)
        )
        .withColumn("peak_date", F.max("new_peak_date").over(ticker_history_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker", "worst")
        .agg(F.min(when(has_recovered, trade_date)).alias("recovery_date"))
        .select(
            "ticker",
            (1 - col("worst.ratio")).alias("max_drawdown"),
            when(has_drawdown, col("worst.peak_date")).alias("peak_date"),
            when(has_drawdown, col("worst.trade_date")).alias("trough_date"),
            when(has_drawdown, col("recovery_date")).alias("recovery_date"),
        )
    )


def compute_betas(returns: DataFrame, index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on index returns over matching intervals.

    The index has at most one return per day, so it is always small enough to broadcast.
    """
    join_keys = ["trade_date", "previous_date"]
    is_market = col("ticker") == index_symbol
    market_returns = returns.filter(is_market).select(
        *join_keys, col("log_return").alias("market")
    )
    return (
        returns.filter(~is_market)
        .join(broadcast(market_returns), join_keys)
        .groupBy("ticker")
        .agg(
            count("*").alias("pairs"),
            when(is_non_constant("market"), regr_slope("log_return", "market")).alias(
                "beta"
            ),
            when(
                is_non_constant("market"), regr_intercept("log_return", "market")
            ).alias("alpha"),
            correlation("log_return", "market").alias("correlation"),
        )
        .filter(col("pairs") >= MIN_RETURNS)
    )


def compute_correlations(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each symbol's covariance and correlation with every other ticker on common dates."""
    symbol_returns = (
        ValueFilter(symbols)
        .filter(returns, "ticker")
        .selectExpr("ticker AS symbol", "trade_date", "log_return AS listed_return")
    )
    return (
        join_on_low_cardinality_key(
            returns, symbol_returns, "trade_date", spread_by="ticker"
        )
        .filter(col("symbol") != col("ticker"))
        .groupBy("symbol", "ticker")
        .agg(
            count("*").alias("common_days"),
            covar_samp("listed_return", "log_return").alias("covariance"),
            correlation("listed_return", "log_return").alias("correlation"),
        )
        .filter(col("common_days") >= MIN_RETURNS)
    )
