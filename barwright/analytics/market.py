"""Daily and monthly cross-sectional market statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    row_number,
    stddev_samp,
    trunc,
    when,
)

from barwright.functions import naming
from barwright.functions.numbers import is_above_with_tolerance
from barwright.operators.calendar import trade_date_window
from barwright.operators.history import previous
from barwright.operators.ranking import rank_with_totals
from barwright.refining.daily import with_trend_columns

TOP_N = 10
INDEX_BASE = 100


def rank_top_movers(bars: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each day's top gainers and losers by percentage change from the previous close.

    Spark also applies the rank limit before the shuffle, so each task emits at most
    ``top_n`` rows per day and side.
    """
    close = col("closing_price")
    previous_close = col("close_before")
    ratio = col("ratio")
    rank_window = Window.partitionBy("trade_date", "side").orderBy("mildness", "ticker")
    return (
        bars.withColumn("close_before", previous("closing_price"))
        .withColumn("ratio", close / previous_close)
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("mildness", when(ratio > 1, -ratio).otherwise(ratio))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "trade_date",
            "side",
            "place",
            "ticker",
            close,
            (close - previous_close).alias("close_delta"),
            (100 * (ratio - 1)).alias("change_pct"),
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily market breadth and the cumulative advance-decline line.

    Breadth counts the tickers that advanced, declined, were unchanged or closed above their moving
    average.
    """
    delta = col("close_delta")
    is_above_average = is_above_with_tolerance(col("closing_price"), col("close_ma_5"))
    net_advances = col("advancing") - col("declining")
    return (
        with_trend_columns(bars)
        .groupBy("trade_date")
        .agg(
            count("*").alias("tickers"),
            count_if(delta > 0).alias("advancing"),
            count_if(delta < 0).alias("declining"),
            count_if(delta == 0).alias("unchanged"),
            count_if(is_above_average).alias("above_ma_5"),
            F.sum("volume_total").alias("volume_total"),
        )
        .withColumn(
            "advance_decline_line", F.sum(net_advances).over(trade_date_window())
        )
    )


def rank_by_liquidity(bars: DataFrame) -> DataFrame:
    """Rank stocks by monthly traded value and compute their share of the market total."""
    traded_value = col("traded_value")
    market_total = col("group_total")
    value_sum = F.sum(col("closing_price") * col("volume_total"))
    volume_sum = F.sum(col("volume_total").cast("double"))
    monthly_totals = (
        bars.filter((col("volume_total") > 0) & ~naming.is_index(col("ticker")))
        .groupBy(trunc("trade_date", "month").alias("month_start"), "ticker")
        .agg(
            value_sum.alias("traded_value"),
            (value_sum / volume_sum).alias("weighted_price"),
        )
    )
    sort_order = [traded_value.desc(), col("ticker")]
    return rank_with_totals(
        monthly_totals, "month_start", sort_order, "traded_value"
    ).select(
        *monthly_totals.columns,
        "place",
        (traded_value / market_total).alias("value_share"),
        (col("running_total") / market_total).alias("cumulative_share"),
    )


def compute_equal_weight_index(returns: DataFrame) -> DataFrame:
    """Compound mean daily stock returns into an equal-weight index and report their dispersion."""
    return (
        returns.filter(~naming.is_index(col("ticker")))
        .groupBy("trade_date")
        .agg(
            count("*").alias("members"),
            avg("log_return").alias("mean_return"),
            stddev_samp("log_return").alias("dispersion"),
        )
        .withColumn(
            "index_level",
            INDEX_BASE * exp(F.sum("mean_return").over(trade_date_window())),
        )
    )
