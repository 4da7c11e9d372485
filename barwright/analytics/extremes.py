"""Rolling 52-week high and low closes.

A sliding window frame would rescan a full year for every bar. Instead, dates are split into blocks
of the window length (van Herk, 1992). Each bar's window is then a prefix of its own block plus a
suffix of the previous block, and both are running aggregates that cost O(1) per row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

WINDOW_DAYS = 364


def compute_rolling_extremes(
    bars: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each bar's rolling high and low close, and flag new highs and lows.

    The window covers ``window_days`` calendar days, up to and including the bar's date.
    """
    close = col("closing_price")
    epoch_day = unix_date("trade_date")
    close_with_date = struct("closing_price", "trade_date")
    bars_by_block = (
        bars.select("ticker", "trade_date", "closing_price")
        .repartition("ticker")
        .withColumn("carried", explode(array(lit(False), lit(True))))
        .withColumn(
            "block", floor(epoch_day / window_days) + col("carried").cast("int")
        )
        .withColumn("offset", pmod(epoch_day, lit(window_days)))
    )

    block_window = Window.partitionBy("ticker", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset"), "carried")
    previous_block_extremes = {
        "high": F.max(when(col("carried"), close_with_date)).over(suffix_window),
        "low": F.min(when(col("carried"), close)).over(suffix_window),
    }
    prefix_window = block_window.orderBy("offset")
    preceding_extremes = {
        "high": greatest("high", F.max(close_with_date).over(prefix_window)),
        "low": least("low", F.min(close).over(prefix_window)),
    }

    high = greatest("high", close_with_date)
    return (
        bars_by_block.withColumns(previous_block_extremes)
        .filter(~col("carried"))
        .withColumns(preceding_extremes)
        .select(
            "ticker",
            "trade_date",
            close,
            high["closing_price"].alias("high_52w"),
            least("low", close).alias("low_52w"),
            high["trade_date"].alias("high_date"),
            (close > col("high.closing_price")).eqNullSafe(True).alias("new_high"),
            (close < col("low")).eqNullSafe(True).alias("new_low"),
        )
    )
