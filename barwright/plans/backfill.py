"""Backfill planning for gaps in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from barwright.operators.calendar import build_trading_calendar
from barwright.operators.carry import carry_forward
from barwright.quality.lake import find_session_gaps

_GAP_COLUMNS = ("gap_start", "gap_end", "missing_sessions")


def plan_backfill(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each gap in a ticker's history, with the number of its sessions found in ``bars``.

    ``action`` is ``land`` if the vendor has delivered all of them, and ``download`` otherwise.
    """
    gaps = find_session_gaps(raw).select(
        "ticker",
        col("gap_start").alias("trade_date"),
        lit(False).alias("delivered"),
        struct(*_GAP_COLUMNS).alias("gap"),
    )
    delivered = (
        bars.select(col("ticker_symbol").alias("ticker"), "trade_date")
        .distinct()
        .join(build_trading_calendar(raw), "trade_date", "left_semi")
        .withColumn("delivered", lit(True))
    )
    timeline = gaps.unionByName(delivered, allowMissingColumns=True)
    is_covered = col("delivered_sessions") == col("missing_sessions")
    return (
        carry_forward(timeline, ["ticker"], ["trade_date", "delivered"], "gap")
        .filter(col("trade_date") <= col("gap.gap_end"))
        .select("ticker", "gap.*", "delivered")
        .groupBy("ticker", *_GAP_COLUMNS)
        .agg(count_if("delivered").alias("delivered_sessions"))
        .withColumn("action", when(is_covered, "land").otherwise("download"))
    )
