"""Audits of the raw lake: duplicates, slug collisions, gaps and freshness."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    min_by,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from barwright.functions import naming
from barwright.operators.calendar import trade_date_window, build_trading_calendar
from barwright.operators.history import previous
from barwright.operators.joins import broadcast_if_small, null_safe_join
from barwright.schemas import PARTITION_KEY, PRICE_COLUMNS
from barwright.sources.workspace import checkpoint_rows

MAX_ON_TIME_LAG_DAYS = 1

# Minimum fraction of listed tickers for a day to be complete; not every ticker trades daily.
COMPLETENESS_THRESHOLD = 0.8

# Days after its last bar that a ticker is still expected before it counts as delisted.
GRACE_DAYS = 14


def find_duplicate_days(raw: DataFrame) -> DataFrame:
    """Find ticker-days with duplicate raw rows, where refining keeps one price but sums volumes.

    A narrow count finds the duplicate keys first, so the distinct counts run only on their rows.
    """
    key_cols = ["ticker_symbol", "trade_date"]
    duplicates = raw.groupBy(key_cols).count().filter(col("count") > 1).select(key_cols)
    first_volume = min_by("volume", "bar_id")
    total_volume = F.sum("volume")
    return (
        null_safe_join(
            raw, broadcast_if_small(checkpoint_rows(duplicates)), key_cols, "left_semi"
        )
        .groupBy(key_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*PRICE_COLUMNS)).alias("price_versions"),
            count_distinct(*PARTITION_KEY).alias("folders"),
            F.min("bar_id").alias("first_bar_id"),
            first_volume.alias("first_volume"),
            total_volume.alias("volume_total"),
            (zeroifnull(total_volume) - zeroifnull(first_volume)).alias(
                "excess_volume"
            ),
        )
        .withColumnRenamed("ticker_symbol", "ticker")
    )


def find_slug_collisions(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Find feed or lake symbols that share a slug, and count the days they collide in the lake."""
    slug = naming.slug(col("symbol")).alias("slug")
    lake = raw.select(col("ticker_symbol").alias("symbol"), "dt")
    symbols = (
        lines.select("symbol")
        .union(lake.select("symbol"))
        .distinct()
        .select("symbol", slug)
    )
    slug_counts = symbols.groupBy("slug").agg(count("*").alias("symbols_in_slug"))
    colliding = symbols.join(slug_counts.filter(col("symbols_in_slug") > 1), "slug")

    symbol_days = colliding.join(lake.distinct(), "symbol", "left")
    symbols_per_partition = symbol_days.groupBy("slug", "dt").agg(
        count("dt").alias("occupants")
    )
    return (
        null_safe_join(symbol_days, symbols_per_partition, ["slug", "dt"])
        .groupBy("symbol", "slug", "symbols_in_slug")
        .agg(
            count("dt").alias("lake_days"),
            count_if(col("occupants") > 1).alias("shared_days"),
        )
    )


def find_session_gaps(raw: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each ticker's first and last date.

    Gaps are detected from jumps in session numbers, without enumerating the missing days.
    """
    ticker_days = raw.select(
        col("ticker_symbol").alias("ticker"), "trade_date"
    ).distinct()
    return (
        ticker_days.join(build_trading_calendar(raw), "trade_date")
        .select(
            "ticker",
            previous("session_after").alias("gap_start"),
            col("session_before").alias("gap_end"),
            (col("session_no") - previous("session_no") - 1).alias("missing_sessions"),
        )
        .filter(col("missing_sessions") > 0)
    )


def compute_freshness(raw: DataFrame) -> DataFrame:
    """Compute coverage, staleness and late-arrival metrics for each ticker."""
    delay = datediff(col("landed_at").cast("date"), "trade_date")
    ticker_days = raw.groupBy(col("ticker_symbol").alias("ticker"), "trade_date").agg(
        count_if(delay > MAX_ON_TIME_LAG_DAYS).alias("late_rows"),
        F.max(delay).alias("delay"),
    )
    return (
        ticker_days.join(build_trading_calendar(raw), "trade_date")
        .groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("days_held"),
            (count("*") / (F.max("session_no") - F.min("session_no") + 1)).alias(
                "coverage"
            ),
            F.min("sessions_left").alias("sessions_behind"),
            F.sum("late_rows").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def compute_completeness(
    raw: DataFrame, as_of: date, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Count the ``listed`` and ``present`` tickers for each weekday or session through ``as_of``.

    A ticker is listed from its first date until two weeks after its last, so an ongoing outage is
    not mistaken for a delisting. A ``partial`` day suggests an interrupted run; an ``absent`` day
    suggests a holiday or a missed run.
    """
    trade_date = col("trade_date")
    end_date = lit(as_of)
    ticker_days = (
        raw.select("ticker_symbol", trade_date)
        .filter(trade_date <= end_date)
        .distinct()
    )
    spans = ticker_days.groupBy("ticker_symbol").agg(
        F.min(trade_date).alias("entry"),
        date_add(F.max(trade_date), GRACE_DAYS + 1).alias("exit"),
    )
    deltas = spans.selectExpr(
        "stack(2, entry, 1, exit, -1) AS (trade_date, listings)", "0 AS bars"
    )
    calendar = spans.agg(sequence(F.min("entry"), end_date).alias("days"))
    status = (
        when(col("present") == 0, "absent")
        .when(col("present") < col("listed") * threshold, "partial")
        .otherwise("complete")
    )
    return (
        deltas.union(ticker_days.selectExpr("trade_date", "0", "1"))
        .union(calendar.selectExpr("explode(days)", "0", "0"))
        .filter(trade_date <= end_date)
        .groupBy(trade_date)
        .agg(F.sum("listings").alias("listings"), F.sum("bars").alias("present"))
        .select(
            trade_date,
            F.sum("listings").over(trade_date_window()).alias("listed"),
            "present",
        )
        .filter((col("present") > 0) | (weekday(trade_date) < 5))
        .withColumn("status", status)
    )
