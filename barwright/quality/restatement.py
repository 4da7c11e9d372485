"""Restatement of each symbol's adjusted-close history from overlapping downloads.

A download adjusts its closes for the dividends and splits known at the time, so older downloads
miss later corporate actions. However, the ratio between the adjustment factors of consecutive dates
within a download stays valid. The cumulative product of these ratios, taken backward from the last
date, restates the whole history.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from barwright.functions.evaluation import with_pushdown_barrier
from barwright.functions.numbers import is_finite_positive
from barwright.ingestion.cleaning import parsed
from barwright.schemas import FETCH_ORDER


def restate_closes(lines: DataFrame) -> DataFrame:
    """Return the latest close and its fetched and restated adjusted closes per symbol and date.

    If no download contains both a date and the next, the factor ratio defaults to 1. Such dates
    are counted in ``unlinked_dates`` for all rows that depend on them.
    """
    latest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    next_date = lag("trade_date").over(latest_first)
    is_linked = col("link.next_date").eqNullSafe(next_date)
    ratio = when(next_date.isNull(), col("newest.factor")).when(
        is_linked, col("link.step")
    )
    cumulative_factor = product(coalesce("step", lit(1.0))).over(latest_first)
    return (
        _aggregate_by_date(_deduplicate_download_lines(lines))
        .withColumn("step", ratio)
        .select(
            "symbol",
            "trade_date",
            "newest.close_price",
            col("newest.adj_close_price").alias("fetched_adj_close"),
            (col("newest.close_price") * cumulative_factor).alias("restated_adj_close"),
            count_if(isnull("step")).over(latest_first).alias("unlinked_dates"),
        )
    )


def _deduplicate_download_lines(lines: DataFrame) -> DataFrame:
    """Keep the first valid line per download and date, limiting a download to one row per day."""
    price_cols = ("close_price", "adj_close_price")
    close, adjusted = map(col, price_cols)
    parsed_cols = {name: parsed(name) for name in ("trade_date", *price_cols)}
    return (
        lines.select("*", with_pushdown_barrier(**parsed_cols))
        .filter(
            isnotnull("trade_date")
            & is_finite_positive(close)
            & is_finite_positive(adjusted)
        )
        .groupBy("symbol", *FETCH_ORDER, "trade_date")
        .agg(*(min_by(name, "line_no").alias(name) for name in price_cols))
        .withColumn("factor", adjusted / close)
    )


def _aggregate_by_date(df: DataFrame) -> DataFrame:
    """Return the ``newest`` line and the latest ``link`` to the next date per symbol and date."""
    download_window = Window.partitionBy("symbol", *FETCH_ORDER).orderBy("trade_date")
    lead_cols = {
        "next_date": lead("trade_date").over(download_window),
        "step": _safe_divide(col("factor"), lead("factor").over(download_window)),
    }
    quote = struct(*FETCH_ORDER, "close_price", "adj_close_price", "factor")
    link = struct(datediff("trade_date", "next_date"), *FETCH_ORDER, *lead_cols)
    return (
        df.withColumns(lead_cols)
        .groupBy("symbol", "trade_date")
        .agg(F.max(quote).alias("newest"), F.max(link).alias("link"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without failing on zero, since extreme prices can make a factor underflow."""
    return coalesce(try_divide(numerator, denominator), numerator * math.inf)
