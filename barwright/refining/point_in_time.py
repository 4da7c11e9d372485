"""Point-in-time refined values as of each day's first arrival, for backtests without look-ahead bias.

There are two steps: find the dates in each moving average window, which needs only one row per
day, then look up the closes of those dates as of that time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from barwright.ingestion.cleaning import clean_lines
from barwright.operators.carry import carry_across_ranges, carry_forward
from barwright.operators.history import collect_in_date_order
from barwright.operators.skew import (
    MAX_GROUP_ROWS,
    apply_by_group_size,
    repartition_by_row_count,
)
from barwright.refining.daily import MOVING_AVERAGE_ROWS
from barwright.schemas import FETCH_ORDER

_BAR_KEY = ("ticker", "trade_date")


def compute_first_published_values(
    lines: DataFrame, max_symbol_lines: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each day's close, moving average and delta as of the first download containing it.

    Regular symbols are shuffled once, into tasks of about ``max_symbol_lines`` lines. The lines of
    a skewed symbol stay distributed across partitions.
    """
    # Sort the lowest line number last within a download, so that lookups pick up its value.
    sort_cols = [*FETCH_ORDER, desc_nulls_last("line_no")]

    def process_regular(df: DataFrame) -> DataFrame:
        closes = repartition_by_row_count(
            _extract_closes(df), df.count(), max_symbol_lines, "ticker"
        )
        return _compute_moving_averages(
            carry_forward(_add_lookup_rows(closes), _BAR_KEY, sort_cols, "close")
        )

    def process_skewed(df: DataFrame) -> DataFrame:
        events = _add_lookup_rows(_extract_closes(df).distinct())
        return _compute_moving_averages(
            carry_across_ranges(events, _BAR_KEY, sort_cols, "close")
        )

    return apply_by_group_size(
        lines, "symbol", process_regular, process_skewed, max_symbol_lines
    )


def _extract_closes(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).selectExpr(
        "ticker_symbol AS ticker",
        "trade_date",
        *FETCH_ORDER,
        "line_no",
        "close_price AS close"
    )


def _add_lookup_rows(closes: DataFrame) -> DataFrame:
    """Add a lookup row per day in each ``for_date``'s average window, as of its first fetch."""
    histories = (
        closes.groupBy(*_BAR_KEY)
        .agg(F.min(struct(*FETCH_ORDER, "line_no", "close")).alias("first"))
        .select(*_BAR_KEY, "first.*")
        .withColumn("fetch", struct(*FETCH_ORDER))
        .groupBy("ticker")
        .agg(collect_in_date_order("fetch", "close").alias("days"))
    )
    lookups = (
        histories.select("ticker", inline(transform("days", _with_known_prior_days)))
        .withColumnRenamed("trade_date", "for_date")
        .select("*", posexplode("sources").alias("rows_back", "trade_date"))
        .withColumn("close", when(col("rows_back") == 0, col("close")))
        .select(*_BAR_KEY, "fetch.*", "close", "for_date", "rows_back")
    )
    return closes.unionByName(lookups, allowMissingColumns=True)


def _with_known_prior_days(day: Column, index: Column) -> Column:
    """Add a ``sources`` field: the day's date and the latest prior dates known at its first fetch."""
    days = col("days")

    def find_known_indices(min_index: Column) -> Column:
        indices = sequence(index, min_index, lit(-1))
        return F.filter(indices, lambda i: days[i]["fetch"] <= day["fetch"])

    # Days mostly arrive in order. Only one that arrived ahead of earlier days needs the full search.
    recent_indices = find_known_indices(
        greatest(index + 1 - MOVING_AVERAGE_ROWS, lit(0))
    )
    fallback_indices = F.slice(find_known_indices(lit(0)), 1, MOVING_AVERAGE_ROWS)
    consecutive_indices = sequence(index, index + 1 - MOVING_AVERAGE_ROWS)
    known_indices = when(
        size(recent_indices) == MOVING_AVERAGE_ROWS, consecutive_indices
    ).otherwise(fallback_indices)
    return day.withField(
        "sources", transform(known_indices, lambda i: days[i]["trade_date"])
    )


def _compute_moving_averages(events: DataFrame) -> DataFrame:
    def close_at(rows_back: int) -> Column:
        return F.max(when(col("rows_back") == rows_back, col("close")))

    symbol = col("ticker").alias("symbol")
    trade_date = col("for_date").alias("trade_date")
    return (
        events.filter(col("for_date").isNotNull())
        .groupBy(symbol, trade_date, col("fetched_at").alias("known_at"))
        .agg(
            close_at(0).alias("closing_price"),
            avg("close").alias("close_ma_5"),
            (close_at(0) - close_at(1)).alias("close_delta"),
        )
    )
