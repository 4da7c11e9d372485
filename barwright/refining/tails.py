"""Refine each ticker's history from its first changed date onwards.

Moving averages and deltas only look back, so earlier rows need no recomputation. The four lookback
rows before that date are read from the published table. Scan and shuffle sizes therefore scale
with the change rather than with the lake.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    isnull,
    lit,
    row_number,
    unix_date,
)

from barwright.operators.joins import (
    MAX_LITERAL_VALUES,
    broadcast_if_small,
    isin_strings,
    null_safe_join,
    anti_join,
)
from barwright.refining.daily import (
    MOVING_AVERAGE_ROWS,
    aggregate_daily_bars,
    with_trend_columns,
)
from barwright.sources.workspace import checkpoint_rows

UNDATED = -(2**32)

# Nearly every ticker has four rows within this many days. Only the rest need a full history scan.
LOOKBACK_DAYS = 14


def day_number(date_col: str = "trade_date") -> Column:
    """Convert a date to days since the epoch. Null becomes ``UNDATED``, which precedes any date."""
    return coalesce(unix_date(date_col), lit(UNDATED))


class RefreshRanges:
    """Date ranges to refresh: each ``ticker`` in ``starts``, from ``since`` (a :func:`day_number`).

    Most ranges start recently, while a few go far back. Scans are therefore split in two: recent
    partitions are read in full, and older ones only for an IN list of the earliest-starting tickers.
    """

    def __init__(self, starts: DataFrame, max_literals: int = MAX_LITERAL_VALUES):
        self.starts = checkpoint_rows(starts)
        earliest = self.starts.orderBy("since").take(max_literals + 1)
        listed = earliest[:max_literals]
        unlisted = earliest[max_literals:]
        self.is_empty = not earliest
        self._first_day = earliest[0].since if earliest else UNDATED
        self._first_unlisted_day = unlisted[0].since if unlisted else None
        tickers = {row.ticker for row in listed}
        self._is_listed = isin_strings("ticker", tickers - {None})
        if None in tickers:
            self._is_listed |= isnull("ticker")
        self._joined = (
            broadcast_if_small(self.starts) if unlisted else broadcast(self.starts)
        )

    def narrowed(
        self, df: DataFrame, filed_by: str, lookback_days: int = 0
    ) -> DataFrame:
        """Apply pushdown filters that keep at least each range and the ``lookback_days`` before it."""
        dtype = dict(df.dtypes)[filed_by]

        def is_on_or_after(start_day: int) -> Column:
            if start_day <= UNDATED:
                return lit(True)
            return col(filed_by) >= date_from_unix_date(
                lit(start_day - lookback_days)
            ).cast(dtype)

        listed_rows = df.filter(self._is_listed & is_on_or_after(self._first_day))
        if self._first_unlisted_day is None:
            return listed_rows
        is_recent = is_on_or_after(self._first_unlisted_day)
        return listed_rows.filter(~is_recent | is_recent.isNull()).union(
            df.filter(is_recent)
        )

    def within(self, df: DataFrame, filed_by: str = "dt") -> DataFrame:
        """Return the rows that fall within the refresh ranges.

        The column ``filed_by`` prunes the scan. It must equal ``trade_date`` in every row of any
        ticker whose range does not cover its full history.
        """
        candidates = self._with_start(self.narrowed(df, filed_by))
        return candidates.filter(day_number() >= col("since")).drop("since")

    def refine(
        self,
        raw: DataFrame,
        published: DataFrame,
        *extra_aggs: Column,
        filed_by: str = "trade_date"
    ) -> DataFrame:
        """Refine the rows within the ranges, computing ``extra_aggs`` over each day's raw rows."""
        by_symbol = raw.withColumn("ticker", col("ticker_symbol"))
        daily_bars = aggregate_daily_bars(self.within(by_symbol, filed_by), *extra_aggs)
        dated_starts = self.starts.filter(col("since") > UNDATED)
        if dated_starts.isEmpty():
            return with_trend_columns(daily_bars)
        lookback_rows = self._lead_in(published, dated_starts)
        refined = with_trend_columns(
            daily_bars.unionByName(lookback_rows, allowMissingColumns=True)
        )
        return refined.filter(col("rows_back").isNull()).drop("rows_back")

    def _lead_in(self, published: DataFrame, dated_starts: DataFrame) -> DataFrame:
        recent_rows = self._last_rows_before(
            self.narrowed(published, "dt", LOOKBACK_DAYS)
        )
        if self._first_day <= UNDATED and self._first_unlisted_day is None:
            return recent_rows
        recent_rows = checkpoint_rows(recent_rows)
        sparse_starts = anti_join(
            dated_starts,
            recent_rows.filter(col("rows_back") == MOVING_AVERAGE_ROWS - 1),
            ["ticker"],
        )
        sparse_ranges = RefreshRanges(sparse_starts.withColumn("since", lit(UNDATED)))
        if sparse_ranges.is_empty:
            return recent_rows
        fallback_rows = self._last_rows_before(sparse_ranges.within(published))
        return anti_join(recent_rows, sparse_ranges.starts, ["ticker"]).union(
            fallback_rows
        )

    def _last_rows_before(self, published: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("ticker").orderBy(desc("trade_date"))
        return (
            self._with_start(published)
            .filter(day_number() < col("since"))
            .select("ticker", "trade_date", "closing_price")
            .withColumn("rows_back", row_number().over(newest_first))
            .filter(col("rows_back") < MOVING_AVERAGE_ROWS)
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self._joined, ["ticker"])
