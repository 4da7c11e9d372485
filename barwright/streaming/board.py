"""A streaming job that maintains the latest quote for each ticker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
)

from barwright.refining.daily import MOVING_AVERAGE_ROWS, with_trend_columns
from barwright.schemas import to_ddl
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.layouts import hash_partitioning
from barwright.streaming.job import StreamJob

LATEST_QUOTES_SCHEMA = {
    "ticker": "string",
    "trade_date": "date",
    "closing_price": "double",
    "volume_total": "bigint",
    "close_ma_5": "double",
    "close_delta": "double",
}

_DAY_SCHEMA = {
    "trade_date": "date",
    "bar_id": "bigint",
    "closing_price": "double",
    "volume_total": "bigint",
}
_STATE_SCHEMA = {
    **LATEST_QUOTES_SCHEMA,
    "days": f"array<struct<{to_ddl(_DAY_SCHEMA)}>>",
    "batch_id": "bigint",
}


class LatestQuotes(StreamJob):
    """Maintains each ticker's latest refined row from raw bars that may arrive out of order.

    State is limited to the latest five days per ticker. An older day can never re-enter that
    window, so late data for it cannot affect the result. Each batch appends a new version for
    only the tickers it changes, and compaction drops superseded versions. Tickers already written
    by the current batch ID are skipped, so a replay does not double-count volume.
    """

    def __init__(self, spark: SparkSession, root: str, num_shards: int = 16):
        partition_spec = hash_partitioning("ticker", num_shards)
        self.table = PartitionedTable(
            spark, root, _STATE_SCHEMA, ["ticker"], partition_spec
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("trade_date").isNotNull()).select(
            col("ticker_symbol").alias("ticker"),
            "trade_date",
            "bar_id",
            col("close_price").alias("closing_price"),
            col("volume").alias("volume_total"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ticker_window = Window.partitionBy("ticker")
        state_df = _get_latest_versions(self.table.read_keys(batch_df)).select(
            "ticker", inline("days"), "batch_id"
        )
        recent_days = (
            _aggregate_days(batch_df.unionByName(state_df, allowMissingColumns=True))
            .withColumn(
                "age", row_number().over(ticker_window.orderBy(desc("trade_date")))
            )
            .filter(col("age") <= MOVING_AVERAGE_ROWS)
        )
        is_changed = bool_or("arrived") & ~F.max("batch_id").eqNullSafe(batch_id)
        new_versions = (
            with_trend_columns(recent_days)
            .groupBy("ticker")
            .agg(
                min_by(struct(*LATEST_QUOTES_SCHEMA), "age").alias("quote"),
                collect_list(struct(*_DAY_SCHEMA)).alias("days"),
                is_changed.alias("is_changed"),
            )
            .filter("is_changed")
        )
        self.table.append(
            new_versions.select("quote.*", "days", lit(batch_id).alias("batch_id"))
        )

    def compact(self) -> None:
        self.table.finish_pending()
        self.table.rewrite_folders(_get_latest_versions(self.table.read()))

    def read(self) -> DataFrame:
        return _get_latest_versions(self.table.read()).select(*LATEST_QUOTES_SCHEMA)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("batch_id"))
    )
    return versions.withColumn("age", version_rank).filter("age = 1").drop("age")


def _aggregate_days(df: DataFrame) -> DataFrame:
    return df.groupBy("ticker", "trade_date").agg(
        F.min("bar_id").alias("bar_id"),
        min_by("closing_price", "bar_id").alias("closing_price"),
        F.sum("volume_total").alias("volume_total"),
        F.max("batch_id").alias("batch_id"),
        bool_or(isnull("batch_id")).alias("arrived"),
    )
