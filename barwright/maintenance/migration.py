"""Merge a legacy lake, which identifies tickers only by slug, into the current lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barwright.functions import clock
from barwright.functions.cells import leading_date
from barwright.operators.joins import null_safe_join, anti_join
from barwright.schemas import PARTITIONED_BAR_SCHEMA, PARTITION_KEY
from barwright.sources.lake import RawLake
from barwright.sources.workspace import checkpoint_rows


def migrate(legacy: DataFrame, lake: RawLake) -> DataFrame:
    """Backfill missing partitions with unexpired legacy rows and return the added rows.

    Rows keep their ``bar_id``, which preserves the order of duplicates within a day.
    """
    lake.finish_pending()
    new_rows = checkpoint_rows(get_rows_to_migrate(lake.admitted(legacy), lake.read()))
    lake_cols = {"bar_id": col("legacy_bar_id"), "landed_at": clock.now()}
    lake.add_missing(new_rows.withColumns(lake_cols))
    return new_rows


def get_rows_to_migrate(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Return dated legacy rows for partitions missing from ``current``, with symbols restored.

    Slugs are not reversible, so a symbol is restored only if its slug maps to exactly one symbol
    in the current lake. Otherwise the slug is used and ``symbol_source`` records the reason.
    """
    symbols = current.groupBy("ticker").agg(
        F.min("ticker_symbol").alias("lowest"), F.max("ticker_symbol").alias("highest")
    )
    is_unique = col("lowest") == col("highest")
    parsed = legacy.withColumn(
        "trade_date", leading_date(col("trade_date").cast("string"))
    )
    missing = anti_join(
        parsed.filter(col("trade_date").isNotNull()), current, PARTITION_KEY
    )
    symbol = when(is_unique, col("lowest")).otherwise(col("ticker"))
    source = when(is_unique, "lake").when(~is_unique, "ambiguous").otherwise("unknown")
    return (
        null_safe_join(missing, symbols, ["ticker"], "left")
        .withColumns({"ticker_symbol": symbol, "symbol_source": source})
        .select(
            col("bar_id").alias("legacy_bar_id"),
            *PARTITIONED_BAR_SCHEMA,
            "symbol_source"
        )
    )
