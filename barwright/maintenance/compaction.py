"""Compact a lake's small files into large files partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trunc

from barwright.functions.identity import row_hash
from barwright.schemas import LAKE_SCHEMA, conform_to_schema
from barwright.sources.folder_table import MAX_ROWS_PER_FILE
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout


class CompactionError(RuntimeError):
    """Raised when the compacted lake does not match the source rows."""


def compact(
    raw: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write ``raw`` by month to a lake at ``path``, verify the copy and return its rows."""
    lake = RawLake(raw.sparkSession, path, Layout.MONTH, max_rows_per_file)
    lake.overwrite_folders(raw)
    compacted = lake.read()
    verify_same_rows(conform_to_schema(raw, LAKE_SCHEMA), compacted)
    return compacted


def verify_same_rows(source: DataFrame, target: DataFrame) -> None:
    """Raise unless both sides have the same rows for each day, including duplicate counts.

    Compares row counts and sums of 64-bit row hashes in one scan, shuffling only the aggregates.
    """

    def signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        digest = row_hash(source.columns).cast("decimal(20,0)") * sign
        return df.select("dt", lit(sign).alias("rows"), digest.alias("digest"))

    mismatch = (
        signed_checksums(target, 1)
        .unionByName(signed_checksums(source, -1))
        .groupBy("dt")
        .agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
        .filter((col("rows") != 0) | (col("digest") != 0))
        .first()
    )
    if mismatch:
        raise CompactionError(
            f"The copy differs on {mismatch.dt} ({mismatch.rows:+d} rows)"
        )


def compute_monthly_inventory(bars: DataFrame) -> DataFrame:
    """Summarize daily source files, row counts, date range and volume per month and slug."""
    return bars.groupBy(trunc("dt", "month").alias("month_start"), "ticker").agg(
        expr("bigint(bit_count(bit_or(shiftleft(1L, day(dt)))))").alias("source_files"),
        count("*").alias("row_count"),
        count("trade_date").alias("dated_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.sum("volume").alias("volume_total"),
    )
