"""The rules of :mod:`barwright.plans.request`, applied to a whole log of ingestion runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    when,
)

from barwright.defaults import INDEX_SYMBOL, KEY_PREFIX, LOOKBACK_DAYS
from barwright.functions.cells import parse_iso_date
from barwright.plans.request import WriteMode


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Resolve each run's symbols, date range, status, write mode and destination.

    Invalid arguments are reported in ``status`` and never raise, so one run cannot fail the job.
    """
    run_date = col("started_at").cast("date")
    start = _parse_date_or_default("start_arg", date_sub(run_date, LOOKBACK_DAYS))
    end = _parse_date_or_default("end_arg", run_date)
    status = (
        when(start <= end, "ok")
        .when(start > end, "start_after_end")
        .otherwise("bad_date")
    )

    is_local = _is_given("local_output")
    is_upload = ~col("dry_run") & _is_given("bucket_name")
    write_mode = (
        when(is_local, WriteMode.LOCAL.value)
        .when(~is_upload, WriteMode.NONE.value)
        .when(col("overwrite_flag"), WriteMode.OVERWRITE.value)
        .otherwise(WriteMode.SKIP_EXISTING.value)
    )
    bucket_path = concat_ws("/", "bucket_name", coalesce("key_prefix", lit(KEY_PREFIX)))
    return runs.select(
        "run_id",
        array_compact(coalesce("tickers", array(lit(INDEX_SYMBOL)))).alias("symbols"),
        start.alias("start_date"),
        end.alias("end_date"),
        status.alias("status"),
        write_mode.alias("write_mode"),
        when(is_local, col("local_output"))
        .when(is_upload, bucket_path)
        .alias("destination"),
    )


def merge_date_ranges(runs: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent date ranges of valid runs for each symbol.

    Ranges are pre-aggregated by symbol and start date, which limits each window partition to one
    row per calendar day no matter how often the symbol was requested.
    """
    ranges_by_start = (
        resolve_runs(runs)
        .filter(col("status") == "ok")
        .withColumn("symbol", explode(array_distinct("symbols")))
        .groupBy("symbol", "start_date")
        .agg(
            F.max("end_date").alias("last_day"),
            count("*").alias("runs"),
            F.sum(datediff("end_date", "start_date") + 1).alias("requested_days"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("start_date")
    prev_max_end = F.max("last_day").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = prev_max_end.isNull() | (datediff("start_date", prev_max_end) > 1)
    return (
        ranges_by_start.withColumn("opening", when(is_range_start, col("start_date")))
        .withColumn("range_start", F.max("opening").over(symbol_window))
        .groupBy("symbol", "range_start")
        .agg(
            F.max("last_day").alias("range_end"),
            F.sum("runs").alias("runs"),
            F.sum("requested_days").alias("requested_days"),
        )
    )


def _is_given(col_name: str) -> Column:
    return coalesce(col(col_name) != "", lit(False))


def _parse_date_or_default(col_name: str, default: Column) -> Column:
    return when(_is_given(col_name), parse_iso_date(col(col_name))).otherwise(default)
