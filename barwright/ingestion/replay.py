"""Rebuild each destination's lake from the run log and the data those runs fetched.

The final state can be computed directly, so runs are not replayed sequentially: each object
contains the latest fetch allowed to overwrite it, or the earliest fetch if none was allowed to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from barwright.ingestion.cleaning import to_lake_rows, clean_lines
from barwright.operators.joins import null_safe_join
from barwright.plans.request import WriteMode
from barwright.plans.runs import resolve_runs
from barwright.schemas import FETCH_ORDER, LAKE_SCHEMA, PARTITION_KEY
from barwright.sources import files
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.layouts import Layout
from barwright.sources.workspace import write_run

_OBJECT_KEY_COLUMNS = ("destination", *PARTITION_KEY)

# Destinations come from input data, so never use them as paths. Derive a short, safe folder name.
_DESTINATION_FOLDER_EXPR = (
    "concat(left(regexp_replace(destination, '[^A-Za-z0-9]+', '-'), 80), '-', "
    "left(sha2(destination, 256), 16))"
)


def replay_runs(
    runs: DataFrame, quotes: DataFrame, output_root: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Write one lake per destination to ``lake=<name>`` under ``output_root``.

    Returns the result of :func:`resolve_final_objects`, which is also saved under ``_objects``.
    """
    bars = get_attempted_bars(runs, quotes)
    objects = write_run(
        resolve_final_objects(bars), files.join(output_root, "_objects")
    )
    join_keys = [*_OBJECT_KEY_COLUMNS, "fetch_id"]
    final_bars = null_safe_join(bars, objects.select(join_keys), join_keys, "left_semi")
    lakes = PartitionedTable(
        runs.sparkSession,
        output_root,
        {**LAKE_SCHEMA, "destination": "string"},
        key=("destination", "ticker", "dt"),
        folders={"lake": _DESTINATION_FOLDER_EXPR, **layout.folders},
    )
    lakes.overwrite_folders(to_lake_rows(final_bars, col("fetched_at")))
    return objects


def get_attempted_bars(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the bars that valid runs tried to write, with their destination and overwrite flag."""
    valid_runs = (
        resolve_runs(runs)
        .filter((col("status") == "ok") & col("destination").isNotNull())
        .withColumn("replaces", col("write_mode") != WriteMode.SKIP_EXISTING.value)
        .select("run_id", "start_date", "end_date", "destination", "replaces")
    )
    bars = clean_lines(quotes).join(valid_runs, "run_id")
    return bars.filter(col("dt").between(col("start_date"), col("end_date")))


def resolve_final_objects(bars: DataFrame) -> DataFrame:
    """Return each object's winning fetch and the number of fetches that wrote or skipped it."""
    attempt = struct(*FETCH_ORDER, "replaces", "count")
    attempt_stats = (
        bars.groupBy(*_OBJECT_KEY_COLUMNS, *FETCH_ORDER, "replaces")
        .count()
        .groupBy(*_OBJECT_KEY_COLUMNS)
        .agg(
            F.min(attempt).alias("creating"),
            F.max(when(col("replaces"), attempt)).alias("last_replacing"),
            count_if("replaces").alias("replacing"),
            count("*").alias("attempts"),
        )
    )
    winning_fetch = coalesce("last_replacing", "creating")
    write_count = col("replacing") + (~col("creating.replaces")).cast("bigint")
    return attempt_stats.select(
        *_OBJECT_KEY_COLUMNS,
        winning_fetch["fetch_id"].alias("fetch_id"),
        winning_fetch["count"].alias("row_count"),
        write_count.alias("writes"),
        (col("attempts") - write_count).alias("skips"),
    )
