"""Verify that skew handling does not change results. Low thresholds trigger it on small tables."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from barwright.analytics.comovement import linked_groups
from barwright.analytics.series import log_returns
from barwright.ingestion.cleaning import clean_lines
from barwright.operators.picking import has_huge_download, select_download_per_partition
from barwright.quality.revisions import build_revision_history
from barwright.refining.daily import refine
from barwright.refining.point_in_time import compute_first_published_values
from barwright.refining.tails import RefreshRanges, day_number
from barwright.registry import load_reference_sql
from barwright.sources.lake import RawLake
from barwright.sources.tables import read_table
from barwright.streaming.latency import union_latency_events, compute_latencies
from tests.compare import assert_matches_sql, assert_same_rows, list_data_files
from tests.rows import day


def test_revision_history_matches_reference_with_hot_symbol(
    spark, many_tasks, odd_market
):
    quotes_df = read_table(spark, odd_market, "vendor_quotes")
    revisions_df = build_revision_history(quotes_df, max_symbol_lines=300)
    assert_matches_sql(
        revisions_df, odd_market, load_reference_sql("quote_revision_history")
    )


def test_first_published_values_match_reference_with_hot_symbol(
    spark, many_tasks, odd_market
):
    quotes_df = read_table(spark, odd_market, "vendor_quotes")
    refined_df = compute_first_published_values(quotes_df, max_symbol_lines=300)
    assert_matches_sql(
        refined_df, odd_market, load_reference_sql("refine_as_first_published")
    )


def test_latencies_match_reference_with_hot_partition(spark, many_tasks, odd_market):
    source_dfs = (
        read_table(spark, odd_market, name)
        for name in ("raw_bars", "upload_notifications")
    )
    latencies_df = compute_latencies(
        union_latency_events(*source_dfs), max_ticker_events=600
    )
    assert_matches_sql(
        latencies_df, odd_market, load_reference_sql("stream_notification_latency")
    )


def test_large_download_path_selects_same_rows_as_default(spark, odd_market):
    bars_df = clean_lines(read_table(spark, odd_market, "vendor_quotes"))
    assert has_huge_download(bars_df, max_lines=5) and not has_huge_download(bars_df)
    for keep_latest in (True, False):
        assert_same_rows(
            *(
                select_download_per_partition(bars_df, keep_latest, is_large)
                for is_large in (True, False)
            )
        )


def test_comovement_groups_match_reference_with_small_tiles(spark, odd_market):
    returns_df = log_returns(read_table(spark, odd_market, "raw_bars"))
    groups_df = linked_groups(returns_df, tile_rows=3)
    assert_matches_sql(groups_df, odd_market, load_reference_sql("comovement_groups"))


def test_refresh_ranges_match_full_refine_when_tickers_exceed_literal_limit(
    spark, odd_market
):
    raw_df = read_table(spark, odd_market, "raw_bars")
    refined_df = refine(raw_df)
    start_day = F.max(day_number()) - length("ticker")
    range_starts_df = refined_df.groupBy("ticker").agg(start_day.alias("since"))
    ranges = RefreshRanges(range_starts_df, max_literals=3)
    assert_same_rows(
        ranges.refine(raw_df, refined_df).select(refined_df.columns),
        ranges.within(refined_df),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    partition_date = when(col("id") % 1000 == 0, day(1)).otherwise(day(2))
    bars_df = spark.range(0, 40_000, numPartitions=8).select(
        col("id").alias("bar_id"),
        partition_date.alias("dt"),
        lit("HOT").alias("ticker"),
    )
    RawLake(spark, str(tmp_path)).overwrite_folders(bars_df)
    partition_dirs = [file.parent.name for file in list_data_files(tmp_path)]
    assert (
        partition_dirs.count("dt=2025-01-01") == 1
        and partition_dirs.count("dt=2025-01-02") > 2
    )
