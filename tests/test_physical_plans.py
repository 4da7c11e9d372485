"""Tests for physical plan properties that matter at scale but do not show up on small tables."""

import re

import pytest

from barwright.analytics import queries as analytics
from barwright.analytics.series import log_returns
from barwright.ingestion.cleaning import clean_lines
from barwright.notifications.dead_letters import dead_letters
from barwright.notifications.queries import dispatch_upload_notifications
from barwright.notifications.records import extract_notified_partitions
from barwright.operators.joins import broadcast_if_small
from barwright.operators.picking import select_download_per_partition
from barwright.refining.daily import refine
from barwright.refining.queries import (
    refine_as_first_published,
    refined_watchlist_range,
)
from barwright.sources.frame_files import read_frame_files
from barwright.sources.lake import RawLake
from barwright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import make_bar, day, raw_bars


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_refine_uses_partial_aggregation_and_no_global_sort(spark, odd_market, plan_of):
    plan = plan_of(refine(read_table(spark, odd_market, "raw_bars")))
    assert find_shuffles(plan) == ["hashpartitioning"] * 2
    assert plan.index("partial_min_by") > plan.rindex("Exchange")
    assert not re.search("SortAggregate|Python|landed_at", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.adjusted_daily_bars,
        analytics.adjustment_events,
        analytics.exponential_averages,
        analytics.ma_signal_forward_returns,
        analytics.max_drawdown,
        analytics.moving_average_crossovers,
        analytics.period_bars,
        analytics.price_streaks,
        analytics.relative_strength,
        analytics.rolling_volatility,
        analytics.trailing_year_extremes,
        analytics.volume_spikes,
    ],
)
def test_indicators_share_one_shuffle_by_ticker(spark, odd_market, plan_of, query):
    plan = plan_of(query(spark, odd_market))
    assert (
        find_shuffles(plan) == ["hashpartitioning"] * 2 and plan.count("FileScan") == 1
    )


def test_indicators_on_refined_table_use_one_shuffle(spark, open_refined, plan_of):
    raw_df = raw_bars(
        spark,
        [
            make_bar("A", None),
            make_bar("A", 1, 1.0),
            make_bar("A", 2, 2.0),
            make_bar("A", 2, 9.0),
        ],
    )
    open_refined().replace_all(refine(raw_df))
    returns_df = log_returns(open_refined().read())
    assert find_shuffles(plan_of(returns_df)) == ["hashpartitioning"]
    assert_same_rows(returns_df, log_returns(raw_df))


def test_refine_as_first_published_scans_and_shuffles_once(spark, odd_market, plan_of):
    refined_df = refine_as_first_published(spark, odd_market)
    refined_df.collect()
    final_plan = plan_of(refined_df).partition("Initial Plan")[0]
    assert (
        find_shuffles(final_plan).count("hashpartitioning")
        - final_plan.count("ReusedExchange")
        == 1
    )
    assert final_plan.count("FileScan") == 1


def test_returns_scan_prunes_unused_columns(spark, odd_market, plan_of):
    schema_match = re.search(
        "ReadSchema: (.*)", plan_of(analytics.rolling_volatility(spark, odd_market))
    )
    required_columns = {"bar_id", "trade_date", "adj_close_price", "ticker_symbol"}
    assert set(re.findall(r"(\w+):", schema_match[1])) == required_columns


def test_watchlist_and_end_date_filters_are_pushed_down(spark, odd_market, plan_of):
    filters_match = re.search(
        "PushedFilters: (.*)", plan_of(refined_watchlist_range(spark, odd_market))
    )
    assert (
        "In(ticker_symbol" in filters_match[1]
        and "LessThanOrEqual(trade_date" in filters_match[1]
    )


def test_date_range_and_key_reads_prune_partitions(spark, tmp_path, layout):
    lake = RawLake(spark, str(tmp_path), layout)
    lake.overwrite_folders(
        raw_bars(spark, [make_bar("A", day_number) for day_number in (1, 45, 80)])
    )
    for df in (
        lake.read_days(day(40), day(50)),
        lake.read_keys(raw_bars(spark, [make_bar("A", 45)])),
    ):
        assert ["=2025-02" in file for file in df.inputFiles()] == [True]
        assert_same_rows(df.select("dt", "ticker"), [(day(45), "A")])


def test_window_group_limit_is_applied_before_shuffle(spark, odd_market, plan_of):
    bars_df = clean_lines(read_table(spark, odd_market, "vendor_quotes"))
    latest_df = select_download_per_partition(
        bars_df, newest=True, huge_downloads=False
    )
    for df in (latest_df, analytics.daily_top_movers(spark, odd_market)):
        assert re.search("WindowGroupLimit .*Partial", plan_of(df))


def test_payloads_are_parsed_and_keys_decoded_once(spark, odd_market, plan_of):
    plan = plan_of(
        extract_notified_partitions(
            read_table(spark, odd_market, "upload_notifications")
        )
    )
    assert plan.count("from_json(") == plan.count(
        "UrlCodec.decode"
    ) == 1 and not find_shuffles(plan)


def test_dead_letters_shuffle_messages_before_exploding_records(
    spark, odd_market, plan_of
):
    plan = plan_of(dead_letters(read_table(spark, odd_market, "upload_notifications")))
    assert plan.count("from_json(") == 1 and plan.index("inline(faults") < plan.index(
        "Exchange"
    )


def test_dispatch_returns_stored_outcomes_without_reparsing(spark, odd_market, plan_of):
    assert "from_json" not in plan_of(dispatch_upload_notifications(spark, odd_market))


def test_per_symbol_files_are_parsed_without_python_udfs_or_shuffle(
    spark, tmp_path, plan_of
):
    plan = plan_of(read_frame_files(spark, str(tmp_path)))
    assert "EvalPython" not in plan and not find_shuffles(plan)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, plan_of, max_rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
