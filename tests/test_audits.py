"""Tests for audits and plans on synthetic, partly corrupted data small enough to verify by hand."""

import math
from datetime import date

from barwright.ingestion.queries import vendor_heading_map
from barwright.plans import queries as plans
from barwright.quality import queries
from barwright.refining.queries import refine_validated_bars
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_TIMESTAMP,
    make_bar,
    day,
    make_object_key,
    line,
    make_message,
    minutes_after_base,
    record,
    run,
)


def make_upload_records(symbol, *day_numbers):
    return [
        record(make_object_key(symbol, day(day_number))) for day_number in day_numbers
    ]


def test_sessions_are_classified_as_complete_partial_or_absent(run_on):
    bars = [
        make_bar(symbol, day_number) for symbol in "ABCDE" for day_number in (2, 3)
    ] + [make_bar("A", 6)]
    expected = [
        (day(2), 5, 5, "complete"),
        (day(3), 5, 5, "complete"),
        (day(6), 5, 1, "partial"),
        (day(7), 5, 0, "absent"),
    ]
    assert_same_rows(
        run_on(queries.session_completeness, day(7), raw_bars=bars), expected
    )


def test_ticker_is_expected_for_two_weeks_after_last_bar(run_on):
    bars = [make_bar("GONE", 2), make_bar("A", 16), make_bar("A", 17)]
    result_df = run_on(queries.session_completeness, day(17), raw_bars=bars).filter(
        "present > 0"
    )
    expected = [
        (day(2), 1, 1, "complete"),
        (day(16), 2, 1, "partial"),
        (day(17), 1, 1, "complete"),
    ]
    assert_same_rows(result_df, expected)


def test_audit_reports_duplicate_bars_and_their_volume(run_on):
    bars = [
        make_bar("A", 1, math.nan, volume=None),
        make_bar("A", 1, math.nan),
        make_bar("A", 1, 2.0, dt=day(2)),
    ]
    result_df = run_on(queries.duplicate_bar_audit, raw_bars=[*bars, make_bar("a", 1)])
    assert_same_rows(result_df, [("A", day(1), 3, 2, 2, 1, None, 200, 200)])


def test_detects_slug_collisions_across_vendor_feed_and_lake(run_on):
    bars = [
        make_bar("A.B.C", 1),
        make_bar("A.B.C", 2),
        make_bar("A_B_C", 2),
        make_bar("a_b_c", 2),
    ]
    result_df = run_on(
        queries.slug_collisions, raw_bars=bars, vendor_quotes=[line("A_B.C", 1)]
    )
    expected = [("A.B.C", 3, 2, 1), ("A_B_C", 3, 1, 1), ("A_B.C", 3, 0, 0)]
    assert_same_rows(result_df.drop("slug"), expected)


def test_gaps_span_non_trading_days_and_backfill_uses_fetched_quotes(run_on):
    bars = [make_bar("FULL", n) for n in (1, 2, 3, 6, 7, 8, 9, 10)] + [
        make_bar("A", n) for n in (2, 7, 9)
    ]
    gaps = [("A", day(3), day(6), 2), ("A", day(8), day(8), 1)]
    assert_same_rows(run_on(queries.missing_session_gaps, raw_bars=bars), gaps)

    quotes = [line("A", day_number) for day_number in (3, 4, 8, 8, 10)]
    result_df = run_on(plans.plan_gap_backfill, raw_bars=bars, vendor_quotes=quotes)
    assert_same_rows(result_df, [(*gaps[0], 1, "download"), (*gaps[1], 1, "land")])


def test_bar_is_late_when_landed_two_or_more_days_after_trade_date(run_on):
    bars = [
        make_bar("A", day_number, landed_at=BASE_TIMESTAMP)
        for day_number in (58, 60, 60, 61)
    ]
    result_df = run_on(
        queries.ticker_freshness, raw_bars=[*bars, make_bar("B", 59), make_bar("B", 62)]
    )
    assert_same_rows(
        result_df.filter("ticker = 'A'"), [("A", day(58), day(61), 3, 0.75, 1, 3, 4)]
    )


def test_reverting_to_earlier_values_creates_new_version(run_on):
    close_by_fetch = {1: "5", 2: "5.0", 3: "6", 1440: "5"}
    quotes = [line("A", 62, close, fetch) for fetch, close in close_by_fetch.items()]
    versions_df = run_on(queries.quote_revision_history, vendor_quotes=quotes)
    expected = [
        (1, minutes_after_base(1), minutes_after_base(3), 2),
        (2, minutes_after_base(3), minutes_after_base(1440), 1),
        (3, minutes_after_base(1440), None, 1),
    ]
    assert_same_rows(
        versions_df.select("version_no", "valid_from", "valid_to", "fetches"), expected
    )
    lag_profile_df = run_on(queries.revision_lag_profile, vendor_quotes=quotes)
    assert_same_rows(lag_profile_df, [(0, 1, 0, 0.5), (1, 1, 1, 1.0)])


def test_stock_split_back_adjusts_closes_across_overlapping_fetches(run_on):
    quotes = [
        line("A", 1, 8, fetch=1),
        *(line("A", day_number, 10, fetch=2) for day_number in (2, 3)),
        line("A", 3, 10, fetch=3, adj_close_text="5"),
        line("A", 4, 6, fetch=3, open_text=None),
        line("A", 5, 0, fetch=3),
    ]
    expected = [
        ("A", day(1), 8.0, 8.0, 4.0, 1),
        ("A", day(2), 10.0, 10.0, 5.0, 0),
        ("A", day(3), 10.0, 5.0, 5.0, 0),
        ("A", day(4), 6.0, 6.0, 6.0, 0),
    ]
    assert_same_rows(
        run_on(queries.restate_adjusted_closes, vendor_quotes=quotes), expected
    )


def test_coercion_profile_counts_missing_parsed_and_unreadable_values(run_on):
    quotes = [
        line("A", 1, volume_text=text)
        for text in (None, " ", "1e2", "1.5", "inf", "1,000")
    ]
    result_df = run_on(queries.vendor_coercion_profile, vendor_quotes=quotes)
    counts_df = result_df.select("field", "missing", "parsed", "unreadable", "altered")
    expected_price_counts = [
        (field, 0, 6, 0, 0) for field in ("open", "high", "low", "close", "adj_close")
    ]
    assert_same_rows(counts_df, [*expected_price_counts, ("volume", 2, 3, 1, 2)])


def test_fetches_are_classified_as_ok_empty_or_all_dropped(run_on):
    runs = [run(1, tickers=["A", "A", "B", None]), run(2), run(3, tickers=[])]
    quotes = [line("A", 1), line("A", 2, "n/a"), line("B", 1, "n/a"), line("^ZQX", 1)]
    expected = [
        (1, "A", 2, 2, 1, "ok"),
        (1, "B", 1, 1, 0, "all_dropped"),
        (2, "^ZQX", 1, 0, 0, "empty"),
    ]
    result_df = run_on(
        queries.fetch_outcomes, ingestion_runs=runs, vendor_quotes=quotes
    )
    assert_same_rows(result_df, expected)


def test_reconciles_lake_with_latest_fetch_using_half_cent_tolerance(run_on):
    quotes = [line("A", 1, 99)] + [
        line("A", day_number, 10, fetch=2) for day_number in (1, 2, 3, 4)
    ]
    bars = [
        make_bar("A", 1, 10.004),
        make_bar("A", 2, 10.006),
        make_bar("A", 3, None),
        make_bar("A", 5),
    ]
    result_df = run_on(
        queries.reconcile_vendor_with_lake, vendor_quotes=quotes, raw_bars=bars
    )
    expected = [
        (day(2), "close_differs"),
        (day(3), "close_differs"),
        (day(4), "missing_in_lake"),
    ]
    assert_same_rows(result_df.select("trade_date", "finding"), expected)


def test_reconciles_uploads_with_files_landed_since_first_notification(run_on):
    landed_at_by_day = {
        1: BASE_TIMESTAMP,
        2: minutes_after_base(1),
        4: BASE_TIMESTAMP,
        5: minutes_after_base(-1),
    }
    bars = [
        make_bar("A", day_number, landed_at=landed_at)
        for day_number, landed_at in landed_at_by_day.items()
    ]
    messages = [make_message(1, *make_upload_records("A", 1, 2, 3))] * 2
    result_df = run_on(
        queries.reconcile_uploads_with_lake,
        upload_notifications=messages,
        raw_bars=bars,
    )
    statuses = [(1, "ok"), (1, "stale_notice"), (1, "not_in_lake"), (0, "unannounced")]
    expected = [
        (day(day_number), *status) for day_number, status in enumerate(statuses, 1)
    ]
    assert_same_rows(result_df.select("dt", "messages", "status"), expected)


def test_refresh_plan_starts_at_earliest_uploaded_partition_date(run_on):
    redelivered = make_message(
        2, *make_upload_records("A.B", 3), *make_upload_records("X", 1)
    )
    messages = [
        make_message(1, *make_upload_records("A.B", 5, 3)),
        redelivered,
        redelivered,
    ]
    bars = [make_bar("A.B", day_number) for day_number in (2, 3, 3, 9)]
    result_df = run_on(
        plans.plan_refresh_from_uploads, upload_notifications=messages, raw_bars=bars
    )
    assert_same_rows(
        result_df, [("A_B", day(3), day(5), 2, 2, 2), ("X", day(1), day(1), 1, 1, 0)]
    )


def test_resolves_run_argument_defaults_and_destination(run_on):
    runs = [
        run(1, bucket_name="b"),
        run(
            2,
            start_arg="2025-03-04",
            tickers=["A", "A", None],
            local_output="x",
            dry_run=True,
        ),
        run(3, end_arg=" 2025-03-04", tickers=[], bucket_name="b", dry_run=True),
    ]
    week_ago = date(2025, 2, 24)
    today = date(2025, 3, 3)
    expected = [
        (1, week_ago, today, "ok", 1, "skip_existing", "b/raw"),
        (2, date(2025, 3, 4), today, "start_after_end", 1, "local", "x"),
        (3, week_ago, None, "bad_date", 0, "none", None),
    ]
    assert_same_rows(run_on(plans.resolve_run_arguments, ingestion_runs=runs), expected)


def test_merges_only_overlapping_or_adjacent_date_ranges(run_on):
    ranges = enumerate([(1, 10), (2, 3), (11, 12), (14, 14), (30, 20)])
    runs = [
        run(run_id, start_arg=str(day(start)), end_arg=str(day(end)))
        for run_id, (start, end) in ranges
    ]
    expected = [("^ZQX", day(1), day(12), 3, 14), ("^ZQX", day(14), day(14), 1, 1)]
    assert_same_rows(
        run_on(plans.requested_range_coverage, ingestion_runs=runs), expected
    )


def test_field_maps_to_first_matching_header(run_on):
    headers = [["date"], ["Open Interest"], ["OPEN", "A"], [" Low"], ["", "Close"]]
    frames = [{"frame_id": 1, "symbol": "A", "headings": headers, "cell_rows": []}]
    unmapped_fields = (
        "trade_date",
        "high_price",
        "low_price",
        "adj_close_price",
        "volume",
    )
    expected = [
        (1, "open_price", "Open Interest", 2, 2),
        (1, "close_price", "Close", 5, 1),
    ]
    expected += [(1, field, None, None, 0) for field in unmapped_fields]
    assert_same_rows(run_on(vendor_heading_map, vendor_frames=frames), expected)


def test_validation_drops_invalid_bars_and_exact_duplicates(run_on):
    bars = [
        make_bar("A", 1, -1.0),
        make_bar("A", 1, 2.0),
        make_bar("A", 1, 2.0),
        make_bar("A", 1, 3.0),
        make_bar("A", None),
    ]
    result_df = run_on(refine_validated_bars, raw_bars=bars)
    expected = [(day(1), 2.0, 200)]
    assert_same_rows(
        result_df.select("trade_date", "closing_price", "volume_total"), expected
    )
