"""Streaming tests with late, out-of-order and duplicate synthetic input, and job restarts."""

import os
from datetime import timedelta

import pytest

from barwright.schemas import RAW_BARS_SCHEMA
from barwright.sources import folder_table
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout, PartitionPeriod
from barwright.sources.tables import TABLE_SCHEMAS
from barwright.streaming import job as streaming
from barwright.streaming import lake as landing
from barwright.streaming.board import LatestQuotes
from barwright.streaming.inputs import read_parquet_stream
from barwright.streaming.lake import LandQuotes, RefineOnUpload
from barwright.streaming.latency import NotificationLatency, union_latency_events
from barwright.streaming.uploads import DispatchRate, UploadBursts, UploadLedger
from tests.compare import assert_same_rows, list_data_files
from tests.rows import (
    BASE_TIMESTAMP,
    make_bar,
    day,
    make_object_key,
    line,
    make_message,
    minutes_after_base,
    record,
    write_parquet_file,
)
from tests.stops import stopping


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per batch to a table's folder and streams the folder."""

    def write_batches(table, *batches):
        folder = tmp_path / table
        for file_index, rows in enumerate(batches, len(list(folder.glob("*")))):
            write_parquet_file(
                folder / f"{file_index}.parquet", TABLE_SCHEMAS[table], rows
            )
            os.utime(folder / f"{file_index}.parquet", (file_index + 1, file_index + 1))
        return read_parquet_stream(spark, str(folder), table, files_per_batch=1)

    return write_batches


def run_with_replayed_batch(job, stream):
    """Stop the job after the second batch is applied but before it is committed, then restart."""
    with stopping(job, "apply", after=True, call=2):
        job.catch_up(stream)
    return job.catch_up(stream)


def make_upload_record(symbol, day_number):
    return record(make_object_key(symbol, day(day_number)))


@pytest.mark.parametrize("layout", [Layout.DAY, Layout.DAY_TICKER])
def test_keeps_latest_download_regardless_of_arrival_order(
    spark, tmp_path, deliver, layout
):
    latest_lines = [line("A", 2, 3, fetch=3, line_no=line_no) for line_no in (1, 2)]
    stream = deliver(
        "vendor_quotes",
        [line("A", 2, 2, fetch=2), line("B", 2, 9, fetch=9)],
        [latest_lines[0]],
        [line("A", 2, 1, fetch=1), *latest_lines, line("A", 2, "n/a", fetch=4)],
    )
    lake_df = run_with_replayed_batch(
        LandQuotes(RawLake(spark, f"{tmp_path}/raw", layout)), stream
    )
    expected = [("A", 3, 1), ("A", 3, 2), ("B", 9, 2)]
    assert_same_rows(lake_df.select("ticker", "fetch_id", "line_no"), expected)


def test_batch_plan_has_one_shuffle_and_no_join_or_rdd_scan(
    spark, tmp_path, deliver, capsys
):
    lake = RawLake(spark, f"{tmp_path}/raw")
    lake.upsert = lambda df: df.explain()
    LandQuotes(lake).catch_up(
        deliver("vendor_quotes", [line("A", 1), line("A", 1, fetch=2)])
    )
    plan = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert (
        plan.count("Exchange") == 1 and "Join" not in plan and "ExistingRDD" not in plan
    )


@pytest.mark.parametrize("huge", [False, True])
def test_redelivered_lines_do_not_change_existing_rows(
    spark, tmp_path, deliver, monkeypatch, huge
):
    monkeypatch.setattr(landing, "has_huge_download", lambda batch_df: huge)
    job = LandQuotes(RawLake(spark, f"{tmp_path}/raw"))
    lines = [line("A", 1), line("A", 2)]
    initial_rows = job.catch_up(deliver("vendor_quotes", lines * 2)).collect()
    initial_files = list_data_files(tmp_path / "raw")
    lake_df = job.catch_up(deliver("vendor_quotes", [*lines, line("A", 2, line_no=3)]))
    assert_same_rows(lake_df.filter("line_no < 3"), initial_rows)
    assert_same_rows(lake_df.select("line_no"), [(1,), (2,), (3,)])
    unchanged_files = initial_files & list_data_files(tmp_path / "raw")
    assert [file.parent.name for file in unchanged_files] == ["dt=2025-01-01"]


def test_file_reuploaded_under_same_key_is_reprocessed(tmp_path, deliver, open_refined):
    def upload(day_number, close):
        path = tmp_path / f"raw/{day_number}.parquet"
        write_parquet_file(
            path,
            RAW_BARS_SCHEMA,
            [make_bar("^IX", day_number, close, bar_id=day_number)],
        )
        return deliver(
            "upload_notifications",
            [make_message(day_number, make_upload_record("^IX", day_number))],
        )

    job = RefineOnUpload(f"{tmp_path}/raw", open_refined())
    job.catch_up(
        deliver("upload_notifications", [make_message(9, record("readme.txt"))])
    )
    assert not list_data_files(tmp_path / "refined") and not job.table.entry.exists()

    upload(1, 1.0)
    assert_same_rows(
        job.catch_up(upload(2, 3.0)).select("close_ma_5"), [(1.0,), (2.0,)]
    )
    stream = upload(1, 5.0)
    with stopping(job.table, "replace_selection", after=True):
        job.catch_up(stream)
    assert_same_rows(job.catch_up(stream).select("close_ma_5"), [(5.0,), (4.0,)])


def test_ledger_deduplicates_arbitrarily_late_redeliveries(spark, tmp_path, deliver):
    early_message = make_message(
        1, record(""), make_upload_record("A", 2), record("other")
    )
    later_message = make_message(
        2, make_upload_record("A", 2), sent_at=BASE_TIMESTAMP + timedelta(days=400)
    )
    stream = deliver(
        "upload_notifications",
        [early_message, early_message],
        [later_message],
        [early_message],
    )
    ledger_df = run_with_replayed_batch(
        UploadLedger(spark, f"{tmp_path}/ledger"), stream
    )
    expected = [(1, 2, "A"), (1, 3, None), (2, 1, "A")]
    assert_same_rows(ledger_df.select("message_id", "record_pos", "ticker"), expected)


def test_late_deliveries_count_in_their_event_time_hour(spark, tmp_path, deliver):
    first_message = make_message(
        1, record("a"), record("b"), sent_at=minutes_after_base(59.99)
    )
    stream = deliver(
        "upload_notifications",
        [first_message],
        [make_message(2, sent_at=minutes_after_base(60))],
        [first_message],
    )
    rates_df = run_with_replayed_batch(
        DispatchRate(spark, f"{tmp_path}/rates", PartitionPeriod.HOUR), stream
    )
    assert_same_rows(
        rates_df,
        [(BASE_TIMESTAMP, 2, 1, 2, 0, 4), (minutes_after_base(60), 1, 0, 0, 1, 0)],
    )


def test_late_message_merges_two_bursts(spark, tmp_path, deliver):
    def make_message_at(minutes):
        return make_message(
            int(minutes), record("a"), record("a"), sent_at=minutes_after_base(minutes)
        )

    stream = deliver(
        "upload_notifications",
        [make_message_at(55), make_message_at(65), make_message_at(70.01)],
        [make_message_at(60)] * 2,
    )
    bursts_df = run_with_replayed_batch(
        UploadBursts(spark, f"{tmp_path}/bursts", PartitionPeriod.HOUR), stream
    )
    expected = [
        ("main", minutes_after_base(55), minutes_after_base(65), 3, 6),
        ("main", *[minutes_after_base(70.01)] * 2, 1, 2),
    ]
    assert_same_rows(bursts_df, expected)


def test_latest_quotes_include_late_rows_without_double_counting_volume(
    spark, tmp_path, deliver
):
    stream = deliver(
        "raw_bars",
        [make_bar("A", n, float(n), bar_id=10 + n) for n in (1, 2, 3, 4, 7)]
        + [make_bar("B", 1, bar_id=20)],
        [
            make_bar("A", 7, 99.0, bar_id=30),
            make_bar("A", 6, 6.0, bar_id=31),
            make_bar("A", None, bar_id=32),
        ],
        [make_bar("A", 4, None, bar_id=1), make_bar("A", 1, 99.0, bar_id=2)],
    )
    latest_quotes_df = run_with_replayed_batch(
        LatestQuotes(spark, f"{tmp_path}/board"), stream
    )
    expected = [("A", day(7), 7.0, 200, 4.5, 1.0), ("B", day(1), 10.0, 100, 10.0, None)]
    assert_same_rows(latest_quotes_df, expected)


def test_latency_matches_bars_and_notifications_in_either_arrival_order(
    spark, tmp_path, deliver
):
    def make_landed_bar(symbol):
        return make_bar(symbol, 2, landed_at=BASE_TIMESTAMP)

    def make_notification(symbol, minutes):
        return make_message(
            1, make_upload_record(symbol, 2), sent_at=minutes_after_base(minutes)
        )

    events = union_latency_events(
        deliver(
            "raw_bars",
            [make_landed_bar("A"), make_landed_bar("C")],
            [make_landed_bar("B"), make_landed_bar("B")],
        ),
        deliver(
            "upload_notifications",
            [
                make_notification("A", 30),
                make_notification("B", 60),
                make_notification("C", -1),
                make_notification("C", 60.01),
            ],
            [make_notification("A", 0)],
        ),
    )
    latency_df = run_with_replayed_batch(
        NotificationLatency(spark, f"{tmp_path}/latency"), events
    )
    expected = [("A", 0), ("B", 3_600_000), ("C", None)]
    assert_same_rows(latency_df.select("ticker", "latency_ms"), expected)


def make_daily_inputs(day_number, symbol="A"):
    """Return one row per input table for the given day and symbol, keyed by table name."""
    message = make_message(
        hash((day_number, symbol)),
        make_upload_record(symbol, day_number),
        sent_at=minutes_after_base(1440 * day_number),
    )
    rows = (
        make_bar(symbol, day_number, bar_id=day_number),
        line(symbol, day_number),
        message,
    )
    return dict(
        zip(("raw_bars", "vendor_quotes", "upload_notifications"), rows, strict=True)
    )


@pytest.fixture(
    params=[
        LandQuotes,
        LatestQuotes,
        UploadLedger,
        DispatchRate,
        UploadBursts,
        NotificationLatency,
    ]
)
def feed(request, spark, tmp_path, deliver):
    """For each job class, return a helper that runs it on batches of :func:`make_daily_inputs`."""
    root = f"{tmp_path}/state"
    job_class = request.param
    job = (
        job_class(RawLake(spark, root))
        if job_class is LandQuotes
        else job_class(spark, root)
    )
    tables = {
        LandQuotes: ["vendor_quotes"],
        LatestQuotes: ["raw_bars"],
        NotificationLatency: ["raw_bars", "upload_notifications"],
    }.get(job_class, ["upload_notifications"])

    def process_batches(*batches):
        streams = [
            deliver(table, *([inputs[table] for inputs in batch] for batch in batches))
            for table in tables
        ]
        return job.catch_up(
            union_latency_events(*streams) if len(streams) > 1 else streams[0]
        )

    return process_batches


def test_small_batch_does_not_rewrite_other_date_partitions(tmp_path, feed):
    feed(
        [
            make_daily_inputs(day_number, symbol)
            for day_number in (1, 2, 3)
            for symbol in "AB"
        ]
    )
    before = set((tmp_path / "state").rglob("*.parquet"))
    feed([make_daily_inputs(3, "C")])
    after = set((tmp_path / "state").rglob("*.parquet"))
    assert {file.parent.name for file in before - after} <= {"day=2025-03-06"}
    assert len(before - after) <= 1 and 1 <= len(after - before) <= 2


def test_compaction_merges_files_and_keeps_the_result(tmp_path, feed, monkeypatch):
    monkeypatch.setattr(streaming, "COMPACT_EVERY_BATCHES", 3)
    monkeypatch.setattr(folder_table, "MAX_SMALL_FILES", 1)
    result_df = feed(*([make_daily_inputs(1, symbol)] for symbol in "ABC"))
    folders = [file.parent for file in (tmp_path / "state").rglob("*.parquet")]
    assert len(folders) == len(set(folders))
    assert sum(row.asDict().get("object_count", 1) for row in result_df.collect()) == 3
