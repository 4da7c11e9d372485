"""Ingestion job tests covering row selection, output paths and preservation of existing data."""

from dataclasses import replace

import pytest

from barwright.ingestion.job import ingest_frames, ingest_quotes
from barwright.ingestion.replay import replay_runs
from barwright.plans.request import IngestRequest, WriteMode, build_scheduled_request
from barwright.refining.daily import refine
from barwright.schemas import BAR_SCHEMA, INGESTION_RUNS_SCHEMA, VENDOR_FRAMES_SCHEMA
from barwright.sources.lake import RawLake, read_lake
from barwright.sources.layouts import Layout
from tests.compare import assert_same_rows, list_data_files
from tests.rows import (
    BASE_TIMESTAMP,
    make_bar,
    day,
    make_dataframe,
    line,
    minutes_after_base,
    raw_bars,
    run,
    make_vendor_quotes_df,
    write_parquet_file,
)


def closes(lake_df):
    return sorted(
        map(
            tuple,
            lake_df.selectExpr("ticker_symbol", "day(dt)", "close_price").collect(),
        )
    )


def land(spark, request, *quotes):
    return ingest_quotes(make_vendor_quotes_df(spark, quotes), request)


def test_default_mode_writes_earliest_download_to_missing_partitions_only(
    spark, tmp_path, layout
):
    request = IngestRequest(str(tmp_path), layout=layout)
    land(spark, request, line("A.B", 2, 1), line("", 2, 1))
    files_before = list_data_files(tmp_path)

    later_quotes = [
        line("A_B", 2, 2, 2),
        line("", 2, 2, 2),
        line("007", 2, 3, 3),
        line("007", 2, 4, 4),
    ]
    result = land(spark, request, *later_quotes)
    assert closes(result.read_lake()) == [("", 2, 1), ("007", 2, 3), ("A.B", 2, 1)]
    assert files_before < list_data_files(tmp_path)

    files_before_rerun = list_data_files(tmp_path)
    land(spark, request, *later_quotes)
    assert list_data_files(tmp_path) == files_before_rerun


def test_overwrite_replaces_only_incoming_partitions(spark, tmp_path, layout):
    request = IngestRequest(str(tmp_path), overwrite=True, layout=layout)
    land(spark, request, line("A.B", 2, 1), line("A.B", 3, 1), line("a/b=c", 2, 1))

    latest_quote = line("A_B", 2, 3, fetch=3)
    expected = [("A.B", 3, 1), ("A_B", 2, 3), ("A_B", 2, 3), ("a/b=c", 2, 1)]
    for _ in range(2):
        result = land(
            spark, request, latest_quote, latest_quote, line("A.B", 2, 2, fetch=2)
        )
        assert closes(result.read_lake()) == expected


def test_overwrite_rewrites_only_partition_dirs_with_replaced_rows(spark, tmp_path):
    request = IngestRequest(str(tmp_path), overwrite=True)
    land(spark, request, line("A", 2, 1), line("A", 3, 1))
    files_before = list_data_files(tmp_path)
    result = land(spark, request, line("A", 2, 5, 2), line("B", 3, 5, 3))
    assert closes(result.read_lake()) == [("A", 2, 5), ("A", 3, 1), ("B", 3, 5)]
    assert [file.parent.name for file in files_before - list_data_files(tmp_path)] == [
        "dt=2025-01-02"
    ]


def test_unescaped_partition_from_external_writer_is_not_duplicated(spark, tmp_path):
    unescaped_path = tmp_path / "raw/dt=2025-01-02/ticker=USD=X/data.parquet"
    write_parquet_file(unescaped_path, BAR_SCHEMA, [make_bar("USD=X", 2, 1.0)])
    request = IngestRequest(str(tmp_path), overwrite=True)
    with pytest.raises(ValueError, match="ticker=USD=X is not named as Spark would"):
        land(spark, request, line("USD=X", 2, 5))
    land(
        spark,
        replace(request, overwrite=False),
        line("USD=X", 2, 5),
        line("USD=X", 3, 5),
    )
    result = land(spark, request, line("USD=X", 3, 6), line("A", 2, 6))
    assert closes(result.read_lake()) == [("A", 2, 6), ("USD=X", 2, 1), ("USD=X", 3, 6)]


def test_backfill_of_expired_days_is_skipped_and_reported(spark, tmp_path):
    request = IngestRequest(str(tmp_path))
    land(spark, request, line("A", 40))
    lake = RawLake(spark, request.lake_path)
    lake.expire_before(day(32))
    result = land(spark, request, line("A", 2), line("A", 41))
    assert_same_rows(result.skipped, [("A", "expired_days", None)])
    assert closes(spark.read.parquet(lake.root)) == [("A", 9, 10), ("A", 10, 10)]
    with pytest.raises(ValueError, match="2025-01-02 has expired"):
        lake.add_missing(raw_bars(spark, [make_bar("A", 2)]))


def test_frames_for_same_day_are_ordered_by_fetch_time(spark, tmp_path):
    headers = [["Date"], ["Open"], ["Close"]]
    frames = [
        {
            "frame_id": frame_id,
            "symbol": "A",
            "fetched_at": minutes_after_base(close),
            "headings": headers,
        }
        | {"cell_rows": [["2025-01-02", "1", str(close)]]}
        for close, frame_id in enumerate([2**40 + 7, 2**31, -5], 1)
    ]
    result = ingest_frames(
        make_dataframe(spark, VENDOR_FRAMES_SCHEMA, frames),
        IngestRequest(str(tmp_path)),
    )
    assert_same_rows(refine(result.read_lake()).select("closing_price"), [(1.0,)])


def test_scheduled_run_ingests_past_week_for_watchlist_and_reports_missing_symbols(
    spark, tmp_path
):
    request = build_scheduled_request(
        ["^IX", "^IX", "a", "LATE"],
        str(tmp_path / "bucket"),
        today=day(10),
        prefix="raw/eq",
        report_path=str(tmp_path / "report"),
    )
    quotes = [line("^IX", day_num) for day_num in (2, 3, 10, 11)] + [
        line("A", 5),
        line("LATE", 11),
    ]
    land(spark, request, *quotes)

    partition_dirs = sorted(
        str(file.parent) for file in list_data_files(tmp_path / "bucket")
    )
    assert partition_dirs == [
        f"raw/eq/dt={day(day_num)}/ticker=idx_IX" for day_num in (3, 10)
    ]
    report_df = spark.read.parquet(request.report_path).select("symbol", "reason")
    assert_same_rows(report_df, [("a", "no_rows"), ("LATE", "no_rows")])


def test_dry_run_lists_objects_and_writes_nothing(spark, tmp_path):
    request = IngestRequest(str(tmp_path), overwrite=True)
    land(spark, request, line("A.B", 2))
    paths_before = set(tmp_path.rglob("*"))

    result = land(spark, replace(request, dry_run=True), line("A.B", 2), line("^IX", 3))
    expected = [
        ("raw/dt=2025-01-02/ticker=A_B/data.parquet", True),
        ("raw/dt=2025-01-03/ticker=idx_IX/data.parquet", False),
    ]
    assert_same_rows(result.objects().select("object_key", "already_exists"), expected)
    assert set(tmp_path.rglob("*")) == paths_before


def test_local_output_overrides_destination_and_always_overwrites(spark, tmp_path):
    request = IngestRequest(
        f"{tmp_path}/bucket", dry_run=True, local_output=f"{tmp_path}/trial"
    )
    land(spark, request, line("A", 2, 1))
    assert closes(land(spark, request, line("A", 2, 2)).read_lake()) == [("A", 2, 2)]
    assert [path.name for path in tmp_path.iterdir()] == ["trial"]


def test_frames_without_valid_bars_are_reported_and_not_written(spark, tmp_path):
    base_frame = {
        "symbol": "A",
        "fetched_at": BASE_TIMESTAMP,
        "headings": [["Date"], ["Open"], ["Close"]],
    }
    frames = [
        base_frame | {"frame_id": 1, "cell_rows": []},
        base_frame
        | {"frame_id": 2, "cell_rows": [["1", "2"]], "headings": [["Open"], ["Close"]]},
        base_frame | {"frame_id": 3, "cell_rows": [["2025-01-02", "1"]]},
    ]
    result = ingest_frames(
        make_dataframe(spark, VENDOR_FRAMES_SCHEMA, frames),
        IngestRequest(str(tmp_path)),
    )
    assert_same_rows(
        result.skipped, [("A", "empty_frame", 1), ("A", "no_date_heading", 2)]
    )
    assert result.read_lake().isEmpty() and not list(tmp_path.iterdir())


def test_empty_ticker_list_writes_nothing(spark, tmp_path):
    land(spark, IngestRequest(str(tmp_path), tickers=[]), line("A", 2))
    assert not list(tmp_path.iterdir())


def test_unreadable_lake_raises_instead_of_being_treated_as_empty(spark, tmp_path):
    partition_dir = tmp_path / "raw" / "dt=2025-01-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "data.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        land(spark, IngestRequest(str(tmp_path)), line("A", 2))
    assert len(list_data_files(tmp_path)) == 1


def test_ingestion_preserves_existing_partition_layout(spark, tmp_path):
    land(spark, IngestRequest(str(tmp_path), layout=Layout.MONTH), line("A", 2))
    land(spark, IngestRequest(str(tmp_path)), line("A", 40))
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        "month=2025-01",
        "month=2025-02",
    }
    with pytest.raises(ValueError, match="partitioned by"):
        land(spark, IngestRequest(str(tmp_path), layout=Layout.DAY), line("A", 3))


def test_request_arguments_are_validated_on_construction():
    assert IngestRequest(overwrite=True).write_mode is WriteMode.NONE
    with pytest.raises(ValueError, match="needs a destination"):
        build_scheduled_request(["A"], "")
    with pytest.raises(ValueError, match="after the end"):
        build_scheduled_request(["A"], "lake", start=day(11), today=day(10))


def test_replay_writes_each_destination_to_separate_lake_under_root(spark, tmp_path):
    common_args = {"start_arg": "2025-01-01", "bucket_name": "main"}
    runs = [
        run(1, **common_args),
        run(2, **common_args, overwrite_flag=True),
        run(3, **common_args),
        run(4, **common_args, overwrite_flag=True, end_arg="soon"),
        run(5, **common_args, local_output=f"../..{tmp_path}/elsewhere"),
    ]
    quotes = [
        line("A", 2, close=run_id, fetch=run_id, run_id=run_id)
        for run_id in range(1, 7)
    ]
    root = tmp_path / "lakes"
    objects_df = replay_runs(
        make_dataframe(spark, INGESTION_RUNS_SCHEMA, runs),
        make_vendor_quotes_df(spark, quotes),
        str(root),
    )

    assert_same_rows(
        objects_df.select("fetch_id", "writes", "skips"), [(2, 2, 1), (5, 1, 0)]
    )
    closes_per_lake = sorted(
        closes(read_lake(spark, str(path))) for path in root.glob("lake=*")
    )
    assert closes_per_lake == [[("A", 2, 2)], [("A", 2, 5)]]
    assert list(tmp_path.iterdir()) == [root]
