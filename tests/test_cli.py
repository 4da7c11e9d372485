"""End-to-end CLI tests that run commands in a typical workflow order, using synthetic quotes."""

import shlex
from datetime import datetime

import pytest

from barwright.cli import EXIT_BAD_INPUT, main
from barwright.refining.daily import refine
from barwright.registry import discover_queries
from barwright.schemas import (
    BAR_SCHEMA,
    LEGACY_BARS_SCHEMA,
    REFINED_SCHEMA,
    VENDOR_QUOTES_SCHEMA,
    WATCHLIST_SCHEMA,
)
from barwright.sources.lake import read_lake
from tests.compare import assert_same_rows
from tests.rows import (
    make_bar,
    day,
    make_object_key,
    line,
    make_message,
    record,
    write_parquet_file,
)


@pytest.fixture
def command(spark, tmp_path, database):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``TABLE`` to the table options."""
    table_args = (
        f"--raw-path ~/raw --output-path ~/refined --database {database} --table bars"
    )

    def run_command(command_line, expected_exit_code=0):
        args = shlex.split(command_line.replace("TABLE", table_args))
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in args], spark)
            == expected_exit_code
        )

    return run_command


def test_pipeline_publishes_and_refreshes_table_from_vendor_csv(
    spark, tmp_path, database, command
):
    def ingest_csv(*lines):
        (tmp_path / "quotes.csv").write_text("\n".join(["Date,Open,Close", *lines]))
        command(
            "ingest --input ~/quotes.csv --format csv --symbol ^ZQX --destination ~ "
            "--today 2025-01-09 --overwrite"
        )

    def read_moving_averages():
        return spark.table(f"{database}.bars").select("close_ma_5")

    ingest_csv("2025-01-01,9,9", "2025-01-02,1,1", "2025-01-03,3,3")
    command("refine TABLE")
    assert_same_rows(read_moving_averages(), [(1.0,), (2.0,)])

    ingest_csv("2025-01-03,3,5")
    command("drift TABLE --output ~/drift")
    drift_df = spark.read.parquet(f"{tmp_path}/drift")
    assert_same_rows(drift_df.select("trade_date", "finding"), [(day(3), "stale")])

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.json").write_text(
        make_message(1, record(make_object_key("^ZQX", day(3))))["payload"]
    )
    (tmp_path / "inbox/2.json").write_text("{}")
    command(
        "dispatch --messages ~/inbox --format documents --job-name refine "
        "--requests ~/requests --dead-letters ~/dead"
    )
    command("refresh --requests ~/requests TABLE")
    assert_same_rows(read_moving_averages(), [(1.0,), (3.0,)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dead").select("reason"), [("no_records",)]
    )

    ingest_csv("2025-01-03,3,7")
    command("follow-uploads --messages ~/inbox --format documents TABLE")
    assert_same_rows(read_moving_averages(), [(1.0,), (4.0,)])


@pytest.mark.parametrize("style", ["scheduled", "nightly"])
def test_upload_notification_propagates_revised_close_to_table(
    spark, tmp_path, database, command, style
):
    ingest_args = "--input ~/quotes --tickers A=X B --destination ~ --today 2025-01-09"
    for quotes in (
        [line("A=X", 2, 1), line("A=X", 3, 3), line("B", 3)],
        [line("A=X", 2, 5, 2)],
    ):
        write_parquet_file(tmp_path / "quotes/1.parquet", VENDOR_QUOTES_SCHEMA, quotes)
        if style == "nightly":
            target_args = f"--output-path ~/refined --database {database} --table bars"
            command(f"nightly {ingest_args} {target_args}")
        else:
            command(f"scheduled {ingest_args}")
            command("follow-uploads --messages ~/messages TABLE")
    refined_df = spark.table(f"{database}.bars").select(*REFINED_SCHEMA)
    assert_same_rows(refined_df, refine(read_lake(spark, f"{tmp_path}/raw")))
    assert_same_rows(refined_df.select("close_ma_5"), [(5.0,), (4.0,), (10.0,)])
    action_counts_df = spark.read.parquet(f"{tmp_path}/loads").groupBy("action").count()
    assert_same_rows(action_counts_df, [("created", 3), ("replaced", 1)])


def test_dry_run_lists_every_object(spark, tmp_path, command, capsys):
    write_parquet_file(
        tmp_path / "quotes/1.parquet",
        VENDOR_QUOTES_SCHEMA,
        [line("A", n) for n in range(1, 51)],
    )
    dry_run_command = "ingest --input ~/quotes --all-tickers --all-days --destination ~/bucket --dry-run"
    command(dry_run_command)
    assert capsys.readouterr().out.count("/data.parquet") == 50
    command(f"{dry_run_command} --output ~/objects")
    assert spark.read.parquet(f"{tmp_path}/objects").count() == 50
    assert not (tmp_path / "bucket").exists()


def test_lake_maintenance_commands(spark, tmp_path, database, command, capsys):
    quotes = [line("A", 40), line("B", 40, fetch=2)]
    write_parquet_file(tmp_path / "quotes/1.parquet", VENDOR_QUOTES_SCHEMA, quotes)
    write_parquet_file(
        tmp_path / "list/1.parquet", WATCHLIST_SCHEMA, [{"list_pos": 1, "symbol": "A"}]
    )
    write_parquet_file(
        tmp_path / "old/1.parquet",
        LEGACY_BARS_SCHEMA,
        [make_bar("A", 1, trade_date="2025-01-01")],
    )

    command(
        "scheduled --input ~/quotes --watchlist ~/list --destination ~ --today 2025-02-10"
    )
    assert read_lake(spark, f"{tmp_path}/raw").count() == 1
    command("follow-quotes --input ~/quotes --raw-path ~/raw")
    command("migrate --legacy-path ~/old --raw-path ~/raw")
    command("compact --raw-path ~/raw --output-path ~/compact")
    assert read_lake(spark, f"{tmp_path}/compact").count() == 3

    command("purge --keep-from 2025-02-01 TABLE")
    assert capsys.readouterr().out.strip().endswith("/raw/dt=2025-01-01")
    assert_same_rows(spark.table(f"{database}.bars").select("ticker"), [("A",), ("B",)])


def test_dry_run_and_query_print_rows_to_stdout(odd_market, command, capsys):
    frames_path = f"{odd_market}/vendor_frames.parquet"
    command(f"ingest --input {frames_path} --format frames --all-tickers --all-days")
    assert "/data.parquet" in capsys.readouterr().out
    command(f"query resolve_run_arguments --tables {odd_market}")
    assert "skip_existing" in capsys.readouterr().out


def test_query_accepts_only_declared_parameters(spark, tmp_path, odd_market, command):
    query_args = f"--tables {odd_market} --set start=2025-01-06 --set end=2025-01-07"
    command(f"query refined_watchlist_range {query_args} --output ~/range")
    trade_dates_df = (
        spark.read.parquet(f"{tmp_path}/range").select("trade_date").distinct()
    )
    assert_same_rows(trade_dates_df, [(day(6),), (day(7),)])
    command(f"query max_drawdown {query_args}", EXIT_BAD_INPUT)


def test_invalid_input_returns_bad_input_exit_code(command):
    command("refine TABLE", EXIT_BAD_INPUT)
    command("scheduled --input ~ --tickers A", EXIT_BAD_INPUT)
    command("ingest --input ~ --start 2025-01-02 --end 2025-01-01", EXIT_BAD_INPUT)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_commands_handle_mixed_trade_date_types(spark, tmp_path, database, command):
    dates_by_type = {
        "string": "2025-01-01 15:00",
        "date": day(2),
        "timestamp_ntz": datetime(2025, 1, 3),
    }
    for day_num, (data_type, value) in enumerate(dates_by_type.items(), 1):
        path = tmp_path / f"raw/dt={day(day_num)}/ticker=A %3D/data.parquet"
        rows = [make_bar("A =", day_num, float(day_num), trade_date=value)]
        write_parquet_file(path, BAR_SCHEMA | {"trade_date": data_type}, rows)

    command("refine TABLE")
    averages_df = spark.table(f"{database}.bars").select("trade_date", "close_ma_5")
    assert_same_rows(averages_df, [(day(1), 1.0), (day(2), 1.5), (day(3), 2.0)])

    command("compact --raw-path ~/raw --output-path ~/compacted")
    command("migrate --legacy-path ~/raw --raw-path ~/migrated")
    for output_dir in ("compacted", "migrated"):
        rows = read_lake(spark, f"{tmp_path}/{output_dir}").select(
            "ticker", "trade_date"
        )
        assert_same_rows(rows, [("A =", day(day_num)) for day_num in (1, 2, 3)])
