"""Tests for vendor file readers. Quotes are synthetic, with some deliberately malformed values."""

import csv
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.ingestion.cleaning import clean_lines
from barwright.ingestion.frames import explode_frames, find_unusable_frames
from barwright.schemas import BAR_SCHEMA
from barwright.sources.frame_files import read_frame_files
from barwright.sources.vendor_files import (
    LANDING_FILE_SCHEMA,
    read_export,
    read_landing_folders,
)
from tests.compare import assert_same_rows
from tests.rows import make_bar, day, write_parquet_file


def lines_to_bars(lines_df):
    return clean_lines(lines_df).select(*BAR_SCHEMA)


def test_csv_and_json_parse_special_and_malformed_values_identically(spark, tmp_path):
    rows = [
        [
            1,
            1,
            "007",
            "2025-01-02",
            "1",
            'say "1,5"',
            "two\nlines",
            " 2 ",
            "ends in \\",
            "3.9",
        ],
        [1, 2, ' Å,"Ö" ', "2025-01-03 10:00", "1e1", "", None, "inf", "—", None],
        [1, 3, "007", "2025-01-04", "1,000", "1", "1", "1", "1", "1"],
    ]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([LANDING_FILE_SCHEMA, *rows])
    documents = (
        dict(sorted(zip(LANDING_FILE_SCHEMA, row, strict=True))) for row in rows
    )
    (tmp_path / "b.json").write_text("\n".join(map(json.dumps, documents)))

    lines_df = read_landing_folders(
        spark, csv=f"{tmp_path}/a.csv", json=f"{tmp_path}/b.json"
    )
    expected = [
        (day(2), 1.0, None, None, 2.0, None, 3, "007"),
        (day(3), 10.0, None, None, float("inf"), None, 0, ' Å,"Ö" '),
    ]
    assert_same_rows(lines_to_bars(lines_df), expected * 2)


def test_headers_resolve_to_first_prefix_match(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Note,Date,CLOSE_A.ZQ,Close,Adj Close_A.ZQ,Open Interest,Open\nx,2025-01-02,5,6,4,99,7\n"
    )
    lines_df = read_export(spark, str(tmp_path), "csv", symbol="A.ZQ")
    assert_same_rows(
        lines_to_bars(lines_df), [(day(2), 99.0, None, None, 5.0, 4.0, 0, "A.ZQ")]
    )


def test_reads_typed_columns_with_two_level_headers(spark, tmp_path):
    columns = {
        "Date": [datetime(2025, 1, 2, 23, 30), datetime(2025, 1, 3)],
        "Open": [{"A.ZQ": 1.5}, {"A.ZQ": float("nan")}],
        "Close": [{"A.ZQ": 0.1 + 0.2}] * 2,
        "Volume": [{"A.ZQ": 2.5e10}] * 2,
        "Symbol": ["A.ZQ"] * 2,
    }
    pq.write_table(pa.table(columns), tmp_path / "a.parquet")
    bars_df = lines_to_bars(read_export(spark, str(tmp_path), "parquet"))
    assert bars_df.collect() == [
        (day(2), 1.5, None, None, 0.1 + 0.2, None, 25 * 10**9, "A.ZQ")
    ]


def test_clean_bars_pass_through_unchanged(spark, tmp_path):
    clean_bar = make_bar("A", 2, 3.5, adj_close_price=3.25)
    write_parquet_file(tmp_path / "a.parquet", BAR_SCHEMA, [clean_bar])
    bars_df = lines_to_bars(read_export(spark, str(tmp_path), "parquet"))
    assert_same_rows(bars_df, [[clean_bar[name] for name in BAR_SCHEMA]])


def test_non_iso_dates_require_explicit_format(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Date": "02/01/2025", "Open": 1, "Close": 2}')
    assert lines_to_bars(read_export(spark, str(tmp_path), "json", "A")).isEmpty()
    bars_df = lines_to_bars(
        read_export(spark, str(tmp_path), "json", "A", "dd/MM/yyyy")
    )
    assert bars_df.first().trade_date == day(2)


def test_missing_date_column_returns_no_bars_and_missing_symbol_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Day,Open,Close\n2025-01-02,1,2\n")
    assert lines_to_bars(read_export(spark, str(tmp_path), "csv", "A")).isEmpty()
    with pytest.raises(ValueError, match="Close, Day, Open"):
        read_export(spark, str(tmp_path), "csv")


def test_per_symbol_files_are_parsed_with_their_own_headers(spark, tmp_path):
    csv_by_symbol = {
        "^I X+1": '\ufeffDate,Close_^I X+1,Open_^I X+1,Volume\r\n2025-01-02,2,1,"1,000"\r\n\r\n',
        "A.ZQ": "Price,Open,Close\nTicker,A.ZQ,A.ZQ\nDate,,\n2025-01-03,3,4\n2025-01-04,5\n",
        "UNDATED": "Open,Close\n1,2\n",
        "EMPTY": "Date,Open,Close\n",
    }
    for symbol, text in csv_by_symbol.items():
        (tmp_path / f"{symbol}.csv").write_text(text, encoding="utf-8")
    frames_df = read_frame_files(spark, str(tmp_path))

    bars_df = clean_lines(explode_frames(frames_df)).select(
        "ticker_symbol", "dt", "close_price", "volume"
    )
    assert_same_rows(bars_df, [("^I X+1", day(2), 2.0, 0), ("A.ZQ", day(3), 4.0, 0)])
    expected_unusable = [("UNDATED", "no_date_heading"), ("EMPTY", "empty_frame")]
    assert_same_rows(
        find_unusable_frames(frames_df).drop("frame_id"), expected_unusable
    )
