"""Tests for migration, compaction, retention and quarantining."""

import math

import pytest

from barwright.maintenance.compaction import CompactionError, compact, verify_same_rows
from barwright.maintenance.migration import migrate
from barwright.maintenance.retention import purge_and_rebuild
from barwright.quality.rules import quarantine_bars
from barwright.quality.vendor import quarantine_lines
from barwright.refining.daily import refine
from barwright.schemas import LEGACY_BARS_SCHEMA, RAW_BARS_SCHEMA, VENDOR_QUOTES_SCHEMA
from barwright.sources.lake import RawLake, read_lake
from tests.compare import assert_same_rows, list_data_files
from tests.rows import (
    make_bar,
    day,
    make_dataframe,
    assign_bar_ids,
    line,
    raw_bars,
    make_vendor_quotes_df,
)


def test_migration_restores_unambiguous_symbols_and_is_idempotent(spark, tmp_path):
    lake = RawLake(spark, str(tmp_path))
    lake.overwrite_folders(
        raw_bars(spark, [make_bar("^IX", 2), make_bar("A.B", 2), make_bar("A_B", 2)])
    )
    legacy_bars = [
        make_bar("^IX", 1),
        make_bar("^IX", 2),
        make_bar("A.B", 1),
        make_bar("007", 1),
    ]
    legacy_bars = [row | {"trade_date": f"{row['dt']} 00:00"} for row in legacy_bars]
    legacy_df = make_dataframe(
        spark,
        LEGACY_BARS_SCHEMA,
        assign_bar_ids([*legacy_bars, make_bar("X", 1, trade_date="bad")]),
    )

    expected = [("^IX", "lake"), ("A_B", "ambiguous"), ("007", "unknown")]
    assert_same_rows(
        migrate(legacy_df, lake).select("ticker_symbol", "symbol_source"), expected
    )
    assert migrate(legacy_df, lake).isEmpty()
    assert lake.read().count() == 6


def test_compaction_preserves_rows_and_limits_rows_per_file(spark, tmp_path):
    raw_df = raw_bars(
        spark,
        [make_bar("A", 1, math.nan)] * 4
        + [make_bar("B", None, None), make_bar("A", 40)],
    )
    compacted_df = compact(raw_df, str(tmp_path), max_rows_per_file=3)
    assert_same_rows(compacted_df.select(*RAW_BARS_SCHEMA), raw_df)
    partition_dirs = sorted(file.parent.name for file in list_data_files(tmp_path))
    assert partition_dirs == ["month=2025-01", "month=2025-01", "month=2025-02"]


@pytest.mark.parametrize("closes", [[1.0, 1.0], [1.0, 2.0, 2.0], [1.0, 1.0, None]])
def test_compaction_verification_rejects_mismatched_rows(spark, closes):
    def make_bars_df(prices):
        return raw_bars(spark, [make_bar("A", 1, close, bar_id=1) for close in prices])

    with pytest.raises(CompactionError, match="2025-01-01"):
        verify_same_rows(make_bars_df([1.0, 1.0, 2.0]), make_bars_df(closes))


def test_purge_resets_moving_averages_and_reports_expired_partitions(
    spark, tmp_path, open_refined, layout
):
    retained_bars = [make_bar("A", 32, 3.0), make_bar("A", 33, 5.0)]
    lake = RawLake(spark, f"{tmp_path}/raw", layout)
    lake.overwrite_folders(raw_bars(spark, [make_bar("A", 31, 1.0), *retained_bars]))
    open_refined(layout).replace_all(refine(lake.read()))

    expired = purge_and_rebuild(lake, open_refined())
    assert_same_rows(open_refined().read(), refine(raw_bars(spark, retained_bars)))
    assert_same_rows(read_lake(spark, lake.root).select("dt"), [(day(32),), (day(33),)])
    assert [
        "=2025-01" in partition_dir for partition_dir in expired.raw + expired.refined
    ] == [True, True]


def test_purge_of_missing_lake_raises_instead_of_emptying_table(
    spark, tmp_path, open_refined
):
    with pytest.raises(FileNotFoundError):
        purge_and_rebuild(RawLake(spark, f"{tmp_path}/mistyped"), open_refined())


def test_vendor_lines_are_accepted_or_quarantined_unchanged(spark, tmp_path):
    invalid_lines = [line("A", 1, " n/a ", open_text="1")] * 2
    quotes_df = make_vendor_quotes_df(
        spark, [line("A", 2, high_text="x"), *invalid_lines]
    )
    rejected_df = quarantine_lines(
        quotes_df, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert_same_rows(
        rejected_df.select(*VENDOR_QUOTES_SCHEMA),
        make_vendor_quotes_df(spark, invalid_lines),
    )
    assert_same_rows(
        rejected_df.select("reason", "bad_text"), [("no_close", " n/a ")] * 2
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    assert_same_rows(accepted_df.select("trade_date", "high_price"), [(day(2), None)])


def test_invalid_bar_is_quarantined_once_with_all_violated_rules(spark, tmp_path):
    raw_df = raw_bars(
        spark,
        [
            make_bar("A", 1, high_price=None),
            make_bar("A", 2, high_price=1.0, volume=-1),
        ],
    )
    quarantined_df = quarantine_bars(
        raw_df, f"{tmp_path}/passing", f"{tmp_path}/failing"
    )
    violated_rules = ["high_below_low", "outside_range", "bad_volume"]
    assert_same_rows(
        quarantined_df.select("bar_id", "broken_rules"), [(2, violated_rules)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/passing").select("bar_id"), [(1,)])
