"""Tests for updating tables whose files are large enough to be copied without a shuffle."""

import pytest
from pyspark.sql.functions import lit

from barwright.refining.daily import refine
from barwright.schemas import RAW_BARS_SCHEMA
from barwright.sources import folder_table
from barwright.sources.folder_table import TOMBSTONE_COLUMN, PartitionedTable
from barwright.sources.lake import RawLake
from tests.compare import assert_same_rows
from tests.rows import make_bar, day, raw_bars
from tests.stops import stopping

EXISTING_BARS = [
    make_bar("A", 1, bar_id=1),
    make_bar("B", 1, bar_id=2),
    make_bar("B", 40, bar_id=3),
]
INCOMING_BARS = [
    make_bar("A", 1, 2.0, bar_id=4),
    make_bar("C", 40, bar_id=5),
    make_bar("C", 80, bar_id=6),
]


@pytest.fixture
def every_file_is_large(monkeypatch):
    monkeypatch.setattr(folder_table, "MIN_COPIED_BYTES", 0)


def test_upsert_does_not_shuffle_unchanged_rows_in_large_files(
    spark, tmp_path, monkeypatch
):
    def gather_spy(table, df):
        shuffled_counts.append(df.count())
        return original_gather(table, df)

    lake = RawLake(spark, str(tmp_path))
    shuffled_counts = []
    original_gather = PartitionedTable._gathered
    bars_df = spark.range(20_000).selectExpr(
        "string(id) AS ticker", "rand(1) AS close_price"
    )
    lake.overwrite_folders(bars_df.withColumn("dt", lit(day(1))))
    lake.append(raw_bars(spark, [make_bar("IN_A_SMALL_FILE", 1, 3.0)]))
    monkeypatch.setattr(PartitionedTable, "_gathered", gather_spy)
    lake.upsert(raw_bars(spark, [make_bar("7", 1, 2.0)]))
    assert shuffled_counts == [2] and lake.read().count() == 20_001
    changed_df = lake.read().filter("close_price > 1").select("ticker")
    assert_same_rows(changed_df, [("7",), ("IN_A_SMALL_FILE",)])


def test_upsert_rewrites_appends_to_and_creates_partitions(
    spark, tmp_path, every_file_is_large, layout
):
    lake = RawLake(spark, str(tmp_path), layout)
    lake.overwrite_folders(raw_bars(spark, EXISTING_BARS))
    assert_same_rows(
        lake.read_keys(raw_bars(spark, INCOMING_BARS)).select("bar_id"), [(1,)]
    )
    lake.upsert(raw_bars(spark, INCOMING_BARS))
    assert_same_rows(
        lake.read().select(*RAW_BARS_SCHEMA),
        raw_bars(spark, [*EXISTING_BARS[1:], *INCOMING_BARS]),
    )


def test_copied_rows_survive_interrupted_upsert(spark, tmp_path, every_file_is_large):
    lake = RawLake(spark, str(tmp_path))
    lake.overwrite_folders(raw_bars(spark, EXISTING_BARS))
    with stopping(PartitionedTable, "_overwrite"):
        lake.upsert(raw_bars(spark, INCOMING_BARS))
    for file in (tmp_path / "dt=2025-01-01").iterdir():
        file.unlink()
    lake.finish_pending()
    assert_same_rows(
        lake.read().select(*RAW_BARS_SCHEMA),
        raw_bars(spark, [*EXISTING_BARS[1:], *INCOMING_BARS]),
    )


def test_partition_with_only_copied_rows_is_retained(
    spark, tmp_path, open_refined, every_file_is_large
):
    raw_df = raw_bars(spark, EXISTING_BARS)
    for table, df in (
        (RawLake(spark, f"{tmp_path}/raw"), raw_df),
        (open_refined(), refine(raw_df)),
    ):
        table.overwrite_folders(df)
        table.upsert(df.filter("ticker = 'B'").withColumn(TOMBSTONE_COLUMN, lit(True)))
        assert_same_rows(table.read().select("ticker", "trade_date"), [("A", day(1))])
