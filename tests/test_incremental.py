"""Verify that an incremental refresh matches a full refine after any change to the lake."""

from random import Random

import pytest
from pyspark.sql.functions import col

from barwright.operators.joins import ValueFilter
from barwright.quality.reconcile import reconcile_refined_table
from barwright.refining.daily import refine
from barwright.refining.incremental import (
    merge_new_rows,
    refresh_partitions,
    refresh_slugs,
)
from barwright.refining.job import publish_lake
from barwright.sources.lake import RawLake, read_lake
from barwright.sources.layouts import Layout
from tests.compare import assert_same_rows, list_data_files
from tests.rows import (
    make_bar,
    day,
    assign_bar_ids,
    raw_bars,
    values,
    write_parquet_file,
)


def make_slugs_df(spark, *slugs):
    return values(spark, {"slug": "string"}, [(slug,) for slug in slugs])


def test_backfill_inserts_row_and_refreshes_next_four(spark, open_refined, layout):
    published_bars = [
        make_bar("A", n, float(n)) for n in (1, 2, 3, 4, 5, 7, 8, 9, 40, 41)
    ] + [make_bar("B", 6)]
    raw_df = raw_bars(spark, [*published_bars, make_bar("A", 6, 100.0)])
    is_new = col("bar_id") > len(published_bars)
    open_refined(layout).replace_all(refine(raw_df.filter(~is_new)))

    changes_df = merge_new_rows(raw_df, is_new, open_refined())
    expected = [
        (day(6), "inserted"),
        *((day(day_num), "refreshed") for day_num in (7, 8, 9, 40)),
    ]
    assert_same_rows(changes_df.select("trade_date", "change_kind"), expected)
    assert_same_rows(open_refined().read(), refine(raw_df))


def test_merge_new_rows_is_idempotent(spark, open_refined):
    new_bars = [
        make_bar("A", 1, 2.0),
        make_bar("A", None),
        make_bar("NEW", 2),
        make_bar("X", 2, ticker_symbol=None),
    ]
    raw_df = raw_bars(spark, [make_bar("A", 1, 1.0), *new_bars])
    is_new = col("bar_id") > 1
    open_refined().replace_all(refine(raw_df.filter(~is_new)))
    for _ in range(2):
        merge_new_rows(raw_df, is_new, open_refined())
    assert_same_rows(open_refined().read(), refine(raw_df))


def test_refresh_applies_backfills_revisions_and_deletes(spark, open_refined):
    rng = Random(3)

    def make_random_bars(count):
        day_nums = rng.choices([None, *range(1, 90, 3)], k=count)
        return [
            make_bar(rng.choice("AB"), day_num, rng.choice([None, rng.random()]))
            for day_num in day_nums
        ]

    bars = assign_bar_ids(make_random_bars(50))
    for step in range(1, 5):
        refresh_slugs(
            raw_bars(spark, bars),
            make_slugs_df(spark, "A", "B"),
            open_refined(Layout.MONTH),
        )
        assert_same_rows(open_refined().read(), refine(raw_bars(spark, bars)))
        bars = rng.sample(bars, len(bars) - 1) + assign_bar_ids(
            make_random_bars(2), -10 * step
        )


@pytest.mark.parametrize("layout", [Layout.DAY, Layout.DAY_TICKER])
def test_refresh_removes_symbol_overwritten_by_slug_collision(
    spark, open_refined, layout
):
    before_df = raw_bars(
        spark, [make_bar("A.B", 1), make_bar("A.B", 2), make_bar("UNNAMED", 1)]
    )
    refresh_slugs(before_df, make_slugs_df(spark, "A_B"), open_refined(layout))
    after_df = raw_bars(spark, [make_bar("A_B", 1)])
    refresh_slugs(after_df, make_slugs_df(spark, "A_B"), open_refined())
    assert_same_rows(open_refined().read(), refine(after_df))


def test_first_refresh_discards_rows_deleted_from_lake(spark, open_refined):
    open_refined().replace_all(
        refine(raw_bars(spark, [make_bar("A", 1, 1.0), make_bar("A", 80, 3.0)]))
    )
    raw_df = raw_bars(spark, [make_bar("A", 80, 3.0)])
    refresh_slugs(raw_df, make_slugs_df(spark, "A"), open_refined())
    assert_same_rows(open_refined().read(), refine(raw_df))


def test_refresh_restores_rows_overwritten_by_another_writer(spark, open_refined):
    raw_df = raw_bars(spark, [make_bar("A", 1, 1.0)])
    refresh_slugs(raw_df, make_slugs_df(spark, "A"), open_refined())
    open_refined().replace_all(refine(raw_bars(spark, [make_bar("A", 1, 9.0)])))
    refresh_slugs(raw_df, make_slugs_df(spark, "A"), open_refined())
    assert_same_rows(open_refined().read(), refine(raw_df))


def corrupt_files(files):
    """Deliberately corrupt files, so that a job fails if it opens one."""
    assert [file.write_text("deliberately not Parquet") for file in files]


def test_refresh_prunes_partitions_of_other_symbols(spark, tmp_path, open_refined):
    lake = RawLake(spark, f"{tmp_path}/raw", Layout.DAY_TICKER)
    existing_bars = [
        make_bar("A=X", 1, 1.0),
        make_bar("A=X", 2, 2.0, ticker="MISFILED"),
    ]
    lake.overwrite_folders(
        raw_bars(spark, [*existing_bars, make_bar("OTHER", 1), make_bar("OTHER", 5)])
    )
    publish_lake(lake.read(), open_refined(Layout.DAY_TICKER))
    input_files = read_lake(
        spark, lake.root, ValueFilter(make_slugs_df(spark, "A=X", "MISFILED"))
    ).inputFiles()
    assert len(input_files) == 2

    lake.add_missing(raw_bars(spark, [make_bar("A=X", 3, 6.0)]))
    corrupt_files(tmp_path.glob("refined/*/ticker=OTHER/*.parquet"))
    refresh_slugs(lake.root, make_slugs_df(spark, "A=X"), open_refined())
    averages_df = (
        spark.table(open_refined().entry.name)
        .filter("ticker = 'A=X'")
        .select("close_ma_5")
    )
    assert_same_rows(averages_df, [(1.0,), (1.5,), (3.0,)])


def test_recent_changes_do_not_scan_old_refined_partitions(
    spark, tmp_path, open_refined
):
    raw_df = raw_bars(
        spark, [make_bar("A", n, float(n)) for n in (1, 2, 60, 61, 62, 63, 64, 65)]
    )
    publish_lake(raw_df.filter("bar_id < 7"), open_refined())
    corrupt_files(tmp_path.glob("refined/dt=2025-01-*/*.parquet"))

    merge_new_rows(raw_df.filter("bar_id < 8"), col("bar_id") == 7, open_refined())
    refresh_partitions(raw_df, raw_df.filter("bar_id = 8"), open_refined())
    averages_df = (
        open_refined().read().filter(f"dt >= '{day(64)}'").select("close_ma_5")
    )
    assert_same_rows(averages_df, [(62.0,), (63.0,)])


def test_partition_refresh_does_not_scan_earlier_raw_partitions(
    spark, tmp_path, open_refined
):
    lake = RawLake(spark, f"{tmp_path}/raw")
    lake.overwrite_folders(
        raw_bars(spark, [make_bar("A", 1, 1.0), make_bar("A", 60, 2.0)])
    )
    publish_lake(lake.read(), open_refined())
    new_bars_df = raw_bars(spark, [make_bar("A", 61, 6.0)])
    lake.add_missing(new_bars_df)
    # Add a file with a schema mismatch: reading its footer is allowed, but scanning its rows fails.
    (old_file,) = tmp_path.glob("raw/dt=2025-01-01/*.parquet")
    mismatched_schema = {
        "trade_date": "date",
        "ticker": "string",
        "ticker_symbol": "double",
    }
    write_parquet_file(
        old_file.with_name("mistyped.parquet"),
        mismatched_schema,
        [make_bar("A", 1, ticker_symbol=1.0)],
    )
    refresh_partitions(lake.root, new_bars_df, open_refined())
    assert_same_rows(
        open_refined().read().select("close_ma_5"), [(1.0,), (1.5,), (3.0,)]
    )


def test_refresh_writes_only_changed_data(spark, tmp_path, open_refined):
    history = [make_bar("A", day_num, float(day_num)) for day_num in range(1, 90, 7)]
    refresh_slugs(
        raw_bars(spark, history), make_slugs_df(spark, "A"), open_refined(Layout.MONTH)
    )
    files_before = list_data_files(tmp_path)
    paths_before = set(tmp_path.rglob("*"))

    refresh_slugs(
        raw_bars(spark, history), make_slugs_df(spark, "A", "UNKNOWN"), open_refined()
    )
    assert set(tmp_path.rglob("*")) == paths_before

    extended_df = raw_bars(spark, [*history, make_bar("A", 90, 5.0)])
    refresh_slugs(extended_df, make_slugs_df(spark, "A"), open_refined())
    assert len(list_data_files(tmp_path) ^ files_before) == 1
    assert_same_rows(open_refined().read(), refine(extended_df))


def test_reconciliation_reports_drifted_rows_and_columns(spark):
    published_df = refine(
        raw_bars(spark, [make_bar("SAME", 1), make_bar("GONE", 1), make_bar("A", 1)])
    )
    raw_df = raw_bars(
        spark,
        [
            make_bar("SAME", 1),
            make_bar("A", 1, low_price=None),
            make_bar("A", 1),
            make_bar("A", 2),
        ],
    )
    expected = [
        ("GONE", day(1), "orphaned", None),
        ("A", day(1), "stale", "low_price,volume_total"),
        ("A", day(2), "missing", None),
    ]
    assert_same_rows(reconcile_refined_table(published_df, raw_df), expected)
