"""Tests that an interrupted job can be rerun without losing or duplicating rows."""

from types import SimpleNamespace

import pytest

from barwright.ingestion import job
from barwright.plans.request import IngestRequest
from barwright.refining import end_to_end
from barwright.refining.daily import refine
from barwright.schemas import RAW_BARS_SCHEMA
from barwright.sources import files
from barwright.sources.catalog import ExternalTable
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.lake import RawLake
from barwright.sources.workspace import Workspace, get_checkpoint_dir
from tests.compare import assert_same_rows, list_data_files
from tests.rows import make_bar, line, raw_bars, make_vendor_quotes_df
from tests.stops import stopping

EXISTING_BARS = [make_bar("A", 1, 1.0, bar_id=1), make_bar("B", 1, 1.0, bar_id=2)]
INCOMING_BARS = [
    make_bar("A", 1, 2.0, bar_id=3),
    make_bar("C", 1, 2.0, bar_id=4),
    make_bar("C", 2, 2.0, bar_id=5),
]


@pytest.fixture
def lake(spark, tmp_path):
    lake = RawLake(spark, str(tmp_path))
    lake.overwrite_folders(raw_bars(spark, EXISTING_BARS))
    return lake


def assert_lake_matches(lake, expected_bars):
    assert_same_rows(
        lake.read().select(*RAW_BARS_SCHEMA), raw_bars(lake.spark, expected_bars)
    )


def test_uncommitted_update_leaves_lake_unchanged(spark, lake):
    with stopping(files, "touch"):
        lake.replace_partitions(raw_bars(spark, INCOMING_BARS))
    lake.finish_pending()
    assert_lake_matches(lake, EXISTING_BARS)


def test_other_tickers_survive_interrupted_partition_overwrite(spark, tmp_path, lake):
    with stopping(PartitionedTable, "_overwrite"):
        lake.replace_partitions(raw_bars(spark, INCOMING_BARS))
    # Worst case: Spark has emptied the partition directory but not yet moved the new files in.
    for file in (tmp_path / "dt=2025-01-01").iterdir():
        file.unlink()

    lake.replace_partitions(raw_bars(spark, INCOMING_BARS))
    assert_lake_matches(lake, [EXISTING_BARS[1], *INCOMING_BARS])


def test_recovered_update_is_not_replayed_over_later_updates(spark, lake):
    with stopping(PartitionedTable, "_overwrite"):
        lake.replace_partitions(raw_bars(spark, INCOMING_BARS))
    lake.replace_partitions(raw_bars(spark, EXISTING_BARS))
    lake.finish_pending()
    assert_lake_matches(lake, [*EXISTING_BARS, *INCOMING_BARS[1:]])


def test_partially_appended_partition_is_completed_on_retry(spark, tmp_path, lake):
    same_key_bars = [make_bar("C", 1, bar_id=4), make_bar("C", 1, bar_id=5)]
    files_before = list_data_files(tmp_path)
    with stopping(PartitionedTable, "_append", after=True):
        RawLake(spark, lake.root, max_rows_per_file=1).add_missing(
            raw_bars(spark, same_key_bars)
        )
    (tmp_path / min(list_data_files(tmp_path) - files_before)).unlink()
    # Interrupt the recovery too, in its worst case: after the partition directory is emptied.
    with stopping(PartitionedTable, "_overwrite"):
        lake.finish_pending()
    for file in (tmp_path / "dt=2025-01-01").iterdir():
        file.unlink()

    lake.add_missing(raw_bars(spark, same_key_bars))
    assert_lake_matches(lake, [*EXISTING_BARS, *same_key_bars])


def test_recovery_syncs_written_partitions_to_catalog(spark, open_refined):
    existing_df, incoming_df = (
        refine(raw_bars(spark, bars)) for bars in (EXISTING_BARS, INCOMING_BARS)
    )
    open_refined().replace_all(existing_df)
    with stopping(ExternalTable, "sync_partitions"):
        open_refined().upsert(incoming_df)
    open_refined().finish_pending()
    assert_same_rows(
        open_refined().read(), incoming_df.union(existing_df.filter("ticker = 'B'"))
    )


@pytest.mark.parametrize(
    "point",
    [(job, "announce"), (end_to_end, "dispatch"), (ExternalTable, "adopt_folders")],
    ids=lambda point: point[1],
)
def test_pipeline_recovers_from_failure_between_stages(
    spark, tmp_path, open_refined, point
):
    quotes_df = make_vendor_quotes_df(spark, [line("A.B", 1, 1), line("A.B", 2, 3)])
    pipeline_args = quotes_df, IngestRequest(str(tmp_path)), f"{tmp_path}/messages"
    with stopping(*point):
        end_to_end.run_end_to_end(*pipeline_args, open_refined())
    refined_df = end_to_end.run_end_to_end(*pipeline_args, open_refined())
    assert_same_rows(
        refined_df.select("volume_total", "close_ma_5"), [(100, 1.0), (100, 2.0)]
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session({}))


def test_workspace_does_not_delete_outside_its_root(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    workspace = Workspace(spark, "job", str(tmp_path))
    with pytest.raises(ValueError, match="outside the workspace"):
        workspace.remove("..", "kept")
    workspace.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
