"""Maintenance jobs over a directory of input tables. Each runs on a copy in its own workspace."""

from pyspark.sql import DataFrame, SparkSession

from barwright.maintenance.compaction import compact, compute_monthly_inventory
from barwright.maintenance.migration import migrate
from barwright.maintenance.retention import purge_and_rebuild
from barwright.refining.daily import refine
from barwright.sources.lake import RawLake
from barwright.sources.layouts import Layout
from barwright.sources.refined_table import RefinedTable
from barwright.sources.tables import read_table
from barwright.sources.workspace import Workspace


def migrate_legacy_lake(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Merge the legacy lake into the current one and return the added rows."""
    lake = _copy_lake(Workspace(spark, "migrate_legacy_lake"), sf_dir, layout)
    return migrate(read_table(spark, sf_dir, "legacy_bars"), lake)


def compact_raw_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the lake into monthly files, verify the copy and return its inventory."""
    path = Workspace(spark, "compact_raw_lake").path("raw")
    return compute_monthly_inventory(
        compact(read_table(spark, sf_dir, "raw_bars"), path)
    )


def refine_rebuild_after_purge(
    spark: SparkSession, sf_dir: str, layout: Layout = Layout.DAY
) -> DataFrame:
    """Publish the lake, purge its oldest month and return the rebuilt refined table."""
    workspace = Workspace(spark, "rebuild_after_purge")
    lake = _copy_lake(workspace, sf_dir, layout)
    table = RefinedTable.in_workspace(workspace, lake.layout)
    table.replace_all(refine(lake.read()))

    expired = purge_and_rebuild(lake, table)
    for folder in expired.raw:
        workspace.remove("raw", folder)
    for folder in expired.refined:
        workspace.remove("refined", folder)
    return table.read()


def _copy_lake(workspace: Workspace, sf_dir: str, layout: Layout) -> RawLake:
    spark = workspace.spark
    lake = RawLake(spark, workspace.path("raw"), layout)
    lake.overwrite_folders(read_table(spark, sf_dir, "raw_bars"))
    return lake
