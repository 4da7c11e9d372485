"""The published table: one row per ticker and day, as partitioned Parquet in the catalog."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from barwright.operators.joins import anti_join
from barwright.schemas import REFINED_SCHEMA, Schema, conform_to_schema, no_rows
from barwright.sources import files
from barwright.sources.catalog import ExternalTable, get_workspace_database
from barwright.sources.folder_table import (
    TOMBSTONE_COLUMN,
    PartitionedTable,
    is_tombstone,
    with_file_bytes,
)
from barwright.sources.layouts import NULL_PARTITION_VALUE, Layout
from barwright.sources.workspace import Workspace, checkpoint_rows

_PUBLISHED = "_PUBLISHED"

log = logging.getLogger(__name__)


class RefinedTable(PartitionedTable):
    """Refined data stored at ``root``, registered and read as ``database.table``.

    The catalog is the source of truth for the table's partitions. Stale partitions are dropped
    from the catalog and reported, but deleting their files is left to the storage owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        table: str,
        layout: Layout | None = None,
        schema: Schema = REFINED_SCHEMA,
    ):
        self.layout = Layout(layout or Layout.found_at(spark, root))
        super().__init__(
            spark, root, schema, ("ticker", "trade_date"), self.layout.folders
        )
        self.entry = ExternalTable(
            spark, database, table, self.root, list(self.folders)
        )
        self._is_registered = False

    @classmethod
    def in_workspace(
        cls, workspace: Workspace, layout: Layout, schema: Schema = REFINED_SCHEMA
    ) -> "RefinedTable":
        """Return a workspace's refined table, named after the workspace so runs cannot collide."""
        spark = workspace.spark
        root = workspace.path("refined")
        return cls(
            spark, root, get_workspace_database(spark), workspace.name, layout, schema
        )

    def was_published_whole(self) -> bool:
        """Return whether :meth:`replace_all` has ever completed."""
        return files.exists(self.spark, files.join(self.root, _PUBLISHED))

    def replace_all(self, df: DataFrame) -> list[str]:
        """Overwrite the whole table with ``df`` and return the dropped partitions."""
        self.finish_pending()
        dropped = self._publish(df, complete=True)
        files.touch(self.spark, files.join(self.root, _PUBLISHED))
        return dropped

    def register(self) -> None:
        """Register the table in the session catalog, which all reads go through."""
        if not self._is_registered:
            self.entry.register(self._stored_schema)
            self._is_registered = True

    def finish_pending(self) -> None:
        """Register the table and complete interrupted updates. Every writer calls this first."""
        self.register()
        super().finish_pending()

    def _can_append(self, df: DataFrame) -> bool:
        return self.entry.covers(self._with_folders(df))

    def _append(self, df: DataFrame) -> None:
        super()._append(df)
        self.entry.refresh()

    def _overwrite(self, df: DataFrame, copied: DataFrame | None = None) -> None:
        self._publish(df, complete=False, copied=copied)

    def _publish(
        self, df: DataFrame, complete: bool, copied: DataFrame | None = None
    ) -> list[str]:
        """Write ``df``, sync the catalog and return the dropped partitions.

        A partition with no live rows is dropped from the catalog, so it needs no tombstone.

        An incremental update derives its partitions from the staged rows. A full overwrite derives
        them from the newly written files, to avoid refining the lake a second time.
        """
        df = df.withColumn(
            "live", ~is_tombstone() if TOMBSTONE_COLUMN in df.columns else lit(True)
        )
        live_df = conform_to_schema(df.filter("live"), self.schema)
        if not self.has_files() and self.entry.partitions().isEmpty():
            self._replace_folders(live_df, copied)
            self.entry.adopt_folders()
            return []
        if complete:
            existing_files = checkpoint_rows(self.entry.stored_files())
            self._replace_folders(live_df, copied)
            new_files = anti_join(self.entry.stored_files(), existing_files, ["file"])
            written_df = new_files.withColumn("live", lit(True))
        else:
            self._replace_folders(live_df, copied)
            if copied is not None:
                retained_df = copied.withColumn("live", lit(True))
                df = df.unionByName(retained_df, allowMissingColumns=True)
            written_df = self._with_folders(df)
        dropped = self.entry.sync_partitions(written_df, complete)
        for partition in dropped:
            log.warning(
                "%s/%s is no longer part of %s", self.root, partition, self.entry.name
            )
        return dropped

    def _scan(self, outer_values: Collection[str] | None = None) -> DataFrame:
        if not (self.entry.exists() and self.has_files()):
            return no_rows(self.spark, self._scanned_schema)
        self.entry.refresh()
        df = conform_to_schema(
            with_file_bytes(self.spark.table(self.entry.name)), self._scanned_schema
        )
        if outer_values is not None:
            partition_filter = col(self._outer).isin(sorted(outer_values))
            if NULL_PARTITION_VALUE in outer_values:
                partition_filter |= isnull(self._outer)
            df = df.filter(partition_filter)
        return self.layout.restore_tickers(df)
