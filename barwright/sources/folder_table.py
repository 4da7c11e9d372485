"""Keyed updates to partitioned Parquet tables, with crash recovery.

Spark replaces partitions one at a time, and a partition usually contains keys that are not in the
update. A failure partway through could therefore lose rows that a retry cannot restore. Such
updates are first staged under ``_pending`` and marked ready; the next writer replays any update
that is ready but incomplete. Concurrent writers are not supported.

Spark also cannot overwrite a partition with an empty result. When a partition's last key is
deleted, it keeps one tombstone row (``_removed`` is true), which every reader here filters out.

Updates shuffle little more than the changed rows. Rows in a large file are already colocated, so
its unchanged rows are copied without a shuffle. Small files are merged with the update.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, isnull, lit

from barwright.operators.differences import diff_by_key
from barwright.operators.joins import (
    semi_join,
    null_safe_join,
    anti_join,
    possibly_having_key,
    bloom_anti_join,
)
from barwright.operators.skew import (
    MAX_GROUP_ROWS,
    build_hot_key_filter,
    repartition_across_cores,
)
from barwright.schemas import Schema, conform_to_schema, to_ddl, no_rows
from barwright.sources import files
from barwright.sources.layouts import (
    Folders,
    partition_value_sql,
    parse_partition_path,
    detect_partition_columns,
)
from barwright.sources.workspace import Workspace, checkpoint_rows

TOMBSTONE_COLUMN = "_removed"
FILE_BYTES_COLUMN = "_file_bytes"
MAX_ROWS_PER_FILE = 5_000_000

# Below this file size, shuffling the rows is cheaper than copying them to a separate file.
MIN_COPIED_BYTES = 128 * 2**10

# Compact a partition when it has more than this many files and their average size is below this.
MAX_SMALL_FILES = 8
SMALL_FILE_BYTES = 8 * 2**20

log = logging.getLogger(__name__)


def is_tombstone() -> Column:
    """Return a predicate matching rows that mark a deleted key."""
    return col(TOMBSTONE_COLUMN).eqNullSafe(True)


def with_file_bytes(df: DataFrame) -> DataFrame:
    """Add each row's source file size. ``df`` must come directly from a file scan."""
    return df.withColumn(FILE_BYTES_COLUMN, col("_metadata.file_size"))


class PartitionedTable:
    """A Parquet table under ``root`` in which rows with the same ``key`` share a partition."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        key: Sequence[str],
        folders: Folders,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema = schema
        self.key = list(key)
        self.folders = folders
        self.max_rows_per_file = max_rows_per_file
        self._outer = next(iter(folders))
        self._derived = {
            name: sql for name, sql in folders.items() if name not in schema
        }
        self._stored_schema = {**schema, **dict.fromkeys(self._derived, "string")}
        self._scanned_schema = {**self._stored_schema, FILE_BYTES_COLUMN: "bigint"}
        self._pending = files.join(self.root, "_pending")
        detected_columns = detect_partition_columns(spark, self.root)
        if detected_columns not in (None, list(folders)):
            raise ValueError(
                f"{root} is partitioned by {detected_columns}, not by {list(folders)}"
            )

    def has_files(self) -> bool:
        """Return whether the table has any data files."""
        return files.find_first_data_file(self.spark, self.root) is not None

    def read(self) -> DataFrame:
        """Read all rows. A missing table reads as empty; an unreadable one raises an error."""
        return self._scan().select(*self.schema)

    def read_periods(self, start: str, end: str) -> DataFrame:
        """Read the month, day or hour partitions overlapping an inclusive ISO date or time range."""
        periods = self._outer_folders().values()
        matching_periods = {
            period for period in periods if start[: len(period)] <= period <= end
        }
        return self._scan(matching_periods).select(*self.schema)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the existing rows whose key appears in ``keys_df``.

        Top-level partitions always have low cardinality, so the relevant ones are read by path
        without listing files in the rest. A range filter on the first key column then skips row
        groups. Intended for writers, as it first recovers any interrupted update.
        """
        self.finish_pending()
        if not self.has_files():
            return no_rows(self.spark, self.schema)
        leading_key = col(self.key[0])
        bound_exprs = (agg_fn(leading_key).cast("string") for agg_fn in (F.min, F.max))
        partition_values, *bounds = keys_df.agg(
            collect_set(self._outer_value()), *bound_exprs
        ).first()
        in_range = leading_key.between(
            *(lit(bound).cast(self.schema[self.key[0]]) for bound in bounds)
        )
        candidates_df, _ = self._sifted(
            self._scan(partition_values).filter(in_range | leading_key.isNull()),
            keys_df,
        )
        return semi_join(candidates_df.select(*self.schema), keys_df, self.key)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not atomic: a failure may leave a partial write."""
        self.finish_pending()
        self._append(df)

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Use this for rows that a retry can recompute without reading the table.
        """
        self.finish_pending()
        self._overwrite(df)

    def rewrite_folders(self, df: DataFrame) -> None:
        """Like :meth:`overwrite_folders`, but stages rows derived from the partitions they replace."""
        self.finish_pending()
        staging = Workspace(self.spark, "update", self._pending)
        staged_df = staging.store(df, "rows")
        self._commit(staging, lambda: self._overwrite(staged_df))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows for each key in ``df``; a tombstone row deletes its key.

        Only partitions with replaced or deleted rows are rewritten. The others are appended to.
        """
        self.finish_pending()
        if self.has_files():
            self._upsert(df)
        else:
            self._overwrite(df)

    def add_missing(
        self, df: DataFrame, read_existing: Callable[[], DataFrame] | None = None
    ) -> None:
        """Append rows whose key is not in the table, without rewriting existing files.

        ``read_existing`` limits the lookup to the part of the table that can contain the keys.
        """
        self.finish_pending()
        missing_df = anti_join(df, (read_existing or self.read)(), self.key)
        staging = Workspace(self.spark, "update", self._pending)
        staged_df = staging.store(conform_to_schema(missing_df, self.schema), "added")
        self._commit(staging, lambda: self._append(staged_df))

    def replace_selection(
        self, existing_df: DataFrame, replacement_df: DataFrame
    ) -> DataFrame:
        """Replace ``existing_df``, a subset of a table with unique keys, with ``replacement_df``.

        Writes only the changes found by ``diff_by_key`` and returns them. Insert-only changes need
        no staging: a retry detects the rows already written and appends the rest.
        """
        if not self.has_files():
            self.overwrite_folders(replacement_df)
            return diff_by_key(existing_df, self.read(), self.key)
        changes_df = checkpoint_rows(diff_by_key(existing_df, replacement_df, self.key))
        changed_count, replaced_count = changes_df.agg(count("*"), count("old")).first()
        row = coalesce("new", "old").alias("row")
        is_deleted = isnull("new").alias(TOMBSTONE_COLUMN)
        incoming_df = changes_df.select(row, is_deleted).select(
            "row.*", TOMBSTONE_COLUMN
        )
        if changed_count and not replaced_count and self._can_append(incoming_df):
            self.append(incoming_df)
        elif changed_count:
            self.upsert(incoming_df)
        return changes_df

    def compact(self) -> None:
        """Compact the month, day or shard partitions that have accumulated small files."""
        self.finish_pending()
        fragmented_partitions = {
            value
            for name, value in self._outer_folders().items()
            if self._is_fragmented(name)
        }
        if fragmented_partitions:
            self.rewrite_folders(self._scan(fragmented_partitions).select(*self.schema))

    def finish_pending(self) -> None:
        """Replay staged updates that were marked ready but not completed.

        An append may have been partially applied, so it is replayed as an upsert, which stages its
        own update. If that is also interrupted it must be recovered first, so updates are replayed
        newest first.
        """
        for name in reversed(files.entries(self.spark, self._pending)):
            update_path = files.join(self._pending, name)
            entries = files.entries(self.spark, update_path)
            if "READY" not in entries or "DONE" in entries:
                continue
            log.warning("Finishing the interrupted update %s", update_path)
            reader = self.spark.read.option("recursiveFileLookup", True)
            subdirs = [entry for entry, is_dir in entries.items() if is_dir]
            staged_dfs = {
                subdir: reader.parquet(files.join(update_path, subdir))
                for subdir in subdirs
            }
            if "added" in staged_dfs:
                self._upsert(staged_dfs["added"])
            else:
                self._distribute(
                    staged_dfs["rows"], staged_dfs.get("growing"), self._upsert
                )
            files.touch(self.spark, files.join(update_path, "DONE"))

    def _upsert(self, df: DataFrame) -> None:
        staging = Workspace(self.spark, "update", self._pending)
        staging_schema = (
            {**self.schema, TOMBSTONE_COLUMN: "boolean"}
            if TOMBSTONE_COLUMN in df.columns
            else self.schema
        )
        incoming_df = staging.store(
            conform_to_schema(df, staging_schema), "rows/incoming"
        )
        candidates_df, unmatched_df = self._sifted(
            self._stored_near(incoming_df), incoming_df
        )
        keys_df = incoming_df.select(*self.key, lit(True).alias("replaced")).distinct()
        flagged_df = existing_df = null_safe_join(
            candidates_df, keys_df, self.key, "left"
        )
        if unmatched_df is not None:
            existing_df = flagged_df.unionByName(unmatched_df, allowMissingColumns=True)
        replaced_counts_df = existing_df.groupBy(*self.folders).agg(
            count("replaced").alias("losses")
        )
        append_partitions_df = staging.store(
            replaced_counts_df.filter("losses = 0").drop("losses"), "growing"
        )

        def stage_retained(retained_df: DataFrame, name: str) -> DataFrame:
            rewrite_df = null_safe_join(
                retained_df, append_partitions_df, list(self.folders), "left_anti"
            )
            return staging.store(
                conform_to_schema(rewrite_df, staging_schema), f"rows/{name}"
            )

        staged_df = incoming_df.union(
            stage_retained(flagged_df.filter("replaced IS NULL"), "kept")
        )
        copied = (
            None
            if unmatched_df is None
            else stage_retained(unmatched_df, "copied").select(*self.schema)
        )
        self._commit(
            staging,
            lambda: self._distribute(
                staged_df, append_partitions_df, self._append, copied
            ),
        )

    def _sifted(
        self, existing_df: DataFrame, incoming_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split scanned rows into possible key matches for ``incoming_df`` and definite non-matches.

        The Bloom filter is only applied to large files. If there are none, the second result is None.
        """
        is_large_file = col(FILE_BYTES_COLUMN) >= MIN_COPIED_BYTES
        large_file_df = existing_df.filter(is_large_file)
        if large_file_df.isEmpty():
            return existing_df, None
        keys_df = conform_to_schema(
            incoming_df, {name: self.schema[name] for name in self.key}
        )
        candidates_df = existing_df.filter(~is_large_file).union(
            possibly_having_key(large_file_df, keys_df, self.key)
        )
        return candidates_df, bloom_anti_join(large_file_df, keys_df, self.key)

    def _distribute(
        self,
        df: DataFrame,
        append_partitions_df: DataFrame | None,
        append_fn: Callable[[DataFrame], None],
        copied: DataFrame | None = None,
    ) -> None:
        """Write rows in append-only partitions with ``append_fn``; overwrite the other partitions."""
        overwrite_fn = partial(self._overwrite, copied=copied)
        if append_partitions_df is None or append_partitions_df.isEmpty():
            overwrite_fn(df)
            return
        for write_fn, join_type in (
            (overwrite_fn, "left_anti"),
            (append_fn, "left_semi"),
        ):
            subset_df = null_safe_join(
                self._with_folders(df),
                append_partitions_df,
                list(self.folders),
                join_type,
            )
            write_fn(subset_df.select(df.columns))

    def _commit(self, staging: Workspace, publish_fn: Callable[[], None]) -> None:
        files.touch(self.spark, staging.path("READY"))
        publish_fn()
        staging.remove("READY")
        staging.remove()

    def _can_append(self, df: DataFrame) -> bool:
        """Return whether appending files is enough to make these rows visible in the table."""
        return True

    def _append(self, df: DataFrame) -> None:
        live_df = df.filter(~is_tombstone()) if TOMBSTONE_COLUMN in df.columns else df
        self._writer(conform_to_schema(live_df, self.schema)).mode("append").parquet(
            self.root
        )

    def _overwrite(self, df: DataFrame, copied: DataFrame | None = None) -> None:
        """Overwrite partitions. ``copied`` holds more live rows for them that need no shuffle."""
        self._replace_folders(self._with_placeholders(df, copied), copied)

    def _replace_folders(self, df: DataFrame, copied: DataFrame | None) -> None:
        """Dynamically overwrite partitions, or append if the table is new to avoid extra renames."""
        writer = self._writer(df, copied).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite" if self.has_files() else "append").parquet(self.root)

    def _with_placeholders(self, df: DataFrame, copied: DataFrame | None) -> DataFrame:
        """Return the live rows, plus one tombstone per partition that would otherwise be empty."""
        if TOMBSTONE_COLUMN not in df.columns:
            return conform_to_schema(df, self.schema)
        with_partitions_df = self._with_folders(df)
        partition_columns = list(self.folders)
        live_df = with_partitions_df.filter(~is_tombstone())
        tombstones_df = anti_join(
            with_partitions_df.filter(is_tombstone()), live_df, partition_columns
        )
        if copied is not None:
            tombstones_df = anti_join(
                tombstones_df, self._with_folders(copied), partition_columns
            )
        if tombstones_df.isEmpty():
            return conform_to_schema(live_df, self.schema)
        output_df = live_df.union(tombstones_df.dropDuplicates(partition_columns))
        return conform_to_schema(
            output_df, {**self.schema, TOMBSTONE_COLUMN: "boolean"}
        )

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Read existing rows, with partition columns, from the partitions present in ``df``."""
        existing_df = self._scan(df.agg(collect_set(self._outer_value())).first()[0])
        if len(self.folders) == 1:
            return existing_df
        return semi_join(existing_df, self._with_folders(df), list(self.folders))

    def _outer_value(self) -> Column:
        return expr(partition_value_sql(self.folders[self._outer]))

    def _outer_folders(self) -> dict[str, str]:
        """Map each top-level partition directory name to its partition value."""
        partition_specs = {
            name: parse_partition_path(name)
            for name in files.entries(self.spark, self.root)
        }
        return {
            name: spec[self._outer]
            for name, spec in partition_specs.items()
            if self._outer in spec
        }

    def _is_fragmented(self, name: str) -> bool:
        usage = files.get_path_usage(self.spark, files.join(self.root, name))
        has_too_many_files = usage.files > MAX_SMALL_FILES * usage.folders
        return has_too_many_files and usage.bytes < SMALL_FILE_BYTES * usage.files

    def _scan(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read live rows from all partitions, or from the top-level ones in ``partition_values``.

        Each row includes its partition columns and source file size.
        """
        paths = [self.root] if self.has_files() else []
        if paths and partition_values is not None:
            partitions = self._outer_folders()
            if len(
                selected := [
                    name for name in partitions if partitions[name] in partition_values
                ]
            ) < len(partitions):
                paths = [files.join(self.root, name) for name in selected]
        if not paths:
            return no_rows(self.spark, self._scanned_schema)
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        reader = reader.schema(
            to_ddl({**self._stored_schema, TOMBSTONE_COLUMN: "boolean"})
        )
        df = reader.option("basePath", self.root).parquet(*paths)
        return with_file_bytes(df).filter(~is_tombstone()).drop(TOMBSTONE_COLUMN)

    def _with_folders(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self._derived.items())
        )

    def _writer(
        self, df: DataFrame, copied: DataFrame | None = None
    ) -> DataFrameWriter:
        output_df = self._gathered(self._with_folders(df))
        if copied is not None:
            output_df = output_df.unionByName(
                self._with_folders(copied), allowMissingColumns=True
            )
        return (
            output_df.sortWithinPartitions(*dict.fromkeys([*self.folders, *self.key]))
            .write.partitionBy(*self.folders)
            .option("maxRecordsPerFile", self.max_rows_per_file)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks.

        When partitioning by ticker, write cost depends on file count rather than data size, so
        rows are repartitioned across all cores if a count finds no hot keys.
        """
        if "ticker" in self.folders:
            df = checkpoint_rows(df)
            if build_hot_key_filter(df, "ticker", MAX_GROUP_ROWS) is None:
                return repartition_across_cores(df, *self.folders)
        return df.hint("rebalance", *self.folders)
