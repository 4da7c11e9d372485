"""Sync catalog tables with partitioned Parquet directories."""

import re
from collections.abc import Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lit,
    regexp_replace,
    str_to_map,
    substring_index,
    try_url_decode,
)

from barwright.defaults import CATALOG_DATABASE
from barwright.schemas import Schema, to_ddl
from barwright.sources import files
from barwright.sources.layouts import partition_value_sql, parse_partition_path
from barwright.sources.workspace import get_checkpoint_dir

_PARTITIONS_PER_STATEMENT = 500
_RETIRED = "_RETIRED"


class ExternalTable:
    """An external catalog table. Metadata changes never delete data files.

    A dropped partition gets a marker file instead, which excludes it even if the table is
    re-registered. Overwriting the partition removes the marker along with the old files.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        location: str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.location = location
        self.database = _quote_identifier(database)
        self.name = f"{self.database}.{_quote_identifier(table)}"
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def register(self, schema: Schema) -> None:
        """Create the database and table, or add missing columns to the existing table."""
        if self.exists():
            self._check_location()
            existing_columns = {
                name.lower() for name in self.spark.table(self.name).columns
            }
            if new_columns := {
                name: data_type
                for name, data_type in schema.items()
                if name not in existing_columns
            }:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
                )
            return
        files.make_folder(self.spark, self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION {_quote_literal(self.location)}"
        )
        if files.find_first_data_file(self.spark, self.location):
            self.adopt_folders()

    def adopt_folders(self) -> None:
        """Recover partitions from the table location, excluding those marked ``_RETIRED``."""
        self.spark.catalog.recoverPartitions(self.name)
        depth = len(self.partition_by)
        self._drop(
            files.find_folders_with_file(self.spark, self.location, _RETIRED, depth)
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name)

    def partitions(self) -> DataFrame:
        """Return each registered partition's values as strings, and its path as ``folder``."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").toDF("folder")
        return partitions_df.select(*self._values_in("folder"), "folder")

    def stored_files(self) -> DataFrame:
        """List each data ``file`` at the location with its partition values, without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        relative_path = substring_index("path", "/", -len(self.partition_by) - 1).alias(
            "file"
        )
        return (
            reader.load(self.location)
            .select(relative_path)
            .select(*self._values_in("file"), "file")
        )

    def covers(self, df: DataFrame) -> bool:
        """Return whether every row belongs to a registered partition."""
        required_df = df.select(*self._values_as_text()).distinct()
        return required_df.join(
            self.partitions(), self.partition_by, "left_anti"
        ).isEmpty()

    def sync_partitions(self, df: DataFrame, drop_missing: bool) -> list[str]:
        """Register partitions with at least one ``live`` row and drop those with none.

        If ``drop_missing`` is true, also drop partitions absent from ``df``. Only the changes are
        streamed to the driver. Returns the relative paths of the dropped partitions.
        """
        written_df = df.select(*self.partition_by, "live").distinct()
        desired_df = written_df.groupBy(*self._values_as_text()).agg(
            bool_or("live").alias("live")
        )
        changes_df = desired_df.join(
            self.partitions(), self.partition_by, "full" if drop_missing else "left"
        )
        changes_df = changes_df.filter(
            col("live").eqNullSafe(True) == col("folder").isNull()
        )
        dropped_paths = []
        for batch in batched(changes_df.toLocalIterator(), _PARTITIONS_PER_STATEMENT):
            if add_clauses := [self._clause(row) for row in batch if row["live"]]:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
                )
            dropped_paths += [row["folder"] for row in batch if not row["live"]]
        for path in dropped_paths:
            files.touch(self.spark, files.join(self.location, path, _RETIRED))
        self._drop(dropped_paths)
        self.refresh()
        return dropped_paths

    def _drop(self, partition_paths: Sequence[str]) -> None:
        for batch in batched(partition_paths, _PARTITIONS_PER_STATEMENT):
            clauses = ", ".join(
                self._clause(parse_partition_path(path)) for path in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _values_in(self, path_column: str) -> list[Column]:
        encoded_values = str_to_map(
            regexp_replace(path_column, r"\+", "%2B"), lit("/"), lit("=")
        )
        return [
            try_url_decode(encoded_values[name]).alias(name)
            for name in self.partition_by
        ]

    def _values_as_text(self) -> list[Column]:
        return [
            expr(partition_value_sql(name)).alias(name) for name in self.partition_by
        ]

    def _clause(self, partition: Row | Mapping[str, str]) -> str:
        values = (
            f"{name} = {_quote_literal(partition[name])}" for name in self.partition_by
        )
        return f"PARTITION ({', '.join(values)})"

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        catalog_location = {row["col_name"]: row["data_type"] for row in details}.get(
            "Location", ""
        )
        if unquote(catalog_location).rstrip("/") != unquote(self.location).replace(
            "file:///", "file:/"
        ):
            raise ValueError(
                f"{self.name} is registered at '{catalog_location}', not at '{self.location}'"
            )


def get_workspace_database(spark: SparkSession) -> str:
    """Get or create the database for workspace tables, in the shared checkpoint directory."""
    location = files.qualify_path(
        spark, files.join(get_checkpoint_dir(spark), f"{CATALOG_DATABASE}.db")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE} LOCATION {_quote_literal(location)}"
    )
    return CATALOG_DATABASE


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"'{name}' is not a valid database or table name")
    return f"`{name}`"


def _quote_literal(value: str) -> str:
    """Quote a SQL string, escaping ``{`` too so Spark does not substitute ``${...}`` in a symbol."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
