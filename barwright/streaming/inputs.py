"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import FILES_PER_BATCH
from barwright.schemas import to_ddl
from barwright.sources import files
from barwright.sources.folder_table import MAX_ROWS_PER_FILE
from barwright.sources.tables import TABLE_SCHEMAS, read_with_table_schema, table_path
from barwright.sources.workspace import Workspace

MIN_REPLAY_BATCHES = 3
_MIN_REPLAY_FILES = 4 * MIN_REPLAY_BATCHES


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory with the named table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay_table(
    workspace: Workspace,
    base_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay a stored table as multiple micro-batches to backfill a streaming job.

    Each batch has at most ``files_per_batch`` files, regardless of table size. A table with enough
    files is streamed in place; otherwise it is first copied to smaller files, preserving row order.
    """
    spark = workspace.spark
    path = table_path(base_dir, table)
    if files.get_path_usage(spark, path).files < _MIN_REPLAY_FILES:
        df = read_with_table_schema(spark, path, table)
        path = workspace.path(table)
        rows_per_file = min(
            math.ceil(df.count() / _MIN_REPLAY_FILES), MAX_ROWS_PER_FILE
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    target_batch_size = math.ceil(
        files.get_path_usage(spark, path).files / MIN_REPLAY_BATCHES
    )
    return read_parquet_stream(
        spark, path, table, min(files_per_batch, target_batch_size)
    )
