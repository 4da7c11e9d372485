"""Input tables for the named queries, each a Parquet file or directory under one base directory."""

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.sources import files

TABLE_SCHEMAS = {
    "vendor_quotes": schemas.VENDOR_QUOTES_SCHEMA,
    "vendor_frames": schemas.VENDOR_FRAMES_SCHEMA,
    "ingestion_runs": schemas.INGESTION_RUNS_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "raw_bars": schemas.RAW_BARS_SCHEMA,
    "legacy_bars": schemas.LEGACY_BARS_SCHEMA,
    "upload_notifications": schemas.UPLOAD_NOTIFICATIONS_SCHEMA,
    "lake_changes": schemas.LAKE_CHANGES_SCHEMA,
    "refine_requests": schemas.REFINE_REQUESTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return files.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return read_with_table_schema(spark, table_path(base_dir, name), name)


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` with the named table's declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(path)
