"""Append-only Parquet journals for messages, requests and run history."""

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import Schema, conform_to_schema, to_ddl, no_rows
from barwright.sources import files


def read_journal(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a snapshot of the journal, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return no_rows(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def append_to_journal(df: DataFrame, path: str, schema: Schema) -> None:
    """Append files directly under ``path``, so a file stream can consume it from the start."""
    conform_to_schema(df, schema).write.mode("append").parquet(path)
