"""Group Parquet files by the column type recorded in their footers."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, conv, substring

# A Parquet file ends with its footer, a 4-byte little-endian footer length, and the magic "PAR1".
_TRAILER_BYTES = 8


def group_files_by_column_type(
    spark: SparkSession, path: str, column: str
) -> list[list[str]]:
    """Group the data files under ``path`` by the type of ``column``, which must be lowercase.

    Tasks read each file once and pass only its footer to Python. File paths are collected to the
    driver, as they are for any Spark file listing.
    """

    @arrow_udf("string")
    def read_column_type(footers: pa.Array) -> pa.Array:
        schemas = (
            pq.read_schema(pa.BufferReader(footer)) for footer in footers.to_pylist()
        )
        type_maps = (
            {field.name.lower(): str(field.type) for field in schema}
            for schema in schemas
        )
        return pa.array([type_map.get(column) for type_map in type_maps], pa.string())

    big_endian_bytes = (
        substring("content", offset - _TRAILER_BYTES, 1) for offset in (3, 2, 1, 0)
    )
    tail_length = (
        conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("int") + _TRAILER_BYTES
    )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    types_df = files_df.select(
        read_column_type(substring("content", -tail_length, tail_length)), "path"
    )
    paths_by_type: dict[str | None, list[str]] = {}
    for data_type, file_path in types_df.collect():
        paths_by_type.setdefault(data_type, []).append(file_path)
    return list(paths_by_type.values())
