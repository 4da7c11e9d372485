"""Read a directory of per-symbol CSV files, each with its own headers.

Spark's CSV reader expects the same column count in every file, so fields are parsed with regexes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
    when,
    xxhash64,
)

from barwright.functions import clock
from barwright.functions.evaluation import with_pushdown_barrier
from barwright.functions.headings import DATE_HEADER

# RFC 4180: quoted fields may contain commas and line breaks; quotes are escaped by doubling.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?[^,\r\n]*+"
_LINE_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_frame_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``<symbol>.csv`` files under ``path`` as ``vendor_frames`` rows.

    Each file holds one symbol's daily history and is read whole. Its modification time is used as
    ``fetched_at``.
    """
    reader = spark.read.options(
        wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = regexp_extract_all(ltrim("value", lit("\ufeff")), lit(_LINE_PATTERN), 0)
    return (
        reader.format("text")
        .load(path)
        .select(
            xxhash64("_metadata.file_path").alias("frame_id"),
            regexp_replace(file_name, r"\.csv\z", "").alias("symbol"),
            clock.file_modification_time().alias("fetched_at"),
            "value",
        )
        .select("*", with_pushdown_barrier(lines=transform(lines, _parse_csv_line)))
        .select(
            "frame_id", "symbol", "fetched_at", *_split_headers_and_rows(col("lines"))
        )
    )


def _parse_csv_line(line: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        unescaped = replace(
            regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
        )
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)
    return transform(cells, unquote_cell)


def _split_headers_and_rows(lines: Column) -> list[Column]:
    """Split parsed lines into headers and data rows.

    pandas writes a two-level header as two lines, plus a third with the name of the date index.
    """
    first_line, second_line, third_line = (
        coalesce(get(lines, index), array()) for index in range(3)
    )
    is_multi_index = (get(third_line, 0) == DATE_HEADER) & (
        concat_ws("", third_line) == DATE_HEADER
    )

    def get_header_levels(name: Column, index: Column) -> Column:
        return (
            when(is_multi_index & (index == 0), array(lit(DATE_HEADER)))
            .when(
                is_multi_index, array(name, coalesce(get(second_line, index), lit("")))
            )
            .otherwise(array(name))
        )

    data_rows = F.slice(lines, when(is_multi_index, 4).otherwise(2), size(lines))
    return [
        transform(first_line, get_header_levels).alias("headings"),
        data_rows.alias("cell_rows"),
    ]
