"""Readers that load vendor download files as lines of unparsed string values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    trim,
    try_to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from barwright.functions import clock, headings
from barwright.schemas import TEXT_COLUMN_BY_FIELD, to_ddl

# Vendor values are read as strings so the same parsing rules apply to every file format.
LANDING_FILE_SCHEMA = {
    "fetch_id": "bigint",
    "line_no": "int",
    "Symbol": "string",
    "Date": "string",
    "Open": "string",
    "High": "string",
    "Low": "string",
    "Close": "string",
    "Adj Close": "string",
    "Volume": "string",
}

# RFC 4180: quotes are doubled and a quoted field may span lines. Files are read in parallel.
_READ_OPTIONS = {
    "csv": {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False},
    "json": {"primitivesAsString": True},
    "parquet": {},
}

FILE_FORMATS = tuple(_READ_OPTIONS)


def read_landing_folders(spark: SparkSession, **paths_by_format: str) -> DataFrame:
    """Read vendor lines from landing directories using :data:`LANDING_FILE_SCHEMA`.

    Pass one directory per file format, e.g. ``csv=..., json=...``.
    """
    dfs = (
        _to_vendor_lines(
            spark.read.load(
                path, fmt, to_ddl(LANDING_FILE_SCHEMA), **_READ_OPTIONS[fmt]
            )
        )
        for fmt, path in paths_by_format.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    symbol: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read vendor lines from export files that share the same vendor-specific headers."""
    df = spark.read.load(path, file_format, **_READ_OPTIONS[file_format])
    return _to_vendor_lines(df, symbol, date_format)


def map_vendor_columns(
    df: DataFrame, symbol: str | None = None, date_format: str | None = None
) -> list[Column]:
    """Map vendor columns to the symbol column and the seven standard text columns.

    Struct columns are treated as two-level headers, and a column already named after a bar field
    is used directly. Fields with no matching header are null. If ``symbol`` is omitted, ``df``
    must have a ``Symbol`` column. Pass ``date_format`` to parse non-ISO dates.
    """
    names, columns = _flatten_columns(df)
    text_cols = {}
    for field, text_col in TEXT_COLUMN_BY_FIELD.items():
        index = (
            names.index(field)
            if field in names
            else headings.find_header_index(names, field)
        )
        text_cols[text_col] = (lit(None) if index is None else columns[index]).cast(
            "string"
        )
    if date_format:
        text_cols["date_text"] = try_to_date(
            trim(text_cols["date_text"]), date_format
        ).cast("string")

    symbol_col = (
        lit(symbol)
        if symbol is not None
        else _find_column(df, "symbol", "ticker_symbol")
    )
    if symbol_col is None:
        raise ValueError(
            f"Give a symbol, or a Symbol column among: {', '.join(sorted(names))}"
        )
    text_cols = {"symbol": coalesce(symbol_col.cast("string"), lit("")), **text_cols}
    return [column.alias(name) for name, column in text_cols.items()]


def _to_vendor_lines(
    df: DataFrame, symbol: str | None = None, date_format: str | None = None
) -> DataFrame:
    """Convert file rows to vendor lines, filling in any missing download metadata columns.

    By default, each file is treated as one download, fetched at the file's modification time.
    """
    fallbacks = {
        "fetch_id": ("bigint", xxhash64("_metadata.file_path")),
        "line_no": ("int", monotonically_increasing_id() % 2**31 + 1),
        "fetched_at": ("timestamp_ntz", clock.file_modification_time()),
    }
    metadata_cols = []
    for name, (dtype, fallback) in fallbacks.items():
        column = _find_column(df, name)
        metadata_cols.append(
            (fallback if column is None else column).try_cast(dtype).alias(name)
        )
    return df.select(*metadata_cols, *map_vendor_columns(df, symbol, date_format))


def _flatten_columns(df: DataFrame) -> tuple[list[str], list[Column]]:
    names, columns = [], []
    for field in df.schema:
        column = _quoted_column(field.name)
        if isinstance(field.dataType, StructType):
            names += [
                f"{field.name}_{sub}" if sub else field.name
                for sub in field.dataType.names
            ]
            columns += [column[sub] for sub in field.dataType.names]
        else:
            names.append(field.name)
            columns.append(column)
    return names, columns


def _find_column(df: DataFrame, *names: str) -> Column | None:
    return next(
        (_quoted_column(name) for name in df.columns if name.lower() in names), None
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
