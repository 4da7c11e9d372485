"""Explicit schemas for all input and output tables.

Schemas are never inferred: inference turns a digit-only ticker partition value into a number and
fails on files in which a price column happens to be all null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

type Schema = Mapping[str, str]

PRICE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
)

# Logical lake partition: the unit that ingestion skips or replaces, regardless of physical layout.
PARTITION_KEY = ("dt", "ticker")

# Sort key for downloads, oldest first.
FETCH_ORDER = ("fetched_at", "fetch_id")

BAR_SCHEMA = {
    "trade_date": "date",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    "ticker_symbol": "string",
}

PARTITIONED_BAR_SCHEMA = {**BAR_SCHEMA, "dt": "date", "ticker": "string"}

# If a symbol has multiple raw rows for a day, prices come from the row with the lowest bar_id.
RAW_BARS_SCHEMA = {
    "bar_id": "bigint",
    **PARTITIONED_BAR_SCHEMA,
    "landed_at": "timestamp_ntz",
}

LAKE_SCHEMA = {
    **RAW_BARS_SCHEMA,
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
    "line_no": "int",
}

LEGACY_BARS_SCHEMA = {
    "bar_id": "bigint",
    "trade_date": "string",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    "dt": "date",
    "ticker": "string",
}

REFINED_SCHEMA = {
    "trade_date": "date",
    "opening_price": "double",
    "high_price": "double",
    "low_price": "double",
    "closing_price": "double",
    "adjusted_close": "double",
    "volume_total": "bigint",
    "close_ma_5": "double",
    "close_delta": "double",
    "dt": "string",
    "ticker": "string",
}

# Maps each bar field to the raw vendor text column it is parsed from.
TEXT_COLUMN_BY_FIELD = {
    "trade_date": "date_text",
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "close_price": "close_text",
    "adj_close_price": "adj_close_text",
    "volume": "volume_text",
}

VENDOR_QUOTES_SCHEMA = {
    "fetch_id": "bigint",
    "line_no": "int",
    "run_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    **dict.fromkeys(TEXT_COLUMN_BY_FIELD.values(), "string"),
}

VENDOR_FRAMES_SCHEMA = {
    "frame_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "headings": "array<array<string>>",
    "cell_rows": "array<array<string>>",
}

INGESTION_RUNS_SCHEMA = {
    "run_id": "bigint",
    "started_at": "timestamp_ntz",
    "tickers": "array<string>",
    "start_arg": "string",
    "end_arg": "string",
    "bucket_name": "string",
    "key_prefix": "string",
    "local_output": "string",
    "overwrite_flag": "boolean",
    "dry_run": "boolean",
}

WATCHLIST_SCHEMA = {"list_pos": "bigint", "symbol": "string"}

UPLOAD_NOTIFICATIONS_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "payload": "string",
}

# Each row is a bar from an uploaded file, or a file deletion if ``removed`` is true.
LAKE_CHANGES_SCHEMA = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "removed": "boolean",
    **PARTITIONED_BAR_SCHEMA,
}

REFINE_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "manifest": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0), schema).limit(0)
