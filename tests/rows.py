"""Builders for synthetic input rows, with defaults for fields that a test does not set."""

import json
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barwright import schemas

BASE_TIMESTAMP = datetime(2025, 3, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2025-01-01."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def minutes_after_base(minutes: float) -> datetime:
    """Return :data:`BASE_TIMESTAMP` plus the given number of minutes."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def symbol_to_slug(symbol: str) -> str:
    return symbol.translate({ord("."): "_", ord("^"): "idx_"})


def make_bar(
    symbol: str, day_number: int | None, close: float | None = 10.0, **overrides
) -> dict:
    """Build a raw bar for the given day, with all prices defaulting to ``close``."""
    partition_date = day(day_number or 1)
    return {
        "trade_date": None if day_number is None else partition_date,
        **dict.fromkeys(schemas.PRICE_COLUMNS, close),
        "volume": 100,
        "ticker_symbol": symbol,
        "dt": partition_date,
        "ticker": symbol_to_slug(symbol),
        "landed_at": datetime.combine(partition_date, time(20)),
        **overrides,
    }


def line(
    symbol: str, day_number: int, close: object = 10, fetch: int = 1, **overrides
) -> dict:
    """Build a vendor quote for the given day. A higher ``fetch`` gives a later ``fetched_at``."""
    return {
        "fetch_id": fetch,
        "line_no": day_number,
        "run_id": 1,
        "symbol": symbol,
        "fetched_at": minutes_after_base(fetch),
        **{
            schemas.TEXT_COLUMN_BY_FIELD[field]: str(close)
            for field in schemas.PRICE_COLUMNS
        },
        "date_text": day(day_number).isoformat(),
        "volume_text": "100",
        **overrides,
    }


def run(run_id: int, **overrides) -> dict:
    """Build an ingestion run row with default arguments."""
    default_flags = {"overwrite_flag": False, "dry_run": False}
    return {
        "run_id": run_id,
        "started_at": BASE_TIMESTAMP,
        **default_flags,
        **overrides,
    }


def make_object_key(symbol: str, partition_date: date) -> str:
    """Return the URL-encoded object key for a partition's data file."""
    return quote_plus(
        f"raw/dt={partition_date}/ticker={symbol_to_slug(symbol)}/data.parquet",
        safe="/",
    )


def record(key: str | None, bucket: str | None = "main") -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def make_message(
    message_id: int, *records: dict | None, sent_at: datetime = BASE_TIMESTAMP
) -> dict:
    """Build an upload notification row with a well-formed JSON payload."""
    payload = json.dumps({"Records": records})
    return {"message_id": message_id, "sent_at": sent_at, "payload": payload}


def assign_bar_ids(bars: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Assign sequential IDs in input order, preserving any existing ``bar_id``."""
    return [{"bar_id": bar_id} | row for bar_id, row in enumerate(bars, first_id)]


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def write_parquet_file(
    path: Path, schema: schemas.Schema, rows: Iterable[dict]
) -> None:
    """Write one Parquet file without Spark to simulate an external producer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_dataframe(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def values(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples in schema order. See :func:`make_dataframe` for dict rows."""
    return make_dataframe(
        spark, schema, (dict(zip(schema, row, strict=True)) for row in rows)
    )


def raw_bars(spark: SparkSession, bars: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.RAW_BARS_SCHEMA, assign_bar_ids(bars))


def make_vendor_quotes_df(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.VENDOR_QUOTES_SCHEMA, quotes)


def deliveries(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.UPLOAD_NOTIFICATIONS_SCHEMA, messages)
