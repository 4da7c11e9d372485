"""Parse and validate raw vendor lines to produce typed bars."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barwright.functions import cells, clock, naming
from barwright.functions.evaluation import with_pushdown_barrier
from barwright.functions.identity import make_bar_id
from barwright.schemas import TEXT_COLUMN_BY_FIELD

# Lines are dropped if any of these fields is missing or invalid.
REQUIRED_FIELDS = ("trade_date", "open_price", "close_price")


def parsed(field: str) -> Column:
    """Parse a bar field from its raw text column."""
    parse_fn = {"trade_date": cells.leading_date, "volume": cells.volume}.get(
        field, cells.number
    )
    return parse_fn(col(TEXT_COLUMN_BY_FIELD[field]))


def is_valid_line() -> Column:
    """Check whether all required fields of a vendor line can be parsed."""
    return reduce(and_, (parsed(field).isNotNull() for field in REQUIRED_FIELDS))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return one bar, with partition columns, for each line with a valid date, open and close.

    Other prices may be null, and an invalid volume becomes 0. Duplicate lines and lineage columns
    are preserved. Optional fields are parsed only if they are used downstream.
    """
    lineage_columns = [
        name
        for name in lines.columns
        if name not in (*TEXT_COLUMN_BY_FIELD.values(), "symbol")
    ]
    required_exprs = {field: parsed(field) for field in REQUIRED_FIELDS}
    return (
        lines.select("*", with_pushdown_barrier(**required_exprs))
        .dropna(subset=REQUIRED_FIELDS)
        .select(
            *lineage_columns,
            *(
                field if field in required_exprs else parsed(field).alias(field)
                for field in TEXT_COLUMN_BY_FIELD
            ),
            col("symbol").alias("ticker_symbol"),
            col("trade_date").alias("dt"),
            naming.slug(col("symbol")).alias("ticker"),
        )
    )


def to_lake_rows(bars: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Add the ``bar_id`` sort key and the ``landed_at`` timestamp, which defaults to now.

    The input must include ``download_no`` if rows from multiple downloads will share a partition.
    """
    download_no = col("download_no") if "download_no" in bars.columns else lit(1)
    return bars.withColumns(
        {
            "bar_id": make_bar_id(download_no, col("line_no")),
            "landed_at": clock.now() if landed_at is None else landed_at,
        }
    )
