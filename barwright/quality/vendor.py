"""Audit the vendor data that ingestion silently drops or coerces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from barwright.functions import cells
from barwright.ingestion.cleaning import (
    REQUIRED_FIELDS,
    clean_lines,
    is_valid_line,
    parsed,
)
from barwright.plans.runs import resolve_runs
from barwright.schemas import TEXT_COLUMN_BY_FIELD
from barwright.sources.workspace import write_run

NUMERIC_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines, with ``reason`` and ``bad_text`` for the first invalid field."""

    def build_parse_error(field: str) -> Column:
        text_col = TEXT_COLUMN_BY_FIELD[field]
        reason = lit(f"no_{text_col.removesuffix('_text')}").alias("reason")
        return when(
            parsed(field).isNull(), struct(reason, col(text_col).alias("bad_text"))
        )

    rejected = lines.filter(~is_valid_line()).withColumn(
        "fault", coalesce(*map(build_parse_error, REQUIRED_FIELDS))
    )
    return rejected.select(*lines.columns, "fault.*")


def quarantine_lines(
    lines: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as typed bars, then quarantine rejected lines unchanged and return them."""
    write_run(clean_lines(lines), valid_path)
    return write_run(get_rejected_lines(lines).hint("rebalance"), quarantine_path)


def profile_numeric_coercion(lines: DataFrame) -> DataFrame:
    """Count missing, parsed, unreadable and altered values per symbol and numeric field.

    All fields are counted in a single aggregation and only unpivoted afterwards.
    """

    def count_outcomes(field: str) -> Column:
        text = col(f"{field}_text")
        missing_count = count_if(cells.is_blank(text))
        parsed_count = count_if(cells.is_number(text))
        altered_count = (
            count_if(cells.volume_is_altered(text)) if field == "volume" else lit(0)
        )
        return struct(
            lit(field).alias("field"),
            missing_count.alias("missing"),
            parsed_count.alias("parsed"),
            (count("*") - missing_count - parsed_count).alias("unreadable"),
            altered_count.cast("bigint").alias("altered"),
        )

    by_symbol = lines.groupBy("symbol").agg(
        array(*map(count_outcomes, NUMERIC_FIELDS)).alias("fields")
    )
    return by_symbol.select("symbol", inline("fields"))


def classify_downloads(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify the response per run and requested symbol as ``ok``, ``empty`` or ``all_dropped``."""
    requested = (
        resolve_runs(runs)
        .select("run_id", explode("symbols").alias("symbol"))
        .groupBy("run_id", "symbol")
        .agg(count("*").alias("times_listed"))
    )
    received = lines.groupBy("run_id", "symbol").agg(
        count("*").alias("rows_received"), count_if(is_valid_line()).alias("rows_kept")
    )
    outcome = (
        when(col("rows_received") == 0, "empty")
        .when(col("rows_kept") == 0, "all_dropped")
        .otherwise("ok")
    )
    return (
        requested.join(received, ["run_id", "symbol"], "left")
        .fillna(0, ["rows_received", "rows_kept"])
        .withColumn("outcome", outcome)
    )
