"""Parse frames: vendor responses with their own headers, which are resolved once per frame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from barwright.functions import headings
from barwright.operators.ranking import with_group_row_number
from barwright.schemas import TEXT_COLUMN_BY_FIELD, FETCH_ORDER


def explode_frames(frames: DataFrame) -> DataFrame:
    """Explode frames into one row per line with standard column names. Missing values are null."""
    frames_with_positions = _with_header_names(frames).select(
        col("frame_id").alias("fetch_id"),
        "symbol",
        "fetched_at",
        "cell_rows",
        *(_header_position(field).alias(field) for field in TEXT_COLUMN_BY_FIELD),
    )
    lines = frames_with_positions.select(
        "*", posexplode("cell_rows").alias("place", "line")
    )
    return lines.select(
        "fetch_id",
        (col("place") + 1).alias("line_no"),
        "symbol",
        "fetched_at",
        *(
            try_element_at("line", col(field)).alias(text_column)
            for field, text_column in TEXT_COLUMN_BY_FIELD.items()
        ),
    )


def number_downloads(frames: DataFrame) -> DataFrame:
    """Map each frame's ``fetch_id`` to a ``download_no``, numbered per symbol, oldest first."""
    downloads = frames.select("symbol", "fetched_at", col("frame_id").alias("fetch_id"))
    numbered_downloads = with_group_row_number(downloads, "symbol", FETCH_ORDER)
    return numbered_downloads.groupBy("fetch_id").agg(
        F.min("place").alias("download_no")
    )


def find_unusable_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that cannot produce bars because they are empty or have no date header."""
    reason = when(size("cell_rows") == 0, "empty_frame").when(
        _header_position("trade_date").isNull(), "no_date_heading"
    )
    return (
        _with_header_names(frames)
        .select("symbol", reason.alias("reason"), "frame_id")
        .filter(col("reason").isNotNull())
    )


def build_header_mapping(frames: DataFrame) -> DataFrame:
    """Return the selected header, its position and the match count for each frame and bar field."""
    field_matches = [
        struct(lit(field).alias("field"), _header_matches(field).alias("matched"))
        for field in TEXT_COLUMN_BY_FIELD
    ]
    position = headings.first_match_position(col("matched"))
    return (
        _with_header_names(frames)
        .select("frame_id", "names", inline(array(*field_matches)))
        .select(
            "frame_id",
            "field",
            try_element_at("names", position).alias("heading"),
            position.alias("heading_pos"),
            size(array_remove("matched", False)).alias("candidates"),
        )
    )


def _with_header_names(frames: DataFrame) -> DataFrame:
    return frames.withColumn("names", headings.flatten(col("headings")))


def _header_matches(field: str) -> Column:
    return headings.matches(col("names"), field)


def _header_position(field: str) -> Column:
    return headings.first_match_position(_header_matches(field))
