"""Reconstruct the revision history of each bar, which is lost when the lake is overwritten."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from barwright.ingestion.cleaning import clean_lines
from barwright.operators.skew import (
    MAX_GROUP_ROWS,
    apply_by_group_size,
    assign_range_buckets,
    repartition_by_row_count,
    compute_num_partitions,
)
from barwright.schemas import FETCH_ORDER
from barwright.sources.workspace import checkpoint_rows

REVISED_FIELDS = ("close_price", "adj_close_price", "volume")

_BAR_KEY = ("symbol", "trade_date")
_BAR_RANGE_KEY = (*_BAR_KEY, "range_no")
_VERSION_COLUMNS = ("version_no", *REVISED_FIELDS, "valid_from", "valid_to", "fetches")


def build_revision_history(
    lines: DataFrame, max_symbol_lines: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return one row per version of each bar, given the vendor lines of all downloads.

    A version spans consecutive downloads with equal values; reverting to older values starts a new
    one. Skewed symbols are range-partitioned, versioned per range and then merged, so no bar's
    downloads or versions need to fit in one task. Other symbols are shuffled once. In both cases,
    each task processes about ``max_symbol_lines`` lines.
    """

    def process_regular(df: DataFrame) -> DataFrame:
        bars = repartition_by_row_count(
            _parse_bars(df), df.count(), max_symbol_lines, *_BAR_KEY
        )
        return _build_versions(_first_line_per_download(bars), *_BAR_KEY)

    def process_skewed(df: DataFrame) -> DataFrame:
        num_partitions = compute_num_partitions(
            df.sparkSession, df.count(), max_symbol_lines
        )
        # A download may repeat a date any number of times, so deduplicate within blocks first.
        blocks = _parse_bars(df).withColumn(
            "block", floor(col("line_no") / max_symbol_lines)
        )
        deduped = _first_line_per_download(
            blocks.repartition(num_partitions, *_BAR_KEY, *FETCH_ORDER, "block"),
            "block",
        )
        bucketed = assign_range_buckets(
            deduped, *_BAR_KEY, *FETCH_ORDER, ranges=num_partitions
        )
        downloads = _first_block_per_download(
            bucketed.repartitionById(num_partitions, "range_no")
        )
        return _merge_range_versions(
            checkpoint_rows(_build_versions(downloads, *_BAR_RANGE_KEY)), num_partitions
        )

    return apply_by_group_size(
        lines, "symbol", process_regular, process_skewed, max_symbol_lines
    )


def count_revisions_by_age(versions: DataFrame) -> DataFrame:
    """Count the revisions from :func:`build_revision_history` by days since the trade date.

    ``share_caught`` is the cumulative share of revisions seen up to that age, which indicates the
    lookback the scheduled run needs. There is only one row per age, so a global window is safe.
    """
    by_age = (
        versions.filter(col("version_no") > 1)
        .groupBy(
            datediff(col("valid_from").cast("date"), "trade_date").alias("age_days")
        )
        .agg(
            count("*").alias("revisions"),
            count_if(isnull("valid_to")).alias("final_revisions"),
        )
    )
    total = F.sum("revisions")
    cumulative_share = total.over(Window.orderBy("age_days")) / total.over(
        Window.partitionBy()
    )
    return by_age.withColumn("share_caught", cumulative_share)


def _parse_bars(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).withColumnRenamed("ticker_symbol", "symbol")


def _first_line_per_download(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the first line's values for each bar and download, also grouped by ``extra_keys``."""
    first_values = (min_by(name, "line_no").alias(name) for name in REVISED_FIELDS)
    return bars.groupBy(*_BAR_KEY, *FETCH_ORDER, *extra_keys).agg(*first_values)


def _first_block_per_download(blocks: DataFrame) -> DataFrame:
    """Keep the first block per bar and download, reusing the sort that versioning requires."""
    window = Window.partitionBy(*_BAR_RANGE_KEY).orderBy(
        *FETCH_ORDER, asc_nulls_last("block")
    )
    download_key = struct(*FETCH_ORDER)
    is_first = ~download_key.eqNullSafe(lag(download_key).over(window))
    return blocks.withColumn("is_first", is_first).filter("is_first")


def _build_versions(downloads: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*FETCH_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*REVISED_FIELDS)
    window_cols = {
        "is_change": ~values.eqNullSafe(lag(values).over(window)),
        "turn": row_number().over(window),
        "turns": count("*").over(unbounded_window),
    }
    next_change_row = coalesce(lead("turn").over(window), col("turns") + 1)
    changes = downloads.withColumns(window_cols).filter("is_change")
    return changes.select(
        *partition_cols,
        row_number().over(window).alias("version_no"),
        *REVISED_FIELDS,
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        (next_change_row - col("turn")).alias("fetches"),
    )


def _merge_range_versions(versions: DataFrame, num_partitions: int) -> DataFrame:
    """Merge versions that were built and numbered per range into one sequence per bar.

    Only the first and last version of a range can extend into an adjacent range, so only these
    boundary versions are sorted across ranges. Interior versions are just renumbered by an offset.
    """
    local_no = col("version_no")
    values = struct(*REVISED_FIELDS)
    is_boundary = (local_no == 1) | isnull("valid_to")
    bar_window = Window.partitionBy(*_BAR_KEY).orderBy("range_no", local_no)
    is_continuation = values.eqNullSafe(lag(values).over(bar_window))
    increment = when(local_no > 1, local_no - 1).when(is_continuation, 0).otherwise(1)
    boundaries = (
        versions.filter(is_boundary)
        .repartition(num_partitions, *_BAR_KEY)
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(bar_window))
        )
        .withColumn("step", increment)
        .withColumn("shift", F.sum("step").over(bar_window).cast("int") - local_no)
    )

    global_no = local_no + col("shift")
    merged = boundaries.groupBy(
        *_BAR_KEY, global_no.alias("version_no"), *REVISED_FIELDS
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "range_no").alias("valid_to"),
        F.sum("fetches").alias("fetches"),
    )
    offsets = (
        boundaries.filter(local_no == 1)
        .select(*_BAR_RANGE_KEY, "shift")
        .hint("shuffle_hash")
    )
    interior = (
        versions.filter(~is_boundary)
        .repartition(num_partitions, *_BAR_RANGE_KEY)
        .join(offsets, [*_BAR_RANGE_KEY])
    )
    return merged.unionByName(
        interior.withColumn("version_no", global_no).select(
            *_BAR_KEY, *_VERSION_COLUMNS
        )
    )
