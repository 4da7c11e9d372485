"""Update the refined table incrementally, without reprocessing the whole lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, explode, lit, when

from barwright.functions import naming
from barwright.operators.differences import diff_by_key
from barwright.operators.history import trailing_window
from barwright.operators.joins import ValueFilter, semi_join, null_safe_join
from barwright.refining.daily import MOVING_AVERAGE_ROWS, standardise_bars
from barwright.refining.filings import SlugIndex
from barwright.refining.tails import UNDATED, RefreshRanges, day_number
from barwright.schemas import REFINED_SCHEMA, no_rows
from barwright.sources.lake import read_lake
from barwright.sources.refined_table import RefinedTable
from barwright.sources.workspace import checkpoint_rows

# Smaller differences between averages are floating-point error caused by summation order.
AVERAGE_TOLERANCE = 1e-9


def merge_new_rows(raw: DataFrame, is_new: Column, target: RefinedTable) -> DataFrame:
    """Merge the rows of ``raw`` that match ``is_new`` into a table built from its other rows.

    A raw row affects its own day and, through the moving average, the ticker's next four rows. Only
    those rows are upserted. They are returned, labelled ``inserted`` or ``refreshed``.
    """
    raw = standardise_bars(raw)
    target.finish_pending()
    published = target.read()
    slug_index = SlugIndex(target)
    if slug_index.cover_the_lake():
        slug_index.note_lake(raw.filter(is_new))
    ranges = RefreshRanges(
        raw.filter(is_new)
        .groupBy(_symbol_as_ticker())
        .agg(F.min(day_number()).alias("since"))
    )
    affected = (
        ranges.refine(raw, published, bool_or(is_new).alias("arrived"))
        .withColumn(
            "affected", bool_or("arrived").over(trailing_window(MOVING_AVERAGE_ROWS))
        )
        .filter("affected")
    )
    existing = ranges.within(published).select(
        *target.key, lit("refreshed").alias("change_kind")
    )
    changes = checkpoint_rows(
        null_safe_join(affected, existing, target.key, "left").select(
            *REFINED_SCHEMA,
            coalesce("change_kind", lit("inserted")).alias("change_kind")
        )
    )
    target.upsert(changes.drop("change_kind"))
    return changes


def refresh_slugs(
    lake: str | DataFrame, slugs: DataFrame, target: RefinedTable
) -> DataFrame:
    """Refresh every symbol that is or was stored under one of the given slugs.

    Full histories are compared with the published table, so a change is detected even if its
    notification was lost. Writes only the differences and returns them (see :func:`diff_by_key`).
    """
    partitions = slugs.toDF("ticker").withColumn("dt", lit(None).cast("date"))
    return refresh_partitions(lake, partitions, target)


def refresh_partitions(
    lake: str | DataFrame, partitions: DataFrame, target: RefinedTable
) -> DataFrame:
    """Refresh like :func:`refresh_slugs`, assuming no changes before each slug's earliest ``dt``.

    ``lake`` is a path or a DataFrame. Only the affected slugs are read, and only from the earliest
    requested date onwards, except for symbols with misfiled rows, which are read in full.
    """

    def read_bars(slug_filter: ValueFilter | None = None) -> DataFrame:
        if isinstance(lake, str):
            return standardise_bars(read_lake(target.spark, lake, slug_filter))
        return standardise_bars(
            slug_filter.filter(lake, "ticker") if slug_filter else lake
        )

    partitions = partitions.groupBy("ticker").agg(
        F.min(day_number("dt")).alias("since")
    )
    slug_ranges = RefreshRanges(
        partitions.withColumn("ticker", explode(naming.candidate_slugs(col("ticker"))))
    )
    if slug_ranges.is_empty:
        return _empty_diff(target)

    target.finish_pending()
    slug_index = SlugIndex(target)
    if not slug_index.cover_the_lake():
        slug_index.note_lake(read_bars())
    slug_filter = ValueFilter(slug_ranges.starts.select("ticker"))
    index_entries = slug_index.under(
        slug_filter, slug_ranges.narrowed(read_bars(slug_filter), "dt")
    )
    starts = index_entries.join(slug_ranges.starts, "ticker").select(
        "ticker_symbol", "since"
    )
    misfiled = semi_join(slug_index.misfiled(), starts, ["ticker_symbol"])
    starts = starts.union(misfiled.select("ticker_symbol", lit(UNDATED)))
    symbol_ranges = RefreshRanges(
        starts.groupBy(_symbol_as_ticker()).agg(F.min("since").alias("since"))
    )
    if symbol_ranges.is_empty:
        return _empty_diff(target)

    source_slugs = symbol_ranges.starts.select(naming.slug(col("ticker"))).union(
        misfiled.select("ticker")
    )
    published = target.read()
    refined = symbol_ranges.refine(
        read_bars(ValueFilter(source_slugs.toDF("slug").distinct())),
        published,
        filed_by="dt",
    )
    return target.replace_selection(
        symbol_ranges.within(published), refined.select(*REFINED_SCHEMA)
    )


def label_changes(changes: DataFrame) -> DataFrame:
    """Label a refresh's diff rows as ``inserted``, ``changed`` or ``deleted`` (with old values)."""
    old, new = col("old"), col("new")
    is_rounding_only = (
        F.abs(old["close_ma_5"] - new["close_ma_5"]) < AVERAGE_TOLERANCE
    ) & (old.dropFields("close_ma_5") == new.dropFields("close_ma_5"))
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("changed")
    )
    return (
        changes.filter(~is_rounding_only.eqNullSafe(True))
        .select(coalesce(new, old).alias("row"), change_kind.alias("change_kind"))
        .select("row.*", "change_kind")
    )


def _empty_diff(target: RefinedTable) -> DataFrame:
    return diff_by_key(*[no_rows(target.spark, REFINED_SCHEMA)] * 2, target.key)


def _symbol_as_ticker() -> Column:
    return col("ticker_symbol").alias("ticker")
