"""Select one download per lake partition when downloads overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct

from barwright.operators.joins import null_safe_join
from barwright.operators.skew import build_hot_key_filter
from barwright.schemas import FETCH_ORDER, PARTITION_KEY

# A download of daily bars has one line per day, so this limit covers more than a century.
MAX_DOWNLOAD_LINES = 50_000


def has_huge_download(lines: DataFrame, max_lines: int = MAX_DOWNLOAD_LINES) -> bool:
    """Return whether any download is large enough to need skew handling, e.g. due to duplicates."""
    return build_hot_key_filter(lines, "fetch_id", max_lines) is not None


def select_download_per_partition(
    bars: DataFrame, newest: bool, huge_downloads: bool = True
) -> DataFrame:
    """Return all rows of the newest (or oldest) download for each lake partition.

    Without ``huge_downloads`` one pass is enough: Spark also applies the rank limit before the
    shuffle, so each task emits only its top-ranked download per partition, however many overlap.
    With it, the selected downloads are aggregated and joined back, which reads ``bars`` twice but
    lets adaptive query execution split even a single download across tasks.
    """
    if huge_downloads:
        selected_fetch = (F.max if newest else F.min)(struct(*FETCH_ORDER)).alias(
            "best"
        )
        selected_downloads = (
            bars.groupBy(*PARTITION_KEY)
            .agg(selected_fetch)
            .select(*PARTITION_KEY, "best.*")
        )
        return null_safe_join(
            bars, selected_downloads, selected_downloads.columns, "left_semi"
        )
    sort_order = map(desc if newest else asc, FETCH_ORDER)
    rank = F.rank().over(Window.partitionBy(*PARTITION_KEY).orderBy(*sort_order))
    return bars.withColumn("place", rank).filter(col("place") == 1).drop("place")
