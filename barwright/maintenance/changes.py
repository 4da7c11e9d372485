"""Apply a change log of file uploads and deletions to the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barwright.operators.joins import null_safe_join
from barwright.operators.ranking import with_group_row_number
from barwright.schemas import PARTITION_KEY
from barwright.sources.folder_table import TOMBSTONE_COLUMN
from barwright.sources.lake import RawLake


def apply_changes(changes: DataFrame, lake: RawLake) -> None:
    """Replace the contents of each changed partition with its latest change.

    Uploaded bars get ids above all existing ones, in ``change_id`` order.
    """
    lake.finish_pending()
    max_bar_id = lake.read().agg(F.max("bar_id")).first()[0] or 0
    latest_times = changes.groupBy(*PARTITION_KEY).agg(
        F.max("changed_at").alias("changed_at")
    )
    latest = null_safe_join(
        lake.admitted(changes), latest_times, latest_times.columns, "left_semi"
    )
    lake_cols = {
        "bar_id": max_bar_id + col("place"),
        "landed_at": col("changed_at"),
        TOMBSTONE_COLUMN: col("removed"),
    }
    lake.upsert(
        with_group_row_number(latest, "ticker_symbol", ["change_id"]).withColumns(
            lake_cols
        )
    )
