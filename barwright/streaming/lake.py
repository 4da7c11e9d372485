"""Ingestion and refining as continuous jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, lit, row_number

from barwright.ingestion.cleaning import to_lake_rows, clean_lines
from barwright.notifications.announce import announce
from barwright.notifications.records import extract_notified_partitions
from barwright.operators.joins import semi_join
from barwright.operators.picking import has_huge_download, select_download_per_partition
from barwright.refining.incremental import refresh_slugs
from barwright.schemas import PARTITION_KEY, conform_to_schema
from barwright.sources.lake import RawLake
from barwright.sources.refined_table import RefinedTable
from barwright.sources.workspace import checkpoint_rows
from barwright.streaming.job import StreamJob


class LandQuotes(StreamJob):
    """Lands vendor lines so that each partition holds the lines of its newest download.

    New lines compete with the stored ones. A download may therefore span batches, an old one that
    arrives late replaces nothing, and a redelivered line keeps the time at which it first landed.
    Only partitions that gain a line are written. With a ``messages_path``, all that a batch has
    lines for are announced, since a repeated batch cannot tell which it wrote the first time.
    """

    def __init__(self, lake: RawLake, messages_path: str | None = None):
        self.table = lake
        self.messages_path = messages_path

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_lines(stream).drop("run_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bars = conform_to_schema(
            to_lake_rows(self.table.admitted(batch)), self.table.schema
        )
        stored = self.table.read_keys(bars).withColumn("is_new", lit(False))
        competing = stored.union(bars.withColumn("is_new", lit(True)))
        huge = has_huge_download(batch)
        winners = select_download_per_partition(
            competing, newest=True, huge_downloads=huge
        )
        self.table.upsert(_filter_changed_partitions(_deduplicate_lines(winners), huge))
        if self.messages_path:
            announce(bars, self.messages_path, self.table.root)


class RefineOnUpload(StreamJob):
    """Follows upload messages and refreshes the tickers they name from the lake at ``raw_path``.

    It follows the messages and not the lake, because a file stream overlooks a file that is
    uploaded again under the same name.
    """

    def __init__(self, raw_path: str, table: RefinedTable):
        self.raw_path = raw_path
        self.table = table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_notified_partitions(stream).select("ticker")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        refresh_slugs(self.raw_path, batch, self.table)


def _deduplicate_lines(bars: DataFrame) -> DataFrame:
    """One row per line: the stored one if there is one."""
    line = bars.drop(*PARTITION_KEY, "landed_at", "is_new").columns
    deliveries = Window.partitionBy(*PARTITION_KEY, *line).orderBy(
        "is_new", "landed_at"
    )
    return (
        bars.withColumn("turn", row_number().over(deliveries))
        .filter("turn = 1")
        .drop("turn")
    )


def _filter_changed_partitions(winners: DataFrame, huge_downloads: bool) -> DataFrame:
    """All rows of the partitions that have a new line.

    Without ``huge_downloads`` a partition's rows are in one task already, and are decided there.
    """
    if huge_downloads:
        winners = checkpoint_rows(winners)
        return semi_join(winners, winners.filter("is_new"), PARTITION_KEY)
    gains = bool_or("is_new").over(Window.partitionBy(*PARTITION_KEY))
    return winners.withColumn("gains", gains).filter("gains").drop("gains")
