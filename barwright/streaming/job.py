"""The base class and event log shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwright.schemas import Schema
from barwright.sources import files
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.layouts import Folders

COMPACT_EVERY_BATCHES = 32


class StreamJob(ABC):
    """Base class for jobs that incrementally update ``table`` from a stream.

    The streaming checkpoint is stored inside the table directory, so the checkpoint and the data
    are always reset or moved together.
    """

    table: PartitionedTable
    log: "EventLog | None" = None

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations such as parsing."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the stored state."""

    def read(self) -> DataFrame:
        """Read the job's current result."""
        return self.table.read()

    def compact(self) -> None:
        """Compact the small files written by micro-batches. Called periodically while running."""
        self.table.compact()
        if self.log:
            self.log.compact()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is the trigger interval. If omitted, process all available input and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", files.join(self.table.root, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                self.apply(batch_df, batch_id)
            if batch_id % COMPACT_EVERY_BATCHES == COMPACT_EVERY_BATCHES - 1:
                self.compact()
        finally:
            batch_df.unpersist()


class EventLog(PartitionedTable):
    """An append-only event history at ``root/_log``, used to recompute only the affected keys.

    A replayed batch appends its rows again, so readers must deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        key: Sequence[str],
        periods: Folders,
    ):
        super().__init__(spark, files.join(root, "_log"), schema, key, periods)

    def add(self, events: DataFrame) -> DataFrame:
        """Append ``events`` and return them along with all previous events for the same keys."""
        previous_events = self.read_keys(events)
        self.append(events)
        return previous_events.union(events.select(*self.schema))
