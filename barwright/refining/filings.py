"""Index the slugs each symbol has been stored under, so a refresh can avoid a full lake scan.

A row is misfiled if its partition does not match its symbol and date. Such rows are still refined,
and only this index records where they are, or were before their partition was overwritten. The
index is append-only; a stale entry only costs an unnecessary read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from barwright.functions import naming
from barwright.operators.joins import ValueFilter, anti_join
from barwright.schemas import PARTITIONED_BAR_SCHEMA, conform_to_schema
from barwright.sources import files
from barwright.sources.folder_table import PartitionedTable
from barwright.sources.refined_table import RefinedTable
from barwright.sources.workspace import checkpoint_rows

_SLUG_INDEX_SCHEMA = {
    "ticker": "string",
    "ticker_symbol": "string",
    "misfiled": "boolean",
}


class SlugIndex:
    """A refined table's slug-to-symbol index, sorted by slug and partitioned by ``misfiled``."""

    def __init__(self, target: RefinedTable):
        self._target = target
        root = files.join(target.root, "_filings")
        partition_cols = {"misfiled": "misfiled"}
        self._table = PartitionedTable(
            target.spark,
            root,
            _SLUG_INDEX_SCHEMA,
            list(_SLUG_INDEX_SCHEMA),
            partition_cols,
        )

    def cover_the_lake(self) -> bool:
        """Return whether :meth:`note_lake` has completed at least once."""
        return files.exists(self._table.spark, files.join(self._table.root, "_SUCCESS"))

    def note_lake(self, raw: DataFrame) -> None:
        """Index a lake. The first run also indexes published symbols, which it may no longer hold."""
        symbol = col("ticker")
        published = self._target.read().select(naming.slug(symbol), symbol, lit(False))
        entries = (
            _filings(raw) if self.cover_the_lake() else _filings(raw).union(published)
        )
        self._table.append(
            anti_join(entries.distinct(), self._table.read(), self._table.key)
        )

    def under(self, slug_filter: ValueFilter, raw: DataFrame) -> DataFrame:
        """Index ``raw``, the selected slugs' current rows, and return all entries for those slugs."""
        existing = slug_filter.filter(self._table.read(), "ticker")
        new_entries = checkpoint_rows(
            anti_join(_filings(raw).distinct(), existing, self._table.key)
        )
        if not new_entries.isEmpty():
            self._table.append(new_entries)
        return existing.union(new_entries)

    def misfiled(self) -> DataFrame:
        """Return the index entries for misfiled rows."""
        return self._table.read().filter("misfiled")


def _filings(raw: DataFrame) -> DataFrame:
    expected_partition = struct("trade_date", naming.slug(col("ticker_symbol")))
    is_misfiled = isnull("trade_date") | (struct("dt", "ticker") != expected_partition)
    return conform_to_schema(raw, PARTITIONED_BAR_SCHEMA).select(
        "ticker", "ticker_symbol", is_misfiled.alias("misfiled")
    )
