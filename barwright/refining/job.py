"""The refine job: a full refresh of the published table from the raw lake."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barwright.refining.daily import refine, standardise_bars
from barwright.refining.filings import SlugIndex
from barwright.sources.lake import run_on_lake
from barwright.sources.layouts import Layout
from barwright.sources.refined_table import RefinedTable

log = logging.getLogger(__name__)


def run_refine(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    database: str,
    table: str,
    layout: Layout | None = None,
) -> DataFrame:
    """Refine a whole lake, publish it as ``database.table`` and return the table's rows.

    An empty lake is not an error and leaves any existing table unchanged.
    """

    def publish_and_read(raw: DataFrame) -> DataFrame:
        target = RefinedTable(spark, output_path, database, table, layout)
        if raw.isEmpty():
            log.warning("The lake at %s is empty; nothing is published", raw_path)
        else:
            publish_lake(raw, target)
        return target.read()

    return run_on_lake(spark, raw_path, publish_and_read)


def publish_lake(raw: DataFrame, target: RefinedTable) -> list[str]:
    """Index the lake for later refreshes, rebuild the table and return the dropped partitions."""
    target.finish_pending()
    SlugIndex(target).note_lake(standardise_bars(raw))
    return target.replace_all(refine(raw))
