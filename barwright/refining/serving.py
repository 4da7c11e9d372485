"""Process stored refine requests, skipping those that have already been processed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwright.functions import clock
from barwright.notifications.dispatch import get_requested_slugs
from barwright.operators.joins import anti_join
from barwright.refining.incremental import refresh_slugs
from barwright.sources import files
from barwright.sources.journal import append_to_journal, read_journal
from barwright.sources.refined_table import RefinedTable
from barwright.sources.workspace import checkpoint_rows, generate_run_name

PROCESSED_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "run_id": "string",
    "served_at": "timestamp_ntz",
}


def process_pending_requests(
    requests: DataFrame, raw_path: str, target: RefinedTable
) -> DataFrame:
    """Refresh the slugs of all pending requests in a single run and return the table's changes."""
    with serving(requests, target) as pending:
        return refresh_slugs(raw_path, get_requested_slugs(pending), target)


@contextmanager
def serving(requests: DataFrame, target: RefinedTable) -> Iterator[DataFrame]:
    """Yield the pending requests and mark them as processed if the ``with`` block succeeds.

    The journal is written last, so after a failure the same requests are processed again.
    """
    requested = requests.select("request_id", "manifest")
    pending = checkpoint_rows(
        anti_join(requested, read_processed_requests(target), ["request_id"])
    )
    yield pending
    if not pending.isEmpty():
        audit_cols = {"run_id": lit(generate_run_name()), "served_at": clock.now()}
        processed = pending.select("request_id").distinct().withColumns(audit_cols)
        append_to_journal(
            processed, _processed_requests_path(target), PROCESSED_REQUESTS_SCHEMA
        )


def read_processed_requests(target: RefinedTable) -> DataFrame:
    """Return the table's processed requests, each with the run that processed it."""
    return read_journal(
        target.spark, _processed_requests_path(target), PROCESSED_REQUESTS_SCHEMA
    )


def _processed_requests_path(target: RefinedTable) -> str:
    return files.join(target.root, "_served")
