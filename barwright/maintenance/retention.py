"""Expire the oldest data from the lake and its downstream tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, last_day

from barwright.refining.job import publish_lake
from barwright.sources import files
from barwright.sources.lake import RawLake
from barwright.sources.refined_table import RefinedTable


@dataclass(frozen=True)
class ExpiredFolders:
    """Folders no longer used by readers, relative to the lake and refined table roots."""

    raw: list[str]
    refined: list[str]


def purge_and_rebuild(
    lake: RawLake, table: RefinedTable, cutoff: date | None = None
) -> ExpiredFolders:
    """Expire partitions before ``cutoff`` (by default the oldest month) and rebuild ``table``.

    The whole table is replaced because the earliest remaining averages and deltas depend on
    expired rows. Pass ``cutoff`` to make retries idempotent: the default advances on every call.
    """
    if not files.exists(lake.spark, lake.root):
        raise FileNotFoundError(f"There is no raw lake at {lake.root}")
    cutoff = cutoff or _get_default_cutoff(lake)
    expired = lake.expire_before(cutoff) if cutoff else []
    return ExpiredFolders(raw=expired, refined=publish_lake(lake.read(), table))


def _get_default_cutoff(lake: RawLake) -> date | None:
    return lake.read().select(date_add(last_day(F.min("dt")), 1)).first()[0]
