"""Ingestion run parameters and the settings derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame

from barwright.defaults import KEY_PREFIX, LOOKBACK_DAYS
from barwright.sources import files
from barwright.sources.layouts import Layout


class WriteMode(StrEnum):
    """How a run writes the partitions it has bars for."""

    LOCAL = "local"
    NONE = "none"
    OVERWRITE = "overwrite"
    SKIP_EXISTING = "skip_existing"


@dataclass(frozen=True)
class IngestRequest:
    """Parameters of a single ingestion run.

    Attributes:
        destination: Hadoop URI of the bucket or directory that holds the lake under ``prefix``.
        tickers: Symbols as a list or a one-column DataFrame; None selects all delivered symbols.
        start: First trading day to include; None means unbounded.
        end: Last trading day to include; None means unbounded.
        overwrite: Overwrite existing partitions instead of skipping them.
        dry_run: Write nothing to ``destination``.
        prefix: Path of the lake relative to ``destination``.
        local_output: Path of a scratch lake to use instead of ``destination``; always overwrites.
        layout: Partition layout for a new lake; an existing lake keeps its layout.
        report_path: Directory for the report of symbols and frames that produced no bars.
        log_path: Directory for the log of created, replaced and skipped partitions.
        messages_path: Directory for upload notifications about the partitions written.
    """

    destination: str | None = None
    tickers: Sequence[str] | DataFrame | None = None
    start: date | None = None
    end: date | None = None
    overwrite: bool = False
    dry_run: bool = False
    prefix: str = KEY_PREFIX
    local_output: str | None = None
    layout: Layout | None = None
    report_path: str | None = None
    log_path: str | None = None
    messages_path: str | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"The start {self.start} is after the end {self.end}")

    @property
    def write_mode(self) -> WriteMode:
        """The effective write mode.

        ``local_output`` is written even in a dry run. With no output path, nothing is written.
        """
        if self.local_output:
            return WriteMode.LOCAL
        if self.dry_run or not self.destination:
            return WriteMode.NONE
        return WriteMode.OVERWRITE if self.overwrite else WriteMode.SKIP_EXISTING

    @property
    def lake_path(self) -> str | None:
        """The path of the lake that the run writes to, or would write to in a dry run."""
        if self.local_output:
            return self.local_output
        return files.join(self.destination, self.prefix) if self.destination else None


def resolve_date_range(
    start: date | None = None, end: date | None = None, today: date | None = None
) -> tuple[date, date]:
    """Return an inclusive date range, defaulting to a week ago through today (UTC)."""
    today = today or datetime.now(UTC).date()
    return start or today - timedelta(days=LOOKBACK_DAYS), end or today


def build_scheduled_request(
    watchlist: Sequence[str] | DataFrame,
    destination: str | None,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
    prefix: str = KEY_PREFIX,
    layout: Layout | None = None,
    report_path: str | None = None,
) -> IngestRequest:
    """Build the daily request, which overwrites the watchlist's last week to pick up revisions.

    The layout defaults to one partition per day and ticker.
    """
    if not destination:
        raise ValueError("A scheduled run needs a destination")
    return IngestRequest(
        destination,
        watchlist,
        *resolve_date_range(start, end, today),
        overwrite=True,
        prefix=prefix,
        layout=layout or Layout.DAY_TICKER,
        report_path=report_path,
    )
