"""The raw lake: typed bars partitioned by date (``dt``) and symbol slug (``ticker``)."""

import logging
import re
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from barwright.functions.cells import leading_date
from barwright.functions.identity import make_bar_id
from barwright.operators.joins import ValueFilter, semi_join
from barwright.schemas import LAKE_SCHEMA, to_ddl, no_rows
from barwright.sources import files
from barwright.sources.folder_table import (
    MAX_ROWS_PER_FILE,
    TOMBSTONE_COLUMN,
    PartitionedTable,
    is_tombstone,
)
from barwright.sources.footers import group_files_by_column_type
from barwright.sources.layouts import UNESCAPED_CHAR_PATTERN, Layout

# Maximum number of slugs to look up by partition glob. Above this, listing the lake is faster.
MAX_SLUG_LOOKUPS = 16

_RETENTION_MARKERS = "_retained_from"
_OTHER_DATE_TYPES = ("string", "timestamp", "timestamp_ntz")
_DATE_TYPE_MISMATCH = re.compile(
    r"PARQUET_COLUMN_DATA_TYPE_MISMATCH.*\[trade_date\]", re.I
)

log = logging.getLogger(__name__)


class RawLake(PartitionedTable):
    """A writable raw lake. If ``layout`` is omitted, the existing layout is detected.

    Files are sorted by ticker, so ticker filters skip row groups in every layout. Writes to
    expired dates are rejected because readers would never see them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.layout = Layout(layout or Layout.found_at(spark, root))
        key = ("ticker", "dt")
        super().__init__(
            spark, root, LAKE_SCHEMA, key, self.layout.folders, max_rows_per_file
        )

    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        """Read the dates ``start`` to ``end`` inclusive, without listing other partitions."""
        start_dt = (start or date.min).isoformat()
        end_dt = (end or date.max).isoformat()
        return _filter_by_partition_date(
            self.read_periods(start_dt, end_dt), start, end
        )

    def admitted(self, bars: DataFrame) -> DataFrame:
        """Return the bars within retention, logging a warning with the count of any expired."""
        if count := self.expired(bars).count():
            log.warning(
                "%d rows are not landed: their days have expired in %s",
                count,
                self.root,
            )
        return _filter_by_partition_date(
            bars, _retained_from(self.spark, self.root), None
        )

    def expired(self, bars: DataFrame) -> DataFrame:
        """Return the bars dated before the retention cutoff set by :meth:`expire_before`."""
        cutoff = _retained_from(self.spark, self.root)
        return bars.filter(col("dt") < cutoff.isoformat()) if cutoff else bars.limit(0)

    def add_missing(
        self, df: DataFrame, read_existing: Callable[[], DataFrame] | None = None
    ) -> None:
        self._refuse_expired(df)
        super().add_missing(df, read_existing)

    def overwrite_folders(self, df: DataFrame) -> None:
        self._refuse_expired(df)
        self._refuse_unescaped(df)
        super().overwrite_folders(df)

    def rewrite_folders(self, df: DataFrame) -> None:
        self._refuse_unescaped(df)
        super().rewrite_folders(df)

    def upsert(self, df: DataFrame) -> None:
        self._refuse_expired(df)
        self._refuse_unescaped(df)
        super().upsert(df)

    def replace_partitions(self, bars: DataFrame) -> None:
        """Replace only the (date, ticker) partitions present in ``bars``."""
        if self.layout is Layout.DAY_TICKER:
            self.overwrite_folders(bars)
        else:
            self.upsert(bars)

    def expire_before(self, cutoff: date) -> list[str]:
        """Logically delete all rows dated before ``cutoff``, immediately and irreversibly.

        Returns the names of fully expired partition directories. No files are deleted; physical
        cleanup is left to the storage owner.
        """
        self.finish_pending()
        cutoff_dt = cutoff.isoformat()
        files.touch(self.spark, files.join(self.root, _RETENTION_MARKERS, cutoff_dt))
        periods = self._outer_folders()
        return [
            name
            for name, period in periods.items()
            if period < cutoff_dt[: len(period)]
        ]

    def _refuse_expired(self, df: DataFrame) -> None:
        if _retained_from(self.spark, self.root) and (bar := self.expired(df).first()):
            raise ValueError(
                f"{bar.dt} has expired in {self.root} and cannot be written"
            )

    def _refuse_unescaped(self, df: DataFrame) -> None:
        """Raise if a target partition already exists under an unescaped directory name.

        Spark would write ``ticker=A%3DB`` next to another tool's ``ticker=A=B``, not replace it.
        """
        if self.layout is not Layout.DAY_TICKER or not self.has_files():
            return
        special_char_df = df.filter(col("ticker").rlike(UNESCAPED_CHAR_PATTERN))
        days = special_char_df.agg(collect_set(self._outer_value())).first()[0]
        partition_dirs = [
            name for name, day in self._outer_folders().items() if day in days
        ]
        if not partition_dirs:
            return
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.root
        )
        existing_df = reader.parquet(
            *(files.join(self.root, name) for name in partition_dirs)
        )
        uri_ticker = regexp_extract(
            "_metadata.file_path", r"/ticker=([^/]*)/[^/]*\z", 1
        )
        dir_ticker = url_decode(replace(uri_ticker, lit("+"), lit("%2B")))
        unescaped_df = existing_df.filter(
            col("ticker").rlike(UNESCAPED_CHAR_PATTERN)
            & dir_ticker.rlike(UNESCAPED_CHAR_PATTERN)
        )
        if bar := semi_join(
            unescaped_df.select(*self.key), special_char_df, self.key
        ).first():
            raise ValueError(
                f"{self.root}/dt={bar.dt}/ticker={bar.ticker} is not named as Spark would name it "
                "and cannot be replaced; copy the lake with the compact command first"
            )

    def _scan(self, outer_values: Collection[str] | None = None) -> DataFrame:
        df = self.layout.restore_tickers(super()._scan(outer_values))
        return _filter_by_partition_date(
            df, _retained_from(self.spark, self.root), None
        )


def read_lake(
    spark: SparkSession, path: str, slugs: ValueFilter | None = None
) -> DataFrame:
    """Read a raw lake of any layout with the declared schema, optionally filtered by slug.

    Legacy lakes are supported: dates may be strings or timestamps, a missing symbol falls back to
    the slug, and a missing ``bar_id`` is derived from the row's position in its file. A directory
    with no data files yields an empty DataFrame. Raises if the path does not exist or the data
    lacks a ticker column or ``trade_date``.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no raw lake at {path}")
    path_parts = files.find_first_data_file(spark, path)
    if path_parts is None:
        return no_rows(spark, LAKE_SCHEMA)
    partition_cols = _parse_partition_columns(path_parts)
    patterns = (
        _build_slug_globs(spark, path, slugs)
        if partition_cols == ["dt", "ticker"]
        else []
    )
    df = _read_with_sample_schema(
        spark, path, files.join(path, *path_parts), partition_cols, patterns
    )
    return slugs.filter(df, "ticker") if slugs else df


def run_on_lake[T](spark: SparkSession, path: str, job: Callable[[DataFrame], T]) -> T:
    """Run an idempotent job on the whole lake, even if its files mix ``trade_date`` types.

    Column types are stored only in Parquet footers, and reading them all costs an extra scan. The
    type is therefore inferred from the first file. On a mismatch, the files are read in groups by
    type and the job is retried on their union.
    """
    try:
        return job(read_lake(spark, path))
    except (Py4JJavaError, PySparkException) as error:
        if not _DATE_TYPE_MISMATCH.search(str(error)):
            raise
    log.warning(
        "%s mixes types of trade_date and is read again; compact it to avoid this", path
    )
    partition_cols = _parse_partition_columns(files.find_first_data_file(spark, path))
    parsed_date = leading_date(col("trade_date").cast("string"))
    dfs = []
    for file_group in group_files_by_column_type(spark, path, "trade_date"):
        patterns = [files.escape_glob(file) for file in file_group]
        df = _read_with_sample_schema(
            spark, path, patterns[0], partition_cols, patterns
        )
        dfs.append(df.withColumn("trade_date", parsed_date))
    return job(reduce(DataFrame.unionByName, dfs))


def _parse_partition_columns(path_parts: list[str]) -> list[str]:
    return [part.partition("=")[0] for part in path_parts[:-1]]


def _read_with_sample_schema(
    spark: SparkSession,
    path: str,
    sample_file: str,
    partition_cols: list[str],
    patterns: list[str],
) -> DataFrame:
    """Read files matching ``patterns`` (all files if empty) with ``sample_file``'s date type."""
    file_dtypes = spark.read.parquet(sample_file).dtypes
    date_type = {name.lower(): dtype for name, dtype in file_dtypes}.get("trade_date")
    schema = (
        {**LAKE_SCHEMA, "trade_date": date_type}
        if date_type in _OTHER_DATE_TYPES
        else LAKE_SCHEMA
    )
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    reader = reader.schema(to_ddl({**schema, TOMBSTONE_COLUMN: "boolean"}))
    df = (
        reader.option("basePath", path).parquet(*patterns)
        if patterns
        else reader.parquet(path)
    )

    schema_error = check_required_columns(
        [*(name for name, _ in file_dtypes), *partition_cols]
    )
    if schema_error and not df.isEmpty():
        raise ValueError(schema_error)

    fallback_bar_id = make_bar_id(
        F.hash("_metadata.file_path"), col("_metadata.row_index")
    )
    fallbacks = {
        "ticker_symbol": coalesce("ticker_symbol", "ticker"),
        "bar_id": coalesce("bar_id", fallback_bar_id),
    }
    df = _filter_by_partition_date(
        df.filter(~is_tombstone()), _retained_from(spark, path), None
    )
    df = df.withColumns(fallbacks).select(*schema)
    return Layout.DAY_TICKER.restore_tickers(df) if "ticker" in partition_cols else df


def check_required_columns(columns: Iterable[str]) -> str | None:
    """Return an error message if a column required for refining is missing, otherwise None."""
    available = sorted(set(columns))
    lowercase_names = {name.lower() for name in available}
    for accepted in (("ticker_symbol", "ticker"), ("trade_date",)):
        if lowercase_names.isdisjoint(accepted):
            return f"Raw bars need {' or '.join(accepted)}; they have: {', '.join(available)}"
    return None


def _build_slug_globs(
    spark: SparkSession, root: str, slugs: ValueFilter | None
) -> list[str]:
    """Build partition globs for a small set of slugs, matching escaped and unescaped names."""
    literals = slugs and slugs.literals
    if not literals or len(literals) > MAX_SLUG_LOOKUPS:
        return []
    slug_globs = {re.sub(r"[^\w-]+|^$", "*", slug, flags=re.ASCII) for slug in literals}
    if any("*" in slug_glob for slug_glob in slug_globs):
        slug_globs = {"{" + ",".join(sorted(slug_globs)) + "}"}
    patterns = (
        files.join(files.escape_glob(root), "dt=*", f"ticker={name}")
        for name in slug_globs
    )
    return [pattern for pattern in patterns if files.has_glob_match(spark, pattern)]


def _retained_from(spark: SparkSession, root: str) -> date | None:
    markers = files.entries(spark, files.join(root, _RETENTION_MARKERS))
    return date.fromisoformat(max(markers)) if markers else None


def _filter_by_partition_date(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    if start is None and end is None:
        return df
    start_dt = (start or date.min).isoformat()
    end_dt = (end or date.max).isoformat()
    if "month" in df.columns:
        df = df.filter(col("month").between(start_dt[:7], end_dt[:7]))
    return df.filter(col("dt").between(start_dt, end_dt))
