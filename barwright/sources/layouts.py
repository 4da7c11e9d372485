"""Table partition layouts and partition path helpers."""

from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from barwright.sources import files

# Maps each partition column, outermost first, to the SQL expression that computes it.
type Folders = dict[str, str]

# The partition value Spark writes for a null or an empty string.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Matches a character that Spark would have escaped in a partition directory name.
UNESCAPED_CHAR_PATTERN = r"""[\x01-\x1F\x7F"#'*:=?\\{\[\]^]|%(?![0-9A-Fa-f]{2})"""


class PartitionPeriod(StrEnum):
    """The time granularity of a partition."""

    MONTH = "month"
    DAY = "day"
    HOUR = "hour"

    def folders(self, column: str) -> Folders:
        """Return the partition spec for a date or timestamp column at this granularity."""
        pattern = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "hour": "yyyy-MM-dd HH"}[
            self
        ]
        return {self.value: f"substring(CAST({column} AS string), 1, {len(pattern)})"}


class Layout(StrEnum):
    """Partition layouts for the raw lake and refined table. Job results are the same in each."""

    MONTH = "month"
    DAY = "dt"
    DAY_TICKER = "dt/ticker"

    @property
    def folders(self) -> Folders:
        """The partition spec for a table with ``dt`` and ``ticker`` columns."""
        if self is Layout.MONTH:
            return PartitionPeriod.MONTH.folders("dt")
        return {name: name for name in self.value.split("/")}

    def restore_tickers(self, df: DataFrame) -> DataFrame:
        """Restore empty tickers, which Spark reads back from a partition path as null."""
        return df.fillna("", ["ticker"]) if self is Layout.DAY_TICKER else df

    @classmethod
    def found_at(cls, spark: SparkSession, root: str) -> "Layout":
        """Detect the layout of the table at ``root``, defaulting to daily if it has no data."""
        columns = detect_partition_columns(spark, root)
        if columns is None:
            return cls.DAY
        if "/".join(columns) not in cls:
            raise ValueError(f"{root} is not laid out by any of: {', '.join(cls)}")
        return cls("/".join(columns))


def hash_partitioning(column: str, num_shards: int) -> Folders:
    """Return a fixed-size hash partition spec, for tables looked up by key rather than time."""
    return {
        f"shard_of_{num_shards}": f"CAST(pmod(xxhash64({column}), {num_shards}) AS string)"
    }


def partition_value_sql(sql: str) -> str:
    """Return SQL that formats an expression's value as :func:`parse_partition_path` returns it."""
    return f"coalesce(nullif(string({sql}), ''), '{NULL_PARTITION_VALUE}')"


def parse_partition_path(path: str) -> dict[str, str]:
    """The columns and values in a relative path such as ``dt=2025-01-02/ticker=%5EIX``."""
    pairs = (part.partition("=") for part in path.split("/"))
    return {column: unquote(value) for column, _, value in pairs}


def detect_partition_columns(spark: SparkSession, root: str) -> list[str] | None:
    """Return the partition columns under ``root``, or None if it has no data files."""
    path_parts = files.find_first_data_file(spark, root)
    return (
        None
        if path_parts is None
        else [part.partition("=")[0] for part in path_parts[:-1]]
    )
