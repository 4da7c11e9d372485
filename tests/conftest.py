"""Shared pytest fixtures for the local SparkSession and input tables."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from barwright.operators import salting
from barwright.session import build_session
from barwright.sources.layouts import Layout
from barwright.sources.refined_table import RefinedTable
from barwright.sources.tables import TABLE_SCHEMAS
from tests.odd_market import write_edge_case_tables
from tests.rows import assign_bar_ids, write_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_market", "odd_market"])
def market(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_on(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a helper that writes rows as input tables and runs a query with any extra args."""

    def run_query(
        query: Callable[..., DataFrame], *args: object, **tables: list[dict]
    ) -> DataFrame:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            write_parquet_file(
                data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], assign_bar_ids(rows)
            )
        return query(spark, str(data_dir), *args)

    return run_query


@pytest.fixture(params=list(Layout), ids=lambda layout: layout.name.lower())
def layout(request: pytest.FixtureRequest) -> Layout:
    """Parametrize a test over all partition layouts."""
    return request.param


@pytest.fixture
def database() -> str:
    """Return a catalog database name unique to this test."""
    return f"test_{uuid4().hex}"


@pytest.fixture
def open_refined(
    spark: SparkSession, tmp_path: Path, database: str
) -> Callable[..., RefinedTable]:
    """Return a factory that reopens this test's refined table, simulating a new run."""
    return partial(RefinedTable, spark, str(tmp_path / "refined"), database, "bars")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a Spark config setter and restore the original values on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure: Callable[[str, str], None]) -> int:
    """Disable AQE coalescing to mimic large shuffles, and return the shuffle partition count."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "9")
    return 9


@pytest.fixture
def small_tasks(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force salted joins by lowering the hot-key threshold and disabling auto-broadcast."""
    monkeypatch.setattr(salting, "MAX_GROUP_ROWS", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
