"""Per-run working directories on storage that survives executor loss."""

import tempfile
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barwright.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
    return sc.getCheckpointDir()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def generate_run_name() -> str:
    """Generate a unique run name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid4().hex[:8]}"


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_run(df: DataFrame, output_dir: str) -> DataFrame:
    """Write a run's output to a new ``run=<name>`` directory, preserving earlier runs."""
    return write_once(df, files.join(output_dir, f"run={generate_run_name()}"))


class Workspace:
    """A fresh working directory. The library never deletes anything outside a workspace."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self.spark = spark
        self.name = f"{label}_{generate_run_name()}"
        self.root = files.qualify_path(
            spark, files.join(parent or get_checkpoint_dir(spark), self.name)
        )
        files.make_folder(spark, self.root)

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        return files.join(self.root, *parts)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to the workspace and return the stored copy."""
        return write_once(df, self.path(name))

    def remove(self, *parts: str) -> None:
        """Recursively delete a subdirectory, or the whole workspace if no path is given."""
        fs, hadoop_path = files.get_fs_and_path(self.spark, self.path(*parts))
        if not f"{hadoop_path.toString()}/".startswith(f"{self.root}/"):
            raise ValueError(
                f"{hadoop_path.toString()} lies outside the workspace {self.root}"
            )
        fs.delete(hadoop_path, True)
