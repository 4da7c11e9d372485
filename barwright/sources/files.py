"""File utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathUsage(NamedTuple):
    """Recursive storage usage of a path, including marker files and the directory itself."""

    bytes: int
    files: int
    folders: int


def join(folder: str, *segments: str) -> str:
    """Join path segments onto a directory path, skipping empty segments."""
    return "/".join(
        [folder.rstrip("/"), *(name.strip("/") for name in segments if name)]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Errors other than "not found" are propagated."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_path_usage(spark: SparkSession, path: str) -> PathUsage:
    """Return the total size, file count and directory count of a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathUsage(
        summary.getLength(), summary.getFileCount(), summary.getDirectoryCount()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    return get_path_usage(spark, path).bytes


def entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map the name of each non-hidden entry to whether it is a directory, sorted by name."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    is_dir_by_name = {
        status.getPath().getName(): status.isDirectory()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: is_dir_by_name[name]
        for name in sorted(is_dir_by_name)
        if not _is_hidden(name)
    }


def find_first_data_file(spark: SparkSession, path: str) -> list[str] | None:
    """Return the relative path segments of the first data file, if any, without a full listing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.getFileStatus(hadoop_path).isFile():
        return []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        segments = (
            None if _is_hidden(name) else find_first_data_file(spark, join(path, name))
        )
        if segments is not None:
            return [name, *segments]
    return None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def find_folders_with_file(
    spark: SparkSession, root: str, name: str, depth: int
) -> list[str]:
    """Return relative paths of directories ``depth`` levels under ``root`` containing ``name``."""
    fs, pattern = get_fs_and_path(spark, join(escape_glob(root), *["*"] * depth, name))
    paths = [status.getPath().toString() for status in fs.globStatus(pattern)]
    return ["/".join(path.split("/")[-depth - 1 : -1]) for path in paths]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
