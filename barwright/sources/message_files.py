"""Readers for object store upload notifications, delivered as one JSON document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from barwright.defaults import FILES_PER_BATCH
from barwright.functions import clock

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as ``upload_notifications`` rows."""
    return _to_notifications(
        spark.read.options(**_WHOLE_FILE_OPTIONS).format("text").load(path)
    )


def stream_message_files(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream message files as they arrive, with the same schema as :func:`read_message_files`."""
    reader = spark.readStream.options(
        **_WHOLE_FILE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _to_notifications(reader.format("text").load(path))


def _to_notifications(documents: DataFrame) -> DataFrame:
    """Convert whole-file documents to notification rows.

    The message ID hashes the file's path and modification time, which is also the send time.
    """
    return documents.select(
        xxhash64("_metadata.file_path", clock.file_modification_time()).alias(
            "message_id"
        ),
        clock.file_modification_time().alias("sent_at"),
        col("value").alias("payload"),
    )
