"""Readers for web server log files: Latin-1 text, plain or compressed, one request per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_ENCODING = "ISO-8859-1"


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under ``folder`` into ``file_name`` and ``line`` columns."""
    return _decode_lines(spark.read.text(folder, recursiveFileLookup=True))


def stream_log_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the log lines under ``folder``. Each file is read once, so it must be complete when it appears."""
    # By default Spark ignores files more than a week older than the newest one, which could skip restored logs.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _decode_lines(reader.text(folder, recursiveFileLookup=True))


def _decode_lines(raw_lines: DataFrame) -> DataFrame:
    # The text source passes bytes through unchanged regardless of its encoding option.
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.decode(F.col("value").cast("binary"), LOG_ENCODING).alias("line"),
    )
