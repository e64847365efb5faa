"""Replay an archived table as a stream, either file by file or in batches that preserve arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from logtide.functions.times import utc_midnight, utc_week
from logtide.sources.archive import read_table, table_path

MICRO_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str, *columns: str
) -> DataFrame:
    """Stream an archived table as several micro-batches, in no particular order.

    The table's files are streamed directly. If there are too few, it is first repartitioned into ``staging_dir``.
    """
    rows = read_table(spark, data_dir, name).select(*columns or "*")
    folder = table_path(data_dir, name)
    num_files = len(rows.inputFiles())
    if num_files < MICRO_BATCHES:
        num_files = MICRO_BATCHES * max(1, spark.sparkContext.defaultParallelism // 2)
        folder = staging_dir
        rows.repartitionByRange(num_files, "received_at").write.parquet(staging_dir)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(num_files // MICRO_BATCHES, MAX_FILES_PER_BATCH)
    )
    return reader.schema(rows.schema).parquet(folder)


def split_into_equal_ranges(
    rows: DataFrame, count: int = MICRO_BATCHES, by: str = "received_at"
) -> list[DataFrame]:
    """Split ``rows`` into ``count`` equal-width ranges of a timestamp or integer column, in ascending order."""
    is_timestamp = isinstance(rows.schema[by].dataType, TimestampType)
    numeric_col = F.unix_micros(by) if is_timestamp else F.col(by)
    min_value, max_value = rows.agg(
        F.zeroifnull(F.min(numeric_col)), F.zeroifnull(F.max(numeric_col))
    ).first()
    boundaries = [
        F.lit(min_value + (max_value - min_value) * index // count)
        for index in range(1, count)
    ]
    return split_at(
        rows,
        by,
        [
            F.timestamp_micros(boundary) if is_timestamp else boundary
            for boundary in boundaries
        ],
    )


def split_by_arrival_week(rows: DataFrame) -> dict[str, DataFrame]:
    """Split ``rows`` by UTC arrival week, oldest first, keyed by the date of each week's Monday."""
    weeks = rows.select(utc_week("received_at").alias("monday")).distinct()
    week_starts = sorted(
        weeks.select(
            F.unix_micros(utc_midnight("monday")), F.col("monday").cast("string")
        ).collect()
    )
    boundaries = [F.timestamp_micros(F.lit(start)) for start, _ in week_starts[1:]]
    return dict(
        zip(
            (date_str for _, date_str in week_starts),
            split_at(rows, "received_at", boundaries),
        )
    )


def split_at(rows: DataFrame, by: str, boundaries: list[Column]) -> list[DataFrame]:
    """Split ``rows`` into half-open ranges at ``boundaries``. The first and last ranges are unbounded.

    The filters are pushed down to the scan, so each split reads only its own range of a table sorted on ``by``.
    """
    predicates = [
        F.lit(False),
        *(F.col(by) < boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        rows.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def stream_batches(
    batches: Iterable[DataFrame], staging_dir: str
) -> Iterator[DataFrame]:
    """Append each batch to a new ``staging_dir``, yielding a stream over the directory after each write.

    The caller must let its query catch up before requesting the next batch. Each batch then forms exactly one
    micro-batch regardless of its file count, even on storage without atomic multi-file commits.
    """
    for index, batch in enumerate(batches):
        batch.write.mode("append" if index else "errorifexists").parquet(staging_dir)
        yield batch.sparkSession.readStream.schema(batch.schema).parquet(staging_dir)
