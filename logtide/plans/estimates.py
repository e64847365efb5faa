"""Approximate reports over the archived events, for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.folders import new_folder_path
from logtide.operators import sketches
from logtide.sources.archive import read_events
from logtide.sources.tables import ParquetTable, TableLayout

DAILY_CLIENTS = TableLayout(
    "daily_client_sketches", "day date, requests bigint, clients binary", key=("day",)
)


def approx_path_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and estimate distinct clients per path and day."""
    return sketches.estimate_path_visitors(read_events(spark, data_dir))


def approx_rolling_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a client sketch per day, then use the sketches to estimate daily, weekly and monthly active clients."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "sketches"), DAILY_CLIENTS
    )
    table.merge(sketches.build_daily_client_sketches(read_events(spark, data_dir)))
    return sketches.estimate_rolling_clients(table.read())


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day and status class."""
    return sketches.estimate_size_percentiles(read_events(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients that make at least 1% of a day's requests, with estimated counts."""
    return sketches.find_heavy_hitters(read_events(spark, data_dir))


def approx_section_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap for each pair of the 20 busiest sections."""
    return sketches.estimate_section_overlap(read_events(spark, data_dir))
