"""The metric store: five keyed tables, each laid out for its query pattern."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.tables import ConnectorTable, ParquetTable, Table, TableLayout

BY_PATH = TableLayout(
    "metrics_by_path",
    "path string, window_start timestamp, hit_count bigint, byte_total bigint",
    key=("path", "window_start"),
    order=("path", "-window_start"),
    time="window_start",
)
BY_IP = TableLayout(
    "metrics_by_ip",
    "client_ip string, window_start timestamp, request_count bigint",
    key=("client_ip", "window_start"),
    order=("client_ip", "-window_start"),
    time="window_start",
)
BY_STATUS = TableLayout(
    "metrics_by_status",
    "status_class string, window_start timestamp, count bigint",
    key=("status_class", "window_start"),
    order=("status_class", "-window_start"),
    time="window_start",
)
# The count is not part of the key, so an upsert replaces the previous count. Ranks are not stored, because
# updating one count would shift the ranks of unchanged rows.
LEADERBOARD = TableLayout(
    "top_ips_by_window",
    "window_start timestamp, client_ip string, request_count bigint",
    key=("window_start", "client_ip"),
    order=("window_start", "-request_count", "client_ip"),
    time="window_start",
)
ANOMALIES = TableLayout(
    "anomalies",
    "day date, window_start timestamp, metric string, subject string, value bigint, threshold bigint",
    key=("window_start", "metric", "subject"),
    order=("-window_start", "metric", "subject"),
    time="window_start",
)
LAYOUTS = (BY_PATH, BY_IP, BY_STATUS, LEADERBOARD, ANOMALIES)


class MetricTables(NamedTuple):
    """The current rows of the five metric tables."""

    by_path: DataFrame
    by_ip: DataFrame
    by_status: DataFrame
    leaderboard: DataFrame
    anomalies: DataFrame


class MetricStore(NamedTuple):
    by_path: Table
    by_ip: Table
    by_status: Table
    leaderboard: Table
    anomalies: Table

    def read(self) -> MetricTables:
        return MetricTables(*(table.read() for table in self))


def open_store(spark: SparkSession, folder: str) -> MetricStore:
    """Open the Parquet-backed metric store under ``folder``."""
    return MetricStore(*(ParquetTable(spark, folder, layout) for layout in LAYOUTS))


def open_connector_store(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> MetricStore:
    """Open a database-backed metric store through a Spark connector. The database must upsert by primary key."""
    return MetricStore(
        *(ConnectorTable(spark, source_format, layout, options) for layout in LAYOUTS)
    )
