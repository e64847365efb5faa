"""Jobs that answer the read requests in the archived ``metric_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.folders import materialize, new_folder_path
from logtide.operators import history, ranges, reads, requests
from logtide.operators.reads import IP_SERIES, PATH_SERIES, STATUS_SERIES
from logtide.operators.spikes import build_anomaly_feed
from logtide.plans.metrics import load_metric_store
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import read_events, read_table
from logtide.sources.store import MetricTables, open_store
from logtide.sources.tables import ParquetTable, TableLayout

ANSWERS = TableLayout(
    "answers",
    "request_id bigint, position int, outcome string, subject string, window_start timestamp, "
    "anomaly_metric string, value bigint, threshold bigint, total_bytes bigint, windows_aggregated bigint",
    key=("request_id", "position"),
    order=("request_id", "position"),
)


def write_answers(
    requests_df: DataFrame, tables: MetricTables, output: str
) -> DataFrame:
    """Validate and answer requests from stored metrics, and write the answers under ``output``, ordered by request."""
    validated = materialize(requests.validate_requests(requests_df))
    answers_table = ParquetTable(requests_df.sparkSession, output, ANSWERS)
    answers_table.replace(reads.answer_requests(validated, tables))
    return answers_table.read()


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the metric store from the archived events and answer every request from it."""
    folder = output or new_folder_path(spark, "answers")
    store = open_store(spark, folder)
    load_metric_store(read_events(spark, data_dir), store, settings)
    return write_answers(
        read_table(spark, data_dir, "metric_requests"), store.read(), folder
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first validation error, or its typed arguments if it is valid."""
    return _load_validated_requests(spark, data_dir).drop("metric", "subject")


def path_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits and bytes per window for each path metrics request."""
    return reads.read_series(
        _load_validated_requests(spark, data_dir),
        _load_path_metrics(spark, data_dir),
        PATH_SERIES,
    )


def ip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored request count per window for each client metrics request."""
    return reads.read_series(
        _load_validated_requests(spark, data_dir),
        _load_ip_metrics(spark, data_dir),
        IP_SERIES,
    )


def status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored response count per window for each status class metrics request."""
    return reads.read_series(
        _load_validated_requests(spark, data_dir),
        _load_status_metrics(spark, data_dir),
        STATUS_SERIES,
    )


def path_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hits and bytes for each path metrics request."""
    return reads.read_totals(
        _load_validated_requests(spark, data_dir),
        _load_path_metrics(spark, data_dir),
        PATH_SERIES,
    )


def ip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total request count for each client metrics request."""
    return reads.read_totals(
        _load_validated_requests(spark, data_dir),
        _load_ip_metrics(spark, data_dir),
        IP_SERIES,
    )


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total response count for each status class metrics request."""
    return reads.read_totals(
        _load_validated_requests(spark, data_dir),
        _load_status_metrics(spark, data_dir),
        STATUS_SERIES,
    )


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top clients by request count for each requested window."""
    return reads.read_top_ips(
        _load_validated_requests(spark, data_dir), _load_ip_metrics(spark, data_dir)
    )


def anomalies_for_day(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the anomalies detected in the stored counts for each requested day."""
    anomaly_feed = build_anomaly_feed(
        _load_ip_metrics(spark, data_dir),
        _load_status_metrics(spark, data_dir),
        settings,
    )
    return reads.read_anomalies(_load_validated_requests(spark, data_dir), anomaly_feed)


def widen_empty_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each range request, falling back to whole days and then whole months if it has no data."""
    requested_ranges = reads.get_requested_ranges(
        _load_validated_requests(spark, data_dir), *requests.RANGE_METRICS
    )
    totals = ranges.compute_totals_with_fallback(
        requested_ranges,
        reads.union_series(load_current_tables(spark, data_dir)).drop("total_bytes"),
    )
    return totals.select(
        "request_id",
        "refine_count",
        "from_time",
        "to_time",
        F.col("value").alias("total"),
        "windows_aggregated",
    )


def load_current_tables(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> MetricTables:
    """Reconstruct the current state of the five metric tables from the archived write histories."""
    by_ip = _load_ip_metrics(spark, data_dir)
    by_status = _load_status_metrics(spark, data_dir)
    return MetricTables(
        _load_path_metrics(spark, data_dir),
        by_ip,
        by_status,
        by_ip,
        build_anomaly_feed(by_ip, by_status, settings),
    )


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, data_dir, "metric_requests"))


def _load_path_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_paths(read_table(spark, data_dir, "path_writes"))


def _load_ip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_ips(read_table(spark, data_dir, "ip_writes"))


def _load_status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_statuses(read_table(spark, data_dir, "status_writes"))
