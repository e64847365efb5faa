"""Batch jobs that compute windowed metrics and the anomaly feed from archived events or log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import is_error, all_not_null, status_class, total
from logtide.functions.times import utc_day, window_start
from logtide.operators import metrics, spikes
from logtide.operators.parsing import REJECT_REASONS, classify_lines
from logtide.relational import union_all
from logtide.session import run_concurrently
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import read_events
from logtide.sources.log_files import read_log_lines
from logtide.sources.store import LAYOUTS, MetricStore, MetricTables
from logtide.sources.tables import ParquetTable, TableLayout, day_partition_filter

REJECTED_LINES = TableLayout(
    "rejected_lines",
    "file_name string, line string, reason string, count bigint",
    key=("file_name", "line"),
)

_COUNT_KEY = ["window_start", "kind", "subject"]

# Each loaded log file's contribution to the counts per subject and window.
FILE_COUNTS = TableLayout(
    "file_counts",
    "file_name string, window_start timestamp, kind string, subject string, count bigint, byte_total bigint",
    key=("file_name", *_COUNT_KEY),
    order=("window_start", "file_name"),
    time="window_start",
)


def metrics_by_path(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate hits and bytes per path and window."""
    return metrics.metrics_by_path(
        read_events(spark, data_dir), settings.window_minutes
    )


def metrics_by_ip(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count requests per client and window."""
    return metrics.metrics_by_ip(read_events(spark, data_dir), settings.window_minutes)


def metrics_by_status(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count responses per status class and window."""
    return metrics.aggregate_status_metrics(
        read_events(spark, data_dir), settings.window_minutes
    )


def top_ips_by_window(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all clients by request count within each window."""
    ranked = metrics.rank_clients(metrics_by_ip(spark, data_dir, settings))
    return ranked.select("window_start", "client_ip", "request_count", "rank")


def ip_spikes(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect client request spikes, e.g. for a blocklist. Reads only the client IP and event time columns."""
    return spikes.detect_ip_spikes(metrics_by_ip(spark, data_dir, settings), settings)


def status_spikes(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect error status spikes. Shuffles only a few rows per window, regardless of client cardinality."""
    errors = read_events(spark, data_dir).filter(is_error())
    return spikes.detect_status_spikes(
        metrics.aggregate_status_metrics(errors, settings.window_minutes), settings
    )


def anomalies(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the windows in which a client or an error class reached its spike threshold."""
    return spikes.find_anomalies(read_events(spark, data_dir), settings)


def load_metric_store(
    events: DataFrame, store: MetricStore, settings: MetricSettings = DEFAULT_SETTINGS
) -> None:
    """Aggregate ``events`` by path, client and status class in one pass, and merge the counts into the five tables.

    New counts replace smaller stored counts for the same subject and window, so the load is idempotent.
    """
    exploded = metrics.with_windows(events, settings.window_minutes).select(
        "*", F.inline(_subject_array())
    )
    counts = (
        exploded.filter(all_not_null("subject"))
        .groupBy(_COUNT_KEY)
        .agg(*_metric_aggs())
    )
    _merge_counts(materialize(counts, split_by="kind"), store, settings)


def backfill(
    spark: SparkSession,
    log_folder: str,
    store: MetricStore,
    records: str,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Backfill the store from a folder of log files, parsing each line once.

    The ``REJECTED_LINES`` and ``FILE_COUNTS`` tables are stored under ``records``. A window's count is the sum over
    all files ever loaded, so late-arriving lines in a later folder add to it. Files are keyed by path: reloading one
    after a failure or an append replaces its previous contribution. A copy at another path is counted again.
    """
    lines = classify_lines(read_log_lines(spark, log_folder))
    is_valid = F.col("reason").isNull()
    rejection_array = F.array(
        F.struct(F.col("reason").alias("kind"), F.col("line").alias("subject"))
    )
    window_col = F.when(
        is_valid, window_start("event_time", settings.window_minutes)
    ).alias("window_start")
    exploded = lines.select(
        "file_name",
        "bytes",
        window_col,
        F.inline(F.when(is_valid, _subject_array()).otherwise(rejection_array)),
    )
    by_file = materialize(
        exploded.groupBy("file_name", *_COUNT_KEY).agg(*_metric_aggs()), split_by="kind"
    )

    is_rejected = F.col("kind").isin(*REJECT_REASONS)
    rejected_lines = by_file.filter(is_rejected).withColumnsRenamed(
        {"subject": "line", "kind": "reason"}
    )
    new_counts = FILE_COUNTS.with_day(by_file.filter(~is_rejected))
    file_counts_table = ParquetTable(spark, records, FILE_COUNTS)
    unchanged_counts = (
        file_counts_table.read()
        .filter(day_partition_filter(new_counts))
        .join(new_counts, list(FILE_COUNTS.key), "left_anti")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "byte_total")]
    counts = (
        new_counts.unionByName(unchanged_counts).groupBy(_COUNT_KEY).agg(*sum_exprs)
    )
    run_concurrently(
        spark,
        lambda: _merge_counts(materialize(counts, split_by="kind"), store, settings),
        lambda: file_counts_table.upsert(new_counts),
        lambda: ParquetTable(spark, records, REJECTED_LINES).merge(rejected_lines),
    )


def _subject_array() -> Column:
    subjects = {
        "path": F.col("path"),
        "client_ip": F.col("client_ip"),
        "status_class": status_class(),
    }
    return F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), value.alias("subject"))
            for kind, value in subjects.items()
        )
    )


def _metric_aggs() -> list[Column]:
    return [F.count("*").alias("count"), total("bytes").alias("byte_total")]


def _merge_counts(
    counts: DataFrame, store: MetricStore, settings: MetricSettings
) -> None:
    """Merge counts into the store, and recompute anomalies for the affected days using the current settings.

    A stored count is never lowered: it may come from a stream whose events ``counts`` only partially covers.
    """
    partition_filter = day_partition_filter(
        counts.select(utc_day("window_start").alias("day"))
    )
    tables = store.read()

    def merge_max_counts(kind: str, existing: DataFrame, *value_cols: str) -> DataFrame:
        key_cols = [kind, "window_start"]
        updates = counts.filter(F.col("kind") == kind).withColumnsRenamed(
            {"subject": kind, "count": value_cols[0]}
        )
        existing = existing.filter(partition_filter)
        if existing.isEmpty():
            return updates
        max_struct = F.max(F.struct(*value_cols)).alias("greatest")
        return (
            union_all([updates, existing])
            .groupBy(key_cols)
            .agg(max_struct)
            .select(*key_cols, "greatest.*")
        )

    by_path = merge_max_counts("path", tables.by_path, "hit_count", "byte_total")
    by_ip = merge_max_counts("client_ip", tables.by_ip, "request_count")
    by_status = merge_max_counts("status_class", tables.by_status, "count")
    active_anomalies = spikes.build_anomaly_feed(by_ip, by_status, settings)
    withdrawn_anomalies = tables.anomalies.filter(partition_filter).join(
        active_anomalies, spikes.ANOMALY_KEY, "left_anti"
    )
    run_concurrently(
        counts.sparkSession,
        lambda: store.by_path.merge(by_path),
        lambda: store.by_ip.merge(by_ip),
        lambda: store.by_status.merge(by_status),
        lambda: store.leaderboard.merge(by_ip),
        lambda: store.anomalies.merge(active_anomalies, delete=withdrawn_anomalies),
    )


def export_store_contents(tables: MetricTables) -> DataFrame:
    """Union all five tables into a common schema for export and comparison, with the leaderboard ranked."""
    combined = _union_tables(
        tables._replace(leaderboard=metrics.rank_clients(tables.leaderboard))
    )
    columns = [
        "table_name",
        "window_start",
        "metric",
        "subject",
        "value",
        "byte_total",
        "rank",
        "threshold",
    ]
    return combined.select(columns).fillna({"metric": ""})


def compute_store_totals(tables: MetricTables) -> DataFrame:
    """Return the row count and the sum of metric values per table and day."""
    grouped = _union_tables(tables).groupBy("table_name", "day")
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("value").alias("value_total")
    )


def _union_tables(tables: MetricTables) -> DataFrame:
    column_mapping = dict.fromkeys(["path", "client_ip", "status_class"], "subject")
    column_mapping |= dict.fromkeys(["hit_count", "request_count", "count"], "value")
    return union_all(
        table.withColumnsRenamed(column_mapping).withColumn(
            "table_name", F.lit(layout.name)
        )
        for table, layout in zip(tables, LAYOUTS)
    )
