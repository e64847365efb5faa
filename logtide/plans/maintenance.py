"""Jobs that load, repair, audit, compact and downsample stored metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.folders import materialize, new_folder_path
from logtide.functions.times import utc_day
from logtide.operators import history
from logtide.operators.metrics import metrics_by_ip, metrics_by_path, rank_clients
from logtide.plans.reads import load_current_tables
from logtide.relational import cached, union_all
from logtide.session import run_concurrently
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import read_events, read_table
from logtide.sources.replay import split_into_equal_ranges, split_by_arrival_week
from logtide.sources.store import ANOMALIES, BY_IP, BY_PATH, BY_STATUS, LEADERBOARD
from logtide.sources.tables import ParquetTable, TableLayout, day_partition_filter

VERSIONED_PATHS = replace(
    BY_PATH, schema=f"{BY_PATH.schema}, batch_id bigint", version="batch_id"
)
RANKED_LEADERBOARD = replace(
    LEADERBOARD, schema=f"{LEADERBOARD.schema}, rank int, stale_counts bigint"
)
LOADED_IPS = replace(BY_IP, schema=f"{BY_IP.schema}, first_load date, last_load date")
WITHDRAWN_ANOMALIES = replace(
    ANOMALIES,
    name="withdrawn_anomalies",
    schema=f"{ANOMALIES.schema}, peak_value bigint, first_batch_id bigint",
)
DOWNSAMPLED_PATHS = TableLayout(
    "downsampled_path_metrics",
    "path string, period_start timestamp, grain string, hit_count bigint, byte_total bigint, "
    "windows_aggregated bigint",
    key=("path", "period_start"),
    order=("path", "-period_start"),
    time="period_start",
)


def upsert_path_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the path write history in several loads, keeping the row with the highest ``batch_id`` per key."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "store"), VERSIONED_PATHS
    )
    writes = read_table(spark, data_dir, "path_writes").fillna({"byte_total": 0})
    for updates in split_into_equal_ranges(writes, loads, by="batch_id"):
        table.upsert(updates)
    return table.read().drop("day")


def rebuild_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the leaderboard from the client write history, excluding superseded counts."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "store"), RANKED_LEADERBOARD
    )
    table.replace(
        rank_clients(
            history.with_stale_counts(read_table(spark, data_dir, "ip_writes"))
        )
    )
    return table.read().drop("day")


def compact_metric_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the three write histories to the latest row per key, and return daily compaction statistics."""
    folder = output or new_folder_path(spark, "store")

    def compact(
        layout: TableLayout,
        source: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        count_col: str,
    ) -> DataFrame:
        writes = read_table(spark, data_dir, source)
        table = ParquetTable(spark, folder, layout)
        table.replace(deduplicate(writes))
        grouped_by_day = table.read().groupBy("day")
        compacted_stats = grouped_by_day.agg(
            F.count("*").alias("current_rows"),
            F.count_distinct(layout.key[0]).alias("subjects"),
            F.sum(count_col).alias("value_total"),
        )
        write_counts = writes.groupBy(utc_day("window_start").alias("day")).agg(
            F.count("*").alias("writes")
        )
        return write_counts.join(compacted_stats, "day").select(
            F.lit(layout.name).alias("table_name"), "*"
        )

    reports = run_concurrently(
        spark,
        partial(compact, BY_PATH, "path_writes", history.current_paths, "hit_count"),
        partial(compact, BY_IP, "ip_writes", history.current_ips, "request_count"),
        partial(compact, BY_STATUS, "status_writes", history.current_statuses, "count"),
    )
    return union_all(reports)


def merge_recount(table: ParquetTable, updates: DataFrame) -> DataFrame:
    """Merge recomputed rows into a table, and return all of its rows with the merge outcome in ``action``."""
    key_cols = list(table.layout.key)
    existing_keys = table.read().select(*key_cols, F.lit("replaced").alias("action"))
    updates = materialize(updates)
    table.merge(updates)
    actions = (
        updates.select(key_cols)
        .join(existing_keys, key_cols, "left")
        .fillna({"action": "inserted"})
    )
    return (
        table.read()
        .drop("day")
        .join(actions, key_cols, "left")
        .fillna({"action": "kept"})
    )


def merge_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute path metrics from the archived events and merge them into the store, preserving older history."""
    table = ParquetTable(spark, output or new_folder_path(spark, "store"), BY_PATH)
    table.replace(history.current_paths(read_table(spark, data_dir, "path_writes")))
    return merge_recount(table, metrics_by_path(read_events(spark, data_dir)))


def apply_incremental_load(
    table: ParquetTable, new_events: DataFrame, load_date: str
) -> None:
    """Add new events to the stored client metrics, unless the load for ``load_date`` has already been applied.

    The write is labelled with the load date, so the counts and the record of the load are committed atomically.
    """
    label = f"load-{load_date}"
    if table.has_write(label):
        return
    load_date_col = F.lit(load_date).cast("date")
    with cached(table.layout.with_day(metrics_by_ip(new_events))) as counts:
        existing = table.read().filter(day_partition_filter(counts))
        combined = existing.unionByName(
            counts.withColumns(
                {"first_load": load_date_col, "last_load": load_date_col}
            )
        )
        totals = combined.groupBy(*table.layout.key).agg(
            F.sum("request_count").alias("request_count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        table.replace_days(totals, label)


def incremental_metric_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load client metrics incrementally by arrival week, then repeat the last load to simulate a retry."""
    table = ParquetTable(spark, output or new_folder_path(spark, "store"), LOADED_IPS)
    loads = list(split_by_arrival_week(read_events(spark, data_dir)).items())
    for week_start, new_events in loads + loads[-1:]:
        apply_incremental_load(table, new_events, week_start)
    return table.read().drop("day")


def refresh_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the anomaly table from the current counts, and write withdrawn anomalies to a separate table."""
    folder = output or new_folder_path(spark, "store")
    ip_writes, status_writes = (
        read_table(spark, data_dir, name) for name in ("ip_writes", "status_writes")
    )
    anomalies_df = materialize(
        history.reconcile_flags(ip_writes, status_writes, settings)
    )
    is_active = F.col("state") == "active"
    run_concurrently(
        spark,
        lambda: ParquetTable(spark, folder, ANOMALIES).replace(
            anomalies_df.filter(is_active)
        ),
        lambda: ParquetTable(spark, folder, WITHDRAWN_ANOMALIES).replace(
            anomalies_df.filter(~is_active)
        ),
    )
    return anomalies_df


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored client metrics against the archived events, returning missing, extra and mismatched windows."""
    stored_counts = history.current_ips(read_table(spark, data_dir, "ip_writes"))
    return history.find_count_mismatches(
        stored_counts, metrics_by_ip(read_events(spark, data_dir))
    )


def audit_branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the path, client and status branch totals to detect lag or data loss without reading raw events."""
    tables = load_current_tables(spark, data_dir)
    return history.detect_branch_faults(tables.by_path, tables.by_ip, tables.by_status)


def downsample_old_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the path metrics with older windows rolled up to daily grain, preserving all totals."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "store"), DOWNSAMPLED_PATHS
    )
    table.replace(
        history.downsample(
            history.current_paths(read_table(spark, data_dir, "path_writes"))
        )
    )
    return table.read().drop("day")
