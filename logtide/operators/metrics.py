"""Aggregations by subject and event-time window, shared by batch and streaming jobs.

Each metric excludes events with a null event time or a null subject. Events are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.addresses import network_prefix
from logtide.functions.events import all_not_null, status_class, total
from logtide.functions.times import window_start
from logtide.relational import with_row_numbers
from logtide.settings import WINDOW_MINUTES

# Watermark column for streams with an allowed-lateness limit.
WATERMARK_TIME = "watermark_time"


def with_windows(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Drop events with a null event time and add the tumbling window's ``window_start``."""
    return events.filter(all_not_null("event_time")).withColumn(
        "window_start", window_start("event_time", minutes)
    )


def aggregate_by_window(
    events: DataFrame,
    subject_cols: list[str],
    *measures: Column,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Aggregate ``measures`` by ``subject_cols`` and ``window_start``."""
    group_keys = [*subject_cols, "window_start"]
    # A stream evicts state for closed windows only if it also groups by a window on its watermarked column.
    watermark_keys = (
        [F.window(WATERMARK_TIME, f"{minutes} minutes")]
        if WATERMARK_TIME in events.columns
        else []
    )
    valid_events = with_windows(
        events.filter(all_not_null("event_time", *subject_cols)), minutes
    )
    return (
        valid_events.groupBy(*group_keys, *watermark_keys).agg(*measures).drop("window")
    )


def metrics_by_path(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Aggregate hits and bytes per exact path and window, across all methods and statuses."""
    hit_count = F.count("*").alias("hit_count")
    byte_total = total("bytes").alias("byte_total")
    return aggregate_by_window(events, ["path"], hit_count, byte_total, minutes=minutes)


def metrics_by_ip(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Count requests per client and window."""
    return aggregate_by_window(
        events, ["client_ip"], F.count("*").alias("request_count"), minutes=minutes
    )


def aggregate_status_metrics(
    events: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Count responses per status class and window."""
    rounded = events.withColumn("status", F.col("status") - F.col("status") % 100)
    counts = aggregate_by_window(
        rounded, ["status"], F.count("*").alias("count"), minutes=minutes
    )
    return counts.select(status_class().alias("status_class"), "window_start", "count")


def rank_clients(ip_metrics: DataFrame) -> DataFrame:
    """Add each client's ``rank`` within its window, by descending request count and then by IP string.

    A DDoS can skew most clients into one window, nearly all with the same count, so the ranking is
    sub-partitioned by request count and network prefix.
    """
    bucket_key = F.struct(
        (-F.col("request_count")).alias("busiest"),
        network_prefix(F.col("client_ip")).alias("network"),
    )
    return with_row_numbers(
        ip_metrics, ["window_start"], bucket_key, ["client_ip"], "rank"
    )
