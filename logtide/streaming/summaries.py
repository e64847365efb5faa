"""Streaming aggregations with fixed-size state per key, upserted into summary tables as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import is_error, all_not_null, total
from logtide.operators.metrics import WATERMARK_TIME, aggregate_by_window
from logtide.operators.sketches import distinct_estimate
from logtide.operators.traffic import error_count_aggs, error_rate
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.tables import ParquetTable, TableLayout
from logtide.streaming.group import StreamGroup
from logtide.streaming.metrics import apply_watermark

ERROR_RATES = TableLayout(
    "sliding_error_rates",
    "window_start timestamp, requests bigint, count_4xx bigint, count_5xx bigint, error_rate double",
    key=("window_start",),
    order=("window_start",),
    time="window_start",
)
AUDIENCE = TableLayout(
    "window_audience",
    "window_start timestamp, requests bigint, clients bigint, paths bigint",
    key=("window_start",),
    order=("window_start",),
    time="window_start",
)
CLIENT_REGISTRY = TableLayout(
    "client_registry",
    "client_ip string, first_seen timestamp, last_seen timestamp, requests bigint, errors bigint, "
    "total_bytes bigint, last_path string",
    key=("client_ip",),
    order=("client_ip",),
)


def start_error_rates(
    group: StreamGroup,
    events: DataFrame,
    folder: str,
    settings: MetricSettings = DEFAULT_SETTINGS,
    span_minutes: int = 60,
) -> None:
    """Maintain request counts and error rates over sliding windows that advance by ``settings.window_minutes``.

    If a lateness limit is set, events with timestamps before 1970 are always treated as late.
    """
    time_col = "event_time" if settings.lateness_minutes is None else WATERMARK_TIME
    sliding_window = F.window(
        time_col, f"{span_minutes} minutes", f"{settings.window_minutes} minutes"
    )
    rates = (
        apply_watermark(events.filter(all_not_null("event_time", "status")), settings)
        .filter(F.col(time_col) == F.col("event_time"))
        .groupBy(sliding_window)
        .agg(*error_count_aggs())
        .withColumns(
            {"window_start": F.col("window.start"), "error_rate": error_rate()}
        )
    )
    _start_upsert_stream(group, rates, folder, ERROR_RATES)


def start_audience(
    group: StreamGroup,
    events: DataFrame,
    folder: str,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Maintain approximate distinct counts per window, to tell traffic surges (many clients) from scans (many paths)."""
    audience = aggregate_by_window(
        apply_watermark(events, settings),
        [],
        F.count("*").alias("requests"),
        distinct_estimate("client_ip").alias("clients"),
        distinct_estimate("path").alias("paths"),
        minutes=settings.window_minutes,
    )
    _start_upsert_stream(group, audience, folder, AUDIENCE)


def start_client_registry(group: StreamGroup, events: DataFrame, folder: str) -> None:
    """Maintain one record per client with its first and last seen times, totals, and most recently requested path."""
    clients = (
        events.filter(all_not_null("client_ip", "event_time"))
        .groupBy("client_ip")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            total("bytes").alias("total_bytes"),
            F.max(F.when(all_not_null("path"), F.struct("event_time", "path")))[
                "path"
            ].alias("last_path"),
        )
    )
    _start_upsert_stream(group, clients, folder, CLIENT_REGISTRY)


def _start_upsert_stream(
    group: StreamGroup, summary: DataFrame, folder: str, layout: TableLayout
) -> None:
    table = ParquetTable(group.spark, folder, layout)
    group.for_each_batch(
        layout.name, summary, lambda batch_df, _: table.upsert(batch_df)
    )
