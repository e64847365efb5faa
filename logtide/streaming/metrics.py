"""Streaming job that incrementally updates the metric store.

Counts are held in Spark's state store, so a window spanning multiple micro-batches is stored with its cumulative count.
Each micro-batch upserts the counts it changed, overwriting the stored values, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import has_plausible_time, all_not_null
from logtide.functions.times import EPOCH, timestamp_literal, utc_day, window_start
from logtide.operators.messages import decode_messages
from logtide.operators.metrics import (
    WATERMARK_TIME,
    metrics_by_ip,
    metrics_by_path,
    aggregate_status_metrics,
)
from logtide.operators.spikes import detect_ip_spikes, detect_status_spikes
from logtide.relational import cached
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.store import MetricStore
from logtide.sources.tables import Table
from logtide.streaming.group import StreamGroup

SET_ASIDE = "set_aside_events"
CLOSED_WINDOW_SCHEMA = (
    "status_class string, window_start timestamp, count bigint, day date"
)


def start_metric_store(
    group: StreamGroup,
    messages: DataFrame,
    store: MetricStore,
    quarantine: str,
    settings: MetricSettings = DEFAULT_SETTINGS,
    staging: str | None = None,
) -> None:
    """Start the path, client and status metric queries on a stream of messages.

    If a lateness limit is set, events with a null or far-future timestamp go to a table under ``quarantine``.

    Each query decodes the messages independently. In catch-up mode, pass a ``staging`` folder to decode the backlog
    once for all queries. That folder must be retained as long as the checkpoints.
    """
    events = decode_messages(messages)
    if staging and settings.lateness_minutes is None:
        events = group.stage(
            "decoded",
            events.select("event_time", "path", "bytes", "client_ip", "status"),
            staging,
        )
    start_path_metrics(group, events, store, settings)
    start_ip_metrics(group, events, store, settings)
    start_status_metrics(group, events, store, settings)
    if settings.lateness_minutes is not None:
        start_quarantine(group, events, quarantine)


def start_path_metrics(
    group: StreamGroup,
    events: DataFrame,
    store: MetricStore,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Start a query that upserts hits and bytes per path and window."""
    counts = metrics_by_path(
        apply_watermark(events, settings, "path"), settings.window_minutes
    )
    group.for_each_batch(
        "by_path", counts, lambda batch_df, _: store.by_path.upsert(batch_df)
    )


def start_ip_metrics(
    group: StreamGroup,
    events: DataFrame,
    store: MetricStore,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Start a single query that upserts the client time series, leaderboard and client spikes."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            store.by_ip.upsert(batch_df)
            store.leaderboard.upsert(batch_df)
            _upsert_if_nonempty(store.anomalies, detect_ip_spikes(batch_df, settings))

    counts = metrics_by_ip(
        apply_watermark(events, settings, "client_ip"), settings.window_minutes
    )
    group.for_each_batch("by_ip", counts, upsert_batch)


def start_status_metrics(
    group: StreamGroup,
    events: DataFrame,
    store: MetricStore,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Start a single query that upserts the status time series and error spikes."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            store.by_status.upsert(batch_df)
            _upsert_if_nonempty(
                store.anomalies, detect_status_spikes(batch_df, settings)
            )

    counts = aggregate_status_metrics(
        apply_watermark(events, settings, "status"), settings.window_minutes
    )
    group.for_each_batch("by_status", counts, upsert_batch)


def start_closed_windows(
    group: StreamGroup,
    events: DataFrame,
    folder: str,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Emit each status window once, when the watermark closes it, for append-only consumers."""
    if settings.lateness_minutes is None:
        raise ValueError("windows only close under a lateness limit")
    counts = aggregate_status_metrics(
        apply_watermark(events, settings, "status"), settings.window_minutes
    )
    group.append_by_day(
        "closed_windows", counts.withColumn("day", utc_day("window_start")), folder
    )


def start_quarantine(
    group: StreamGroup,
    events: DataFrame,
    folder: str,
    *required_cols: str,
    **extra_conditions: Column,
) -> None:
    """Append the events ``apply_watermark`` rejects to a table under ``folder``, partitioned by arrival date.

    The group's counters track admitted events, quarantined events, and events matching each of ``extra_conditions``.
    """
    is_valid = _is_valid_event(required_cols)
    conditions = {"admitted": is_valid, "set_aside": ~is_valid, **extra_conditions}
    count_aggs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    invalid_events = events.observe("quarantine", *count_aggs).filter(~is_valid)
    group.append_by_day(
        "quarantine",
        invalid_events.withColumn("day", utc_day("received_at")),
        f"{folder}/{SET_ASIDE}",
    )


def apply_watermark(
    events: DataFrame, settings: MetricSettings, *required_cols: str
) -> DataFrame:
    """Apply the lateness limit, if set, as a watermark so that windows close and their state is evicted.

    A single far-future timestamp would close every window, so such events are filtered out first, along with
    those that have a null in any of ``required_cols``.
    """
    if settings.lateness_minutes is None:
        return events
    valid_events = events.filter(_is_valid_event(required_cols)).withColumn(
        WATERMARK_TIME, _watermark_time()
    )
    return valid_events.withWatermark(
        WATERMARK_TIME, f"{settings.lateness_minutes} minutes"
    )


def is_late(watermark: Column, settings: MetricSettings, *required_cols: str) -> Column:
    """Return a predicate matching valid events whose window ends at or before ``watermark``."""
    return _is_valid_event(required_cols) & (
        _watermark_time() < window_start(watermark, settings.window_minutes)
    )


def _watermark_time() -> Column:
    # Spark's initial watermark is the epoch, so clamp earlier timestamps or they would be late from the start.
    return F.greatest("event_time", timestamp_literal(EPOCH))


def _is_valid_event(required_cols: tuple[str, ...]) -> Column:
    return all_not_null("event_time", *required_cols) & has_plausible_time()


def _upsert_if_nonempty(table: Table, rows: DataFrame) -> None:
    if not rows.isEmpty():
        table.upsert(rows)
