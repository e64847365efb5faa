"""Run the streaming jobs by replaying archived tables in several micro-batches.

Each function returns its job's persisted output. Unless noted otherwise, the archive is processed as a backfill,
so no events are dropped as late. With a watermark, it is replayed in weekly batches in arrival order, so the
result does not depend on the file layout. ``output`` must be a new directory; it holds the replayed input,
checkpoints and output tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.folders import new_folder_path
from logtide.functions.events import total
from logtide.functions.times import timestamp_literal
from logtide.operators.messages import decode_messages
from logtide.operators.metrics import rank_clients
from logtide.operators.spikes import IP_SPIKE
from logtide.plans.metrics import export_store_contents, compute_store_totals
from logtide.relational import spread, union_all
from logtide.settings import BACKFILL_SETTINGS, DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import read_events, read_table
from logtide.sources.replay import (
    stream_batches,
    split_into_equal_ranges,
    split_at,
    stream_table,
    split_by_arrival_week,
)
from logtide.sources.store import MetricStore, open_store
from logtide.sources.tables import ParquetTable, TableLayout, read_append_table
from logtide.streaming import alerts, ingest, metrics, recovery, sessions, summaries
from logtide.streaming.drill import CrashingGroup
from logtide.streaming.group import JobStarter, StreamGroup, replay

log = logging.getLogger(__name__)

DRILL_STOP = datetime(2025, 3, 12, 14, 22, 30, tzinfo=timezone.utc)


def stream_metric_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Run the full streaming job: decode messages and update all five metric tables."""
    folder = output or new_folder_path(spark, "stream")
    store = open_store(spark, folder)
    staging_dir = f"{folder}/decoded"
    start = partial(
        metrics.start_metric_store,
        store=store,
        quarantine=folder,
        settings=settings,
        staging=staging_dir,
    )
    _run_on_messages(spark, data_dir, folder, start, settings)
    return export_store_contents(store.read())


def stream_path_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Run only the path branch and return hits and bytes per path and window."""
    return (
        _run_branch(spark, data_dir, output, settings, metrics.start_path_metrics)
        .by_path.read()
        .drop("day")
    )


def stream_ip_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Run only the client IP branch and return each count with its leaderboard rank and anomaly flag."""
    store = _run_branch(spark, data_dir, output, settings, metrics.start_ip_metrics)
    join_keys = ["client_ip", "window_start"]
    ranks = rank_clients(store.leaderboard.read()).select(*join_keys, "rank")
    spikes = store.anomalies.read().filter(F.col("metric") == IP_SPIKE)
    flags = spikes.select(
        F.col("subject").alias("client_ip"),
        "window_start",
        F.lit(True).alias("flagged"),
    )
    return (
        store.by_ip.read()
        .drop("day")
        .join(ranks, join_keys)
        .join(flags, join_keys, "left")
        .fillna({"flagged": False})
    )


def stream_status_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Run only the status branch and return each count with the anomaly it triggered, if any."""
    store = _run_branch(spark, data_dir, output, settings, metrics.start_status_metrics)
    anomalies = store.anomalies.read().select(
        F.col("subject").alias("status_class"),
        "window_start",
        F.col("metric").alias("anomaly_metric"),
    )
    return (
        store.by_status.read()
        .drop("day")
        .join(anomalies, ["status_class", "window_start"], "left")
    )


def resume_metric_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
    stop_at: datetime = DRILL_STOP,
) -> DataFrame:
    """Inject a mid-window failure, resume from the checkpoints, and return table totals after each stage."""
    folder = output or new_folder_path(spark, "drill")
    store = open_store(spark, folder)
    before_stop, after_stop = split_at(
        read_table(spark, data_dir, "log_messages"),
        "received_at",
        [timestamp_literal(stop_at)],
    )
    input_streams = stream_batches(
        map(spread, [*split_into_equal_ranges(before_stop, 2), after_stop]),
        f"{folder}/inbox",
    )

    def run_next_batch(group_cls: type[StreamGroup]) -> None:
        with group_cls(spark, f"{folder}/checkpoints", catch_up=True) as group:
            metrics.start_metric_store(
                group, next(input_streams), store, folder, settings
            )

    def compute_stage_totals(stage: str) -> DataFrame:
        return compute_store_totals(store.read()).select(
            F.lit(stage).alias("stage"), "*"
        )

    run_next_batch(StreamGroup)
    run_next_batch(CrashingGroup)
    stopped_totals = compute_stage_totals("stopped")
    run_next_batch(StreamGroup)
    return stopped_totals.union(compute_stage_totals("resumed"))


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute path metrics over weekly batches, with a watermark that bounds state and finalizes windows."""
    folder = output or new_folder_path(spark, "stream")
    store = open_store(spark, folder)

    def start(group: StreamGroup, events: DataFrame) -> None:
        # Spark reports dropped partial aggregates, not events, so identify late events here.
        # Each weekly batch is one micro-batch, so a single watermark applies to it.
        is_late = metrics.is_late(group.saved_watermark("by_path"), settings, "path")
        metrics.start_path_metrics(group, events, store, settings)
        metrics.start_quarantine(group, events, folder, "path", late=is_late)

    counters = replay(
        split_by_arrival_week(read_events(spark, data_dir)).values(), folder, start
    )
    log.info(
        "%d events set aside, %d dropped as late",
        counters["set_aside"],
        counters["late"],
    )
    return store.by_path.read().drop("day")


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay weekly batches and append each status window once, when the watermark finalizes it."""
    folder = output or new_folder_path(spark, "stream")
    table_path = f"{folder}/closed_windows"
    events = read_events(spark, data_dir).select("event_time", "status", "received_at")
    start = partial(metrics.start_closed_windows, folder=table_path, settings=settings)
    replay(split_by_arrival_week(events).values(), folder, start)
    return read_append_table(spark, table_path, metrics.CLOSED_WINDOW_SCHEMA).drop(
        "day"
    )


def stream_event_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each message once to the event archive or dead-letter table, and return daily totals for both."""
    folder = output or new_folder_path(spark, "stream")
    _run_on_messages(
        spark, data_dir, folder, partial(ingest.start_event_archive, folder=folder)
    )
    tables = {
        "archive": ingest.read_archive(spark, folder),
        "dead_letter": ingest.read_dead_letters(spark, folder),
    }
    stored_messages = union_all(
        table.withColumn("destination", F.lit(name)) for name, table in tables.items()
    )
    return stored_messages.groupBy("destination", "day").agg(
        F.count("*").alias("messages"),
        F.count_distinct("client_ip").alias("clients"),
        total("bytes").alias("total_bytes"),
    )


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Emit one alert per spike, with the arrival time of the event that reached the threshold."""
    folder = output or new_folder_path(spark, "stream")
    events = read_events(spark, data_dir).select(
        "event_time", "client_ip", "status", "received_at"
    )
    replay(
        split_into_equal_ranges(events),
        folder,
        partial(alerts.start_spike_alerts, folder=folder, settings=settings),
    )
    return _stored(spark, folder, alerts.ALERTS)


def stream_sliding_error_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Compute request counts and error rates over a one-hour window that slides by the metric window duration."""
    folder = output or new_folder_path(spark, "stream")
    start = partial(summaries.start_error_rates, folder=folder, settings=settings)
    _run_on_events(spark, data_dir, folder, start, ["status"], settings)
    return _stored(spark, folder, summaries.ERROR_RATES)


def stream_approx_clients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> DataFrame:
    """Compute the request count and approximate distinct client and path counts per window."""
    folder = output or new_folder_path(spark, "stream")
    start = partial(summaries.start_audience, folder=folder, settings=settings)
    _run_on_events(spark, data_dir, folder, start, ["client_ip", "path"], settings)
    return _stored(spark, folder, summaries.AUDIENCE)


def stream_client_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one record per client with first- and last-seen times, running totals and the latest path."""
    folder = output or new_folder_path(spark, "stream")
    start = partial(summaries.start_client_registry, folder=folder)
    _run_on_events(
        spark, data_dir, folder, start, ["client_ip", "path", "status", "bytes"]
    )
    return _stored(spark, folder, summaries.CLIENT_REGISTRY)


def stream_client_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build client sessions, extending and merging them as out-of-order messages arrive."""
    folder = output or new_folder_path(spark, "stream")
    batches = map(
        spread, split_into_equal_ranges(read_table(spark, data_dir, "log_messages"))
    )
    replay(
        batches,
        folder,
        lambda group, stream: sessions.start_sessions(
            group, decode_messages(stream), folder
        ),
    )
    return _stored(spark, folder, sessions.SESSIONS)


def stream_failure_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each server error to the client's next successful retry, if any."""
    folder = output or new_folder_path(spark, "stream")
    start = partial(recovery.start_failure_recovery, folder=folder)
    _run_on_events(spark, data_dir, folder, start, ["client_ip", "path", "status"])
    return _stored(spark, folder, recovery.FAILURES)


def _run_on_messages(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    start: JobStarter,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> None:
    _run_on_table(spark, data_dir, "log_messages", ["*"], folder, start, settings)


def _run_on_events(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    start: JobStarter,
    columns: list[str],
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> None:
    _run_on_table(
        spark,
        data_dir,
        "access_events",
        ["event_time", "received_at", *columns],
        folder,
        start,
        settings,
    )


def _run_on_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str],
    folder: str,
    start: JobStarter,
    settings: MetricSettings,
) -> None:
    """Run a job over an archived table. Only backfills ignore arrival order, as it cannot affect their results."""
    if settings.lateness_minutes is None:
        # A backfill never evicts state, so the state row count would just match that of the output tables.
        with StreamGroup(
            spark, f"{folder}/checkpoints", catch_up=True, count_state=False
        ) as group:
            start(
                group, stream_table(spark, data_dir, table, f"{folder}/inbox", *columns)
            )
    else:
        replay(
            split_by_arrival_week(
                read_table(spark, data_dir, table).select(columns)
            ).values(),
            folder,
            start,
        )


def _run_branch(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: MetricSettings,
    start: Callable[..., None],
) -> MetricStore:
    folder = output or new_folder_path(spark, "stream")
    store = open_store(spark, folder)

    def decode_and_start(group: StreamGroup, messages: DataFrame) -> None:
        start(group, decode_messages(messages), store, settings)

    _run_on_messages(spark, data_dir, folder, decode_and_start, settings)
    return store


def _stored(spark: SparkSession, folder: str, layout: TableLayout) -> DataFrame:
    return ParquetTable(spark, folder, layout).read().drop("day")
