"""Raise one alert per spike, in the micro-batch where its count reaches the threshold.

An alert records the arrival time of the exact event that reached the threshold. A streaming aggregation only tracks
counts, and custom stateful processing would route all of a hot key's events through one task. Running counts are
therefore stored in a table, and events are sorted only for keys that cross their threshold in a micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.metrics import with_windows
from logtide.operators.spikes import ANOMALY_KEY, explode_by_rule, metric_floor
from logtide.relational import cached, bloom_prefilter, top_n_per_group
from logtide.session import session_options
from logtide.settings import BACKFILL_SETTINGS, MetricSettings
from logtide.sources.pruning import during
from logtide.sources.tables import ParquetTable, TableLayout
from logtide.streaming.group import StreamGroup

ALERTS = TableLayout(
    "spike_alerts",
    "window_start timestamp, metric string, subject string, threshold bigint, alerted_at timestamp",
    key=tuple(ANOMALY_KEY),
    order=("alerted_at",),
    time="window_start",
)
COUNTS = TableLayout(
    "spike_counts",
    "window_start timestamp, metric string, subject string, value bigint",
    key=tuple(ANOMALY_KEY),
    order=tuple(ANOMALY_KEY),
    time="window_start",
)


def start_spike_alerts(
    group: StreamGroup,
    events: DataFrame,
    folder: str,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> None:
    """Append alerts to the ``ALERTS`` table in ``folder``. No event is dropped as late."""
    if settings.lateness_minutes is not None:
        raise ValueError(
            "spike alerts count events of any age, so they take no lateness limit"
        )
    group.for_each_batch(
        "spike_alerts", events, partial(raise_alerts, folder=folder, settings=settings)
    )


def raise_alerts(
    events: DataFrame,
    label: str,
    folder: str,
    settings: MetricSettings = BACKFILL_SETTINGS,
) -> None:
    """Raise alerts for one micro-batch. Counts are committed last, so a retry starts from the same counts."""
    counts, alerts = (
        ParquetTable(events.sparkSession, folder, layout) for layout in (COUNTS, ALERTS)
    )
    if counts.has_write(label):
        return
    keyed_events = explode_by_rule(
        with_windows(events, settings.window_minutes)
    ).select(*ANOMALY_KEY, "received_at")
    with cached(
        keyed_events.groupBy(ANOMALY_KEY).agg(F.count("*").alias("arrived"))
    ) as batch_counts:
        previous_count = F.zeroifnull("value")
        totals = batch_counts.join(
            read_stored_counts(counts, batch_counts), ANOMALY_KEY, "left"
        ).select(
            *ANOMALY_KEY,
            (previous_count + F.col("arrived")).alias("value"),
            metric_floor(settings).alias("threshold"),
            (metric_floor(settings) - previous_count).alias("lacking"),
        )
        with cached(totals):
            breaches = totals.filter(
                (F.col("lacking") > 0) & (F.col("value") >= F.col("threshold"))
            )
            if not breaches.isEmpty():
                _write_alerts(
                    alerts,
                    label,
                    breaches,
                    keyed_events,
                    max(settings.ip_floor, settings.status_floor),
                )
            counts.upsert(totals, label)


def read_stored_counts(counts: ParquetTable, batch_counts: DataFrame) -> DataFrame:
    """Read the stored counts for a batch's windows and keys, pruning other rows before deduplication."""

    def filter_to_batch(versions: DataFrame) -> DataFrame:
        pruned = during(
            versions, "window_start", batch_counts, "window_start", "window_start"
        )
        return bloom_prefilter(pruned, batch_counts, ANOMALY_KEY)

    return counts.read(filter_to_batch)


def _write_alerts(
    alerts: ParquetTable,
    label: str,
    breaches: DataFrame,
    events: DataFrame,
    max_threshold: int,
) -> None:
    ranked = top_n_per_group(
        bloom_prefilter(events, breaches, ANOMALY_KEY),
        ANOMALY_KEY,
        ["received_at"],
        max_threshold,
    )
    triggering_events = ranked.join(breaches, ANOMALY_KEY).filter(
        F.col("rank") == F.col("lacking")
    )
    # Make Spark apply the window group limit before the shuffle, however high the alert thresholds are.
    with session_options(
        events.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(max_threshold)},
    ):
        alerts.upsert(
            triggering_events.withColumnRenamed("received_at", "alerted_at"), label
        )
