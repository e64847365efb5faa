"""The two spike detection rules and the anomaly feed they produce.

A window is flagged when the count for a single client, or for 4xx or 5xx separately, reaches a fixed threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import ERROR_CLASSES, is_error, all_not_null, status_class
from logtide.functions.times import utc_day
from logtide.operators.metrics import aggregate_by_window
from logtide.settings import DEFAULT_SETTINGS, MetricSettings

IP_SPIKE = "ip_request_spike"
SPIKE_METRICS = (IP_SPIKE, "status_4xx_spike", "status_5xx_spike")
ANOMALY_KEY = ["window_start", "metric", "subject"]


def detect_ip_spikes(
    by_ip: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect spikes in request counts per client and window."""
    return _filter_spikes(to_ip_rule_counts(by_ip), settings)


def detect_status_spikes(
    by_status: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect spikes in error counts per status class and window."""
    return _filter_spikes(to_status_rule_counts(by_status), settings)


def build_anomaly_feed(
    by_ip: DataFrame, by_status: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply both spike rules to pre-aggregated metrics and union the anomalies."""
    return detect_ip_spikes(by_ip, settings).unionByName(
        detect_status_spikes(by_status, settings)
    )


def find_anomalies(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply both spike rules in a single pass over a batch or stream of events."""
    event_count = F.count("*").alias("value")
    counts = aggregate_by_window(
        explode_by_rule(events),
        ["metric", "subject"],
        event_count,
        minutes=settings.window_minutes,
    )
    return _filter_spikes(counts, settings)


def explode_by_rule(events: DataFrame) -> DataFrame:
    """Explode each event into one row per applicable rule, with that rule's ``metric`` and ``subject``."""
    rules = F.array(
        F.struct(*_ip_rule_columns()),
        F.struct(*_status_rule_columns(F.when(is_error(), status_class()))),
    )
    return events.select("*", F.inline(rules)).filter(all_not_null("subject"))


def to_ip_rule_counts(by_ip: DataFrame) -> DataFrame:
    """Add the IP rule's ``metric``, ``subject`` and ``value`` columns to per-client counts."""
    return by_ip.select("*", *_ip_rule_columns(), F.col("request_count").alias("value"))


def to_status_rule_counts(by_status: DataFrame) -> DataFrame:
    """Filter to the error classes and add the status rule's ``metric``, ``subject`` and ``value`` columns."""
    errors = by_status.filter(F.col("status_class").isin(*ERROR_CLASSES))
    return errors.select(
        "*", *_status_rule_columns(F.col("status_class")), F.col("count").alias("value")
    )


def metric_floor(settings: MetricSettings) -> Column:
    return (
        F.when(F.col("metric") == IP_SPIKE, settings.ip_floor)
        .otherwise(settings.status_floor)
        .cast("bigint")
    )


def _ip_rule_columns() -> list[Column]:
    return [F.lit(IP_SPIKE).alias("metric"), F.col("client_ip").alias("subject")]


def _status_rule_columns(error_class: Column) -> list[Column]:
    metric = F.concat(F.lit("status_"), error_class, F.lit("_spike"))
    return [metric.alias("metric"), error_class.alias("subject")]


def _filter_spikes(counts: DataFrame, settings: MetricSettings) -> DataFrame:
    candidates = counts.select(
        utc_day("window_start").alias("day"),
        *ANOMALY_KEY,
        "value",
        metric_floor(settings).alias("threshold"),
    )
    return candidates.filter(F.col("value") >= F.col("threshold"))
