"""Reports over the archived events: traffic, content, incidents and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.folders import materialize
from logtide.operators import caching, content, incidents, navigation, traffic, visits
from logtide.operators.metrics import metrics_by_path
from logtide.operators.spikes import find_anomalies
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import read_events


def status_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of status-class counts and error rates for dashboards."""
    return traffic.compute_status_distribution(read_events(spark, data_dir))


def daily_traffic_summary(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize traffic volume, distinct clients, errors, peak window and anomaly count per day."""
    return traffic.build_daily_summary(read_events(spark, data_dir), settings)


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error budget burn rates and alerts from server errors, for a 99.5% availability SLO."""
    return traffic.compute_burn_rates(read_events(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no logged traffic, which the sparse metric tables omit."""
    return traffic.find_traffic_gaps(read_events(spark, data_dir))


def path_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each path's hits, bytes and active windows by hour, day and month."""
    return content.path_rollups(metrics_by_path(read_events(spark, data_dir)))


def top_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten paths by hits and by bytes."""
    return content.top_paths_by_day(read_events(spark, data_dir))


def broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify paths that returned 404 as ``never_worked``, ``broken`` or ``recovered``."""
    return content.broken_paths(read_events(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the origin requests and bytes a shared cache would have saved, per day and TTL."""
    return caching.compute_cache_savings(read_events(spark, data_dir))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, errors and distinct clients at each level of the directory tree."""
    return content.directory_rollup(read_events(spark, data_dir))


def weekly_path_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths with the largest week-over-week traffic increases and decreases."""
    return content.find_weekly_movers(read_events(spark, data_dir))


def anomaly_episodes(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge anomalies in consecutive windows into incidents, with their duration, volume and peak."""
    return incidents.merge_adjacent_anomalies(
        find_anomalies(read_events(spark, data_dir), settings), settings.window_minutes
    )


def anomaly_top_paths(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five paths by request count for each anomaly."""
    return incidents.top_paths_of_anomalies(read_events(spark, data_dir), settings)


def error_spike_sources(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute error spikes to clients to distinguish single-client floods from widespread errors."""
    return incidents.attribute_error_spikes(read_events(spark, data_dir), settings)


def flagged_client_profiles(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each client that caused a spike to distinguish repeated abuse from legitimate heavy usage."""
    return incidents.profile_flagged_clients(read_events(spark, data_dir), settings)


def spike_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of window duration and threshold would have raised."""
    return incidents.sweep_alert_thresholds(read_events(spark, data_dir))


def sliding_ip_spikes(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find clients that reach the threshold in a sliding window, even across tumbling window boundaries."""
    return incidents.detect_sliding_window_spikes(
        read_events(spark, data_dir), settings
    )


def subnet_spikes(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect request spikes aggregated across the addresses of a /24 subnet."""
    return incidents.subnet_spikes(read_events(spark, data_dir), settings)


def baseline_status_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect status-class counts far above their time-of-day baseline."""
    return incidents.detect_baseline_anomalies(read_events(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions, with their duration, volume, errors, and entry and exit paths."""
    return visits.sessionize(read_events(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly client retention, with cohorts defined by first-seen week."""
    return visits.compute_weekly_retention(read_events(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph, with the count and share of direct transitions between paths."""
    return visits.with_transition_shares(
        materialize(visits.build_navigation_graph(read_events(spark, data_dir)))
    )


def path_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's PageRank in the navigation graph to identify pages with the highest failure impact."""
    return navigation.compute_path_pagerank(read_events(spark, data_dir))


def path_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's minimum click depth from the home page using observed transitions."""
    return navigation.compute_click_depths(read_events(spark, data_dir))


def probe_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that request the same nonexistent paths to detect scans below all alert thresholds."""
    return navigation.detect_probe_campaigns(read_events(spark, data_dir))
