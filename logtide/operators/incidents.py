"""Root cause analysis of spikes, and detection of those that the two fixed-threshold rules miss."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.addresses import is_ipv4, parse_octets
from logtide.functions.events import (
    most_frequent,
    is_client_error,
    is_error,
    is_server_error,
    all_not_null,
    total,
)
from logtide.functions.times import (
    MICROS_PER_DAY,
    MINUTES_PER_DAY,
    plus_minutes,
    utc_day,
    window_start,
)
from logtide.operators.metrics import (
    metrics_by_ip,
    aggregate_status_metrics,
    aggregate_by_window,
    with_windows,
)
from logtide.operators.spikes import (
    ANOMALY_KEY,
    SPIKE_METRICS,
    explode_by_rule,
    find_anomalies,
)
from logtide.relational import (
    with_columns_no_pushdown,
    bloom_prefilter,
    with_running_totals,
    top_n_per_group,
)
from logtide.settings import DEFAULT_SETTINGS, WINDOW_MINUTES, MetricSettings

SWEEP_WINDOW_MINUTES = (1, 5, 10, 60)
SWEEP_FLOORS = (50, 100, 200, 500, 1000, 2000)
BASELINE_DAYS = 7


def merge_adjacent_anomalies(
    anomalies: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Merge anomalies in consecutive windows into incidents, per metric and subject."""
    subject_window = Window.partitionBy("metric", "subject").orderBy("window_start")
    # Gaps and islands: subtracting row_number window lengths gives consecutive windows the same key.
    island_key = plus_minutes(
        "window_start", -minutes * F.row_number().over(subject_window)
    )
    return (
        anomalies.withColumn("run", island_key)
        .groupBy("metric", "subject", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            plus_minutes(F.max("window_start"), minutes).alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("value").alias("total_value"),
            F.max("value").alias("peak_value"),
            most_frequent("window_start", "value").alias("peak_window"),
        )
        .drop("run")
    )


def top_paths_of_anomalies(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS, limit: int = 5
) -> DataFrame:
    """Return the most requested paths for each anomaly, with their share of its requests."""
    anomalies = materialize(
        find_anomalies(events, settings).select(*ANOMALY_KEY, "value")
    )
    rule_events = explode_by_rule(
        with_windows(events.filter(all_not_null("path")), settings.window_minutes)
    )
    hits = (
        bloom_prefilter(rule_events, anomalies, ANOMALY_KEY)
        .groupBy(*ANOMALY_KEY, "path")
        .agg(F.count("*").alias("hits"))
    )
    return (
        top_n_per_group(hits, ANOMALY_KEY, [F.desc("hits"), "path"], limit)
        .join(anomalies, ANOMALY_KEY)
        .select(
            *ANOMALY_KEY,
            "rank",
            "path",
            "hits",
            (F.col("hits") / F.col("value")).alias("share"),
        )
    )


def attribute_error_spikes(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each error spike's client count, top client, and errors from clients that meet the request threshold."""
    per_client = (
        with_windows(events, settings.window_minutes)
        .groupBy("window_start", "client_ip")
        .agg(
            F.count("client_ip").alias("requests"),
            F.count_if(is_client_error()).alias("4xx"),
            F.count_if(is_server_error()).alias("5xx"),
        )
        .unpivot(
            ["window_start", "client_ip", "requests"],
            ["4xx", "5xx"],
            "status_class",
            "own_errors",
        )
        .filter(F.col("own_errors") > 0)
    )
    error_count = F.col("own_errors")
    return (
        per_client.groupBy("window_start", "status_class")
        .agg(
            F.sum(error_count).alias("errors"),
            F.count("client_ip").alias("clients"),
            most_frequent("client_ip", "own_errors").alias("top_client"),
            F.max(F.when(all_not_null("client_ip"), error_count)).alias(
                "top_client_errors"
            ),
            total(F.when(F.col("requests") >= settings.ip_floor, error_count)).alias(
                "errors_from_flagged"
            ),
        )
        .filter(F.col("errors") >= settings.status_floor)
    )


def profile_flagged_clients(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile all traffic of each client that ever reached the request threshold."""
    aggregations = [F.count("*").alias("load"), F.count_if(is_error()).alias("errors")]
    flagged_at = F.when(F.col("load") >= settings.ip_floor, F.col("window_start"))
    profiles = materialize(
        aggregate_by_window(
            events, ["client_ip"], *aggregations, minutes=settings.window_minutes
        )
        .groupBy("client_ip")
        .agg(
            F.count(flagged_at).alias("flagged_windows"),
            F.count_distinct(utc_day(flagged_at)).alias("flagged_days"),
            F.min(flagged_at).alias("first_flagged"),
            F.max(flagged_at).alias("last_flagged"),
            F.max("load").alias("peak_requests"),
            F.sum("load").alias("requests"),
            F.count("*").alias("active_windows"),
            F.sum("errors").alias("errors"),
        )
        .filter(F.col("flagged_windows") > 0)
    )
    candidate_events = bloom_prefilter(
        events.filter(all_not_null("client_ip", "event_time")), profiles, ["client_ip"]
    )
    path_counts = candidate_events.groupBy("client_ip").agg(
        F.count_distinct("path").alias("paths")
    )
    return profiles.join(path_counts, "client_ip").select(
        *profiles.drop("errors").columns, "paths", "errors"
    )


def sweep_alert_thresholds(
    events: DataFrame,
    window_minutes: Sequence[int] = SWEEP_WINDOW_MINUTES,
    thresholds: Sequence[int] = SWEEP_FLOORS,
) -> DataFrame:
    """Count the alerts each rule would have raised for every combination of window length and threshold.

    Events are counted once per minute, then rolled up into the longer windows. The rollup runs within time blocks
    that are a multiple of every window length, and blocks below the lowest threshold are pruned.
    """
    grid_keys = ["metric", "window_minutes", "threshold"]
    exploded_lengths = F.explode(F.lit(list(window_minutes)))
    exploded_thresholds = F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
    alerts = (
        aggregate_by_window(
            explode_by_rule(events),
            ["metric", "subject"],
            F.count("*").alias("value"),
            minutes=1,
        )
        .withColumn("block", window_start("window_start", math.lcm(*window_minutes)))
        .withColumn(
            "block_value",
            F.sum("value").over(Window.partitionBy("metric", "subject", "block")),
        )
        .filter(F.col("block_value") >= min(thresholds))
        .withColumn("window_minutes", exploded_lengths)
        .withColumn(
            "window_start", window_start("window_start", F.col("window_minutes"))
        )
        .groupBy("metric", "subject", "block", "window_minutes", "window_start")
        .agg(F.sum("value").alias("value"))
        .withColumn("threshold", exploded_thresholds)
        .filter(F.col("value") >= F.col("threshold"))
        .groupBy(grid_keys)
        .agg(
            F.count("*").alias("anomaly_count"),
            F.count_distinct("subject").alias("subjects"),
            F.count_distinct(utc_day("window_start")).alias("days"),
        )
    )
    param_grid = (
        events.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(SPIKE_METRICS))).alias("metric"))
        .withColumn("window_minutes", exploded_lengths)
        .withColumn("threshold", exploded_thresholds)
    )
    return param_grid.join(alerts, grid_keys, "left").fillna(0)


def detect_sliding_window_spikes(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the clients that reached the request threshold in any sliding window, per UTC day.

    Such a window lies within two adjacent tumbling windows that together reach the threshold, so events are
    prefiltered to those. The sliding count is a running total that is incremented at each request and decremented
    one window length later.
    """
    window_minutes = settings.window_minutes
    threshold = settings.ip_floor
    candidate_windows = materialize(
        metrics_by_ip(events, window_minutes).filter(
            2 * F.col("request_count") >= threshold
        )
    )
    nearby_starts = F.explode(
        F.array(
            *(
                plus_minutes("window_start", offset * window_minutes)
                for offset in (-1, 0, 1)
            )
        )
    )
    candidate_events = bloom_prefilter(
        with_windows(events.filter(all_not_null("client_ip")), window_minutes),
        candidate_windows.select("client_ip", nearby_starts.alias("window_start")),
        ["client_ip", "window_start"],
    )
    deltas = F.array(
        F.struct(F.col("event_time").alias("moment"), F.lit(1).alias("step")),
        F.struct(
            plus_minutes("event_time", window_minutes).alias("moment"),
            F.lit(-1).alias("step"),
        ),
    )
    net_deltas = (
        candidate_events.select("client_ip", F.inline(deltas))
        .groupBy("client_ip", "moment")
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_request"))
    )
    sliding_counts = with_running_totals(
        net_deltas,
        ["client_ip"],
        window_start("moment", 1),
        ["moment"],
        {"load": F.col("change")},
    )
    tumbling_spikes = (
        candidate_windows.filter(F.col("request_count") >= threshold)
        .select(
            "client_ip",
            utc_day("window_start").alias("day"),
            F.lit(False).alias("missed_by_windows"),
        )
        .distinct()
    )
    return (
        sliding_counts.filter(F.col("has_request") & (F.col("load") >= threshold))
        .groupBy("client_ip", utc_day("moment").alias("day"))
        .agg(
            F.min("moment").alias("first_reached"),
            F.max("load").alias("peak_load"),
            most_frequent("moment", "load").alias("peak_at"),
        )
        .join(tumbling_spikes, ["client_ip", "day"], "left")
        .fillna({"missed_by_windows": True})
    )


def subnet_spikes(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the /24 subnets that reach the request threshold, marked ``distributed`` if no single address does."""
    octets = F.col("octets")
    subnet = F.concat(F.concat_ws(".", octets[0], octets[1], octets[2]), F.lit(".0/24"))
    client_ip = F.col("client_ip")
    return (
        with_columns_no_pushdown(
            metrics_by_ip(events, settings.window_minutes),
            octets=F.when(is_ipv4(client_ip), parse_octets(client_ip)),
        )
        .filter(all_not_null("octets"))
        .groupBy(subnet.alias("subnet"), octets[3].alias("address"), "window_start")
        .agg(F.sum("request_count").alias("load"))
        .groupBy("subnet", "window_start")
        .agg(
            F.sum("load").alias("requests"),
            F.count("*").alias("addresses"),
            F.max("load").alias("top_address_requests"),
        )
        .filter(F.col("requests") >= settings.ip_floor)
        .withColumn("distributed", F.col("top_address_requests") < settings.ip_floor)
    )


def detect_baseline_anomalies(
    events: DataFrame, min_excess: int = 20, num_deviations: int = 6
) -> DataFrame:
    """Find status-class counts far above the median for the same time of day over the previous week.

    Using the median and median absolute deviation keeps an incident in that week from inflating the threshold.
    The first week of received data only serves as the baseline and is not scored.
    """
    micros = F.unix_micros("window_start")
    previous_week = (
        Window.partitionBy("status_class", F.pmod(micros, MICROS_PER_DAY))
        .orderBy(micros)
        .rangeBetween(-BASELINE_DAYS * MICROS_PER_DAY, -MICROS_PER_DAY)
    )
    padded_counts = F.concat(
        F.collect_list("count").over(previous_week),
        F.array_repeat(F.lit(0), BASELINE_DAYS),
    )
    scoring_start = events.select(
        plus_minutes(F.min("received_at"), BASELINE_DAYS * MINUTES_PER_DAY)
    ).scalar()
    return (
        aggregate_status_metrics(events)
        .withColumn("history", F.slice(padded_counts, 1, BASELINE_DAYS))
        .filter(
            (F.col("window_start") >= scoring_start) & (F.col("count") >= min_excess)
        )
        .withColumn("baseline", _median(F.col("history")))
        .withColumn(
            "deviation",
            _median(
                F.transform("history", lambda count: F.abs(count - F.col("baseline")))
            ),
        )
        .withColumn(
            "threshold",
            F.col("baseline")
            + F.greatest(F.lit(min_excess), num_deviations * F.col("deviation")),
        )
        .filter(F.col("count") >= F.col("threshold"))
        .drop("history")
    )


def _median(daily_values: Column) -> Column:
    return F.sort_array(daily_values)[BASELINE_DAYS // 2]
