"""Operators on write histories, which hold one row per key for every micro-batch that updated it.

The write with the highest ``batch_id`` is a key's current row, even if an earlier one had a larger count.
Replayed writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.times import utc_midnight, utc_day
from logtide.operators.spikes import (
    ANOMALY_KEY,
    metric_floor,
    to_ip_rule_counts,
    to_status_rule_counts,
)
from logtide.relational import latest_per_key, union_all
from logtide.settings import DEFAULT_SETTINGS, MetricSettings

DETAIL_RETENTION_DAYS = 14


def current_paths(path_writes: DataFrame) -> DataFrame:
    return latest_per_key(path_writes, ["path", "window_start"], "batch_id").fillna(
        {"byte_total": 0}
    )


def current_ips(ip_writes: DataFrame) -> DataFrame:
    return latest_per_key(ip_writes, ["client_ip", "window_start"], "batch_id")


def current_statuses(status_writes: DataFrame) -> DataFrame:
    counts = status_writes.withColumnRenamed("request_count", "count")
    return latest_per_key(counts, ["status_class", "window_start"], "batch_id")


def with_stale_counts(ip_writes: DataFrame) -> DataFrame:
    """Return the latest count per client and window, with the number of other distinct counts written before it."""
    key_cols = ["window_start", "client_ip"]
    counts = ip_writes.groupBy(*key_cols, "request_count").agg(
        F.max("batch_id").alias("batch_id")
    )
    return counts.groupBy(key_cols).agg(
        F.max_by("request_count", "batch_id").alias("request_count"),
        (F.count("*") - 1).alias("stale_counts"),
    )


def reconcile_flags(
    ip_writes: DataFrame,
    status_writes: DataFrame,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mark every key ever flagged as ``active`` if its latest count meets the threshold, otherwise ``withdrawn``."""
    writes = union_all(
        [
            to_ip_rule_counts(ip_writes),
            to_status_rule_counts(
                status_writes.withColumnRenamed("request_count", "count")
            ),
        ]
    )
    meets_threshold = F.col("value") >= F.col("threshold")
    return (
        writes.withColumn("threshold", metric_floor(settings))
        .groupBy(*ANOMALY_KEY, "threshold")
        .agg(
            F.max_by("value", "batch_id").alias("value"),
            F.max("value").alias("peak_value"),
            F.min(F.when(meets_threshold, F.col("batch_id"))).alias("first_batch_id"),
        )
        .filter(F.col("first_batch_id").isNotNull())
        .select(
            utc_day("window_start").alias("day"),
            *ANOMALY_KEY,
            "value",
            "threshold",
            "peak_value",
            "first_batch_id",
            F.when(meets_threshold, "active").otherwise("withdrawn").alias("state"),
        )
    )


def find_count_mismatches(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Find mismatches between stored and recomputed client counts, on UTC days present in both."""
    join_keys = ["client_ip", "window_start"]
    sides = [
        stored.select(*join_keys, F.col("request_count").alias("stored_count")),
        recomputed.select(*join_keys, F.col("request_count").alias("recount")),
    ]
    joined = (
        sides[0]
        .join(sides[1], join_keys, "full")
        .withColumn("day", utc_day("window_start"))
    )
    # One row per calendar day regardless of traffic volume, so it is safe to broadcast.
    common_days = (
        joined.groupBy("day")
        .agg(F.least(F.count("stored_count"), F.count("recount")).alias("rows"))
        .filter("rows > 0")
    )
    mismatch_type = (
        F.when(F.col("stored_count").isNull(), "missing")
        .when(F.col("recount").isNull(), "extra")
        .otherwise("different")
    )
    return (
        joined.filter(~F.col("stored_count").eqNullSafe(F.col("recount")))
        .join(F.broadcast(common_days), "day", "left_semi")
        .select(*join_keys, "stored_count", "recount", mismatch_type.alias("problem"))
    )


def detect_branch_faults(
    path_metrics: DataFrame,
    ip_metrics: DataFrame,
    status_metrics: DataFrame,
    abs_tol: int = 10,
    rel_tol: float = 0.05,
) -> DataFrame:
    """Find and classify windows where a ``branch`` has ``stored`` well below the highest count of any branch.

    Healthy branches differ slightly, as each skips events that lack its grouping key. A branch is therefore ``short``
    only if its deficit exceeds ``abs_tol`` plus ``rel_tol`` times the ``expected`` requests. A gap with no rows is
    reported once it misses more than ``abs_tol`` requests: as ``lagging`` if the branch has stored almost nothing
    since, and as ``missing`` otherwise. Windows before the last branch started are not compared.
    """
    branches = {
        "path": (path_metrics, "hit_count"),
        "ip": (ip_metrics, "request_count"),
        "status": (status_metrics, "count"),
    }
    totals = (
        union_all(
            df.select("window_start", F.col(count_col).alias(name))
            for name, (df, count_col) in branches.items()
        )
        .groupBy("window_start")
        .agg(*(F.sum(name).alias(name) for name in branches))
    )
    # From here on there is one row per time window, regardless of traffic volume.
    running_window = Window.orderBy("window_start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    started_or_empty = [
        (F.count(name).over(running_window) > 0)
        | (F.count(name).over(full_window) == 0)
        for name in branches
    ]
    comparable = totals.withColumns(
        {"shared": F.least(*started_or_empty), "expected": F.greatest(*branches)}
    ).filter("shared")

    branch_window = Window.partitionBy("branch")
    gap_requests = F.sum(F.when(F.col("stored").isNull(), F.col("expected"))).over(
        Window.partitionBy("branch", "stretch")
    )
    stored_since = F.zeroifnull(
        F.sum("stored").over(branch_window.orderBy(F.desc("window_start")))
    )
    gap_type = F.when(stored_since <= rel_tol * gap_requests, "lagging").otherwise(
        "missing"
    )
    fault_type = F.when(
        F.col("stored").isNull() & (gap_requests > abs_tol), gap_type
    ).when(
        F.col("expected") - F.col("stored") > abs_tol + rel_tol * F.col("expected"),
        "short",
    )
    return (
        comparable.unpivot(
            ["window_start", "expected"], list(branches), "branch", "stored"
        )
        .withColumn(
            "stretch", F.count("stored").over(branch_window.orderBy("window_start"))
        )
        .select(
            "window_start",
            "branch",
            fault_type.alias("problem"),
            F.zeroifnull("stored").alias("stored"),
            "expected",
        )
        .filter(F.col("problem").isNotNull())
    )


def downsample(
    path_metrics: DataFrame, retention_days: int = DETAIL_RETENTION_DAYS
) -> DataFrame:
    """Downsample path metrics to daily rows, keeping detail from ``retention_days`` before the latest window's day."""
    cutoff = path_metrics.select(
        utc_midnight(F.date_sub(utc_day(F.max("window_start")), retention_days))
    ).scalar()
    periods = path_metrics.withColumn("detailed", F.col("window_start") >= cutoff)
    period_start = F.when(F.col("detailed"), F.col("window_start")).otherwise(
        utc_midnight(utc_day("window_start"))
    )
    grain = F.when(F.col("detailed"), "window").otherwise("day")
    return periods.groupBy(
        "path", period_start.alias("period_start"), grain.alias("grain")
    ).agg(
        F.sum("hit_count").alias("hit_count"),
        F.sum("byte_total").alias("byte_total"),
        F.count("*").alias("windows_aggregated"),
    )
