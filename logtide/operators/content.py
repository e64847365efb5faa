"""Traffic reports by path and directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import (
    is_error,
    is_not_found,
    is_success,
    all_not_null,
    total,
)
from logtide.functions.paths import directory, directory_depth, ancestor_directories
from logtide.functions.times import (
    utc_midnight,
    utc_day,
    utc_month,
    utc_week,
    window_start,
)
from logtide.relational import join_summary, top_n_per_group


def path_rollups(path_metrics: DataFrame) -> DataFrame:
    """Roll up path metrics by UTC hour, day and month."""
    period_starts = {
        "hour": window_start("window_start", 60),
        "day": utc_midnight(utc_day("window_start")),
        "month": utc_midnight(utc_month("window_start")),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        path_metrics.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "path", "period_start")
        .agg(
            F.sum("hit_count").alias("total_hits"),
            F.sum("byte_total").alias("total_bytes"),
            F.count("*").alias("windows_aggregated"),
        )
    )


def top_paths_by_day(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each UTC day's top paths by hits and by bytes, with their share of the daily total."""
    valid_events = events.filter(all_not_null("event_time", "path")).withColumn(
        "day", utc_day("event_time")
    )
    by_path = valid_events.groupBy("day", "path").agg(
        F.count("*").alias("hits"), total("bytes").alias("bytes")
    )
    measures = by_path.unpivot(["day", "path"], ["hits", "bytes"], "measure", "value")
    daily_totals = measures.groupBy("day", "measure").agg(
        F.sum("value").alias("day_total")
    )
    top_paths = top_n_per_group(
        measures, ["day", "measure"], [F.desc("value"), "path"], limit
    )
    return join_summary(top_paths, daily_totals, ["day", "measure"], "left").select(
        "day",
        "measure",
        "rank",
        "path",
        "value",
        F.try_divide("value", "day_total").alias("share"),
    )


def broken_paths(events: DataFrame) -> DataFrame:
    """Classify paths that returned 404 as ``never_worked``, ``broken`` since their last success, or ``recovered``."""
    not_found_at = F.when(is_not_found(), F.col("event_time"))
    state = (
        F.when(F.col("last_success").isNull(), "never_worked")
        .when(F.col("last_success") > F.col("last_not_found"), "recovered")
        .otherwise("broken")
    )
    return (
        events.filter(
            all_not_null("event_time", "path") & (is_not_found() | is_success())
        )
        .groupBy("path")
        .agg(
            F.count(not_found_at).alias("not_found"),
            F.count_distinct(F.when(is_not_found(), F.col("client_ip"))).alias(
                "clients"
            ),
            F.min(not_found_at).alias("first_not_found"),
            F.max(not_found_at).alias("last_not_found"),
            F.max(F.when(is_success(), F.col("event_time"))).alias("last_success"),
        )
        .filter(F.col("not_found") > 0)
        .withColumn("state", state)
    )


def directory_rollup(events: DataFrame) -> DataFrame:
    """Aggregate traffic, errors and distinct clients for each directory, including its subdirectories.

    Events are pre-aggregated by client and immediate directory, so only the aggregates are exploded to ancestors.
    """
    pre_aggregated = (
        events.filter(F.col("path").startswith("/"))
        .groupBy(directory("path").alias("directory"), "client_ip")
        .agg(
            F.count("*").alias("hits"),
            total("bytes").alias("total_bytes"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    sum_cols = ["hits", "total_bytes", "errors"]
    return (
        pre_aggregated.withColumn(
            "directory", F.explode(ancestor_directories("directory"))
        )
        .groupBy("directory")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.count_distinct("client_ip").alias("clients"),
        )
        .select(
            "directory",
            directory_depth("directory").alias("depth"),
            *sum_cols,
            "clients",
        )
    )


def find_weekly_movers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the paths with the largest week-over-week rises and falls in hits, where both UTC weeks have traffic."""
    valid_events = events.filter(all_not_null("event_time", "path")).withColumn(
        "week", utc_week("event_time")
    )
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    week_structs = [
        F.struct(
            week.alias("week_start"),
            hits.alias("hits"),
            previous_hits.alias("previous_hits"),
        )
        for week, hits, previous_hits in (
            (F.col("week"), count, zero),
            (F.date_add("week", 7), zero, count),
        )
    ]
    sums = [F.sum(name).alias(name) for name in ("hits", "previous_hits")]
    weekly_hits = (
        valid_events.groupBy("week", "path")
        .count()
        .select("path", F.inline(F.array(*week_structs)))
    )
    comparable_weeks = (
        weekly_hits.groupBy("week_start")
        .agg(*sums)
        .filter(F.least("hits", "previous_hits") > 0)
    )
    changes = (
        weekly_hits.groupBy("week_start", "path")
        .agg(*sums)
        .withColumn("change", F.col("hits") - F.col("previous_hits"))
        .filter(F.col("change") != 0)
        .withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    )
    return (
        top_n_per_group(
            changes,
            ["week_start", "direction"],
            [F.abs("change").desc(), "path"],
            limit,
        )
        .join(comparable_weeks.select("week_start"), "week_start")
        .select(
            "week_start", "direction", "rank", "path", "hits", "previous_hits", "change"
        )
    )
