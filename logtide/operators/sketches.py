"""Approximate aggregations using mergeable sketches, which shuffle bounded-size summaries instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import all_not_null, status_class
from logtide.functions.paths import top_level_directory
from logtide.functions.times import utc_day

# A sketch of 2^14 entries has a standard error of 0.8%. At low cardinality it is smaller and nearly exact.
SKETCH_LG_K = 14
ROLLING_DAYS = (1, 7, 30)
PERCENTILES = (50, 95, 99)


def distinct_sketch(column: str) -> Column:
    """Return an aggregate that builds a HyperLogLog (HLL) sketch of a column's non-null values."""
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), SKETCH_LG_K
    )


def distinct_estimate(column: str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_path_visitors(events: DataFrame) -> DataFrame:
    """Return the exact hit count and approximate distinct client count per path and UTC day.

    A theta sketch's estimate depends only on the set of clients, not on their order or frequency.
    """
    return (
        _with_day(events, "path", "client_ip")
        .groupBy("path", "day")
        .agg(
            F.count("*").alias("hits"),
            F.theta_sketch_estimate(_client_theta_sketch()).alias("visitors"),
        )
    )


def build_daily_client_sketches(events: DataFrame) -> DataFrame:
    """Return the exact request count and an HLL sketch of clients per UTC day."""
    return (
        _with_day(events, "client_ip")
        .groupBy("day")
        .agg(
            F.count("*").alias("requests"),
            distinct_sketch("client_ip").alias("clients"),
        )
    )


def estimate_rolling_clients(
    daily_sketches: DataFrame, lookback_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct clients over the rolling windows ending on each day in ``daily_sketches``."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("clients")))
        ).alias(f"clients_{days}d")
        for days in lookback_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(lookback_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(F.sum(F.when(age == 0, F.col("requests"))).alias("requests"), *estimates)
        .filter(all_not_null("requests"))
    )


def estimate_size_percentiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate response size percentiles per UTC day and status class, with a rank error of at most 1/accuracy."""
    estimates = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _with_day(events, "status", "bytes")
        .groupBy("day", status_class().alias("status_class"))
        .agg(
            F.count("*").alias("responses"),
            F.max("bytes").alias("max_bytes"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {
                f"p{percentile}": F.col("estimates")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all clients with at least ``min_share`` of a UTC day's requests, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the day's requests. The sketch is
    sized for an error below a quarter of ``min_share``, and the reporting threshold is 75% of ``min_share``.
    """
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    top_clients = F.call_function(
        "approx_top_k", F.col("client_ip"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        _with_day(events, "client_ip")
        .groupBy("day")
        .agg(F.count("*").alias("day_requests"), top_clients.alias("frequent"))
        .select("day", "day_requests", F.inline("frequent"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("day_requests"))
        .select(
            "day",
            F.col("item").alias("client_ip"),
            "day_requests",
            F.col("count").alias("estimated_requests"),
        )
    )


def estimate_section_overlap(events: DataFrame, max_sections: int = 20) -> DataFrame:
    """Estimate the client intersection and union sizes for each pair of the busiest top-level directories.

    Theta sketches support intersection, so pairs are built from one sketch per section instead of client rows.
    """
    top_sections = (
        events.select(top_level_directory("path").alias("section"), "client_ip")
        .filter(all_not_null("client_ip"))
        .groupBy("section")
        .agg(F.count("section").alias("hits"), _client_theta_sketch().alias("clients"))
        .filter(F.col("hits") > 0)
        .orderBy(F.desc("hits"), "section")
        .limit(max_sections)
    )
    pairs = (
        top_sections.agg(
            F.collect_list(F.struct("section", "clients")).alias("sections")
        )
        .select("sections", F.explode("sections").alias("a"))
        .select("a", F.explode("sections").alias("b"))
        .filter(F.col("a.section") < F.col("b.section"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.clients", "b.clients", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.clients", "b.clients")
    )
    return pairs.select(
        F.col("a.section").alias("section_a"),
        F.col("b.section").alias("section_b"),
        F.least(intersection_size, union_size).alias("shared_clients"),
        union_size.alias("either_clients"),
    )


def _client_theta_sketch() -> Column:
    return F.theta_sketch_agg(F.xxhash64("client_ip"), SKETCH_LG_K)


def _with_day(events: DataFrame, *required_columns: str) -> DataFrame:
    return events.filter(all_not_null("event_time", *required_columns)).withColumn(
        "day", utc_day("event_time")
    )
