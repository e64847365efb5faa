"""Simulation of a shared cache in front of the servers, estimating its savings for several TTLs.

Whether a request is a hit depends on the path's latest miss, which depends on the one before, back to the first
request. This recurrence is evaluated in two passes. The first scans a path's full history, using one 60-bit bitmask
per active minute, to find the expiry of the entry carried into each day. The second simulates each day
independently, using one row per active second. Both are bounded by the time range rather than by a path's traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import all_not_null, total
from logtide.functions.times import utc_day, window_start

TTL_SECONDS = (60, 600, 3600, 86400)

_EXPIRED_SENTINEL = -(2**62)


def compute_cache_savings(
    events: DataFrame, ttls: Sequence[int] = TTL_SECONDS
) -> DataFrame:
    """Compute totals, cache hits and bytes saved for successful GET requests, per TTL and UTC day.

    The cache starts empty, has no size limit and is keyed by exact path. A hit does not refresh the TTL. Timestamps
    are truncated to seconds, and the largest request within a second is treated as the first.
    """
    if min(ttls) < 60:
        raise ValueError("a lifetime must be at least a minute")
    daily_activity = materialize(_aggregate_by_path_and_day(events))
    ttl = F.col("lifetime_seconds")

    def update_state(state: Column, request: Column) -> Column:
        state_after_miss = _state(
            request["second"] + ttl,
            state["misses"] + 1,
            state["bytes"] + request["largest"],
        )
        return F.when(request["second"] >= state["expiry"], state_after_miss).otherwise(
            state
        )

    final_state = F.aggregate(
        "seconds", _state(F.col("expiry"), F.lit(0), F.lit(0)), update_state
    )
    return (
        daily_activity.join(
            _carry_over_cache_entries(daily_activity, ttls), ["path", "day"]
        )
        .select("day", "requests", "byte_total", "seconds", F.inline("entries"))
        .withColumn("missed", final_state)
        .groupBy("lifetime_seconds", "day")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("byte_total").alias("byte_total"),
            F.sum(F.col("requests") - F.col("missed.misses")).alias("cache_hits"),
            F.sum(F.col("byte_total") - F.col("missed.bytes")).alias("bytes_saved"),
        )
        .withColumn("hit_rate", F.col("cache_hits") / F.col("requests"))
    )


def _state(expiry: Column, misses: Column, missed_bytes: Column) -> Column:
    fields = {"expiry": expiry, "misses": misses, "bytes": missed_bytes}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _aggregate_by_path_and_day(events: DataFrame) -> DataFrame:
    """Aggregate totals, active ``seconds`` and active ``minutes`` (each a bitmask of seconds) per path and day."""
    cacheable = events.filter(
        all_not_null("event_time", "path")
        & (F.col("method") == "GET")
        & (F.col("status") == 200)
    )
    sums = [F.sum(name).alias(name) for name in ("requests", "byte_total")]
    day = utc_day("event_time").alias("day")
    max_bytes = F.max(F.zeroifnull("bytes")).alias("largest")
    minute = F.unix_seconds(window_start("event_time", 1)).alias("minute")
    bitmask = F.expr("bit_or(shiftleft(1L, CAST(second - minute AS int)))").alias(
        "bits"
    )
    return (
        cacheable.groupBy(
            "path", day, minute, F.unix_seconds("event_time").alias("second")
        )
        .agg(
            F.count("*").alias("requests"),
            total("bytes").alias("byte_total"),
            max_bytes,
        )
        .repartition("path", "day")
        .groupBy("path", "day", "minute")
        .agg(
            *sums,
            F.collect_list(F.struct("second", "largest")).alias("seconds"),
            bitmask,
        )
        .groupBy("path", "day")
        .agg(
            *sums,
            F.sort_array(F.flatten(F.collect_list("seconds"))).alias("seconds"),
            F.sort_array(F.collect_list(F.struct("minute", "bits"))).alias("minutes"),
        )
    )


def _carry_over_cache_entries(
    daily_activity: DataFrame, ttls: Sequence[int]
) -> DataFrame:
    """Compute each path's cache ``entries`` at the start of each day, with one ``expiry`` per TTL."""

    def compute_expiries(ttl: int) -> Column:
        def update_expiry(expiry: Column, activity: Column) -> Column:
            cached_seconds = F.least(
                F.greatest(expiry - activity["minute"], F.lit(0)), F.lit(60)
            ).cast("int")
            uncached_bits = F.call_function(
                "shiftright", activity["bits"], cached_seconds
            )
            first_miss = (
                activity["minute"]
                + cached_seconds
                + F.bit_count(uncached_bits.bitwiseAND(-uncached_bits) - 1)
            )
            return F.when(uncached_bits != 0, first_miss + ttl).otherwise(expiry)

        def append_day_expiry(acc: Column, day: Column) -> Column:
            return F.array_append(
                acc, F.aggregate(day["minutes"], F.element_at(acc, -1), update_expiry)
            )

        return F.aggregate(
            "history", F.array(F.lit(_EXPIRED_SENTINEL)), append_day_expiry
        ).alias(f"expiry_{ttl}")

    entries = [
        F.struct(
            F.lit(ttl).alias("lifetime_seconds"), F.col(f"expiry_{ttl}").alias("expiry")
        )
        for ttl in ttls
    ]
    return (
        daily_activity.groupBy("path")
        .agg(F.sort_array(F.collect_list(F.struct("day", "minutes"))).alias("history"))
        .select(
            "path",
            F.inline(
                F.arrays_zip(
                    F.col("history.day").alias("day"), *map(compute_expiries, ttls)
                )
            ),
        )
        .select("path", "day", F.array(*entries).alias("entries"))
    )
