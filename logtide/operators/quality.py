"""Data quality checks for duplicate and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import has_plausible_time, all_not_null, total
from logtide.functions.times import plus_minutes, utc_day
from logtide.operators.metrics import with_windows
from logtide.settings import WINDOW_MINUTES

DELAY_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def count_duplicate_events(events: DataFrame) -> DataFrame:
    """Count duplicate events per client and UTC day, comparing all columns except ``received_at``."""
    dedup_cols = [name for name in events.columns if name != "received_at"]
    return (
        events.filter(all_not_null("client_ip", "event_time"))
        .groupBy(dedup_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy("client_ip", utc_day("event_time").alias("day"))
        .agg(
            F.sum("copies").alias("requests"),
            F.count("*").alias("distinct_requests"),
            F.sum(F.col("copies") - 1).alias("surplus"),
            F.max("copies").alias("most_copies"),
        )
        .filter(F.col("surplus") > 0)
    )


def lateness_profile(
    events: DataFrame,
    delays: Sequence[int] = DELAY_MINUTES,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """For each allowed lateness, compute the worst-case number of events arriving after their window closes.

    The worst case is a watermark that advances after every arrival, tracking the *high watermark*: the maximum
    event time of all earlier arrivals.
    """
    arrivals = _with_high_watermarks(
        with_windows(events.filter(has_plausible_time()), minutes)
    )
    late_conditions = [
        plus_minutes("window_start", minutes + delay) <= F.col("high_mark")
        for delay in delays
    ]
    window_counts = arrivals.groupBy("window_start").agg(
        F.sum("events").alias("events"),
        F.array(
            *(total(F.when(is_late, F.col("events"))) for is_late in late_conditions)
        ).alias("late"),
    )
    profile = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            total("events").alias("events"),
            total(F.col("late")[i]).alias("late_events"),
            F.count_if(F.col("late")[i] > 0).alias("windows_affected"),
        )
        for i, delay in enumerate(delays)
    ]
    return window_counts.agg(F.array(*profile).alias("profile")).select(
        F.inline("profile")
    )


def _with_high_watermarks(events: DataFrame) -> DataFrame:
    """Count ``events`` per arrival time and window, and add the high watermark at arrival as ``high_mark``.

    The running maximum is computed at three levels: within each arrival second, across per-second maxima within
    each day, and across daily maxima.
    """
    max_event_time = F.max("newest").alias("newest")

    def preceding_max(order_col: Column, *partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(preceding_window)

    arrival_counts = events.groupBy("received_at", "window_start").agg(
        F.max("event_time").alias("newest"), F.count("*").alias("events")
    )
    arrivals = materialize(arrival_counts).withColumn(
        "second", F.unix_seconds("received_at")
    )
    max_by_second = arrivals.groupBy(utc_day("received_at").alias("day"), "second").agg(
        max_event_time
    )
    daily_watermarks = (
        max_by_second.groupBy("day")
        .agg(max_event_time)
        .select("day", preceding_max(F.unix_date("day")).alias("earlier_days"))
    )
    prior_watermarks = max_by_second.select(
        "day", "second", preceding_max(F.col("second"), "day").alias("earlier_seconds")
    ).join(daily_watermarks, "day")
    return (
        arrivals.withColumn(
            "inside", preceding_max(F.unix_micros("received_at"), "second")
        )
        .join(prior_watermarks, "second")
        .select(
            "window_start",
            "events",
            F.greatest("inside", "earlier_seconds", "earlier_days").alias("high_mark"),
        )
    )
