"""Forecast next week's hourly request counts per status class.

The forecast multiplies a daily profile per class by a weekday factor. Both use medians, so traffic spikes and
outages in the training period do not carry over. Events are aggregated to hourly counts first, so later steps
process only a few thousand rows regardless of traffic volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.events import STANDARD_CLASSES, status_class
from logtide.functions.times import MICROS_PER_MINUTE, timestamp_literal, plus_minutes

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
TRAINING_DAYS = 24

# Smoothing kernel for the daily profile: weights of the previous, current and next hour.
_SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def hourly_counts(
    events: DataFrame, cutoff: datetime, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Count requests per standard status class and ``hour`` over the training period and the following week.

    ``hour`` is relative to the cutoff, so training hours are negative. Hours without traffic are filled with 0.
    """
    first_hour = -training_days * HOURS_PER_DAY
    origin = timestamp_literal(cutoff)
    event_time = F.col("event_time")
    in_range = (event_time >= plus_minutes(origin, 60 * first_hour)) & (
        event_time < plus_minutes(origin, 60 * HOURS_PER_WEEK)
    )
    hour = F.floor(
        (F.unix_micros(event_time) - F.unix_micros(origin)) / (60 * MICROS_PER_MINUTE)
    )
    counts = (
        events.filter(in_range)
        .groupBy(status_class().alias("status_class"), hour.alias("hour"))
        .count()
    )
    grid = events.sparkSession.range(
        first_hour, HOURS_PER_WEEK, numPartitions=1
    ).select(
        F.explode(F.lit(list(STANDARD_CLASSES))).alias("status_class"),
        F.col("id").alias("hour"),
    )
    return grid.join(counts, ["status_class", "hour"], "left").fillna(0)


def forecast_week(hourly: DataFrame) -> DataFrame:
    """Return the ``forecast`` per status class for hours 0 to 167, fitted only on hours before the cutoff."""
    hour = F.col("hour")
    training = hourly.filter(hour < 0).withColumns(
        {
            "hour_of_day": F.pmod(hour, HOURS_PER_DAY),
            "weekday": F.floor(F.pmod(hour, HOURS_PER_WEEK) / HOURS_PER_DAY),
        }
    )
    smoothing_kernel = [
        F.struct(F.lit(shift).alias("shift"), F.lit(weight).alias("weight"))
        for shift, weight in _SMOOTHING_WEIGHTS.items()
    ]
    daily_profiles = (
        training.groupBy("status_class", "hour_of_day")
        .agg(F.median("count").alias("usual"))
        .select("*", F.inline(F.array(*smoothing_kernel)))
        .groupBy(
            "status_class",
            F.pmod(F.col("hour_of_day") + F.col("shift"), HOURS_PER_DAY).alias(
                "hour_of_day"
            ),
        )
        .agg(F.sum(F.col("usual") * F.col("weight")).alias("usual"))
    )
    weekday_factors = (
        training.groupBy("hour", "hour_of_day", "weekday")
        .agg(F.sum("count").alias("requests"))
        .withColumn(
            "usual",
            F.percentile("requests", 0.5).over(Window.partitionBy("hour_of_day")),
        )
        .groupBy("weekday")
        .agg(
            F.coalesce(F.median(F.try_divide("requests", "usual")), F.lit(1.0)).alias(
                "factor"
            )
        )
    )
    week = daily_profiles.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).join(weekday_factors, "weekday")
    return week.select(
        "status_class",
        (F.col("weekday") * HOURS_PER_DAY + F.col("hour_of_day")).alias("hour"),
        (F.col("usual") * F.col("factor")).alias("forecast"),
    )


def forecast_errors(forecast: DataFrame, hourly: DataFrame) -> dict[str, float]:
    """Return the total absolute error of the forecast and of a seasonal naive baseline (the previous week)."""
    join_keys = ["status_class", "hour"]
    baseline = hourly.withColumn(
        "hour", F.col("hour") + HOURS_PER_WEEK
    ).withColumnRenamed("count", "baseline")
    joined = (
        forecast.join(hourly, join_keys).join(baseline, join_keys, "left").fillna(0)
    )
    errors = [
        F.sum(F.abs(F.col(name) - F.col("count"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return joined.agg(*errors).first().asDict()
