"""Reports on the site's traffic over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import (
    most_frequent,
    is_client_error,
    is_server_error,
    all_not_null,
    total,
)
from logtide.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    utc_midnight,
    plus_minutes,
    utc_day,
)
from logtide.operators.metrics import aggregate_by_window, with_windows
from logtide.relational import pair_consecutive_rows
from logtide.settings import DEFAULT_SETTINGS, WINDOW_MINUTES, MetricSettings

# Alert level -> (burn rate threshold, long lookback, short lookback), with lookbacks in minutes. Both must reach
# the threshold, which corresponds to spending 2% of a monthly error budget in one hour, or 5% in six hours. The
# short lookback confirms that the burn is ongoing.
BURN_ALERTS = {"fast": (14.4, 60, 10), "slow": (6.0, 360, 30)}


def error_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``requests``, ``count_4xx`` and ``count_5xx``."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_client_error()).alias("count_4xx"),
        F.count_if(is_server_error()).alias("count_5xx"),
    ]


def error_rate() -> Column:
    return F.try_divide(F.col("count_4xx") + F.col("count_5xx"), "requests")


def compute_status_distribution(events: DataFrame) -> DataFrame:
    """Compute status class counts and the error rate per window, including empty windows on days with traffic."""
    status = F.col("status")
    predicates = {
        f"count_{digit}xx": status.between(100 * digit, 100 * digit + 99)
        for digit in range(1, 6)
    }
    predicates["count_other"] = ~status.between(100, 599)
    counts = F.struct(
        F.count("*").alias("requests"),
        *(F.count_if(predicate).alias(name) for name, predicate in predicates.items()),
    )
    windows_by_day = (
        aggregate_by_window(
            events.filter(all_not_null("status")), [], counts.alias("counts")
        )
        .groupBy(utc_day("window_start").alias("day"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("window_start", "counts"))
            ).alias("windows")
        )
    )
    return (
        windows_by_day.withColumn(
            "minute",
            F.explode(
                F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1), F.lit(WINDOW_MINUTES))
            ),
        )
        .withColumn("window_start", plus_minutes(utc_midnight("day"), F.col("minute")))
        .withColumn("counts", F.try_element_at("windows", "window_start"))
        .select("window_start", "counts.*")
        .fillna(0)
        .withColumn("error_rate", error_rate())
    )


def build_daily_summary(
    events: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize volume, distinct clients and paths, errors, peak window and anomaly count per UTC day.

    Grouping sets count by window, by client and window, and by path in one pass. Those counts are then rolled up
    by day.
    """
    windowed = with_windows(events, settings.window_minutes).withColumn(
        "day", utc_day("window_start")
    )
    grouping_sets = [
        ["day", "window_start"],
        ["day", "window_start", "client_ip"],
        ["day", "path"],
    ]
    is_window_total = (F.grouping("client_ip") + F.grouping("path") == 2).alias(
        "whole_window"
    )
    counts = windowed.groupingSets(
        grouping_sets, "day", "window_start", "client_ip", "path"
    ).agg(*error_count_aggs(), total("bytes").alias("total_bytes"), is_window_total)

    def window_level_value(name: str) -> Column:
        return F.when(F.col("whole_window"), F.col(name))

    spike_counts = [
        F.count_if(window_level_value(name) >= settings.status_floor)
        for name in ("count_4xx", "count_5xx")
    ]
    spike_counts.append(
        F.count_if(all_not_null("client_ip") & (F.col("requests") >= settings.ip_floor))
    )
    return (
        counts.withColumn("window_start", window_level_value("window_start"))
        .groupBy("day")
        .agg(
            *(
                F.sum(window_level_value(name)).alias(name)
                for name in ("requests", "total_bytes")
            ),
            F.count_distinct("client_ip").alias("clients"),
            F.count("path").alias("paths"),
            *(
                F.sum(window_level_value(name)).alias(name)
                for name in ("count_4xx", "count_5xx")
            ),
            most_frequent("window_start", "requests").alias("peak_window"),
            F.max(window_level_value("requests")).alias("peak_requests"),
            sum(spike_counts).alias("anomaly_count"),
        )
    )


def compute_burn_rates(events: DataFrame, error_budget: float = 0.005) -> DataFrame:
    """Compute burn rates per non-empty window against ``error_budget``, the fraction of requests allowed to fail.

    For example, ``burn_60m`` is the 5xx rate over the hour ending with the window, divided by the budget.
    ``alert`` is the first matching level in ``BURN_ALERTS``. Unlike a fixed count threshold, it is independent of
    traffic volume.
    """
    lookbacks = sorted(
        {
            lookback
            for _, *alert_lookbacks in BURN_ALERTS.values()
            for lookback in alert_lookbacks
        }
    )
    age = F.col("age")

    def rolling_sum(lookback: int, column: str) -> Column:
        return F.sum(F.when(age < lookback, F.col(column)))

    burn_rates = [
        (rolling_sum(m, "count_5xx") / rolling_sum(m, "requests") / error_budget).alias(
            f"burn_{m}m"
        )
        for m in lookbacks
    ]
    alerts = [
        F.when(
            F.least(f"burn_{long_minutes}m", f"burn_{short_minutes}m") >= threshold,
            level,
        )
        for level, (threshold, long_minutes, short_minutes) in BURN_ALERTS.items()
    ]
    return (
        aggregate_by_window(
            events.filter(all_not_null("status")), [], *error_count_aggs()
        )
        .withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.lit(lookbacks[-1] - 1), F.lit(WINDOW_MINUTES))
            ),
        )
        .groupBy(plus_minutes("window_start", age).alias("window_start"))
        .agg(rolling_sum(WINDOW_MINUTES, "requests").alias("requests"), *burn_rates)
        .filter(all_not_null("requests"))
        .withColumn("alert", F.coalesce(*alerts))
    )


def find_traffic_gaps(
    events: DataFrame, min_windows: int = 3, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Find gaps of at least ``min_windows`` empty windows between non-empty ones, suggesting outages or lost logs."""
    windows = aggregate_by_window(
        events, [], F.count("*").alias("requests"), minutes=minutes
    )
    window_pairs = pair_consecutive_rows(
        windows, [], ["window_start", "requests"], slice_by=utc_day("window_start")
    )
    start = plus_minutes("earlier.window_start", minutes)
    end = F.col("later.window_start")
    empty_windows = (F.unix_micros(end) - F.unix_micros(start)) / (
        minutes * MICROS_PER_MINUTE
    )
    return window_pairs.select(
        start.alias("gap_start"),
        end.alias("gap_end"),
        empty_windows.cast("bigint").alias("empty_windows"),
        F.col("earlier.requests").alias("requests_before"),
        F.col("later.requests").alias("requests_after"),
    ).filter(F.col("empty_windows") >= min_windows)
