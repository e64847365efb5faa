"""The five metric store queries, each run in batch for a table of validated requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.addresses import network_prefix
from logtide.functions.times import to_inclusive_end, utc_midnight
from logtide.operators.ranges import RANGE_LIMIT, get_range_rows, compute_range_totals
from logtide.operators.requests import (
    ANOMALY_LIST,
    HITS_FOR_PATH,
    IP_VOLUME,
    MAX_TOP_N,
    RANGE_METRICS,
    STATUS_DISTRIBUTION,
    TOP_IPS,
    filter_valid_requests,
)
from logtide.relational import (
    join_summary,
    bloom_prefilter,
    with_row_numbers,
    top_n_per_group,
    union_all,
)
from logtide.sources.pruning import during
from logtide.sources.store import MetricTables


@dataclass(frozen=True)
class SeriesSpec:
    """The request metric, subject column and total column names for one of the three time series."""

    metric: str
    subject: str
    totals: Mapping[str, str]

    def keyed(self, metrics: DataFrame) -> DataFrame:
        """Return the series with the ``metric`` and ``subject`` keys used to join it to requests."""
        subject = F.col(self.subject).alias("subject")
        time_columns = [
            name for name in ("day", "window_start") if name in metrics.columns
        ]
        return metrics.select(
            F.lit(self.metric).alias("metric"), subject, *time_columns, *self.totals
        )


PATH_SERIES = SeriesSpec(
    HITS_FOR_PATH, "path", {"hit_count": "total_hits", "byte_total": "total_bytes"}
)
IP_SERIES = SeriesSpec(IP_VOLUME, "client_ip", {"request_count": "total_requests"})
STATUS_SERIES = SeriesSpec(
    STATUS_DISTRIBUTION, "status_class", {"count": "total_count"}
)


def read_series(
    validated: DataFrame,
    metrics: DataFrame,
    series: SeriesSpec,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Return the stored windows matching each valid ``series`` request's subject and range, numbered newest first."""
    rows = get_range_rows(
        get_requested_ranges(validated, series.metric), series.keyed(metrics), limit
    )
    subject = F.col("subject").alias(series.subject)
    return rows.select(
        "request_id", "position", subject, "window_start", *series.totals
    )


def read_totals(
    validated: DataFrame,
    metrics: DataFrame,
    series: SeriesSpec,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Return the ``read_series`` totals per request, omitting requests with no matching windows."""
    totals = compute_range_totals(
        get_requested_ranges(validated, series.metric), series.keyed(metrics), limit
    )
    return totals.filter(F.col("windows_aggregated") > 0).select(
        "request_id",
        F.col("subject").alias(series.subject),
        *(
            F.col(column).alias(total_name)
            for column, total_name in series.totals.items()
        ),
        "windows_aggregated",
    )


def read_top_ips(validated: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """For each valid request, return the top ``n`` clients in the window starting exactly at ``from_time``."""
    requests = filter_valid_requests(validated, TOP_IPS).select(
        "request_id", F.col("from_time").alias("window_start"), "n"
    )
    pruned = during(
        leaderboard, "window_start", requests, "window_start", "window_start"
    )
    prefiltered = bloom_prefilter(
        pruned, requests.select("window_start").distinct(), ["window_start"]
    )
    top_ips = top_n_per_group(
        prefiltered, ["window_start"], [F.desc("request_count"), "client_ip"], MAX_TOP_N
    )
    return (
        join_summary(requests, top_ips, ["window_start"])
        .filter(F.col("rank") <= F.col("n"))
        .select(
            "request_id", F.col("rank").alias("position"), "client_ip", "request_count"
        )
    )


def read_anomalies(validated: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return all anomalies on each valid request's UTC day, numbered newest first, then by metric and subject."""
    requests = filter_valid_requests(validated, ANOMALY_LIST).select(
        "request_id", "day"
    )
    pruned = during(
        anomalies,
        "window_start",
        requests,
        utc_midnight("day"),
        to_inclusive_end(utc_midnight(F.col("day") + 1)),
    )
    return requests.join(number_anomalies(pruned, ["day"]), "day").select(
        "request_id",
        "position",
        "window_start",
        "metric",
        "subject",
        "value",
        "threshold",
    )


def number_anomalies(anomalies: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add each anomaly's ``position`` in its group: newest first, then by metric and subject."""
    newest_first = (-F.unix_micros("window_start")).alias("newest")
    slice_by = F.struct(
        newest_first, "metric", network_prefix(F.col("subject")).alias("network")
    )
    return with_row_numbers(anomalies, group_keys, slice_by, ["subject"], "position")


def answer_requests(validated: DataFrame, tables: MetricTables) -> DataFrame:
    """Return the results for all five request types in one DataFrame, with at least one row per request.

    ``outcome`` is ``answered``, ``no_data`` or the request's validation error.
    """
    totals = compute_range_totals(
        get_requested_ranges(validated, *RANGE_METRICS), union_series(tables)
    )
    top_ips = read_top_ips(validated, tables.leaderboard)
    results = union_all(
        [
            totals.filter(F.col("windows_aggregated") > 0).select(
                "request_id",
                F.lit(1).alias("position"),
                "subject",
                "value",
                F.when(F.col("metric") == HITS_FOR_PATH, F.col("total_bytes")).alias(
                    "total_bytes"
                ),
                "windows_aggregated",
            ),
            top_ips.withColumnsRenamed(
                {"client_ip": "subject", "request_count": "value"}
            ),
            read_anomalies(validated, tables.anomalies).withColumnRenamed(
                "metric", "anomaly_metric"
            ),
        ]
    )
    has_result = F.col("position").isNotNull()
    requested_window = F.when(
        has_result & (F.col("metric") == TOP_IPS), F.col("from_time")
    )
    return (
        validated.drop("subject")
        .join(results, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("position", F.lit(1)).alias("position"),
            F.coalesce(
                "error", F.when(has_result, "answered").otherwise("no_data")
            ).alias("outcome"),
            "subject",
            F.coalesce("window_start", requested_window).alias("window_start"),
            "anomaly_metric",
            "value",
            "threshold",
            "total_bytes",
            "windows_aggregated",
        )
    )


def union_series(tables: MetricTables) -> DataFrame:
    """Union the three series, with the count as ``value`` and, for paths, ``total_bytes``."""
    return union_all(
        [
            PATH_SERIES.keyed(tables.by_path).withColumnsRenamed(
                {"hit_count": "value", "byte_total": "total_bytes"}
            ),
            IP_SERIES.keyed(tables.by_ip).withColumnRenamed("request_count", "value"),
            STATUS_SERIES.keyed(tables.by_status).withColumnRenamed("count", "value"),
        ]
    )


def get_requested_ranges(validated: DataFrame, *metrics: str) -> DataFrame:
    return filter_valid_requests(validated, *metrics).select(
        "request_id", "metric", "subject", "from_time", "to_time"
    )
