"""Single-request versions of the five metric store queries, for callers such as dashboards.

Each query takes a metric table and scalar arguments, and raises ``InvalidRequest`` under the same validation
rules as batch requests. Times are ISO-8601 strings, ``datetime`` or ``date``; naive values are treated as UTC.
Arguments become literal filters, so queries on a stored table scan only the requested day partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.times import utc_day
from logtide.operators.ranges import RANGE_LIMIT
from logtide.operators.reads import IP_SERIES, PATH_SERIES, STATUS_SERIES, SeriesSpec
from logtide.operators.requests import (
    ANOMALY_LIST,
    VALIDATION_ERRORS,
    TOP_IPS,
    validate_requests,
)

TimeLike = str | date | None


class InvalidRequest(ValueError):
    """Raised when a request fails validation. ``error`` holds the error code, such as ``reversed_range``."""

    def __init__(self, error: str) -> None:
        super().__init__(f"{error}: {VALIDATION_ERRORS[error]}")
        self.error = error


def path_series(
    by_path: DataFrame,
    path: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Return an exact path's windows with ``window_start`` in ``[start, end]``, newest first."""
    return _query_windows(by_path, PATH_SERIES, path, start, end, limit)


def ip_series(
    by_ip: DataFrame,
    address: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Return a client's windows with ``window_start`` in ``[start, end]``, newest first."""
    return _query_windows(by_ip, IP_SERIES, address, start, end, limit)


def status_series(
    by_status: DataFrame,
    status_class: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Return a status class's windows with ``window_start`` in ``[start, end]``, newest first."""
    return _query_windows(by_status, STATUS_SERIES, status_class, start, end, limit)


def path_totals(
    by_path: DataFrame,
    path: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Sum the hits and bytes of ``path_series`` into one row, or no rows if the series is empty."""
    return _sum_windows(path_series(by_path, path, start, end, limit), PATH_SERIES)


def ip_totals(
    by_ip: DataFrame,
    address: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Sum the request counts of ``ip_series`` into one row, or no rows if the series is empty."""
    return _sum_windows(ip_series(by_ip, address, start, end, limit), IP_SERIES)


def status_totals(
    by_status: DataFrame,
    status_class: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None = RANGE_LIMIT,
) -> DataFrame:
    """Sum the response counts of ``status_series`` into one row, or no rows if the series is empty."""
    return _sum_windows(
        status_series(by_status, status_class, start, end, limit), STATUS_SERIES
    )


def top_ips(
    leaderboard: DataFrame, window: TimeLike, n: int | None = None
) -> DataFrame:
    """Return the top ``n`` clients by request count for the window starting exactly at ``window``."""
    request = _ValidatedRequest(leaderboard, TOP_IPS, start=window, n=n)
    clients = _filter_time_range(leaderboard, request.start, request.start).select(
        "client_ip", "request_count"
    )
    return clients.orderBy(F.desc("request_count"), "client_ip").limit(request.n)


def anomalies_for_day(anomalies: DataFrame, day: TimeLike) -> DataFrame:
    """Return all anomalies for a UTC day, ordered newest first, then by metric and subject."""
    request = _ValidatedRequest(anomalies, ANOMALY_LIST, day=day)
    day_anomalies = anomalies.filter(F.col("day") == request.day).drop("day")
    return day_anomalies.orderBy(F.desc("window_start"), "metric", "subject")


class _ValidatedRequest:
    """Validated arguments for a single request, with the time bounds and day as literal columns."""

    def __init__(
        self,
        table: DataFrame,
        metric: str,
        subject: str | None = None,
        start: TimeLike = None,
        end: TimeLike = None,
        day: TimeLike = None,
        n: int | None = None,
    ) -> None:
        string_fields = {
            "metric": metric,
            "subject": subject,
            "from_text": start,
            "to_text": end,
            "day_text": day,
        }
        request = table.sparkSession.range(1, numPartitions=1).select(
            F.col("id").alias("request_id"),
            *(
                _string_literal(value).alias(name)
                for name, value in string_fields.items()
            ),
            F.lit(n).cast("bigint").alias("n"),
        )
        result_cols = [
            "error",
            F.unix_micros("from_time"),
            F.unix_micros("to_time"),
            F.unix_date("day"),
            "n",
        ]
        error, start_micros, end_micros, epoch_day, self.n = (
            validate_requests(request).select(result_cols).first()
        )
        if error is not None:
            raise InvalidRequest(error)
        self.start = F.timestamp_micros(F.lit(start_micros))
        self.end = F.timestamp_micros(F.lit(end_micros))
        self.day = F.date_from_unix_date(F.lit(epoch_day))


def _string_literal(value: TimeLike) -> Column:
    return F.lit(value.isoformat() if isinstance(value, date) else value).cast("string")


def _filter_time_range(table: DataFrame, start: Column, end: Column) -> DataFrame:
    if "day" in table.columns:
        table = table.filter(F.col("day").between(utc_day(start), utc_day(end)))
    return table.filter(F.col("window_start").between(start, end))


def _query_windows(
    metrics: DataFrame,
    spec: SeriesSpec,
    subject: str,
    start: TimeLike,
    end: TimeLike,
    limit: int | None,
) -> DataFrame:
    request = _ValidatedRequest(metrics, spec.metric, subject, start, end)
    rows = _filter_time_range(
        metrics.filter(F.col(spec.subject) == subject), request.start, request.end
    )
    sorted_windows = rows.select(spec.subject, "window_start", *spec.totals).orderBy(
        F.desc("window_start")
    )
    return sorted_windows if limit is None else sorted_windows.limit(limit)


def _sum_windows(windows: DataFrame, spec: SeriesSpec) -> DataFrame:
    sum_exprs = [F.sum(measure).alias(name) for measure, name in spec.totals.items()]
    return windows.groupBy(spec.subject).agg(
        *sum_exprs, F.count("*").alias("windows_aggregated")
    )
