"""Parsing and validation of structured read requests.

A request has a ``metric``, the string arguments ``subject``, ``from_text``, ``to_text`` and ``day_text``, and
the top-N limit ``n``. Each metric uses some of these arguments and ignores the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.addresses import is_ipv4
from logtide.functions.events import STANDARD_CLASSES, all_not_null
from logtide.functions.times import parse_day, parse_iso_timestamp
from logtide.relational import with_columns_no_pushdown

HITS_FOR_PATH = "hits_for_path"
IP_VOLUME = "ip_volume"
STATUS_DISTRIBUTION = "status_distribution"
TOP_IPS = "top_ips"
ANOMALY_LIST = "anomalies"
RANGE_METRICS = (HITS_FOR_PATH, IP_VOLUME, STATUS_DISTRIBUTION)
METRICS = (*RANGE_METRICS, TOP_IPS, ANOMALY_LIST)

DEFAULT_TOP_N = 10
MAX_TOP_N = 100

# Error codes and their messages, in the order they are checked.
VALIDATION_ERRORS = {
    "unknown_metric": f"the metric must be one of {', '.join(METRICS)}",
    "missing_argument": "an argument that this metric needs is missing",
    "bad_subject": "the subject must be a path, an IPv4 address or a class from 1xx to 5xx, as the metric needs",
    "bad_from": "the start is not a real ISO-8601 date or time",
    "bad_to": "the end is not a real ISO-8601 date or time",
    "reversed_range": "the range ends before it starts",
    "bad_n": f"the list length must be between 1 and {MAX_TOP_N}",
    "bad_day": "the day is not a real date written as yyyy-MM-dd",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's arguments and set ``error`` to its first failed check, or null if it is valid.

    ``from_time``, ``to_time``, ``day`` and ``n`` are null where the metric does not use them or the request is
    invalid. Inputs are not trimmed or case-folded.
    """
    metric = F.col("metric")
    is_range = metric.isin(*RANGE_METRICS)
    is_top_ips = metric == TOP_IPS
    is_anomaly_list = metric == ANOMALY_LIST
    parsed = with_columns_no_pushdown(
        requests.withColumnRenamed("n", "given_n"),
        from_time=F.when(
            is_range | is_top_ips,
            parse_iso_timestamp(F.col("from_text"), allow_bare_date=True),
        ),
        to_time=F.when(
            is_range, parse_iso_timestamp(F.col("to_text"), allow_bare_date=True)
        ),
        day=F.when(is_anomaly_list, parse_day(F.col("day_text"))),
        n=F.when(
            is_top_ips,
            F.when(F.col("given_n") != 0, F.col("given_n")).otherwise(DEFAULT_TOP_N),
        ),
    )
    error_conditions = {
        "unknown_metric": metric.isNull() | ~metric.isin(*METRICS),
        "missing_argument": (
            is_range & ~all_not_null("subject", "from_text", "to_text")
        )
        | (is_top_ips & ~all_not_null("from_text"))
        | (is_anomaly_list & ~all_not_null("day_text")),
        "bad_subject": ~_is_valid_subject(F.col("subject"), metric),
        "bad_from": (is_range | is_top_ips) & ~all_not_null("from_time"),
        "bad_to": is_range & ~all_not_null("to_time"),
        "reversed_range": F.col("to_time") < F.col("from_time"),
        "bad_n": ~F.col("n").between(1, MAX_TOP_N),
        "bad_day": is_anomaly_list & ~all_not_null("day"),
    }
    validated = with_columns_no_pushdown(
        parsed,
        error=F.coalesce(
            *(F.when(error_conditions[error], error) for error in VALIDATION_ERRORS)
        ),
    )
    arguments = [
        F.when(~all_not_null("error"), F.col(name)).alias(name)
        for name in ("from_time", "to_time", "day", "n")
    ]
    return validated.select("request_id", "metric", "subject", "error", *arguments)


def filter_valid_requests(validated: DataFrame, *metrics: str) -> DataFrame:
    return validated.filter(F.col("error").isNull() & F.col("metric").isin(*metrics))


def _is_valid_subject(subject: Column, metric: Column) -> Column:
    return (
        F.when(metric == HITS_FOR_PATH, subject.rlike(r"\S"))
        .when(metric == IP_VOLUME, is_ipv4(subject))
        .when(metric == STATUS_DISTRIBUTION, subject.isin(*STANDARD_CLASSES))
        .otherwise(True)
    )
