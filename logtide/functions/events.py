"""Predicates and aggregates over the columns of an access event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.times import plus_minutes
from logtide.settings import CLOCK_TOLERANCE_MINUTES

STANDARD_CLASSES = ("1xx", "2xx", "3xx", "4xx", "5xx")
ERROR_CLASSES = ("4xx", "5xx")


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def status_class() -> Column:
    """Return the HTTP status class of ``status``: 404 is ``4xx``, 0 is ``0xx`` and null stays null."""
    return F.concat(F.expr("status div 100").cast("string"), F.lit("xx"))


def is_success() -> Column:
    return F.col("status").between(200, 399)


def is_client_error() -> Column:
    return F.col("status").between(400, 499)


def is_server_error() -> Column:
    return F.col("status").between(500, 599)


def is_error() -> Column:
    return F.col("status").between(400, 599)


def is_not_found() -> Column:
    return F.col("status") == 404


def has_plausible_time() -> Column:
    """Check that ``event_time`` is at most ``received_at`` plus the allowed clock skew. False if either is null."""
    max_event_time = plus_minutes("received_at", CLOCK_TOLERANCE_MINUTES)
    return F.coalesce(F.col("event_time") <= max_event_time, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def most_frequent(item_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``item_col`` value with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(F.when(all_not_null(item_col), F.struct(-F.col(count_col), item_col)))[
        item_col
    ]
