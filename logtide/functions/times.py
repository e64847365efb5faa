"""UTC calendar arithmetic and strict ISO-8601 parsing.

All arithmetic uses microseconds since the epoch, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.settings import WINDOW_MINUTES

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Spark's casts also accept strings such as "1995-7-3", so the format is validated first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def window_start(
    timestamp: Column | str, minutes: int | Column = WINDOW_MINUTES
) -> Column:
    """Return the start of the epoch-aligned, half-open window of the given length that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, _minutes_to_micros(minutes)))


def plus_minutes(timestamp: Column | str, minutes: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + _minutes_to_micros(minutes))


def to_inclusive_end(timestamp: Column | str) -> Column:
    """Convert an exclusive upper bound to an inclusive one by subtracting one microsecond."""
    return F.timestamp_micros(F.unix_micros(timestamp) - 1)


def utc_day(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week that contains ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month that contains ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal. A naive ``datetime`` is treated as UTC, and a ``date`` as midnight UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((value - EPOCH) // timedelta(microseconds=1)))


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for invalid input."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text).try_cast("date")


def parse_iso_timestamp(text: Column, allow_bare_date: bool = False) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text_with_zone = F.when(text.rlike(rf"^{_DATE}{_TIME_OF_DAY}{_ZONE}\z"), text)
    text_with_zone = text_with_zone.when(
        text.rlike(rf"^{_DATE}{_TIME_OF_DAY}\z"), F.concat(text, F.lit("Z"))
    )
    if allow_bare_date:
        text_with_zone = text_with_zone.when(
            text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z"))
        )
    return text_with_zone.try_cast("timestamp")


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as a UTC string, such as ``2025-03-12 14:20:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def _minutes_to_micros(minutes: int | Column) -> Column:
    if isinstance(minutes, Column):
        return minutes.cast("long") * MICROS_PER_MINUTE
    return F.lit(minutes * MICROS_PER_MINUTE)
