"""Parse Common Log Format lines into access events."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.addresses import is_dotted_quad
from logtide.functions.times import MONTH_NAMES
from logtide.relational import with_columns_no_pushdown

REJECT_REASONS = ("format", "timestamp", "host")

# All Latin-1 whitespace characters. Java matches an explicit list several times faster than character ranges.
_WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0"
_OPTIONAL_WHITESPACE = f"[{_WHITESPACE_CHARS}]*+"
_FIELD_SEPARATOR = f"[{_WHITESPACE_CHARS}]++"
_TOKEN = f"[^{_WHITESPACE_CHARS}]++"

# Common Log Format: host ident user [time] "method path protocol" status size
_LINE_PATTERN = _FIELD_SEPARATOR.join(
    [
        f"{_OPTIONAL_WHITESPACE}(?<host>{_TOKEN})",
        _TOKEN,
        _TOKEN,
        r"\[(?<time>[^\]]++)\]",
        f'"(?<method>{_TOKEN})',
        f"(?<path>{_TOKEN})",
        '(?<protocol>[^"]*+)"',
        r"(?<status>\d{3}|-)",
        rf"(?<size>\d++|-){_OPTIONAL_WHITESPACE}",
    ]
)

# Common Log Format timestamp, e.g. 12/Mar/2025:10:22:07 -0400
_TIMESTAMP_PATTERN = (
    r"(?<day>\d\d?)/(?<month>\w{3})/(?!0000)(?<year>\d{4}):(?<hour>\d\d?):(?<minute>\d\d?):(?<second>\d\d?)"
    rf"{_FIELD_SEPARATOR}(?:Z|(?<zoneHours>[+-]\d\d):?(?<zoneMinutes>\d\d))"
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event fields and add a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check: ``format``, ``timestamp``, then ``host`` (not an IP address).
    ``timestamp`` preserves the server's local time and UTC offset; ``event_time`` is the parsed instant.
    """
    parsed = _normalize(_parse_times(_split_fields(lines)))
    reason = (
        F.when(F.col("host") == "", "format")
        .when(F.col("event_time").isNull(), "timestamp")
        .when(~is_dotted_quad(F.col("host")), "host")
    )
    fields = [
        "host",
        "client_ip",
        "timestamp",
        "event_time",
        "method",
        "path",
        "protocol",
        "status",
        "bytes",
    ]
    return with_columns_no_pushdown(parsed, reason=reason).select(
        *lines.columns, *fields, "reason"
    )


def select_accepted_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("line", "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return one event per valid line. Columns other than ``line`` are passed through."""
    return select_accepted_events(classify_lines(lines))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with their rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def line_count_aggs() -> list[Column]:
    """Return count expressions over classified lines, for use with ``agg`` or ``observe``."""
    reason = F.col("reason")
    return [
        F.count("*").alias("lines"),
        F.count_if(reason.isNull()).alias("sent"),
        F.count(reason).alias("skipped"),
        *(F.count_if(reason == name).alias(f"bad_{name}") for name in REJECT_REASONS),
    ]


def compute_ingest_counts(lines: DataFrame) -> DataFrame:
    """Summarize each file: accepted lines, rejected lines by reason, and the time range of accepted events."""
    accepted_time = F.when(F.col("reason").isNull(), F.col("event_time"))
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            *line_count_aggs(),
            F.min(accepted_time).alias("first_event"),
            F.max(accepted_time).alias("last_event"),
        )
    )


def _extract_groups(col_name: str, pattern: str, templates: list[str]) -> Column:
    """Return an array of ``templates`` filled with the named groups of a full match; groups are empty on no match.

    The regex runs once, whereas ``regexp_extract`` would run it once per group. Only the last element may
    contain spaces.
    """
    group_refs = {
        name: f"${index}"
        for index, name in enumerate(re.findall(r"\(\?<(\w+)>", pattern), 1)
    }
    delimited = F.regexp_replace(
        col_name, rf"(?s)\A(?:{pattern}|.*)\z", " ".join(templates).format(**group_refs)
    )
    return F.split(delimited, " ", len(templates))


def _split_fields(lines: DataFrame) -> DataFrame:
    templates = [
        "{host}",
        "{method}",
        "{path}",
        "{status}",
        "{size}",
        "{time}]{protocol}",
    ]
    host, method, path, status, size, time_and_protocol = (
        F.col("_fields")[i] for i in range(len(templates))
    )
    return lines.withColumn(
        "_fields", _extract_groups("line", _LINE_PATTERN, templates)
    ).withColumns(
        {
            "host": host,
            "time": F.substring_index(time_and_protocol, "]", 1),
            "method": method,
            "path": path,
            "protocol": F.substr(
                time_and_protocol, F.instr(time_and_protocol, "]") + 1
            ),
            "status": status,
            "size": size,
        }
    )


def _parse_times(df: DataFrame) -> DataFrame:
    templates = [
        "{year}",
        "{month}",
        "{day}",
        "{hour}",
        "{minute}",
        "{second}",
        "{zoneHours}:{zoneMinutes}",
    ]
    year, month_name, day, hour, minute, second, utc_offset = (
        F.col("_time")[i] for i in range(len(templates))
    )
    month = F.find_in_set(
        F.lower(month_name), F.lit(",".join(name[:3] for name in MONTH_NAMES))
    )
    timestamp = F.concat(
        F.concat_ws(
            "-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")
        ),
        F.lit("T"),
        F.concat_ws(":", *(F.lpad(part, 2, "0") for part in (hour, minute, second))),
        F.when(utc_offset.isin(":", "-00:00"), "+00:00").otherwise(utc_offset),
    )
    return (
        df.withColumn("_time", _extract_groups("time", _TIMESTAMP_PATTERN, templates))
        .withColumn("timestamp", timestamp)
        .withColumn("event_time", F.col("timestamp").try_cast("timestamp"))
    )


def _normalize(df: DataFrame) -> DataFrame:
    method = F.col("method")
    return df.withColumns(
        {
            "client_ip": F.col("host"),
            "method": F.when(method.rlike(r"^\p{L}+\z"), method).otherwise("UNKNOWN"),
            "status": _parse_numeric_field(F.col("status"), "int"),
            "bytes": _parse_numeric_field(F.col("size"), "bigint"),
        }
    )


def _parse_numeric_field(raw_value: Column, data_type: str) -> Column:
    return F.when(raw_value == "-", "0").otherwise(raw_value).try_cast(data_type)
