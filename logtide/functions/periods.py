"""Parse a question's natural-language time expressions into a period, relative to the date it was asked.

A *span* is a timestamp, a date (numeric or with a month name), a month, today, yesterday, this or last week or
month, or the last N days. A period is a single span, "since <span>", "before <span>" or "<span> to <span>". Any
other time expression is rejected to avoid returning results for the wrong period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.times import (
    EPOCH,
    MONTH_NAMES,
    timestamp_literal,
    utc_midnight,
    parse_day,
    parse_iso_timestamp,
    plus_minutes,
    window_start,
)
from logtide.relational import with_columns_no_pushdown
from logtide.settings import WINDOW_MINUTES

# Replaces an extracted span in the text. Tokens contain no whitespace, so it cannot collide with one.
SPAN_PLACEHOLDER = "\t"

_MONTH = f"(?:{'|'.join(MONTH_NAMES)})"
# Formats with a common prefix are ordered longest first. A bare "may" is skipped because it is more likely a verb.
_SPAN_FORMATS = (
    r"\d{4}-\d\d-\d\d[t ]\d\d:\d\d:\d\d(?:\.\d+)?(?:z|[+-]\d\d:\d\d)?",
    r"\d{4}-\d\d?-\d\d?",
    rf"(?:\d\d? {_MONTH}|{_MONTH} \d\d?|{_MONTH}) \d{{4}}",
    rf"\d\d? {_MONTH}|{_MONTH} \d\d?|(?!may){_MONTH}|(?<= in )may",
    r"today|yesterday|(?:this|last) (?:week|month)|last 0*[1-9]\d{0,3} days",
)
_SPAN_PATTERN = f"(?i)(?<= )(?:{'|'.join(_SPAN_FORMATS)})(?= )"
_OPEN_ENDED_PATTERN = f"(?i) (since|before) {SPAN_PLACEHOLDER}"
_UNPARSED_TIME_PATTERN = (
    r"(?i) (?:(?:since|before|after|until|last|ago|week|month|days) |\d+-)"
)


def with_period(
    questions_df: DataFrame, today: Column, default: tuple[datetime, datetime]
) -> DataFrame:
    """Add ``from_time`` and ``to_time``, the start times of the first and last window each ``question`` covers.

    The bounds are ``default`` if no time is mentioned, and null if the period is invalid, empty or unparseable.
    Also add ``other_words``, the tokens outside spans, stripped of trailing punctuation and padded by single spaces.
    """
    padded = F.concat(F.lit(" "), F.coalesce("question", F.lit("")), F.lit(" "))
    words = F.regexp_replace(padded, r"(?<![?!,.;])(?:[?!,.;]*+\s)++", " ")
    extracted_df = with_columns_no_pushdown(
        questions_df,
        _texts=F.regexp_extract_all(words, F.lit(_SPAN_PATTERN), 0),
        _today=today,
        other_words=F.regexp_replace(words, _SPAN_PATTERN, SPAN_PLACEHOLDER),
    )
    other_words = F.col("other_words")
    span_count = F.size("_texts")
    parsed_df = with_columns_no_pushdown(
        extracted_df,
        _spans=F.transform(
            "_texts", lambda text: _parse_span(F.lower(text), F.col("_today"))
        ),
        _open_end=F.when(
            span_count == 1,
            F.lower(F.regexp_extract(other_words, _OPEN_ENDED_PATTERN, 1)),
        ),
    )

    first_span = F.get("_spans", 0)
    last_span = F.try_element_at("_spans", F.lit(-1))
    open_end = F.col("_open_end")
    start = F.when(open_end == "before", timestamp_literal(EPOCH)).otherwise(
        first_span["start"]
    )
    end = F.when(open_end == "before", first_span["start"]).when(
        open_end == "since", utc_midnight(F.col("_today") + 1)
    )
    end = end.otherwise(last_span["end"])
    has_valid_period = (
        (span_count == 1)
        | (
            (span_count == 2)
            & other_words.rlike(f"(?i){SPAN_PLACEHOLDER} to {SPAN_PLACEHOLDER}")
        )
    ) & (start < end)
    is_fully_parsed = (
        ~F.when(span_count == 1, F.regexp_replace(other_words, _OPEN_ENDED_PATTERN, ""))
        .otherwise(other_words)
        .rlike(_UNPARSED_TIME_PATTERN)
    )

    def resolve_bound(parsed_bound: Column, default_bound: datetime) -> Column:
        return F.when(
            is_fully_parsed,
            F.when(span_count == 0, timestamp_literal(default_bound)).when(
                has_valid_period, parsed_bound
            ),
        )

    bounds = {
        "from_time": resolve_bound(start, default[0]),
        "to_time": resolve_bound(plus_minutes(end, -WINDOW_MINUTES), default[1]),
    }
    return with_columns_no_pushdown(parsed_df, **bounds).select(
        *questions_df.columns, "other_words", *bounds
    )


def _parse_span(text: Column, today: Column) -> Column:
    """Parse a lowercase span into a struct of ``start`` and exclusive ``end``. Both are null for an invalid date."""
    week_start = F.trunc(today, "week")
    month_start = F.trunc(today, "month")
    window = window_start(parse_iso_timestamp(F.upper(text)))

    def extract_int(pattern: str) -> Column:
        return F.regexp_substr(text, F.lit(pattern)).cast("int")

    numeric_date = _make_date(
        extract_int(r"^\d+"), extract_int(r"(?<=-)\d+"), extract_int(r"\d+$")
    )
    month = F.array_position(F.lit(MONTH_NAMES), F.regexp_substr(text, F.lit("[a-z]+")))
    day = extract_int(r"\b\d\d?\b")
    textual_date = _make_date(
        F.coalesce(extract_int(r"\d{4}"), F.year(today)),
        month,
        F.coalesce(day, F.lit(1)),
    )
    return (
        F.when(text == "today", _day_span(today, today + 1))
        .when(text == "yesterday", _day_span(today - 1, today))
        .when(text == "this week", _day_span(week_start, week_start + 7))
        .when(text == "last week", _day_span(week_start - 7, week_start))
        .when(
            text == "this month", _day_span(month_start, F.add_months(month_start, 1))
        )
        .when(
            text == "last month", _day_span(F.add_months(month_start, -1), month_start)
        )
        .when(
            text.endswith("days"),
            _day_span(F.date_sub(today + 1, extract_int(r"\d+")), today + 1),
        )
        .when(
            text.contains(":"),
            F.struct(
                window.alias("start"), plus_minutes(window, WINDOW_MINUTES).alias("end")
            ),
        )
        .when(text.contains("-"), _day_span(numeric_date, numeric_date + 1))
        .otherwise(
            _day_span(
                textual_date,
                F.when(day.isNull(), F.add_months(textual_date, 1)).otherwise(
                    textual_date + 1
                ),
            )
        )
    )


def _make_date(year: Column, month: Column, day: Column) -> Column:
    return parse_day(F.format_string("%04d-%02d-%02d", year, month, day))


def _day_span(start_date: Column, end_date: Column) -> Column:
    return F.struct(
        utc_midnight(start_date).alias("start"), utc_midnight(end_date).alias("end")
    )
