"""Compare the period-parsing column expressions with a token-based reference parser. The questions are synthetic."""

import re
from datetime import date, datetime, time, timedelta, timezone
from random import Random

from logtide.functions.times import EPOCH, MONTH_NAMES
from logtide.plans import learning
from tests.support import query_archive, sorted_rows, utc, write_archive

DAY = timedelta(days=1)
WINDOW = timedelta(minutes=10)
UNPARSED_PERIOD_KEYWORDS = "since before after until last ago week month days".split()


def day_range_bounds(start, end):
    return datetime.combine(start, time.min, timezone.utc), datetime.combine(
        end, time.min, timezone.utc
    )


def month_bounds(day):
    month_start = day.replace(day=1)
    return day_range_bounds(month_start, (month_start + 32 * DAY).replace(day=1))


def parse_explicit_date(words, previous_token, today):
    patterns = {"M": "|".join(MONTH_NAMES), "D": r"\d\d?", "Y": r"\d{4}"}
    date_format = "".join(
        next(
            (
                field
                for field, pattern in patterns.items()
                if re.fullmatch(pattern, word)
            ),
            "?",
        )
        for word in words
    )
    if date_format not in ("M", "MY", "DM", "MD", "DMY", "MDY") or (
        words == ["may"] and previous_token != "in"
    ):
        return None
    parts = dict(zip(date_format, words))
    day = date(
        int(parts.get("Y", today.year)),
        MONTH_NAMES.index(parts["M"]) + 1,
        int(parts.get("D", 1)),
    )
    return day_range_bounds(day, day + DAY) if "D" in date_format else month_bounds(day)


def span(words, previous_token, today):
    text = " ".join(words)
    monday = today - today.weekday() * DAY
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[t ]\d\d:\d\d:\d\d(\.\d+)?(z|[+-]\d\d:\d\d)?", text
    ):
        timestamp = datetime.fromisoformat(text.upper())
        start = (
            EPOCH
            + (timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH)
            // WINDOW
            * WINDOW
        )
        return start, start + WINDOW
    if re.fullmatch(r"\d{4}-\d\d?-\d\d?", text):
        day = date(*map(int, text.split("-")))
        return day_range_bounds(day, day + DAY)
    if re.fullmatch(r"last \d+ days", text) and 1 <= int(words[1]) <= 9999:
        return day_range_bounds(today - (int(words[1]) - 1) * DAY, today + DAY)
    relative_periods = {
        "today": day_range_bounds(today, today + DAY),
        "yesterday": day_range_bounds(today - DAY, today),
        "this week": day_range_bounds(monday, monday + 7 * DAY),
        "last week": day_range_bounds(monday - 7 * DAY, monday),
        "this month": month_bounds(today),
        "last month": month_bounds(today.replace(day=1) - DAY),
    }
    return relative_periods.get(text) or parse_explicit_date(
        words, previous_token, today
    )


def parse_period(question, today):
    """Return the start times of the period's first and last windows. Raise ``ValueError`` if the period is invalid."""
    words = [
        word
        for raw in (question or "").encode().lower().split()
        if (word := raw.decode().rstrip("?!,.;"))
    ]
    tokens = [""]
    while words:
        candidates = (
            (span(words[:length], tokens[-1], today), length) for length in (3, 2, 1)
        )
        token, length = next(
            (candidate for candidate in candidates if candidate[0]), (words[0], 1)
        )
        tokens, words = [*tokens, token], words[length:]
    span_indices = [
        index for index, token in enumerate(tokens) if isinstance(token, tuple)
    ]
    start = learning.DEFAULT_PERIOD[0]
    end = learning.DEFAULT_PERIOD[1] + WINDOW
    if span_indices:
        start = tokens[span_indices[0]][0]
        end = tokens[span_indices[-1]][1]
    if len(span_indices) == 1 and tokens[span_indices[0] - 1] in ("since", "before"):
        is_since = tokens.pop(span_indices[0] - 1) == "since"
        start, end = (
            (start, day_range_bounds(today, today + DAY)[1])
            if is_since
            else (EPOCH, start)
        )
    has_unparsed_tokens = any(
        token in UNPARSED_PERIOD_KEYWORDS or re.match(r"\d+-", token)
        for token in tokens
        if isinstance(token, str)
    )
    if (
        has_unparsed_tokens
        or start >= end
        or (
            len(span_indices) > 1
            and tokens[span_indices[0] + 1 : span_indices[-1]] != ["to"]
        )
    ):
        raise ValueError(question)
    return start, end - WINDOW


def test_periods_match_reference_parser_for_archived_and_random_questions(
    spark, medium_archive, tmp_path
):
    rng = Random(11)
    vocabulary = "since before to to in last this week month days today, Yesterday? May March february 2024 7 30 0 ,".split()
    vocabulary += [
        "2025-3-7",
        "2025-03-09",
        "12:34:56",
        "2025-03-09T23:59:59-04:00",
        "2025-",
        "last 3 days",
        "/to",
    ]
    random_texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(5000)
    ]
    questions = query_archive(
        medium_archive, "SELECT asked_at, question FROM dated_questions"
    )
    questions += [
        (utc("2025-01-01") + rng.randrange(99) * DAY, text) for text in random_texts
    ]
    expected = []
    for question_id, (asked_at, text) in enumerate(questions):
        try:
            expected.append((question_id, *parse_period(text, asked_at.date()), None))
        except ValueError:
            expected.append((question_id, None, None, "bad_period"))

    archive = write_archive(
        tmp_path,
        dated_questions=[(n, *row, None, False) for n, row in enumerate(questions)],
    )

    assert sorted_rows(learning.resolve_question_periods(spark, archive)) == expected
