"""Tests for operator question parsing and answering. The questions are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from logtide.functions.periods import with_period
from logtide.operators import questions
from logtide.operators.intents import extract_intents
from logtide.operators.spikes import build_anomaly_feed
from logtide.plans import learning
from logtide.plans.common_sql import CURRENT_IPS, CURRENT_PATHS, CURRENT_STATUSES
from logtide.plans.reads import load_current_tables
from logtide.sources.store import BY_IP, BY_PATH, BY_STATUS, MetricTables
from tests.support import (
    NOON,
    noon_plus,
    make_df,
    query_archive,
    collect_as_dicts,
    sorted_rows,
    utc,
    write_archive,
)

TODAY = date(2025, 3, 12)
HITS = "hits_for_path"
VOLUME = "ip_volume"
STATUS = "status_distribution"
TOP = "top_ips"
SPIKES = "anomalies"


def days(first, last=None):
    return utc(first), utc(f"{last or first}T23:50")


def window_bounds(first, last=None):
    return utc(first), utc(last or first)


REFUSED_PERIOD = (None, None)
PERIOD_CASES = {
    "hits on 2025-03-05?!": days("2025-03-05"),
    "on 2025-3-5": days("2025-03-05"),
    "from 2025-03-05 to\t7 MARCH.": days("2025-03-05", "2025-03-07"),
    "top 5 at 2025-03-24t19:43:00.5z": window_bounds("2025-03-24T19:40"),
    "2025-03-01 03:20:00 to 2025-03-01T09:09:59+05:30": window_bounds(
        "2025-03-01T03:20", "2025-03-01T03:30"
    ),
    "since 2025-02-10": days("2025-02-10", "2025-03-12"),
    "before 2025-02-10": days("1970-01-01", "2025-02-09"),
    "in the last 7 days": days("2025-03-06", "2025-03-12"),
    "on 10 February 2025": days("2025-02-10"),
    "February 29, 2024": days("2024-02-29"),
    "top 5 March 6": days("2025-03-05"),
    "YESTERDAY to today": days("2025-03-11", "2025-03-12"),
    "this week": days("2025-03-10", "2025-03-16"),
    "since last week": days("2025-03-03", "2025-03-12"),
    "last month": days("2025-02-01", "2025-02-28"),
    "during December": days("2025-12-01", "2025-12-31"),
    "/news/2020-01-01/ in July 1995": days("1995-07-01", "1995-07-31"),
    "may I see it in May": days("2025-05-01", "2025-05-31"),
    **dict.fromkeys(["may I see /today/", "", None], learning.DEFAULT_PERIOD),
    **dict.fromkeys(
        [
            "29 February",
            "2025-13-01",
            "2025-03-01T24:00:00",
            "on 2025-03",
            "today or yesterday",
        ],
        REFUSED_PERIOD,
    ),
    **dict.fromkeys(
        [
            "since 13 March",
            "today to yesterday",
            "before 1970-1-1",
            "last 0 days",
            "last night",
        ],
        REFUSED_PERIOD,
    ),
    **dict.fromkeys(
        [
            "two days ago",
            "after today",
            "since yesterday to today",
            "before since today",
        ],
        REFUSED_PERIOD,
    ),
}

# Maps (metric, question) to the expected (subject, n, error) of each intent.
INTENT_CASES = {
    (HITS, "compare /B, /a? and /B. 07/03"): [("/B", None, None), ("/a", None, None)],
    (HITS, "hits last night"): [(None, None, "missing_argument")],
    (VOLUME, "1.0.0.256, 01.0.0.1 last night"): [
        ("1.0.0.256", None, "bad_subject"),
        ("01.0.0.1", None, "bad_period"),
    ],
    (VOLUME, "by 10.20.59 over HTTP 1.1"): [(None, None, "missing_argument")],
    (STATUS, "Server errors, 404 or 4XX and 600"): [
        ("5xx", None, None),
        ("4xx", None, None),
    ],
    (STATUS, "redirects in the last 100 days"): [("3xx", None, None)],
    (TOP, "on March 6 the top 020 of 30"): [(None, 20, None)],
    (TOP, "top 0"): [(None, 10, None)],
    (TOP, "top 1000"): [(None, None, "bad_n")],
    (TOP, f"top {'9' * 400}"): [(None, None, "bad_n")],
    (SPIKES, "was 10.0.0.1 flagged 3 times"): [(None, None, None)],
    ("none", "delete /a last night"): [(None, None, "unknown_metric")],
}

# Maps (metric, question) to the expected subject and period after typo correction.
REPAIR_CASES = {
    (VOLUME, "10.0.0.1last wek"): ("10.0.0.1", *days("2025-03-03", "2025-03-09")),
    (HITS, "(/s?q=1) this mont"): ("/s?q=1", *days("2025-03-01", "2025-03-31")),
    (HITS, "/2yesterdy in Febuary"): ("/2yesterdy", *days("2025-02-01", "2025-02-28")),
    (STATUS, "4XXreplies between 1 March and 3 March"): (
        "4xx",
        *days("2025-03-01", "2025-03-03"),
    ),
    (STATUS, "redirets 2025-03-01 08:30 until 2025-03-01T09:00Z"): (
        "3xx",
        *window_bounds("2025-03-01T08:30", "2025-03-01T09:00"),
    ),
    (STATUS, "successful replies on Monday"): ("2xx", *REFUSED_PERIOD),
    (HITS, "/feb from the 10th of Feb until Mar 2nd"): (
        "/feb",
        *days("2025-02-10", "2025-03-02"),
    ),
    (HITS, "/ in the past 2 days"): ("/", *days("2025-03-11", "2025-03-12")),
    (HITS, "/ since2025-03-05"): ("/", *days("2025-03-05", "2025-03-12")),
    (HITS, "/ tday"): ("/", *days("2025-03-12")),
    **{
        (HITS, f"/ {phrase}"): ("/", *REFUSED_PERIOD)
        for phrase in ("in 2024", "on 02/10/2025", "up to today", "on 10 Mach")
    },
    (TOP, "busiest today at 14:20"): (None, *REFUSED_PERIOD),
    (SPIKES, "list the alerts of 2025-3-20"): (None, *days("2025-03-20")),
}

TODAY_RANGE_TEXT = "from 2025-03-12 00:00:00 to 2025-03-12 23:59:59 UTC"
MARCH_RANGE_TEXT = "from 2025-03-01 00:00:00 to 2025-03-31 23:59:59 UTC"
EMPTY_PERIOD_TEXT = "The period asked about is empty."
ERROR_SPIKE_TEXT = (
    "status_5xx_spike, 5xx with 250 requests (floor 200) from 2025-03-12 12:10:00"
)
CLIENT_SPIKE_TEXT = (
    "ip_request_spike, 10.0.0.1 with 600 requests (floor 500) from 2025-03-12 12:00:00"
)
ANSWER_CASES = {
    (HITS, "HITS FOR /DOCS/ TODAY?"): [
        ("answered", f"/docs/ had 7 hits and served 1 byte {TODAY_RANGE_TEXT}.")
    ],
    (VOLUME, "was 10.0.0.2 active on 2025-03-20"): [
        ("answered", f"{EMPTY_PERIOD_TEXT} 10.0.0.2 made 1 request {MARCH_RANGE_TEXT}.")
    ],
    (STATUS, "total server errors"): [
        (
            "answered",
            "Class 5xx had 250 responses from 2025-03-01 00:00:00 to 2025-03-12 23:59:59 UTC.",
        )
    ],
    (STATUS, "4xx and 5xx today"): [
        ("no_data", f"No traffic is stored for 4xx {MARCH_RANGE_TEXT}."),
        ("answered", f"Class 5xx had 250 responses {TODAY_RANGE_TEXT}."),
    ],
    (TOP, "top 2 at 2025-03-12T12:03:00Z"): [
        (
            "answered",
            "Client 1 from 2025-03-12 12:00:00 to 2025-03-12 12:09:59 UTC: 10.0.0.1 with 600 requests.",
        ),
        (
            "answered",
            "Client 2 from 2025-03-12 12:00:00 to 2025-03-12 12:09:59 UTC: 10.0.0.2 with 1 request.",
        ),
    ],
    (TOP, "top 1 at 2025-03-12T15:00:00Z"): [
        (
            "answered",
            f"{EMPTY_PERIOD_TEXT} Client 1 {TODAY_RANGE_TEXT}: 10.0.0.1 with 600 requests.",
        )
    ],
    (TOP, "top 1 in March"): [
        ("answered", f"Client 1 {MARCH_RANGE_TEXT}: 10.0.0.3 with 801 requests.")
    ],
    (TOP, "top 1 from 2025-03-12T12:10:00Z to 13 March"): [
        (
            "answered",
            "Client 1 from 2025-03-12 12:10:00 to 2025-03-13 23:59:59 UTC: 10.0.0.3 with 800 requests.",
        )
    ],
    (SPIKES, "anything unusual yesterday?"): [
        (
            "answered",
            f"{EMPTY_PERIOD_TEXT} Spike 1 of 2 {MARCH_RANGE_TEXT}: {ERROR_SPIKE_TEXT}.",
        ),
        ("answered", f"Spike 2 of 2 {MARCH_RANGE_TEXT}: {CLIENT_SPIKE_TEXT}."),
    ],
    (SPIKES, "was 10.0.0.2 flagged on 2025-03-12"): [
        ("no_data", f"Nothing was flagged for 10.0.0.2 {MARCH_RANGE_TEXT}.")
    ],
    (SPIKES, "alerts of 2025-02-30"): [
        (
            "bad_period",
            "This cannot be answered: the period is impossible, empty or not understood.",
        )
    ],
    (TOP, "top 1000"): [
        ("bad_n", "This cannot be answered: the list length must be between 1 and 100.")
    ],
    ("none", "what is the weather like today?"): [
        (
            "out_of_scope",
            "This is not about hits, client volume, status classes, busiest clients or anomalies.",
        )
    ],
}


def create_routed_questions(spark, cases):
    schema = "question_id bigint, predicted_metric string, question string"
    return make_df(
        spark, schema, [(question_id, *case) for question_id, case in enumerate(cases)]
    )


def group_by_question(cases, result_df, *columns):
    rows_by_question = {case: [] for case in cases}
    sort_columns = [
        name
        for name in ("question_id", "part", "position")
        if name in result_df.columns
    ]
    for row in collect_as_dicts(result_df.orderBy(sort_columns)):
        rows_by_question[list(cases)[row["question_id"]]].append(
            tuple(row[name] for name in columns)
        )
    return rows_by_question


def test_periods_resolve_relative_to_question_utc_date(spark, tmp_path):
    question_rows = [
        (question_id, utc("2025-03-12"), text, None, False)
        for question_id, text in enumerate(PERIOD_CASES)
    ]
    periods = learning.resolve_question_periods(
        spark, write_archive(tmp_path, dated_questions=question_rows)
    )
    assert group_by_question(
        PERIOD_CASES, periods, "from_time", "to_time", "error"
    ) == {
        text: [(*period, "bad_period" if period == REFUSED_PERIOD else None)]
        for text, period in PERIOD_CASES.items()
    }


def test_extracts_one_intent_per_subject_with_first_validation_error(spark):
    intents = extract_intents(
        with_period(
            create_routed_questions(spark, INTENT_CASES),
            F.lit(TODAY),
            learning.DEFAULT_PERIOD,
        )
    )
    assert (
        group_by_question(INTENT_CASES, intents, "subject", "n", "error")
        == INTENT_CASES
    )
    assert all(
        (row["error"] is None) == bool(row["from_time"]) == bool(row["to_time"])
        for row in collect_as_dicts(intents)
    )


def test_corrects_typos_and_rejects_ambiguous_periods(spark):
    requests = questions.to_requests(
        create_routed_questions(spark, REPAIR_CASES), date(2025, 3, 1), TODAY
    )
    assert group_by_question(
        REPAIR_CASES, requests, "subject", "from_time", "to_time"
    ) == {question: [request] for question, request in REPAIR_CASES.items()}


def test_answers_render_stored_metrics_as_sentences(spark):
    path_rows = [
        ("/docs/", NOON, 3, 0),
        ("/docs/", noon_plus(10), 4, 1),
        ("/docs/", noon_plus(720), 9, 9),
    ]
    by_path = make_df(spark, BY_PATH.schema, path_rows)
    below_threshold_rows = [
        ("10.0.0.3", NOON, 1),
        ("10.0.0.3", noon_plus(10), 400),
        ("10.0.0.3", noon_plus(days=1), 400),
    ]
    by_ip = make_df(
        spark,
        BY_IP.schema,
        [("10.0.0.1", NOON, 600), ("10.0.0.2", NOON, 1), *below_threshold_rows],
    )
    by_status = make_df(spark, BY_STATUS.schema, [("5xx", noon_plus(10), 250)])
    tables = MetricTables(
        by_path, by_ip, by_status, by_ip, build_anomaly_feed(by_ip, by_status)
    )

    answers = questions.answer_questions(
        questions.to_requests(
            create_routed_questions(spark, ANSWER_CASES), date(2025, 3, 1), TODAY
        ),
        tables,
    )

    assert group_by_question(ANSWER_CASES, answers, "outcome", "answer") == ANSWER_CASES


def test_lists_all_anomalies_in_requested_month(spark, medium_archive):
    requests = questions.to_requests(
        create_routed_questions(spark, [(SPIKES, "any anomalies in February 2025")]),
        TODAY,
        TODAY,
    )
    answers = questions.answer_questions(
        requests, load_current_tables(spark, medium_archive)
    )
    expected = query_archive(
        medium_archive,
        f"""FROM (SELECT window_start, client_ip, request_count FROM {CURRENT_IPS} WHERE request_count >= 500
                  UNION ALL SELECT window_start, status_class, request_count FROM {CURRENT_STATUSES}
                  WHERE status_class IN ('4xx', '5xx') AND request_count >= 200)
            WHERE window_start >= '2025-02-01' AND window_start < '2025-03-01' ORDER BY ALL""",
    )
    assert sorted_rows(answers, "window_start", "subject", "value") == expected
    assert (
        sorted_rows(answers, "position")
        == [(index + 1,) for index in range(len(expected))]
        and len(expected) > 3
    )


def test_predicts_metrics_for_holdout_dated_questions(spark, medium_archive):
    predictions = dict(
        sorted_rows(
            learning.extract_question_intents(spark, medium_archive),
            "question_id",
            "metric",
        )
    )
    labels = query_archive(
        medium_archive, "SELECT question_id, metric_label, holdout FROM dated_questions"
    )
    is_correct = [
        predictions[question_id] == label
        for question_id, label, holdout in labels
        if holdout and label
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(
        is_correct
    ) == pytest.approx(1, abs=0.15)


def test_answers_all_archived_questions_with_correct_totals(spark, medium_archive):
    series = {}
    for subject, start, count in query_archive(
        medium_archive,
        f"""SELECT path, window_start, hit_count FROM {CURRENT_PATHS}
            UNION ALL SELECT client_ip, window_start, request_count FROM {CURRENT_IPS}
            UNION ALL SELECT status_class, window_start, request_count FROM {CURRENT_STATUSES}""",
    ):
        series.setdefault(subject, []).append((start, count))

    answers = collect_as_dicts(learning.answer_questions(spark, medium_archive))

    first_answers = [row for row in answers if row["part"] == row["position"] == 1]
    question_ids = query_archive(
        medium_archive, "SELECT question_id FROM operator_questions ORDER BY 1"
    )
    assert (
        sorted((row["question_id"],) for row in first_answers if row["answer"])
        == question_ids
    )
    assert sum(
        row["outcome"] in ("answered", "no_data", "out_of_scope")
        for row in first_answers
    ) > 0.9 * len(question_ids)
    totals = [row for row in answers if row["to_time"] and row["metric"] != SPIKES]
    assert len(totals) > len(question_ids) / 2
    for row in totals:
        counts = [
            n
            for start, n in series.get(row["subject"], [])
            if row["from_time"] <= start <= row["to_time"]
        ]
        assert row["value"] == (sum(counts) if counts else None)
