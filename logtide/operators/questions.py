"""Answer a batch of free-text questions that have already been routed to a metric.

Each subject in a question is queried over the full requested period. An empty result falls back to whole days,
then whole months. Results are formatted as sentences that contain only figures from the metric store.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import all_not_null
from logtide.functions.mentions import (
    mentioned_addresses,
    mentioned_classes,
    mentions_vague_time,
    normalize_question,
)
from logtide.functions.periods import with_period
from logtide.functions.times import (
    to_inclusive_end,
    utc_midnight,
    plus_minutes,
    utc_day,
    format_utc,
    window_start,
)
from logtide.operators.intents import SUBJECT_EXTRACTORS, extract_intents
from logtide.operators.ranges import compute_totals_with_fallback
from logtide.operators.reads import union_series, number_anomalies
from logtide.operators.requests import (
    ANOMALY_LIST,
    VALIDATION_ERRORS,
    HITS_FOR_PATH,
    IP_VOLUME,
    MAX_TOP_N,
    TOP_IPS,
)
from logtide.relational import (
    with_columns_no_pushdown,
    join_summary,
    top_n_per_group,
    union_all,
)
from logtide.settings import WINDOW_MINUTES
from logtide.sources.pruning import during
from logtide.sources.store import MetricTables

_OUT_OF_SCOPE_MESSAGE = "This is not about hits, client volume, status classes, busiest clients or anomalies."
_ERROR_MESSAGES = {
    **VALIDATION_ERRORS,
    "bad_period": "the period is impossible, empty or not understood",
}

# Anomaly questions that mention clients or status classes are filtered to those subjects.
_SUBJECT_EXTRACTORS = {
    **SUBJECT_EXTRACTORS,
    ANOMALY_LIST: [mentioned_addresses, mentioned_classes],
}

# Placeholder subject for queries that cover all clients and status classes.
_GLOBAL_SCOPE = ""
_QUERY_KEY = ["metric", "subject", "from_time", "to_time"]


def to_requests(routed_questions: DataFrame, first_day: date, today: date) -> DataFrame:
    """Correct typos in each ``question`` and extract its intents for the ``predicted_metric``.

    Relative periods such as "last week" are resolved against ``today``. A question with no time reference
    defaults to the range from ``first_day`` through ``today``.
    """
    default_period = datetime.combine(first_day, time.min), datetime.combine(
        today, time(23, 60 - WINDOW_MINUTES)
    )
    normalized = with_columns_no_pushdown(
        routed_questions.withColumnRenamed("question", "as_typed"),
        question=normalize_question(F.col("as_typed")),
    )
    parsed = with_period(normalized, F.lit(today), default_period)
    unambiguous_start = F.when(
        ~mentions_vague_time(F.col("other_words")), F.col("from_time")
    )
    return extract_intents(
        parsed.withColumn("from_time", unambiguous_start), _SUBJECT_EXTRACTORS
    )


def answer_questions(
    requests: DataFrame, tables: MetricTables, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return one row per answer sentence, keyed by ``question_id``, ``part`` and ``position``.

    Each subject in a question is a separate part. Totals produce one row; lists produce one row per client or
    anomaly. ``outcome`` is ``answered``, ``no_data``, ``out_of_scope`` or the request's error code. ``from_time``
    and ``to_time`` are the inclusive bounds of the final query, after ``refine_count`` retries.
    """
    request_id = F.struct("question_id", F.col("position").alias("part")).alias(
        "request_id"
    )
    keyed_requests = materialize(requests.select(request_id, *_QUERY_KEY, "n", "error"))
    ranges = keyed_requests.filter(F.col("error").isNull()).select(
        "request_id",
        "metric",
        F.coalesce("subject", F.lit(_GLOBAL_SCOPE)).alias("subject"),
        window_start("from_time", minutes).alias("from_time"),
        to_inclusive_end(plus_minutes("to_time", WINDOW_MINUTES)).alias("to_time"),
    )
    # Disable the window limit, because answers present their totals as complete.
    totals = materialize(
        compute_totals_with_fallback(
            ranges, _build_query_series(tables), limit=None, end_at_midnight=False
        )
    )
    matched_queries = totals.filter(all_not_null("value")).select(_QUERY_KEY).distinct()
    items = union_all(
        [
            _get_top_clients(matched_queries, tables.leaderboard),
            _get_period_anomalies(matched_queries, tables.anomalies),
        ]
    )
    results = join_summary(
        totals.withColumnRenamed("value", "total"), items, _QUERY_KEY, "left"
    ).drop("metric", "subject")
    answers = keyed_requests.drop("from_time", "to_time").join(
        results, "request_id", "left"
    )

    error = F.col("error")
    outcome = F.coalesce(
        error, F.when(all_not_null("total"), "answered").otherwise("no_data")
    )
    return answers.filter(
        F.coalesce(F.col("position") <= F.col("n"), F.lit(True))
    ).select(
        "request_id.*",
        F.coalesce("position", F.lit(1)).alias("position"),
        "metric",
        F.coalesce("item", "subject").alias("subject"),
        *("from_time", "to_time", "n"),
        F.when(error == "unknown_metric", "out_of_scope")
        .otherwise(outcome)
        .alias("outcome"),
        F.zeroifnull("refine_count").alias("refine_count"),
        *("window_start", "anomaly_metric"),
        F.coalesce("value", "total").alias("value"),
        "threshold",
        _format_answer().alias("answer"),
    )


def _build_query_series(tables: MetricTables) -> DataFrame:
    """Union the three metric series with per-window totals for the top-client and anomaly lists."""

    def aggregate_series(
        df: DataFrame, metric: str, subject: Column, agg_expr: Column
    ) -> DataFrame:
        group_keys = [
            F.lit(metric).alias("metric"),
            subject.alias("subject"),
            "window_start",
        ]
        return df.groupBy(*group_keys, *{"day"} & {*df.columns}).agg(
            agg_expr.alias("value")
        )

    return union_all(
        (
            series
            if "day" in series.columns
            else series.withColumn("day", utc_day("window_start"))
        )
        for series in (
            union_series(tables),
            aggregate_series(
                tables.leaderboard,
                TOP_IPS,
                F.lit(_GLOBAL_SCOPE),
                F.sum("request_count"),
            ),
            aggregate_series(
                _explode_scopes(tables.anomalies),
                ANOMALY_LIST,
                F.col("scope"),
                F.count("*"),
            ),
        )
    )


def _explode_scopes(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumn(
        "scope", F.explode(F.array_distinct(F.array(F.lit(_GLOBAL_SCOPE), "subject")))
    )


def _explode_queries_by_day(
    queries: DataFrame, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the queries exploded by ``day`` within the stored date range, and the table pruned to their periods."""
    pruned = during(table, "window_start", queries, "from_time", "to_time")
    pruned = materialize(pruned.withColumn("day", utc_day("window_start")))
    min_day, max_day = pruned.agg(
        F.unix_date(F.min("day")), F.unix_date(F.max("day"))
    ).first()
    start = F.greatest(utc_day("from_time"), F.date_from_unix_date(F.lit(min_day)))
    end = F.least(utc_day("to_time"), F.date_from_unix_date(F.lit(max_day)))
    return queries.withColumn("day", F.explode(F.sequence(start, end))), pruned


def _get_top_clients(queries: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Return the top clients for each distinct period, using pre-aggregated daily totals for full days."""
    query_days, counts = _explode_queries_by_day(
        queries.filter(F.col("metric") == TOP_IPS), leaderboard
    )
    is_full_day = (F.col("from_time") <= utc_midnight("day")) & (
        F.col("to_time") >= to_inclusive_end(utc_midnight(F.col("day") + 1))
    )
    daily_counts = counts.groupBy("day", "client_ip").agg(
        F.sum("request_count").alias("request_count")
    )
    partial_day_windows = (
        query_days.filter(~is_full_day)
        .join(counts.select("day", "window_start").distinct(), "day")
        .filter(_in_period())
    )
    subtotals = union_all(
        [
            query_days.filter(is_full_day).join(daily_counts, "day"),
            partial_day_windows.join(counts, ["day", "window_start"]),
        ]
    )
    totals = subtotals.groupBy(*_QUERY_KEY, F.col("client_ip").alias("item")).agg(
        F.sum("request_count").alias("value")
    )
    return top_n_per_group(
        totals, _QUERY_KEY, [F.desc("value"), "item"], MAX_TOP_N
    ).withColumnRenamed("rank", "position")


def _get_period_anomalies(queries: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return all anomalies for each distinct period and subject, numbered newest first."""
    query_days, pruned_anomalies = _explode_queries_by_day(
        queries.filter(F.col("metric") == ANOMALY_LIST), anomalies
    )
    scoped = (
        query_days.drop("metric")
        .withColumnRenamed("subject", "scope")
        .join(_explode_scopes(pruned_anomalies), ["scope", "day"])
    )
    numbered = number_anomalies(
        scoped.filter(_in_period()), ["scope", "from_time", "to_time"]
    )
    column_renames = {"metric": "anomaly_metric", "subject": "item", "scope": "subject"}
    return (
        numbered.drop("day")
        .withColumnsRenamed(column_renames)
        .withColumn("metric", F.lit(ANOMALY_LIST))
    )


def _in_period() -> Column:
    return F.col("window_start").between(F.col("from_time"), F.col("to_time"))


def _format_answer() -> Column:
    metric, error = F.col("metric"), F.col("error")
    subject_text = F.coalesce(F.concat(F.lit(" for "), "subject"), F.lit(""))
    period = F.format_string(
        "from %s to %s UTC",
        format_utc("from_time"),
        F.substring_index(format_utc("to_time"), ".", 1),
    )
    hits_text = _format_count("total", "hit")
    bytes_text = _format_count("total_bytes", "byte")
    requests_text = _format_count("value", "request")
    spike_text = F.format_string(
        "%s, %s with %s (floor %d) from %s",
        "anomaly_metric",
        "item",
        requests_text,
        "threshold",
        format_utc("window_start"),
    )
    answer_text = (
        F.when(
            metric == HITS_FOR_PATH,
            F.format_string(
                "%s had %s and served %s %s.", "subject", hits_text, bytes_text, period
            ),
        )
        .when(
            metric == IP_VOLUME,
            F.format_string(
                "%s made %s %s.", "subject", _format_count("total", "request"), period
            ),
        )
        .when(
            metric == TOP_IPS,
            F.format_string(
                "Client %d %s: %s with %s.", "position", period, "item", requests_text
            ),
        )
        .when(
            metric == ANOMALY_LIST,
            F.format_string(
                "Spike %d of %d %s: %s.", "position", "total", period, spike_text
            ),
        )
        .otherwise(
            F.format_string(
                "Class %s had %s %s.",
                "subject",
                _format_count("total", "response"),
                period,
            )
        )
    )
    needs_fallback_notice = (F.col("refine_count") > 0) & (
        F.coalesce("position", F.lit(1)) == 1
    )
    error_messages = F.create_map(
        *(F.lit(text) for entry in _ERROR_MESSAGES.items() for text in entry)
    )
    return (
        F.when(error == "unknown_metric", _OUT_OF_SCOPE_MESSAGE)
        .when(
            error.isNotNull(),
            F.format_string("This cannot be answered: %s.", error_messages[error]),
        )
        .when(
            ~all_not_null("total") & (metric == ANOMALY_LIST),
            F.format_string("Nothing was flagged%s %s.", subject_text, period),
        )
        .when(
            ~all_not_null("total"),
            F.format_string("No traffic is stored%s %s.", subject_text, period),
        )
        .otherwise(
            F.concat(
                F.when(
                    needs_fallback_notice, "The period asked about is empty. "
                ).otherwise(""),
                answer_text,
            )
        )
    )


def _format_count(count_col: str, noun: str) -> Column:
    return F.format_string(
        f"%d {noun}%s", count_col, F.when(F.col(count_col) == 1, "").otherwise("s")
    )
