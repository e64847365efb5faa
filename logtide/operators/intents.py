"""Parsing of free-text questions, already classified by metric, into validated requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.addresses import is_ipv4
from logtide.functions.events import all_not_null
from logtide.functions.mentions import (
    mentioned_addresses,
    mentioned_classes,
    mentioned_number,
    mentioned_paths,
)
from logtide.operators.requests import (
    DEFAULT_TOP_N,
    HITS_FOR_PATH,
    IP_VOLUME,
    MAX_TOP_N,
    METRICS,
    RANGE_METRICS,
    STATUS_DISTRIBUTION,
    TOP_IPS,
)

Extractors = Mapping[str, Sequence[Callable[[Column], Column]]]

# Functions that extract each metric's subjects from the question text.
SUBJECT_EXTRACTORS: Extractors = {
    HITS_FOR_PATH: [mentioned_paths],
    IP_VOLUME: [mentioned_addresses],
    STATUS_DISTRIBUTION: [mentioned_classes],
}


def extract_intents(
    questions: DataFrame, extractors: Extractors = SUBJECT_EXTRACTORS
) -> DataFrame:
    """Return one row per question and subject, with ``position`` numbered in order of first mention.

    A question without a subject yields a single row. ``questions`` must have ``predicted_metric`` and the columns
    added by ``with_period``. ``error`` is the first that applies of ``unknown_metric``, ``missing_argument``,
    ``bad_subject``, ``bad_period`` and ``bad_n``. When it is set, the time range and the result limit ``n`` are null.
    """
    metric = F.col("predicted_metric")
    words = F.col("other_words")
    subjects = [
        F.when(metric == name, F.concat(*(extract(words) for extract in funcs)))
        for name, funcs in extractors.items()
    ]
    top_n = F.when(
        metric == TOP_IPS,
        F.coalesce(F.nullifzero(mentioned_number(words)), F.lit(DEFAULT_TOP_N)),
    )
    error = (
        F.when(~metric.isin(*METRICS), "unknown_metric")
        .when(
            metric.isin(*RANGE_METRICS) & ~all_not_null("subject"), "missing_argument"
        )
        .when((metric == IP_VOLUME) & ~is_ipv4(F.col("subject")), "bad_subject")
        .when(~all_not_null("from_time"), "bad_period")
        .when(F.col("n") > MAX_TOP_N, "bad_n")
    )
    exploded = questions.withColumn("n", top_n).select(
        "*", F.posexplode_outer(F.coalesce(*subjects)).alias("place", "subject")
    )
    is_valid = F.col("error").isNull()
    return exploded.withColumn("error", error).select(
        "question_id",
        (F.zeroifnull("place") + 1).alias("position"),
        metric.alias("metric"),
        "subject",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("from_time", "to_time")
        ),
        F.when(is_valid, F.col("n")).cast("int").alias("n"),
        "error",
    )
