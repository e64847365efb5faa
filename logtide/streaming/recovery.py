"""Match server errors to the client's next successful retry.

The two events can arrive in either order with unbounded delay, so both are persisted in tables rather than in
stream-stream join state. Such a join would also pair every failure with every success of a polling client.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.events import is_server_error, is_success, all_not_null
from logtide.functions.times import plus_minutes, window_start
from logtide.relational import cached, bloom_prefilter, union_all
from logtide.sources.pruning import during
from logtide.sources.tables import ParquetTable, TableLayout
from logtide.streaming.group import StreamGroup

RETRY_MINUTES = 5

FAILURES = TableLayout(
    "failures",
    "client_ip string, path string, failed_at timestamp, failures bigint, recovered_at timestamp",
    key=("client_ip", "path", "failed_at"),
    order=("failed_at", "client_ip"),
    time="failed_at",
)
SUCCESSES = TableLayout(
    "successes",
    "client_ip string, path string, event_time timestamp",
    key=("client_ip", "path", "event_time"),
    order=("event_time", "client_ip"),
    time="event_time",
)

_RETRY_KEY = ["client_ip", "path"]
_BUCKET_KEY = [*_RETRY_KEY, "slot"]


def start_failure_recovery(
    group: StreamGroup, events: DataFrame, folder: str, minutes: int = RETRY_MINUTES
) -> None:
    """Incrementally update the ``FAILURES`` table in ``folder``, matching retries that succeed within ``minutes``."""
    outcomes = events.filter(
        all_not_null(*_RETRY_KEY, "event_time") & (is_success() | is_server_error())
    )
    projected = outcomes.select(*_RETRY_KEY, "event_time", "status")
    group.for_each_batch(
        "failure_recovery",
        projected,
        partial(match_retries, folder=folder, minutes=minutes),
    )


def match_retries(
    events: DataFrame, label: str, folder: str, minutes: int = RETRY_MINUTES
) -> None:
    """Persist one micro-batch and upsert the failures that have new occurrences or an earlier recovery time.

    Stored failures only need matching against new successes, and stored successes against new failures.
    """
    failure_table, success_table = (
        ParquetTable(events.sparkSession, folder, layout)
        for layout in (FAILURES, SUCCESSES)
    )
    if failure_table.has_write(label):
        return
    with cached(events):
        new_successes = events.filter(is_success()).drop("status")
        new_failures = events.filter(is_server_error()).select(
            *_RETRY_KEY,
            F.col("event_time").alias("failed_at"),
            F.lit(1).alias("failures"),
            F.lit(True).alias("new"),
        )
        retries = new_successes.unionByName(
            read_candidate_successes(success_table, new_failures, minutes)
        )
        success_table.upsert(new_successes, label)
        grouped = union_all(
            [read_candidate_failures(failure_table, events, minutes), new_failures]
        ).groupBy(*_RETRY_KEY, "failed_at")
        aggs = (
            F.sum("failures").alias("failures"),
            F.min("recovered_at").alias("before"),
            F.bool_or("new").alias("new"),
        )
        with cached(grouped.agg(*aggs)) as candidate_failures:
            matched = with_next_success(candidate_failures, retries, minutes)
            updated = matched.withColumn(
                "recovered_at", F.least("recovered_at", "before")
            )
            failure_table.upsert(
                updated.filter(
                    F.col("new") | ~F.col("recovered_at").eqNullSafe(F.col("before"))
                ),
                label,
            )


def read_candidate_failures(
    failure_table: ParquetTable, events: DataFrame, minutes: int = RETRY_MINUTES
) -> DataFrame:
    """Read stored failures that occurred up to ``minutes`` before any of the new ``events``."""
    return during(
        failure_table.read(),
        "failed_at",
        events,
        plus_minutes("event_time", -minutes),
        "event_time",
    )


def read_candidate_successes(
    success_table: ParquetTable, new_failures: DataFrame, minutes: int = RETRY_MINUTES
) -> DataFrame:
    """Read stored successes that may fall within ``minutes`` after a new failure for the same client and path."""
    candidates = during(
        success_table.read_versions(),
        "event_time",
        new_failures,
        "failed_at",
        plus_minutes("failed_at", minutes),
    )
    bucket = window_start("failed_at", minutes)
    bucket_keys = new_failures.select(
        *_RETRY_KEY,
        F.explode(F.array(bucket, plus_minutes(bucket, minutes))).alias("slot"),
    )
    return bloom_prefilter(
        candidates.withColumn("slot", window_start("event_time", minutes)),
        bucket_keys,
        _BUCKET_KEY,
    ).drop("day", "slot")


def with_next_success(
    failures: DataFrame, successes: DataFrame, minutes: int = RETRY_MINUTES
) -> DataFrame:
    """Add ``recovered_at``: the first success for the same client and path within ``minutes`` after ``failed_at``.

    Rows are assigned to time buckets of that length, and each success is also replicated to the previous bucket.
    Each second is first scanned separately in descending time order, so a skewed bucket shuffles at most one
    success per second into the bucket-wide window.
    """
    bucketed_failures = failures.withColumn("slot", window_start("failed_at", minutes))
    bucket = window_start("event_time", minutes)
    bucketed_successes = successes.select(
        *_RETRY_KEY,
        F.col("event_time").alias("succeeded_at"),
        F.explode(F.array(bucket, plus_minutes(bucket, -minutes))).alias("slot"),
    )
    outcomes = union_all(
        [
            bucketed_failures,
            bloom_prefilter(
                bucketed_successes, bucketed_failures, _BUCKET_KEY
            ).distinct(),
        ]
    )
    event_time = F.coalesce("failed_at", "succeeded_at")
    is_failure = all_not_null("failed_at")
    epoch_second = F.unix_seconds(event_time)

    # On timestamp ties the failure sorts first, so a simultaneous success does not count as a recovery.
    same_second_window = Window.partitionBy(*_BUCKET_KEY, epoch_second).orderBy(
        event_time.desc(), F.desc_nulls_last("failed_at")
    )
    same_second_matches = outcomes.select(
        "*",
        F.min("succeeded_at")
        .over(same_second_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("same_second"),
        F.lead(F.lit(False), default=True)
        .over(same_second_window)
        .alias("opens_second"),
    )
    later_seconds_window = (
        Window.partitionBy(_BUCKET_KEY)
        .orderBy(-epoch_second)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_success = F.coalesce("same_second", "later_second")
    return (
        same_second_matches.filter(is_failure | F.col("opens_second"))
        .withColumn("later_second", F.min("same_second").over(later_seconds_window))
        .filter(is_failure)
        .select(
            *failures.columns,
            F.when(
                next_success <= plus_minutes("failed_at", minutes), next_success
            ).alias("recovered_at"),
        )
    )
