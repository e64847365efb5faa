"""Incremental sessionization of an out-of-order stream of client requests.

Spark's session windows emit a session only after the watermark closes it, and drop late data. This module uses the
stored table as its state, so open sessions are queryable and arbitrarily late requests can extend or merge them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.times import MINUTES_PER_DAY, plus_minutes
from logtide.operators.visits import (
    assign_session_numbers,
    build_session_fragments,
    session_aggs,
)
from logtide.relational import cached, union_all
from logtide.settings import SESSION_GAP_MINUTES
from logtide.sources.pruning import during
from logtide.sources.tables import ParquetTable, TableLayout
from logtide.streaming.group import StreamGroup

# Partitioned by session end. Except for long sessions, a request only affects those ending within a day of it.
SESSIONS = TableLayout(
    "client_sessions",
    "client_ip string, session_start timestamp, session_end timestamp, requests bigint, total_bytes bigint",
    key=("client_ip", "session_end"),
    order=("client_ip", "session_end"),
    time="session_end",
)

# Index for locating the partitions of the few sessions longer than a day. A stale row only causes an extra read.
LONG_SESSIONS = TableLayout(
    "long_sessions",
    "client_ip string, session_start timestamp, session_end timestamp",
    key=("client_ip", "session_start"),
)


def start_sessions(
    group: StreamGroup, events: DataFrame, folder: str, gap: int = SESSION_GAP_MINUTES
) -> None:
    """Incrementally update the ``SESSIONS`` table in ``folder``."""
    projected = events.select("client_ip", "event_time", "bytes")
    group.for_each_batch(
        "sessions", projected, partial(extend_sessions, folder=folder, gap=gap)
    )


def extend_sessions(
    events: DataFrame, label: str, folder: str, gap: int = SESSION_GAP_MINUTES
) -> None:
    """Merge one micro-batch into the stored sessions, deleting superseded sessions in the same write."""
    table, long_session_index = (
        ParquetTable(events.sparkSession, folder, layout)
        for layout in (SESSIONS, LONG_SESSIONS)
    )
    if table.has_write(label):
        return
    with cached(
        build_session_fragments(events, gap=gap).drop("window_start")
    ) as fragments:
        stored = read_candidate_sessions(table, long_session_index, fragments, gap)
        with cached(
            assign_session_numbers(
                union_all([stored, fragments.withColumn("new", F.lit(True))]), gap
            )
        ) as sessionized:
            merged = sessionized.groupBy("client_ip", "session").agg(
                *session_aggs(), F.bool_or("new").alias("new")
            )
            merged_end = F.max("session_end").over(
                Window.partitionBy("client_ip", "session")
            )
            superseded = sessionized.withColumn("merged_end", merged_end).filter(
                F.col("new").isNull() & (F.col("session_end") < F.col("merged_end"))
            )
            changed = merged.filter("new")
            long_sessions = changed.filter(
                F.col("session_end") > plus_minutes("session_start", MINUTES_PER_DAY)
            )
            if not long_sessions.isEmpty():
                long_session_index.upsert(long_sessions, label)
            table.upsert(changed, label, delete=superseded)


def read_candidate_sessions(
    table: ParquetTable,
    long_session_index: ParquetTable,
    fragments: DataFrame,
    gap: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Read stored sessions that may merge with new ``fragments``, scanning only the day partitions they can end in."""
    padded_ranges = fragments.select(
        "client_ip",
        plus_minutes("session_start", -gap).alias("since"),
        plus_minutes("session_end", gap).alias("until"),
    )
    client_ranges = padded_ranges.groupBy("client_ip").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )

    def filter_overlapping(sessions: DataFrame) -> DataFrame:
        overlaps = (F.col("session_end") >= F.col("since")) & (
            F.col("session_start") <= F.col("until")
        )
        return (
            sessions.join(client_ranges, "client_ip")
            .filter(overlaps)
            .drop("day", "since", "until")
        )

    end_ranges = padded_ranges.select(
        "since", plus_minutes("until", MINUTES_PER_DAY).alias("until")
    )
    end_ranges = end_ranges.union(
        filter_overlapping(long_session_index.read()).select(
            "session_end", "session_end"
        )
    )
    return filter_overlapping(
        during(table.read(), "session_end", end_ranges, "since", "until")
    )
