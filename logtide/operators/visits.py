"""Client activity over time: sessions, path transitions and weekly retention.

Most clients' events are sorted with a single shuffle. A proxy can account for a large share of all requests, so
hot keys are processed separately, with extra stages that spread their events across tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.events import is_error, all_not_null, total
from logtide.functions.times import plus_minutes, utc_week, window_start
from logtide.operators.metrics import aggregate_by_window, with_windows
from logtide.relational import (
    BUSY_KEY_ROWS,
    pair_consecutive_rows,
    join_summary,
    split_hot_keys,
    union_all,
)
from logtide.settings import SESSION_GAP_MINUTES


def build_session_fragments(
    events: DataFrame, gap: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each client's events into ``gap``-minute windows, which are too short to span two sessions."""
    return aggregate_by_window(events, ["client_ip"], *_fragment_aggs(), minutes=gap)


def _fragment_aggs() -> list[Column]:
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("requests"),
        total("bytes").alias("total_bytes"),
    ]


def assign_session_numbers(
    fragments: DataFrame, gap: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Assign the same ``session`` number to a client's fragments that overlap or are at most ``gap`` minutes apart."""
    client_window = Window.partitionBy("client_ip").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > plus_minutes(max_previous_end, gap)
    return fragments.withColumn("session", is_new_session).withColumn(
        "session", F.count_if("session").over(client_window)
    )


def session_aggs() -> list[Column]:
    """Return the aggregate expressions that merge fragments into a session."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
    ]


def sessionize(
    events: DataFrame, gap: int = SESSION_GAP_MINUTES, busy_rows: int = BUSY_KEY_ROWS
) -> DataFrame:
    """Group each client's events into sessions, with volume, errors, distinct path count, and entry and exit paths."""
    windowed = with_windows(events.filter(all_not_null("client_ip")), gap)
    regular_events, hot_events = split_hot_keys(windowed, "client_ip", busy_rows)
    event_fragments = regular_events.withColumns(
        {"session_start": F.col("event_time"), "session_end": F.col("event_time")}
    )
    join_keys = ["client_ip", "window_start"]
    session_numbers = assign_session_numbers(
        build_session_fragments(hot_events, gap), gap
    ).select(*join_keys, "session")
    return _summarize_sessions(assign_session_numbers(event_fragments, gap)).union(
        _summarize_sessions(hot_events.join(session_numbers, join_keys))
    )


def _summarize_sessions(session_events: DataFrame) -> DataFrame:
    per_path = session_events.groupBy("client_ip", "session", "path").agg(
        *_fragment_aggs(), F.count_if(is_error()).alias("errors")
    )
    return (
        per_path.groupBy("client_ip", "session")
        .agg(
            *session_aggs(),
            F.sum("errors").alias("errors"),
            F.count("path").alias("paths"),
            F.min(F.when(all_not_null("path"), F.struct("session_start", "path")))[
                "path"
            ].alias("entry_path"),
            F.max(F.when(all_not_null("path"), F.struct("session_end", "path")))[
                "path"
            ].alias("exit_path"),
        )
        .drop("session")
    )


def select_page_views(events: DataFrame) -> DataFrame:
    columns = ["client_ip", "event_time", "path"]
    return events.filter(all_not_null(*columns)).select(columns)


def build_navigation_graph(
    events: DataFrame, gap: int = SESSION_GAP_MINUTES, busy_rows: int = BUSY_KEY_ROWS
) -> DataFrame:
    """Count the direct ``transitions`` from one path to another, and the distinct ``clients`` that made them.

    Transitions never cross session boundaries. Requests with the same timestamp are ordered by path.
    """
    sort_keys = ["event_time", "path"]
    regular_views, hot_views = split_hot_keys(
        select_page_views(events), "client_ip", busy_rows
    )
    view_pairs = [
        pair_consecutive_rows(regular_views, ["client_ip"], sort_keys),
        pair_consecutive_rows(
            hot_views.distinct(),
            ["client_ip"],
            sort_keys,
            slice_by=window_start("event_time", 1),
        ),
    ]
    from_path = F.col("earlier.path")
    to_path = F.col("later.path")
    is_transition = (from_path != to_path) & (
        F.col("later.event_time") <= plus_minutes("earlier.event_time", gap)
    )
    per_client = union_all(
        pairs.filter(is_transition)
        .groupBy("client_ip", from_path.alias("from_path"), to_path.alias("to_path"))
        .count()
        for pairs in view_pairs
    )
    return per_client.groupBy("from_path", "to_path").agg(
        F.sum("count").alias("transitions"), F.count("*").alias("clients")
    )


def with_transition_shares(graph: DataFrame) -> DataFrame:
    """Add each edge's ``share`` of its source path's outgoing transitions. ``graph`` is read twice."""
    outgoing_totals = graph.groupBy("from_path").agg(
        F.sum("transitions").alias("leaving")
    )
    share = F.col("transitions") / F.col("leaving")
    return join_summary(graph, outgoing_totals, ["from_path"]).select(
        *graph.columns, share.alias("share")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of clients first seen in the same UTC week."""
    cohorts = (
        events.filter(all_not_null("client_ip", "event_time"))
        .select("client_ip", utc_week("event_time").alias("active_week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("active_week").over(Window.partitionBy("client_ip"))
        )
    )
    # Every client in a cohort is active in its first week, so the maximum weekly count is the cohort size.
    return (
        cohorts.groupBy("cohort_week", "active_week")
        .agg(F.count("*").alias("active_clients"))
        .withColumn(
            "cohort_clients",
            F.max("active_clients").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_clients") / F.col("cohort_clients"))
    )
