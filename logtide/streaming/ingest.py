"""Streaming ingestion from log files to a topic, and from a topic to the archive or anomaly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.functions.events import all_not_null
from logtide.functions.times import utc_day
from logtide.operators.messages import MESSAGE_FIELDS, decode_messages, encode_events
from logtide.operators.parsing import (
    select_accepted_events,
    classify_lines,
    line_count_aggs,
)
from logtide.operators.spikes import find_anomalies
from logtide.relational import cached
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.tables import Table, read_append_table
from logtide.sources.topics import Topic
from logtide.streaming.group import StreamGroup
from logtide.streaming.metrics import apply_watermark

_MESSAGE_FIELDS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
)
_BASE_SCHEMA = f"msg_partition int, msg_offset bigint, received_at timestamp, {_MESSAGE_FIELDS_SCHEMA}"
ARCHIVE_SCHEMA = f"{_BASE_SCHEMA}, event_time timestamp, status_class string, day date"
DEAD_LETTER_SCHEMA = f"{_BASE_SCHEMA}, msg_key binary, msg_value binary, day date"


def start_log_publisher(group: StreamGroup, lines: DataFrame, topic: Topic) -> None:
    """Publish each valid log line as a message, adding sent and skipped counts to the group's counters."""
    classified = classify_lines(lines).observe("lines", *line_count_aggs())
    group.start(
        "publish",
        topic.stream_writer(encode_events(select_accepted_events(classified))),
    )


def start_anomaly_feed(
    group: StreamGroup,
    messages: DataFrame,
    anomaly_table: Table,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Start a query that updates only the anomaly table, evaluating both rules in a single pass."""

    def upsert_anomalies(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            # Unlike isEmpty, count evaluates every partition, which each one needs in order to commit its state.
            if batch_df.count():
                anomaly_table.upsert(batch_df)

    events = apply_watermark(decode_messages(messages), settings)
    group.for_each_batch(
        "anomalies", find_anomalies(events, settings), upsert_anomalies
    )


def start_log_alerts(
    group: StreamGroup,
    lines: DataFrame,
    topic: Topic,
    anomaly_table: Table,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> None:
    """Start the end-to-end pipeline from incoming log lines, through the topic, to the anomaly table."""
    start_log_publisher(group, lines, topic)
    if group.catch_up:
        group.wait()
    start_anomaly_feed(group, topic.stream(group.spark), anomaly_table, settings)


def start_event_archive(group: StreamGroup, messages: DataFrame, folder: str) -> None:
    """Archive messages exactly once by event date; dead-letter those with no event time, raw, by arrival date."""
    events = decode_messages(messages)
    valid_events = events.filter(all_not_null("event_time")).drop(
        "msg_key", "msg_value"
    )
    dead_letters = events.filter(~all_not_null("event_time")).drop(
        "event_time", "status_class"
    )
    group.append_by_day(
        "archive",
        valid_events.withColumn("day", utc_day("event_time")),
        f"{folder}/archive",
    )
    group.append_by_day(
        "dead_letter",
        dead_letters.withColumn("day", utc_day("received_at")),
        f"{folder}/dead_letter",
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_append_table(spark, f"{folder}/archive", ARCHIVE_SCHEMA)


def read_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return read_append_table(spark, f"{folder}/dead_letter", DEAD_LETTER_SCHEMA)
