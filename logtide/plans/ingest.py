"""Ingestion jobs that parse log lines and messages into events and report on rejected records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtide.folders import new_folder_path
from logtide.operators import messages, parsing, quality
from logtide.relational import spread
from logtide.sources.archive import read_events, read_table
from logtide.sources.log_files import read_log_lines
from logtide.sources.tables import ParquetTable, TableLayout
from logtide.sources.topics import Topic, open_topic

log = logging.getLogger(__name__)

QUARANTINE = TableLayout(
    "quarantined_lines",
    "file_name string, line_no bigint, line string, reason string",
    key=("file_name", "line_no"),
)


def publish_logs(spark: SparkSession, log_folder: str, topic: Topic) -> dict[str, int]:
    """Publish every valid line from a folder of log files, and return the sent and skipped counts."""
    observation = Observation()
    classified = parsing.classify_lines(read_log_lines(spark, log_folder)).observe(
        observation, *parsing.line_count_aggs()
    )
    topic.publish(messages.encode_events(parsing.select_accepted_events(classified)))
    log.info("published %s: %s", log_folder, observation.get)
    return observation.get


def publish_events(events: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish the events that have a client IP and a timestamp, and return the sent and skipped counts."""
    observation = Observation()
    is_publishable = messages.is_publishable()
    observed = events.observe(
        observation,
        F.count_if(is_publishable).alias("sent"),
        F.count_if(~is_publishable).alias("left_out"),
    )
    topic.publish(messages.encode_events(observed.filter(is_publishable)))
    log.info("published events: %s", observation.get)
    return observation.get


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived log lines into access events, each with its source file and line number."""
    return parsing.parse_lines(_read_log_lines(spark, data_dir)).drop("timestamp")


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every rejected log line with its reason, so that it can be inspected and reloaded."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "quarantine"), QUARANTINE
    )
    table.replace(parsing.get_rejected_lines(_read_log_lines(spark, data_dir)))
    return table.read()


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and skipped line counts and the time range of each log file."""
    return parsing.compute_ingest_counts(_read_log_lines(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived message into an event, with nulls for fields that cannot be parsed."""
    columns = [
        "msg_partition",
        "msg_offset",
        *messages.MESSAGE_FIELDS,
        "event_time",
        "status_class",
    ]
    return _read_decoded_messages(spark, data_dir).select(columns)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid messages and the metrics they are excluded from, per topic partition and arrival day."""
    return messages.summarize_message_quality(_read_decoded_messages(spark, data_dir))


def republish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archived events to a folder or Kafka topic, and return the messages a new consumer would read."""
    topic = open_topic(output or new_folder_path(spark, "topic"))
    publish_events(spread(read_events(spark, data_dir)), topic)
    value = F.col("msg_value").cast("string")
    return topic.read(spark).select(
        F.col("msg_key").cast("string").alias("message_key"),
        F.get_json_object(value, "$.timestamp")
        .try_cast("timestamp")
        .alias("event_time"),
        value.alias("message_value"),
    )


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate events, such as redelivered messages, may inflate each client's daily count."""
    return quality.count_duplicate_events(read_events(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events could be dropped at each allowed lateness threshold."""
    return quality.lateness_profile(read_events(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "log_lines"))


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(spread(read_table(spark, data_dir, "log_messages")))
