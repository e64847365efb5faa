"""Archived input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_events": (
        "client_ip string, host string, event_time timestamp, method string, path string, protocol string, "
        "status int, bytes bigint, received_at timestamp"
    ),
    "log_lines": "file_name string, line_no bigint, line string",
    "log_messages": (
        "msg_offset bigint, msg_partition int, msg_key binary, msg_value binary, received_at timestamp"
    ),
    "path_writes": "batch_id bigint, path string, window_start timestamp, hit_count bigint, byte_total bigint",
    "ip_writes": "batch_id bigint, client_ip string, window_start timestamp, request_count bigint",
    "status_writes": "batch_id bigint, status_class string, window_start timestamp, request_count bigint",
    "metric_requests": (
        "request_id bigint, metric string, subject string, from_text string, to_text string, "
        "day_text string, n int"
    ),
    "operator_questions": "question_id bigint, question string, metric_label string, holdout boolean",
    "dated_questions": (
        "question_id bigint, asked_at timestamp, question string, metric_label string, holdout boolean"
    ),
    "client_labels": "client_ip string, is_robot boolean, holdout boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")
