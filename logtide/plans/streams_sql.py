"""DuckDB SQL queries that reproduce the final output of the jobs in ``logtide.plans.streams``."""

from logtide.plans.common_sql import (
    IS_ERROR,
    TOTAL_BYTES,
    day,
    truncate_date,
    add_minutes,
    window,
)
from logtide.plans.ingest_sql import DECODED_MESSAGES
from logtide.plans.metrics_sql import (
    RANK_IN_WINDOW,
    by_ip,
    by_path,
    by_status,
    rule_events_sql,
    store_contents_sql,
)
from logtide.plans.reports_sql import sessionize_sql

STREAM_METRIC_STORE = store_contents_sql(DECODED_MESSAGES)

STREAM_PATH_METRICS = by_path(DECODED_MESSAGES)

STREAM_IP_METRICS = f"""
SELECT *, {RANK_IN_WINDOW} AS rank, request_count >= 500 AS flagged FROM ({by_ip(DECODED_MESSAGES)})
"""

STREAM_STATUS_METRICS = f"""
SELECT *, CASE WHEN status_class IN ('4xx', '5xx') AND "count" >= 200
               THEN 'status_' || status_class || '_spike' END AS anomaly_metric
FROM ({by_status(DECODED_MESSAGES)})
"""

_EARLY_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE received_at < TIMESTAMPTZ '2025-03-12 14:22:30+00')"

RESUME_METRIC_STREAM = f"""
SELECT stage, table_name, {day("window_start")} AS day, count(*) AS row_count,
       CAST(sum(value) AS BIGINT) AS value_total
FROM (SELECT 'stopped' AS stage, * FROM ({store_contents_sql(_EARLY_MESSAGES)})
      UNION ALL SELECT 'resumed', * FROM ({STREAM_METRIC_STORE}))
GROUP BY 1, 2, 3
"""


def _weekly_batches_sql(subject: str) -> str:
    return f"""(
    SELECT *, {truncate_date("week", "received_at")} AS delivery FROM access_events
    WHERE {subject} IS NOT NULL AND event_time <= {add_minutes("received_at", 60)}
    )"""


def _on_time_events_sql(subject: str) -> str:
    return f"""(
    SELECT * FROM {_weekly_batches_sql(subject)}
    JOIN (SELECT delivery, max(max(event_time)) OVER (
                     ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
          FROM {_weekly_batches_sql(subject)} GROUP BY delivery) USING (delivery)
    WHERE newest_before IS NULL OR {add_minutes(window(), 10)} > {add_minutes("newest_before", -5)}
    )"""


STREAM_LATE_DATA = by_path(_on_time_events_sql("path"))

STREAM_CLOSED_WINDOWS = f"""
SELECT * FROM ({by_status(_on_time_events_sql("status"))})
WHERE {add_minutes("window_start", 10)} <= (SELECT {add_minutes("max(event_time)", -5)} FROM {_weekly_batches_sql("status")})
"""

STREAM_EVENT_ARCHIVE = f"""
SELECT if(event_time IS NULL, 'dead_letter', 'archive') AS destination,
       {day("coalesce(event_time, received_at)")} AS day,
       count(*) AS messages, count(DISTINCT client_ip) AS clients, {TOTAL_BYTES} AS total_bytes
FROM {DECODED_MESSAGES} GROUP BY 1, 2
"""

STREAM_SPIKE_ALERTS = f"""
SELECT window_start, metric, subject, threshold, received_at AS alerted_at FROM {rule_events_sql("access_events")}
QUALIFY row_number() OVER (PARTITION BY window_start, metric, subject ORDER BY received_at) = threshold
"""

STREAM_SLIDING_ERROR_RATE = f"""
SELECT {add_minutes(window(), "-10 * back")} AS window_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS count_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS count_5xx,
       count(*) FILTER ({IS_ERROR}) / count(*) AS error_rate
FROM (SELECT *, unnest(range(6)) AS back FROM access_events)
WHERE event_time IS NOT NULL AND status IS NOT NULL GROUP BY 1
"""

STREAM_CLIENT_SESSIONS = f"""
SELECT client_ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       {TOTAL_BYTES} AS total_bytes
FROM {sessionize_sql(DECODED_MESSAGES)} GROUP BY client_ip, visit
"""

STREAM_CLIENT_REGISTRY = f"""
SELECT client_ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests,
       count(*) FILTER ({IS_ERROR}) AS errors, {TOTAL_BYTES} AS total_bytes,
       last(path ORDER BY event_time, path) FILTER (path IS NOT NULL) AS last_path
FROM access_events WHERE client_ip IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
"""

STREAM_FAILURE_RECOVERY = f"""
SELECT *, (SELECT min(event_time) FROM access_events AS s
           WHERE s.client_ip = f.client_ip AND s.path = f.path AND s.status BETWEEN 200 AND 399
             AND s.event_time > failed_at AND s.event_time <= {add_minutes("failed_at", 5)}) AS recovered_at
FROM (SELECT client_ip, path, event_time AS failed_at, count(*) AS failures FROM access_events
      WHERE status BETWEEN 500 AND 599 AND client_ip IS NOT NULL AND path IS NOT NULL AND event_time IS NOT NULL
      GROUP BY 1, 2, 3) AS f
"""
