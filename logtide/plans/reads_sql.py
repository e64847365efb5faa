"""DuckDB SQL equivalents of the queries in ``logtide.plans.reads``."""

from logtide.plans.common_sql import (
    CURRENT_IPS,
    CURRENT_PATHS,
    CURRENT_STATUSES,
    day,
    truncate_date,
    parse_iso_timestamp,
    start_of_day,
)
from logtide.plans.metrics_sql import (
    ANOMALIES,
    METRICS_BY_IP,
    METRICS_BY_PATH,
    METRICS_BY_STATUS,
)

_CHECKED = rf"""(
WITH padded AS (
    SELECT *, metric IN ('hits_for_path', 'ip_volume', 'status_distribution') AS ranged,
           if(length(from_text) = 10, from_text || 'T00:00:00', from_text) AS from_full,
           if(length(to_text) = 10, to_text || 'T00:00:00', to_text) AS to_full,
           day_text || 'T00:00:00' AS day_full
    FROM metric_requests
), typed AS (
    SELECT *, {parse_iso_timestamp("from_full")} AS since, {parse_iso_timestamp("to_full")} AS until_time,
           {day(parse_iso_timestamp("day_full"))} AS asked_day, coalesce(nullif(n, 0), 10) AS list_length
    FROM padded
), checked AS (
    SELECT *, CASE
        WHEN metric IS NULL OR NOT (ranged OR metric IN ('top_ips', 'anomalies')) THEN 'unknown_metric'
        WHEN ranged AND (subject IS NULL OR from_text IS NULL OR to_text IS NULL)
             OR metric = 'top_ips' AND from_text IS NULL
             OR metric = 'anomalies' AND day_text IS NULL THEN 'missing_argument'
        WHEN metric = 'hits_for_path' AND regexp_full_match(subject, '[\x09-\x0d ]*')
             OR metric = 'ip_volume' AND NOT (regexp_full_match(subject, '(\d\d?\d?\.){{3}}\d\d?\d?')
                 AND list_max(TRY_CAST(string_split(subject, '.') AS INTEGER[])) <= 255)
             OR metric = 'status_distribution' AND NOT regexp_full_match(subject, '[1-5]xx') THEN 'bad_subject'
        WHEN metric <> 'anomalies' AND since IS NULL THEN 'bad_from'
        WHEN ranged AND until_time IS NULL THEN 'bad_to'
        WHEN ranged AND until_time < since THEN 'reversed_range'
        WHEN metric = 'top_ips' AND list_length NOT BETWEEN 1 AND 100 THEN 'bad_n'
        WHEN metric = 'anomalies' AND asked_day IS NULL THEN 'bad_day' END AS error
    FROM typed
)
SELECT request_id, metric, subject, error,
       CASE WHEN error IS NULL AND metric <> 'anomalies' THEN since END AS from_time,
       CASE WHEN error IS NULL AND ranged THEN until_time END AS to_time,
       CASE WHEN error IS NULL AND metric = 'anomalies' THEN asked_day END AS day,
       CASE WHEN error IS NULL AND metric = 'top_ips' THEN list_length END AS n
FROM checked
)"""
_VALID = f"(SELECT * FROM {_CHECKED} WHERE error IS NULL)"

VALIDATE_REQUESTS = f"SELECT * EXCLUDE (metric, subject) FROM {_CHECKED}"


def _series_sql(by_path: str, by_ip: str, by_status: str, status_count_col: str) -> str:
    return f"""(
    SELECT 'hits_for_path' AS metric, path AS subject, window_start, hit_count AS value,
           coalesce(byte_total, 0) AS bytes
    FROM {by_path}
    UNION ALL SELECT 'ip_volume', client_ip, window_start, request_count, NULL FROM {by_ip}
    UNION ALL SELECT 'status_distribution', status_class, window_start, {status_count_col}, NULL FROM {by_status}
    )"""


def _range_rows_sql(
    requests: str, series: str, partition_key: str = "request_id"
) -> str:
    return f"""(
    SELECT r.*, window_start, value, bytes,
           CAST(row_number() OVER (PARTITION BY {partition_key} ORDER BY window_start DESC) AS INTEGER) AS position
    FROM {requests} AS r JOIN {series} AS s
      ON r.metric = s.metric AND r.subject = s.subject AND window_start BETWEEN from_time AND to_time
    QUALIFY position <= 10000
    )"""


def _top_ips_sql(by_ip: str) -> str:
    return f"""(
    SELECT request_id, window_start, client_ip, request_count,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY request_count DESC, client_ip)
                AS INTEGER) AS position
    FROM {_VALID} AS r JOIN {by_ip} AS s ON r.metric = 'top_ips' AND window_start = from_time
    QUALIFY position <= n
    )"""


def _anomaly_list_sql(anomalies: str) -> str:
    return f"""
    SELECT request_id,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, a.metric, a.subject)
                AS INTEGER) AS position,
           window_start, a.metric, a.subject, value, threshold
    FROM {_VALID} AS r JOIN ({anomalies}) AS a ON r.day = {day("window_start")}
    """


_STORED_SERIES = _series_sql(
    CURRENT_PATHS, CURRENT_IPS, CURRENT_STATUSES, "request_count"
)
_PATH_MATCHES = (
    f"{_range_rows_sql(_VALID, _STORED_SERIES)} WHERE metric = 'hits_for_path'"
)
_IP_MATCHES = f"{_range_rows_sql(_VALID, _STORED_SERIES)} WHERE metric = 'ip_volume'"
_STATUS_MATCHES = (
    f"{_range_rows_sql(_VALID, _STORED_SERIES)} WHERE metric = 'status_distribution'"
)

PATH_SERIES = f"""
SELECT request_id, position, subject AS path, window_start, value AS hit_count, bytes AS byte_total
FROM {_PATH_MATCHES}
"""

IP_SERIES = f"""
SELECT request_id, position, subject AS client_ip, window_start, value AS request_count FROM {_IP_MATCHES}
"""

STATUS_SERIES = f"""
SELECT request_id, position, subject AS status_class, window_start, value AS "count" FROM {_STATUS_MATCHES}
"""

PATH_TOTALS = f"""
SELECT request_id, subject AS path, CAST(sum(value) AS BIGINT) AS total_hits,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS windows_aggregated
FROM {_PATH_MATCHES} GROUP BY 1, 2
"""

IP_TOTALS = f"""
SELECT request_id, subject AS client_ip, CAST(sum(value) AS BIGINT) AS total_requests,
       count(*) AS windows_aggregated
FROM {_IP_MATCHES} GROUP BY 1, 2
"""

STATUS_TOTALS = f"""
SELECT request_id, subject AS status_class, CAST(sum(value) AS BIGINT) AS total_count,
       count(*) AS windows_aggregated
FROM {_STATUS_MATCHES} GROUP BY 1, 2
"""

TOP_IPS = f"SELECT request_id, position, client_ip, request_count FROM {_top_ips_sql(CURRENT_IPS)}"

_STORED_ANOMALIES = f"""
SELECT window_start, 'ip_request_spike' AS metric, client_ip AS subject, request_count AS value,
       CAST(500 AS BIGINT) AS threshold
FROM {CURRENT_IPS} WHERE request_count >= 500
UNION ALL
SELECT window_start, 'status_' || status_class || '_spike', status_class, request_count, 200
FROM {CURRENT_STATUSES} WHERE request_count >= 200 AND status_class IN ('4xx', '5xx')
"""

ANOMALIES_FOR_DAY = _anomaly_list_sql(_STORED_ANOMALIES)

WIDEN_EMPTY_REQUESTS = f"""
WITH asked AS (SELECT * FROM {_VALID} WHERE to_time IS NOT NULL),
attempts AS (
    SELECT request_id, metric, subject, 0 AS refine_count, from_time, to_time FROM asked
    UNION ALL
    SELECT request_id, metric, subject, 1, {start_of_day(day("from_time"))}, {start_of_day(day("to_time") + " + 1")}
    FROM asked
    UNION ALL
    SELECT request_id, metric, subject, 2, {start_of_day(truncate_date("month", "from_time"))},
           {start_of_day(truncate_date("month", "to_time") + " + INTERVAL 1 MONTH")}
    FROM asked
), found AS (
    SELECT request_id, refine_count, CAST(sum(value) AS BIGINT) AS total, count(*) AS windows
    FROM {_range_rows_sql("attempts", _STORED_SERIES, "request_id, refine_count")} GROUP BY 1, 2
)
SELECT request_id, refine_count, from_time, to_time, total, coalesce(windows, 0) AS windows_aggregated
FROM attempts LEFT JOIN found USING (request_id, refine_count)
WHERE windows > 0 OR refine_count = 2
QUALIFY refine_count = min(refine_count) OVER (PARTITION BY request_id)
"""

_COUNTED_SERIES = _series_sql(
    f"({METRICS_BY_PATH})", f"({METRICS_BY_IP})", f"({METRICS_BY_STATUS})", '"count"'
)

ANSWER_REQUESTS = f"""
WITH answers AS (
    SELECT request_id, 1 AS position, subject, CAST(sum(value) AS BIGINT) AS value,
           CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS windows_aggregated
    FROM {_range_rows_sql(_VALID, _COUNTED_SERIES)} GROUP BY request_id, subject
    UNION ALL BY NAME
    SELECT request_id, position, client_ip AS subject, window_start, request_count AS value
    FROM {_top_ips_sql(f"({METRICS_BY_IP})")}
    UNION ALL BY NAME
    SELECT request_id, position, subject, window_start, metric AS anomaly_metric, value, threshold
    FROM ({_anomaly_list_sql(ANOMALIES)})
)
SELECT request_id, coalesce(position, 1) AS position,
       coalesce(error, if(a.position IS NULL, 'no_data', 'answered')) AS outcome,
       a.subject, window_start, anomaly_metric, value, threshold, total_bytes, windows_aggregated
FROM {_CHECKED} AS r LEFT JOIN answers AS a USING (request_id)
"""
