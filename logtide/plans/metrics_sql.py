"""DuckDB SQL equivalents of the jobs in ``logtide.plans.metrics``. The functions accept any relation of events."""

from logtide.plans.common_sql import IS_ERROR, STATUS_CLASS, TOTAL_BYTES, day, window

RANK_IN_WINDOW = "CAST(row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, client_ip) AS INTEGER)"


def by_path(events: str) -> str:
    return f"""
    SELECT path, {window()} AS window_start, count(*) AS hit_count, {TOTAL_BYTES} AS byte_total
    FROM {events} WHERE event_time IS NOT NULL AND path IS NOT NULL GROUP BY 1, 2
    """


def by_ip(events: str) -> str:
    return f"""
    SELECT client_ip, {window()} AS window_start, count(*) AS request_count
    FROM {events} WHERE event_time IS NOT NULL AND client_ip IS NOT NULL GROUP BY 1, 2
    """


def by_status(events: str) -> str:
    return f"""
    SELECT {STATUS_CLASS} AS status_class, {window()} AS window_start, count(*) AS "count"
    FROM {events} WHERE event_time IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
    """


def rule_events_sql(events: str, minutes: int = 10) -> str:
    """Build a subquery with one row per event and applicable spike rule."""
    return f"""(
    SELECT *, {window(minutes=minutes)} AS window_start
    FROM (SELECT *, 'ip_request_spike' AS metric, client_ip AS subject, CAST(500 AS BIGINT) AS threshold
          FROM {events} WHERE client_ip IS NOT NULL
          UNION ALL
          SELECT *, 'status_' || {STATUS_CLASS} || '_spike', {STATUS_CLASS}, 200 FROM {events} WHERE {IS_ERROR})
    WHERE event_time IS NOT NULL
    )"""


def anomalies(events: str, minutes: int = 10) -> str:
    return f"""
    SELECT {day("window_start")} AS day, window_start, metric, subject, count(*) AS value, threshold
    FROM {rule_events_sql(events, minutes)}
    GROUP BY window_start, metric, subject, threshold HAVING count(*) >= threshold
    """


def store_contents_sql(events: str) -> str:
    return f"""
    WITH counted AS MATERIALIZED (SELECT * FROM {events})
    SELECT 'metrics_by_path' AS table_name, window_start, '' AS metric, path AS subject, hit_count AS value,
           byte_total, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS BIGINT) AS threshold
    FROM ({by_path("counted")})
    UNION ALL SELECT 'metrics_by_ip', window_start, '', client_ip, request_count, NULL, NULL, NULL
    FROM ({by_ip("counted")})
    UNION ALL SELECT 'metrics_by_status', window_start, '', status_class, "count", NULL, NULL, NULL
    FROM ({by_status("counted")})
    UNION ALL SELECT 'top_ips_by_window', window_start, '', client_ip, request_count, NULL, {RANK_IN_WINDOW}, NULL
    FROM ({by_ip("counted")})
    UNION ALL SELECT 'anomalies', window_start, metric, subject, value, NULL, NULL, threshold
    FROM ({anomalies("counted")})
    """


METRICS_BY_PATH = by_path("access_events")
METRICS_BY_IP = by_ip("access_events")
METRICS_BY_STATUS = by_status("access_events")
TOP_IPS_BY_WINDOW = f"SELECT window_start, client_ip, request_count, {RANK_IN_WINDOW} AS rank FROM ({METRICS_BY_IP})"
ANOMALIES = anomalies("access_events")
IP_SPIKES = f"SELECT * FROM ({ANOMALIES}) WHERE metric = 'ip_request_spike'"
STATUS_SPIKES = f"SELECT * FROM ({ANOMALIES}) WHERE metric <> 'ip_request_spike'"
