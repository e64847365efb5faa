"""DuckDB SQL equivalents of the jobs in ``logtide.plans.maintenance``."""

from logtide.plans.common_sql import (
    CURRENT_IPS,
    CURRENT_PATHS,
    CURRENT_STATUSES,
    latest_rows_sql,
    day,
    truncate_date,
    start_of_day,
    window,
)
from logtide.plans.metrics_sql import METRICS_BY_IP, METRICS_BY_PATH, RANK_IN_WINDOW

_DAY = day("window_start")

UPSERT_PATH_METRICS = f"""
SELECT path, window_start, hit_count, coalesce(byte_total, 0) AS byte_total, batch_id FROM {CURRENT_PATHS}
"""

REBUILD_LEADERBOARD = f"""
SELECT window_start, client_ip, request_count, {RANK_IN_WINDOW} AS rank,
       (SELECT count(DISTINCT w.request_count) FROM ip_writes AS w
        WHERE w.client_ip = c.client_ip AND w.window_start = c.window_start
          AND w.request_count <> c.request_count) AS stale_counts
FROM {CURRENT_IPS} AS c
"""


def _compaction_summary_sql(
    table: str, history_table: str, subject: str, count: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, day, writes, current_rows, subjects, value_total
    FROM (SELECT {_DAY} AS day, count(*) AS writes FROM {history_table} GROUP BY 1)
    JOIN (SELECT {_DAY} AS day, count(*) AS current_rows, count(DISTINCT {subject}) AS subjects,
                 CAST(sum({count}) AS BIGINT) AS value_total
          FROM {latest_rows_sql(history_table, subject)} GROUP BY 1) USING (day)
    """


COMPACT_METRIC_STORE = f"""
{_compaction_summary_sql("metrics_by_path", "path_writes", "path", "hit_count")}
UNION ALL {_compaction_summary_sql("metrics_by_ip", "ip_writes", "client_ip", "request_count")}
UNION ALL {_compaction_summary_sql("metrics_by_status", "status_writes", "status_class", "request_count")}
"""

MERGE_BACKFILL = f"""
SELECT path, window_start, coalesce(r.hit_count, s.hit_count) AS hit_count,
       coalesce(r.byte_total, s.byte_total, 0) AS byte_total,
       CASE WHEN r.hit_count IS NULL THEN 'kept' WHEN s.hit_count IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM {CURRENT_PATHS} AS s FULL JOIN ({METRICS_BY_PATH}) AS r USING (path, window_start)
"""

INCREMENTAL_METRIC_LOAD = f"""
SELECT client_ip, {window()} AS window_start, count(*) AS request_count,
       min({truncate_date("week", "received_at")}) AS first_load, max({truncate_date("week", "received_at")}) AS last_load
FROM access_events WHERE event_time IS NOT NULL AND client_ip IS NOT NULL GROUP BY 1, 2
"""

REFRESH_ANOMALIES = f"""
WITH writes AS (
    SELECT window_start, 'ip_request_spike' AS metric, client_ip AS subject, CAST(500 AS BIGINT) AS threshold,
           batch_id, request_count
    FROM ip_writes
    UNION ALL
    SELECT window_start, 'status_' || status_class || '_spike', status_class, 200, batch_id, request_count
    FROM status_writes WHERE status_class IN ('4xx', '5xx')
)
SELECT {_DAY} AS day, window_start, metric, subject, arg_max(request_count, batch_id) AS value, threshold,
       max(request_count) AS peak_value, min(batch_id) FILTER (request_count >= threshold) AS first_batch_id,
       if(arg_max(request_count, batch_id) >= threshold, 'active', 'withdrawn') AS state
FROM writes GROUP BY window_start, metric, subject, threshold HAVING max(request_count) >= threshold
"""

RECONCILE_STORE = f"""
WITH stored_rows AS (SELECT * FROM {CURRENT_IPS}), recounted AS ({METRICS_BY_IP})
SELECT client_ip, window_start, s.request_count AS stored_count, r.request_count AS recount,
       CASE WHEN s.request_count IS NULL THEN 'missing' WHEN r.request_count IS NULL THEN 'extra'
            ELSE 'different' END AS problem
FROM stored_rows AS s FULL JOIN recounted AS r USING (client_ip, window_start)
WHERE s.request_count IS DISTINCT FROM r.request_count
  AND {_DAY} IN (SELECT {_DAY} FROM stored_rows INTERSECT SELECT {_DAY} FROM recounted)
"""

AUDIT_BRANCH_TOTALS = f"""
WITH sums AS (
    SELECT 'path' AS branch, window_start, sum(hit_count) AS n FROM {CURRENT_PATHS} GROUP BY 2
    UNION ALL SELECT 'ip', window_start, sum(request_count) FROM {CURRENT_IPS} GROUP BY 2
    UNION ALL SELECT 'status', window_start, sum(request_count) FROM {CURRENT_STATUSES} GROUP BY 2
), windows AS (
    SELECT window_start, max(n) AS expected, unnest(['path', 'ip', 'status']) AS branch
    FROM sums
    WHERE window_start >= (SELECT max(began) FROM (SELECT min(window_start) AS began FROM sums GROUP BY branch))
    GROUP BY 1
), compared AS (
    SELECT *, count(n) OVER (PARTITION BY branch ORDER BY window_start) AS stretch,
           coalesce(sum(n) OVER (PARTITION BY branch ORDER BY window_start DESC), 0) AS later
    FROM windows LEFT JOIN sums USING (branch, window_start)
), stretches AS (
    SELECT *, sum(expected) FILTER (n IS NULL) OVER (PARTITION BY branch, stretch) AS missed FROM compared
)
SELECT window_start, branch,
       CASE WHEN n IS NOT NULL THEN 'short' WHEN later <= 0.05 * missed THEN 'lagging' ELSE 'missing' END AS problem,
       CAST(coalesce(n, 0) AS BIGINT) AS stored, CAST(expected AS BIGINT) AS expected
FROM stretches
WHERE CASE WHEN n IS NULL THEN missed > 10 ELSE expected - n > 10 + 0.05 * expected END
"""

DOWNSAMPLE_OLD_METRICS = f"""
WITH marked AS (
    SELECT *, window_start >= (SELECT {start_of_day(day("max(window_start)") + " - 14")} FROM path_writes) AS recent
    FROM ({UPSERT_PATH_METRICS})
)
SELECT path, window_start AS period_start, 'window' AS grain, hit_count, byte_total,
       CAST(1 AS BIGINT) AS windows_aggregated
FROM marked WHERE recent
UNION ALL
SELECT path, {start_of_day(_DAY)}, 'day', CAST(sum(hit_count) AS BIGINT), CAST(sum(byte_total) AS BIGINT), count(*)
FROM marked WHERE NOT recent GROUP BY 1, 2
"""
