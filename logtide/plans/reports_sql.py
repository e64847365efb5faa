"""DuckDB SQL equivalents of the reports in ``logtide.plans.reports``."""

from logtide.plans.common_sql import (
    IS_ERROR,
    MICROS_PER_MINUTE,
    STATUS_CLASS,
    TOTAL_BYTES,
    day,
    truncate_date,
    start_of_day,
    add_minutes,
    window,
)
from logtide.plans.metrics_sql import (
    ANOMALIES,
    METRICS_BY_IP,
    METRICS_BY_STATUS,
    rule_events_sql,
)

_TIMED = f"(SELECT *, {window()} AS window_start, {day()} AS day FROM access_events WHERE event_time IS NOT NULL)"

STATUS_SHARE_SERIES = f"""
WITH used AS (SELECT * FROM {_TIMED} WHERE status IS NOT NULL),
grid AS (
    SELECT {add_minutes(start_of_day("day"), "10 * slot")} AS window_start
    FROM (SELECT day, unnest(range(144)) AS slot FROM (SELECT DISTINCT day FROM used))
)
SELECT window_start, count(status) AS requests,
       count(*) FILTER (status BETWEEN 100 AND 199) AS count_1xx,
       count(*) FILTER (status BETWEEN 200 AND 299) AS count_2xx,
       count(*) FILTER (status BETWEEN 300 AND 399) AS count_3xx,
       count(*) FILTER (status BETWEEN 400 AND 499) AS count_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS count_5xx,
       count(*) FILTER (status < 100 OR status > 599) AS count_other,
       count(*) FILTER ({IS_ERROR}) / nullif(count(status), 0) AS error_rate
FROM grid LEFT JOIN used USING (window_start) GROUP BY 1
"""

DAILY_TRAFFIC_SUMMARY = f"""
WITH peaks AS (
    SELECT day, window_start AS peak_window, count(*) AS peak_requests FROM {_TIMED} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY peak_requests DESC, peak_window) = 1
), flags AS (SELECT day, count(*) AS flagged FROM ({ANOMALIES}) GROUP BY 1)
SELECT * EXCLUDE (flagged), coalesce(flagged, 0) AS anomaly_count
FROM (SELECT day, count(*) AS requests, {TOTAL_BYTES} AS total_bytes, count(DISTINCT client_ip) AS clients,
             count(DISTINCT path) AS paths, count(*) FILTER (status BETWEEN 400 AND 499) AS count_4xx,
             count(*) FILTER (status BETWEEN 500 AND 599) AS count_5xx
      FROM {_TIMED} GROUP BY 1)
JOIN peaks USING (day) LEFT JOIN flags USING (day)
"""


def _burn_rate_sql(minutes: int) -> str:
    over_clause = f"OVER (ORDER BY epoch_us(window_start) RANGE {(minutes - 10) * MICROS_PER_MINUTE} PRECEDING)"
    return f"sum(failed) {over_clause} / sum(requests) {over_clause} / 5e-3 AS burn_{minutes}m"


ERROR_BUDGET_BURN = f"""
SELECT *, CASE WHEN burn_60m >= 14.4 AND burn_10m >= 14.4 THEN 'fast'
               WHEN burn_360m >= 6 AND burn_30m >= 6 THEN 'slow' END AS alert
FROM (SELECT window_start, requests, {_burn_rate_sql(10)}, {_burn_rate_sql(30)}, {_burn_rate_sql(60)}, {_burn_rate_sql(360)}
      FROM (SELECT window_start, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS failed
            FROM {_TIMED} WHERE status IS NOT NULL GROUP BY 1))
"""

TRAFFIC_GAPS = f"""
SELECT {add_minutes("previous", 10)} AS gap_start, window_start AS gap_end,
       (epoch_us(window_start) - epoch_us(previous)) // {10 * MICROS_PER_MINUTE} - 1 AS empty_windows,
       requests_before, requests_after
FROM (SELECT window_start, count(*) AS requests_after, lag(window_start) OVER (ORDER BY window_start) AS previous,
             lag(count(*)) OVER (ORDER BY window_start) AS requests_before
      FROM {_TIMED} GROUP BY 1)
WHERE empty_windows >= 3
"""

PATH_ROLLUPS = f"""
SELECT grain, path, timezone('UTC', date_trunc(grain, timezone('UTC', event_time))) AS period_start,
       count(*) AS total_hits, {TOTAL_BYTES} AS total_bytes, count(DISTINCT window_start) AS windows_aggregated
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {_TIMED}) WHERE path IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PATHS_BY_DAY = f"""
WITH measured AS (
    SELECT day, 'hits' AS measure, path, count(*) AS value FROM {_TIMED} WHERE path IS NOT NULL GROUP BY day, path
    UNION ALL
    SELECT day, 'bytes', path, {TOTAL_BYTES} FROM {_TIMED} WHERE path IS NOT NULL GROUP BY day, path
)
SELECT day, measure,
       CAST(row_number() OVER (PARTITION BY day, measure ORDER BY value DESC, path) AS INTEGER) AS rank,
       path, value, value / nullif(sum(value) OVER (PARTITION BY day, measure), 0) AS share
FROM measured QUALIFY rank <= 10
"""

BROKEN_PATHS = f"""
SELECT *, CASE WHEN last_success IS NULL THEN 'never_worked' WHEN last_success > last_not_found THEN 'recovered'
               ELSE 'broken' END AS state
FROM (SELECT path, count(*) AS not_found, count(DISTINCT client_ip) AS clients,
             min(event_time) AS first_not_found, max(event_time) AS last_not_found
      FROM {_TIMED} WHERE status = 404 AND path IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT path, max(event_time) AS last_success FROM access_events
           WHERE status BETWEEN 200 AND 399 GROUP BY 1) USING (path)
"""

DIRECTORY_ROLLUP = f"""
WITH parted AS (
    SELECT *, string_split(split_part(path, '?', 1), '/') AS parts FROM access_events WHERE starts_with(path, '/')
)
SELECT array_to_string(parts[:slashes], '/') || '/' AS directory, CAST(slashes - 1 AS INTEGER) AS depth,
       count(*) AS hits, {TOTAL_BYTES} AS total_bytes, count(*) FILTER ({IS_ERROR}) AS errors,
       count(DISTINCT client_ip) AS clients
FROM (SELECT *, unnest(range(1, len(parts))) AS slashes FROM parted) GROUP BY 1, 2
"""

WEEKLY_PATH_MOVERS = f"""
WITH weekly AS (
    SELECT {truncate_date("week")} AS week_start, path, count(*) AS n FROM {_TIMED} WHERE path IS NOT NULL GROUP BY 1, 2
), shifted AS (SELECT week_start + 7 AS week_start, path, n FROM weekly),
changes AS (
    SELECT week_start, path, coalesce(weekly.n, 0) AS hits, coalesce(shifted.n, 0) AS previous_hits,
           hits - previous_hits AS change, if(change > 0, 'up', 'down') AS direction
    FROM weekly FULL JOIN shifted USING (week_start, path)
    WHERE week_start IN (SELECT week_start FROM weekly INTERSECT SELECT week_start FROM shifted)
)
SELECT week_start, direction,
       CAST(row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(change) DESC, path)
            AS INTEGER) AS rank,
       path, hits, previous_hits, change
FROM changes WHERE change <> 0 QUALIFY rank <= 10
"""

ANOMALY_EPISODES = f"""
WITH opened AS (
    SELECT *, lag(window_start) OVER (PARTITION BY metric, subject ORDER BY window_start)
              IS DISTINCT FROM {add_minutes("window_start", -10)} AS opens
    FROM ({ANOMALIES})
)
SELECT metric, subject, min(window_start) AS episode_start, {add_minutes("max(window_start)", 10)} AS episode_end,
       count(*) AS windows, CAST(sum(value) AS BIGINT) AS total_value, max(value) AS peak_value,
       first(window_start ORDER BY value DESC, window_start) AS peak_window
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY metric, subject ORDER BY window_start) AS episode
      FROM opened)
GROUP BY metric, subject, episode
"""

ANOMALY_TOP_PATHS = f"""
SELECT window_start, metric, subject,
       CAST(row_number() OVER (PARTITION BY window_start, metric, subject ORDER BY count(*) DESC, path)
            AS INTEGER) AS rank,
       path, count(*) AS hits, count(*) / value AS share
FROM {rule_events_sql("access_events")} JOIN ({ANOMALIES}) USING (window_start, metric, subject)
WHERE path IS NOT NULL GROUP BY window_start, metric, subject, path, value QUALIFY rank <= 5
"""

ERROR_SPIKE_SOURCES = f"""
WITH per_client AS (
    SELECT window_start, {STATUS_CLASS} AS status_class, client_ip, count(*) AS n
    FROM {_TIMED} WHERE {IS_ERROR} GROUP BY 1, 2, 3
)
SELECT window_start, status_class, CAST(sum(n) AS BIGINT) AS errors, count(client_ip) AS clients,
       first(client_ip ORDER BY n DESC, client_ip) FILTER (client_ip IS NOT NULL) AS top_client,
       max(n) FILTER (client_ip IS NOT NULL) AS top_client_errors,
       CAST(coalesce(sum(n) FILTER (request_count >= 500), 0) AS BIGINT) AS errors_from_flagged
FROM per_client LEFT JOIN ({METRICS_BY_IP}) USING (window_start, client_ip) GROUP BY 1, 2 HAVING sum(n) >= 200
"""

FLAGGED_CLIENT_PROFILES = f"""
SELECT *
FROM (SELECT client_ip, count(*) AS flagged_windows, count(DISTINCT {day("window_start")}) AS flagged_days,
             min(window_start) AS first_flagged, max(window_start) AS last_flagged,
             max(request_count) AS peak_requests
      FROM ({METRICS_BY_IP}) WHERE request_count >= 500 GROUP BY 1)
JOIN (SELECT client_ip, count(*) AS requests, count(DISTINCT window_start) AS active_windows,
             count(DISTINCT path) AS paths, count(*) FILTER ({IS_ERROR}) AS errors
      FROM {_TIMED} GROUP BY 1) USING (client_ip)
"""

SPIKE_FLOOR_SWEEP = f"""
WITH grid AS (
    SELECT metric, window_minutes, CAST(threshold AS BIGINT) AS threshold
    FROM unnest(['ip_request_spike', 'status_4xx_spike', 'status_5xx_spike']) AS metrics(metric),
         unnest([1, 5, 10, 60]) AS lengths(window_minutes),
         unnest([50, 100, 200, 500, 1000, 2000]) AS floors(threshold)
), counts AS (
    SELECT metric, subject, window_minutes, {window(minutes="window_minutes")} AS period, count(*) AS value
    FROM (SELECT *, unnest([1, 5, 10, 60]) AS window_minutes FROM {rule_events_sql("access_events")})
    GROUP BY 1, 2, 3, 4
)
SELECT g.metric, g.window_minutes, threshold, count(subject) AS anomaly_count,
       count(DISTINCT subject) AS subjects, count(DISTINCT {day("period")}) AS days
FROM grid AS g LEFT JOIN counts AS c
  ON c.metric = g.metric AND c.window_minutes = g.window_minutes AND value >= threshold
GROUP BY 1, 2, 3
"""

SLIDING_IP_SPIKES = f"""
WITH loads AS (
    SELECT client_ip, day, event_time, count(*) OVER (PARTITION BY client_ip, window_start) AS in_window,
           count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(event_time)
                          RANGE BETWEEN {10 * MICROS_PER_MINUTE - 1} PRECEDING AND CURRENT ROW) AS n
    FROM {_TIMED} WHERE client_ip IS NOT NULL
)
SELECT client_ip, day, min(event_time) FILTER (n >= 500) AS first_reached, max(n) AS peak_load,
       first(event_time ORDER BY n DESC, event_time) AS peak_at, max(in_window) < 500 AS missed_by_windows
FROM loads GROUP BY 1, 2 HAVING max(n) >= 500
"""

SUBNET_SPIKES = rf"""
WITH numbered AS (
    SELECT TRY_CAST(string_split(client_ip, '.') AS INTEGER[]) AS numbers, window_start, count(*) AS n
    FROM {_TIMED} WHERE regexp_full_match(client_ip, '(\d\d?\d?\.){{3}}\d\d?\d?') GROUP BY 1, 2
)
SELECT array_to_string(numbers[:3], '.') || '.0/24' AS subnet, window_start, CAST(sum(n) AS BIGINT) AS requests,
       count(*) AS addresses, max(n) AS top_address_requests, max(n) < 500 AS distributed
FROM numbered WHERE list_max(numbers) <= 255 GROUP BY 1, 2 HAVING sum(n) >= 500
"""

BASELINE_STATUS_ANOMALIES = f"""
WITH counts AS ({METRICS_BY_STATUS}),
history AS (
    SELECT c.status_class, c.window_start, c."count", coalesce(h."count", 0) AS earlier,
           CAST(median(coalesce(h."count", 0)) OVER (PARTITION BY c.status_class, c.window_start)
                AS BIGINT) AS baseline
    FROM (SELECT *, unnest(range(1, 8)) AS back FROM counts) AS c
    LEFT JOIN counts AS h
      ON h.status_class = c.status_class AND h.window_start = {add_minutes("c.window_start", "-1440 * back")}
)
SELECT *, baseline + greatest(20, 6 * deviation) AS threshold
FROM (SELECT status_class, window_start, "count", baseline,
             CAST(median(abs(earlier - baseline)) AS BIGINT) AS deviation
      FROM history GROUP BY 1, 2, 3, 4)
WHERE "count" >= threshold AND window_start >= (SELECT {add_minutes("min(received_at)", 7 * 1440)} FROM access_events)
"""


def sessionize_sql(events: str) -> str:
    """Build SQL that assigns a session number (``visit``) to events with a non-null client IP and event time."""
    return f"""(
    SELECT *, count(*) FILTER (pause > {30 * MICROS_PER_MINUTE}) OVER (PARTITION BY client_ip ORDER BY event_time) AS visit
    FROM (SELECT *, epoch_us(event_time)
                    - lag(epoch_us(event_time)) OVER (PARTITION BY client_ip ORDER BY event_time) AS pause
          FROM {events} WHERE client_ip IS NOT NULL AND event_time IS NOT NULL)
    )"""


CLIENT_SESSIONS = f"""
SELECT client_ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       {TOTAL_BYTES} AS total_bytes, count(*) FILTER ({IS_ERROR}) AS errors, count(DISTINCT path) AS paths,
       first(path ORDER BY event_time, path) FILTER (path IS NOT NULL) AS entry_path,
       last(path ORDER BY event_time, path) FILTER (path IS NOT NULL) AS exit_path
FROM {sessionize_sql("access_events")} GROUP BY client_ip, visit
"""

CLIENT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT client_ip, {truncate_date("week")} AS active_week FROM {_TIMED} WHERE client_ip IS NOT NULL
), cohorts AS (
    SELECT client_ip, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_clients
    FROM active GROUP BY 1
)
SELECT cohort_week, active_week, count(*) AS active_clients, cohort_clients, count(*) / cohort_clients AS retention
FROM active JOIN cohorts USING (client_ip) GROUP BY cohort_week, active_week, cohort_clients
"""

_VIEWS = f"(SELECT * FROM {_TIMED} WHERE client_ip IS NOT NULL AND path IS NOT NULL)"

PATH_TRANSITIONS = f"""
SELECT from_path, path AS to_path, count(*) AS transitions, count(DISTINCT client_ip) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (SELECT *, lag(path) OVER in_order AS from_path, lag(event_time) OVER in_order AS from_time
      FROM {_VIEWS} WINDOW in_order AS (PARTITION BY client_ip ORDER BY event_time, path))
WHERE from_path <> path AND event_time <= {add_minutes("from_time", 30)} GROUP BY from_path, path
"""

PATH_CLICK_DEPTH = f"""
WITH RECURSIVE links AS MATERIALIZED ({PATH_TRANSITIONS}),
reached(path, depth, via_path) USING KEY (path) AS (
    SELECT '/', 0, CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT to_path, min(depth) + 1, min(from_path) FROM reached JOIN links ON from_path = reached.path
    WHERE to_path NOT IN (SELECT path FROM recurring.reached) GROUP BY to_path
)
SELECT * FROM (SELECT DISTINCT path FROM {_VIEWS}) LEFT JOIN reached USING (path)
"""

PROBE_CAMPAIGNS = """
WITH RECURSIVE probes AS MATERIALIZED (
    SELECT DISTINCT client_ip, path FROM access_events
    ANTI JOIN (SELECT path FROM access_events WHERE status BETWEEN 200 AND 399) USING (path)
    WHERE status = 404 AND client_ip IS NOT NULL AND path IS NOT NULL
), labelled(client_ip, campaign) USING KEY (client_ip) AS (
    SELECT DISTINCT client_ip, client_ip FROM probes
    UNION ALL
    SELECT client_ip, min(offered)
    FROM (SELECT path, min(campaign) AS offered FROM labelled JOIN probes USING (client_ip) GROUP BY path)
    JOIN probes USING (path) JOIN recurring.labelled AS known USING (client_ip)
    WHERE offered < known.campaign GROUP BY client_ip
)
SELECT client_ip, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_clients, probed_paths
FROM labelled JOIN (SELECT client_ip, count(*) AS probed_paths FROM probes GROUP BY 1) USING (client_ip)
"""
