"""DuckDB SQL equivalents of the jobs in ``logtide.plans.ingest``."""

from logtide.plans.common_sql import (
    STATUS_CLASS,
    day,
    parse_iso_timestamp,
    add_minutes,
    window,
)

_BLANKS = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}"
_LINE = r'^\s*(\S+)\s+\S+\s+\S+\s+\[([^\]]+)\]\s+"(\S+)\s+(\S+)\s+([^"]*)"\s+(\d{3}|-)\s+(\d+|-)\s*$'
_TIME = r"^(\d\d?)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?)\s+(Z|[+-]\d\d:?\d\d)$"


def _expand_whitespace_classes(pattern: str) -> str:
    return pattern.replace(r"\s", f"[{_BLANKS}]").replace(r"\S", f"[^{_BLANKS}]")


def classified_lines_sql(lines: str) -> str:
    return rf"""(
    WITH fields AS (
        SELECT *, regexp_extract(line, '{_expand_whitespace_classes(_LINE)}',
                                 ['host', 'stamp', 'method', 'path', 'protocol', 'status', 'size']) AS f
        FROM {lines}
    ), parts AS (
        SELECT *, regexp_extract(f.stamp, '{_expand_whitespace_classes(_TIME)}', ['d', 'mon', 'y', 'h', 'm', 's', 'z']) AS t
        FROM fields
    ), stamped AS (
        SELECT *, t.y || '-' || lpad(CAST(list_position(
                      ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                      lower(t.mon)) AS VARCHAR), 2, '0')
                  || '-' || lpad(t.d, 2, '0')
                  || 'T' || lpad(t.h, 2, '0') || ':' || lpad(t.m, 2, '0') || ':' || lpad(t.s, 2, '0')
                  || if(t.z IN ('Z', '-0000', '-00:00'), '+00:00', t.z[:3] || ':' || t.z[-2:]) AS iso
        FROM parts
    ), timed AS (SELECT *, {parse_iso_timestamp("iso")} AS event_time FROM stamped)
    SELECT file_name, line_no, line, f.host AS host, f.host AS client_ip, iso AS "timestamp", event_time,
           if(regexp_full_match(f.method, '\pL+'), f.method, 'UNKNOWN') AS method,
           f.path AS path, f.protocol AS protocol,
           TRY_CAST(replace(f.status, '-', '0') AS INTEGER) AS status,
           TRY_CAST(replace(f.size, '-', '0') AS BIGINT) AS bytes,
           CASE WHEN coalesce(f.host, '') = '' THEN 'format'
                WHEN event_time IS NULL THEN 'timestamp'
                WHEN NOT regexp_full_match(f.host, '(\d\d?\d?\.){{3}}\d\d?\d?') THEN 'host' END AS reason
    FROM timed
    )"""


def accepted_lines_sql(lines: str) -> str:
    return f"(SELECT * FROM {classified_lines_sql(lines)} WHERE reason IS NULL)"


PARSE_ACCESS_LOG = f"""
SELECT file_name, line_no, host, client_ip, event_time, method, path, protocol, status, bytes
FROM {accepted_lines_sql("log_lines")}
"""

QUARANTINE_LOG_LINES = f"""
SELECT file_name, line_no, line, reason FROM {classified_lines_sql("log_lines")} WHERE reason IS NOT NULL
"""

INGEST_COUNTS = f"""
SELECT file_name, count(*) AS lines, count(*) - count(reason) AS sent, count(reason) AS skipped,
       count(*) FILTER (reason = 'format') AS bad_format,
       count(*) FILTER (reason = 'timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'host') AS bad_host,
       min(event_time) FILTER (reason IS NULL) AS first_event,
       max(event_time) FILTER (reason IS NULL) AS last_event
FROM {classified_lines_sql("log_lines")} GROUP BY file_name
"""

DECODED_MESSAGES = f"""(
WITH texts AS (SELECT *, TRY(decode(msg_value)) AS body FROM log_messages),
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM texts),
fields AS (
    SELECT msg_partition, msg_offset, msg_key, received_at,
           doc ->> '$.host' AS host, doc ->> '$.client_ip' AS client_ip, doc ->> '$.timestamp' AS "timestamp",
           doc ->> '$.method' AS method, doc ->> '$.path' AS path, doc ->> '$.protocol' AS protocol,
           CASE WHEN json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.status' AS INTEGER) END AS status,
           CASE WHEN json_type(doc, '$.bytes') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.bytes' AS BIGINT) END AS bytes
    FROM documents
)
SELECT *, {parse_iso_timestamp('"timestamp"')} AS event_time, {STATUS_CLASS} AS status_class FROM fields
)"""

DECODE_EVENTS = f"SELECT * EXCLUDE (msg_key, received_at) FROM {DECODED_MESSAGES}"

MESSAGE_QUALITY_REPORT = f"""
SELECT msg_partition, {day("received_at")} AS day, count(*) AS messages,
       count(*) FILTER (blank) AS undecodable,
       count(*) FILTER (NOT blank AND event_time IS NULL) AS no_time,
       count(event_time) FILTER (path IS NULL) AS no_path,
       count(event_time) FILTER (client_ip IS NULL) AS no_client,
       count(event_time) FILTER (status IS NULL) AS no_status,
       count(event_time) FILTER (bytes IS NULL) AS no_bytes,
       count(client_ip) FILTER (msg_key IS DISTINCT FROM encode(client_ip)) AS key_mismatch
FROM (SELECT *, coalesce(host, client_ip, "timestamp", method, path, protocol) IS NULL
                AND coalesce(status, bytes) IS NULL AS blank
      FROM {DECODED_MESSAGES})
GROUP BY 1, 2
"""

REPEATED_EVENT_AUDIT = f"""
SELECT client_ip, {day()} AS day, CAST(sum(copies) AS BIGINT) AS requests, count(*) AS distinct_requests,
       CAST(sum(copies) - count(*) AS BIGINT) AS surplus, max(copies) AS most_copies
FROM (SELECT client_ip, event_time, count(*) AS copies FROM access_events
      WHERE client_ip IS NOT NULL AND event_time IS NOT NULL
      GROUP BY client_ip, host, event_time, method, path, protocol, status, bytes)
GROUP BY 1, 2 HAVING max(copies) > 1
"""

LATENESS_PROFILE = f"""
WITH marked AS (
    SELECT {window()} AS window_start,
           max(event_time) OVER (ORDER BY epoch_us(received_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM access_events WHERE event_time <= {add_minutes("received_at", 60)}
), checked AS (
    SELECT *, {add_minutes("window_start", 10)} <= {add_minutes("high_mark", "-delay_minutes")} AS late
    FROM unnest([0, 1, 5, 15, 60, 360, 1440]) AS delays(delay_minutes) LEFT JOIN marked ON true
)
SELECT delay_minutes, count(window_start) AS events, count(*) FILTER (late) AS late_events,
       count(DISTINCT window_start) FILTER (late) AS windows_affected
FROM checked GROUP BY 1
"""
