"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules hold the reference queries that tests compare the Spark jobs against, written for clarity rather
than scale. They expect each archived table to be registered as a view of the same name.
"""

MICROS_PER_MINUTE = 60_000_000

STATUS_CLASS = "CAST(CAST(trunc(status / 100) AS INTEGER) AS VARCHAR) || 'xx'"
IS_ERROR = "status BETWEEN 400 AND 599"
TOTAL_BYTES = "CAST(coalesce(sum(bytes), 0) AS BIGINT)"


def timestamp_from_micros(micros: str) -> str:
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"


def window(time: str = "event_time", minutes: int | str = 10) -> str:
    window_micros = f"(CAST({minutes} AS BIGINT) * {MICROS_PER_MINUTE})"
    return timestamp_from_micros(
        f"epoch_us({time}) - (epoch_us({time}) % {window_micros} + {window_micros}) % {window_micros}"
    )


def add_minutes(time: str, minutes: int | str) -> str:
    return timestamp_from_micros(
        f"epoch_us({time}) + CAST({minutes} AS BIGINT) * {MICROS_PER_MINUTE}"
    )


def day(time: str = "event_time") -> str:
    return f"CAST(timezone('UTC', {time}) AS DATE)"


def truncate_date(unit: str, time: str = "event_time") -> str:
    return f"CAST(date_trunc('{unit}', {day(time)}) AS DATE)"


def start_of_day(date: str) -> str:
    return f"timezone('UTC', CAST({date} AS TIMESTAMP))"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 date and time from its components, yielding null for any other input."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    local_micros = f"epoch_us(TRY_CAST(substr({text}, 1, 19) AS TIMESTAMP))"
    fraction_micros = (
        rf"CAST(rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0') AS BIGINT)"
    )
    offset_minutes = rf"""CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
        THEN if({text}[-6] = '-', -1, 1) * (60 * TRY_CAST({text}[-5:-4] AS BIGINT) + TRY_CAST({text}[-2:] AS BIGINT))
        ELSE 0 END"""
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' AND abs({offset_minutes}) <= 18 * 60
        THEN {timestamp_from_micros(f"{local_micros} + {fraction_micros} - ({offset_minutes}) * {MICROS_PER_MINUTE}")} END"""


def latest_rows_sql(history_table: str, key_column: str) -> str:
    """Return a subquery that deduplicates a write history to the latest row per key and window."""
    is_latest = f"row_number() OVER (PARTITION BY {key_column}, window_start ORDER BY batch_id DESC) = 1"
    return f"(SELECT * FROM {history_table} QUALIFY {is_latest})"


CURRENT_PATHS = latest_rows_sql("path_writes", "path")
CURRENT_IPS = latest_rows_sql("ip_writes", "client_ip")
CURRENT_STATUSES = latest_rows_sql("status_writes", "status_class")
