"""Access events as keyed JSON messages, and back."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import all_not_null, status_class
from logtide.functions.times import parse_iso_timestamp, utc_day
from logtide.relational import with_columns_no_pushdown

# The fields of a message and their types.
MESSAGE_FIELDS = {
    "host": "string",
    "client_ip": "string",
    "timestamp": "string",
    "method": "string",
    "path": "string",
    "protocol": "string",
    "status": "int",
    "bytes": "bigint",
}

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Names the brackets around a message and marks their end. A message cannot guess it, so it cannot close them.
_SENTINEL = f"s{token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_flawed"

# The JSON reader gives up on a whole message at a number of a thousand characters, unless it is put in quotes.
_UP_TO_OVERLONG_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|(?![-\d][-+.\deE]{900})[^"])*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the client) and ``msg_value`` (a JSON object), both UTF-8.

    Events from the parser bring their ``timestamp`` text; for others it is ``event_time`` in UTC.
    """
    timed = (
        events
        if "timestamp" in events.columns
        else events.withColumn("timestamp", F.col("event_time"))
    )
    return timed.select(
        *events.columns,
        F.col("client_ip").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*MESSAGE_FIELDS), _WRITE_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )


def is_publishable() -> Column:
    """A message needs a client for its key and a time for its window."""
    return all_not_null("client_ip", "event_time")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the fields of each ``msg_value``, its ``event_time`` and its ``status_class``.

    No message is dropped and none can fail the job. A value that is not one JSON object gives nulls
    throughout; a missing or mistyped field is null alone.
    """
    # The JSON reader stops after the first value. Inside brackets it must account for the whole message.
    bracketed = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.col("msg_value").cast("string"),
        F.lit(f',{{"host":"{_SENTINEL}"}}]}}'),
    )
    typed = F.from_json(
        bracketed,
        f"{_SENTINEL} {_array_schema_ddl(MESSAGE_FIELDS)}, {_CORRUPT_RECORD_COLUMN} string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # The few flawed messages are read again with untyped numbers, to tell which of their fields are sound.
    untyped = {
        name: kind if kind == "string" else "variant"
        for name, kind in MESSAGE_FIELDS.items()
    }
    readable = F.regexp_replace(
        f"_typed.{_CORRUPT_RECORD_COLUMN}", _UP_TO_OVERLONG_NUMBER, '$1"$2"'
    )
    salvaged = F.from_json(
        readable, f"{_SENTINEL} {_array_schema_ddl(untyped)}", _STRICT_JSON
    )
    parsed = with_columns_no_pushdown(
        with_columns_no_pushdown(messages, _typed=typed), _salvaged=salvaged
    )
    events = parsed.select(
        *messages.columns,
        *(_extract_field(name).alias(name) for name in MESSAGE_FIELDS),
    )
    timed = with_columns_no_pushdown(
        events, event_time=parse_iso_timestamp(F.col("timestamp"))
    )
    return timed.withColumn("status_class", status_class())


def summarize_message_quality(decoded: DataFrame) -> DataFrame:
    """Per topic partition and arrival day, how many messages are unusable and which metric loses them."""
    undecodable = F.coalesce(
        *(F.col(name).cast("string") for name in MESSAGE_FIELDS)
    ).isNull()
    timed = all_not_null("event_time")
    lacking = {
        "no_path": "path",
        "no_client": "client_ip",
        "no_status": "status",
        "no_bytes": "bytes",
    }
    keyed_by_client = F.col("msg_key").eqNullSafe(F.col("client_ip").cast("binary"))
    return decoded.groupBy("msg_partition", utc_day("received_at").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(undecodable).alias("undecodable"),
        F.count_if(~undecodable & ~timed).alias("no_time"),
        *(
            F.count_if(timed & ~all_not_null(field)).alias(name)
            for name, field in lacking.items()
        ),
        F.count_if(all_not_null("client_ip") & ~keyed_by_client).alias("key_mismatch"),
    )


def _array_schema_ddl(fields: dict[str, str]) -> str:
    return (
        "array<struct<"
        + ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
        + ">>"
    )


def _extract_field(name: str) -> Column:
    kind = MESSAGE_FIELDS[name]
    typed, salvaged = (
        F.when(F.get(values, 1)["host"] == _SENTINEL, F.get(values, 0)[name])
        for values in (f"_typed.{_SENTINEL}", f"_salvaged.{_SENTINEL}")
    )
    if kind != "string":
        salvaged = F.when(
            F.schema_of_variant(salvaged) == "BIGINT", salvaged.try_cast(kind)
        )
    return F.when(F.col(f"_typed.{_CORRUPT_RECORD_COLUMN}").isNull(), typed).otherwise(
        salvaged
    )
