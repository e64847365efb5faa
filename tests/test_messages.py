"""Tests for message encoding, decoding and publishing. All messages, including malformed ones, are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest

from logtide.operators.messages import MESSAGE_FIELDS, decode_messages, encode_events
from logtide.plans.ingest import publish_events, republish_events
from logtide.sources.archive import read_events
from logtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import (
    NOON,
    noon_plus,
    make_event,
    make_events_df,
    finished_tasks,
    make_df,
    collect_as_dicts,
    rows,
)

# Maps each message payload to its expected non-null decoded fields.
DECODING_CASES = {
    '{"path": "/a", "status": 404, "extra": {"path": "/b"}}': {
        "path": "/a",
        "status": 404,
        "status_class": "4xx",
    },
    ' {\n"status": 0}\n': {"status": 0, "status_class": "0xx"},
    '{"status": -404}': {"status": -404, "status_class": "-4xx"},
    '{"status": "200", "bytes": 1.0, "path": "/a"}': {"path": "/a"},
    '{"status": 2147483648, "bytes": 2147483648}': {"bytes": 2**31},
    '{"bytes": 9223372036854775808, "status": [200], "host": "h"}': {"host": "h"},
    '{"status": 2e2, "bytes": true}': {},
    '{"host": 5, "path": {"a":[1]}, "method": false}': {
        "host": "5",
        "path": '{"a":[1]}',
        "method": "false",
    },
    '{"path": "/a", "path": "/b", "host": "h", "host": null}': {"path": "/b"},
    '{"status": 200, "status": "x", "bytes": "x", "bytes": 3}': {"bytes": 3},
    '{"Path": "/a", "method": "\\u00e9\\ud83d\\ude00 "}': {"method": "é😀 "},
    **dict.fromkeys(
        [None, "", "null", "7", "heartbeat", '[{"path": "/a"}]', "{'path': '/a'}"], {}
    ),
    **dict.fromkeys(
        [
            '{"path": "/a"',
            '{"path": "/a", "status": "x", "host": "cut',
            '{"path": "/a",}',
        ],
        {},
    ),
    **dict.fromkeys(
        [
            '{"path": "/a"} x',
            '{"path": "/a"}{}',
            '{"path": "/a"},{}',
            '{"path": "/a", "x": NaN}',
        ],
        {},
    ),
    **dict.fromkeys(
        ['{"path":"/a"}]} junk', '{"path":"/a"}],"x":[1', '1],"values":[{"path":"/a"}'],
        {},
    ),
    f'{{"path": "/a", "bytes": {"9" * 1200}, "x": [-0.{"1" * 1200}], "status": {"9" * 400}}}': {
        "path": "/a"
    },
    f'{{"path": "\\"{"9" * 1200}", "host": {"8" * 1200}}}': {
        "path": '"' + "9" * 1200,
        "host": "8" * 1200,
    },
    f'{{"path": "/a", {"9" * 1200}: 1}}': {},
}
TIMESTAMP_CASES = {
    "2025-03-12T08:00:00-04:00": NOON,
    "2025-03-12 12:00:00": NOON,
    "2025-03-12T12:00:00.1234569999999Z": noon_plus(microseconds=123456),
    **dict.fromkeys(
        [
            "2025-03-12",
            "2025-03-12T12:00",
            "2025-3-12T12:00:00",
            "2025-03-12T12:00:00+0400",
            "now",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-02-29T12:00:00",
            "2025-03-12T24:00:00",
            "2025-03-12T12:00:60",
            "2025-03-12T12:00:00Z\n",
        ]
    ),
}


def decode(spark, values):
    messages = make_df(
        spark,
        "msg_value binary",
        [(value if value is None else value.encode(),) for value in values],
    )
    return collect_as_dicts(decode_messages(messages).drop("msg_value"))


def test_invalid_value_nulls_one_field_and_malformed_message_nulls_all(spark):
    decoded = [
        {name: value for name, value in row.items() if value is not None}
        for row in decode(spark, DECODING_CASES)
    ]
    assert dict(zip(DECODING_CASES, decoded)) == DECODING_CASES


def test_parses_only_complete_valid_iso_timestamps(spark):
    decoded = decode(
        spark, [json.dumps({"timestamp": text}) for text in TIMESTAMP_CASES]
    )
    assert {row["timestamp"]: row["event_time"] for row in decoded} == TIMESTAMP_CASES


def test_republished_events_round_trip(spark, odd_archive, folder):
    fields = ["event_time", *(name for name in MESSAGE_FIELDS if name != "timestamp")]
    events = read_events(spark, odd_archive).dropna(subset=["client_ip", "event_time"])
    expected = Counter(rows(events, *fields))

    published = rows(republish_events(spark, odd_archive, folder))

    assert (
        Counter(rows(decode_messages(FolderTopic(folder).read(spark)), *fields))
        == expected
    )
    parsed = Counter()
    for key, event_time, value in published:
        message = json.loads(value)
        assert message.keys() == MESSAGE_FIELDS.keys()
        assert (key, event_time) == (
            message["client_ip"],
            datetime.fromisoformat(message["timestamp"]),
        )
        parsed[(event_time, *(message[name] for name in fields[1:]))] += 1
    assert parsed == expected


def test_publishing_reports_skipped_event_count(spark, folder):
    events = make_events_df(
        spark,
        [make_event(), make_event(), make_event(None), make_event(client_ip=None)],
    )
    assert publish_events(events, FolderTopic(folder)) == {"sent": 2, "left_out": 2}


@pytest.fixture
def sorts_spill_early(spark):
    conf = spark._jsc.sc().env().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(threshold_key, "100")
    yield
    conf.remove(threshold_key)


@pytest.mark.parametrize(("partitions", "spills"), [(1, False), (3, False), (50, True)])
def test_publishing_spills_only_with_high_partition_count(
    spark, tmp_path, sorts_spill_early, partitions, spills
):
    clients = ["", *(f"10.0.0.{octet}" for octet in range(200))] * 2
    events = [
        make_event(None),
        make_event(client_ip=None),
        *(make_event(client_ip=client, path=None) for client in clients),
    ]
    topic = FolderTopic(str(tmp_path / "topic"), partitions)
    original_conf = spark.conf.getAll

    with finished_tasks(spark, tmp_path / "events") as tasks:
        counts = publish_events(make_events_df(spark, events).coalesce(1), topic)

    assert [task["Disk Bytes Spilled"] > 0 for task in tasks] == [spills]
    assert counts == {"sent": len(clients), "left_out": 2}
    correctly_partitioned = topic.read(spark).filter(
        f"msg_partition = pmod(hash(msg_key), {partitions})"
    )
    assert sorted(
        key.decode() for (key,) in rows(correctly_partitioned, "msg_key")
    ) == sorted(clients)
    assert spark.conf.getAll == original_conf


def test_publishing_no_events_leaves_topic_empty(spark, empty_archive):
    assert rows(republish_events(spark, empty_archive)) == []


def test_batch_published_folder_topic_rejects_stream_writer(spark, folder):
    topic = FolderTopic(folder)
    publish_events(make_events_df(spark, [make_event()]), topic)
    with pytest.raises(ValueError, match="batch-published"):
        topic.stream_writer(topic.stream(spark))


def test_parses_kafka_uri_into_connector_options():
    topic = open_topic(
        "kafka://one:9092,two:9092/requests", options={"maxOffsetsPerTrigger": "5"}
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "requests",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.write_options()["topic"] == "requests"
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_messages_round_trip_through_kafka_record_schema(spark):
    (sent,) = collect_as_dicts(
        to_kafka_records(encode_events(make_events_df(spark, [make_event()])))
    )
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    received = from_kafka_records(
        make_df(
            spark,
            schema,
            [{**sent, "partition": 2, "offset": 9, "timestamp": noon_plus(1)}],
        )
    )
    columns = [
        "msg_key",
        "msg_partition",
        "msg_offset",
        "received_at",
        "event_time",
        "path",
    ]
    assert rows(decode_messages(received), *columns) == [
        (b"10.0.0.1", 2, 9, noon_plus(1), NOON, "/a")
    ]
