from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from logtide import MetricSettings
from logtide.operators.messages import encode_events
from logtide.operators.visits import build_session_fragments
from logtide.plans import streams, streams_sql
from logtide.plans.metrics import export_store_contents
from logtide.settings import BACKFILL_SETTINGS
from logtide.sources.archive import read_events, read_table, table_path
from logtide.sources.replay import stream_batches, stream_table
from logtide.sources.store import open_store
from logtide.sources.tables import ParquetTable, read_append_table
from logtide.streaming import alerts, ingest, metrics, recovery, sessions
from logtide.streaming.drill import CrashingGroup
from logtide.streaming.group import StreamGroup, replay
from tests.support import (
    NOON,
    assert_matches_sql,
    noon_plus,
    get_scanned_partition_dates,
    make_event,
    make_events_df,
    get_executed_plan,
    finished_tasks,
    make_df,
    rows,
    sorted_rows,
    utc,
    write_archive,
)

# One window split across two batches, an event that advances the watermark past it, then one late and one on-time event.
LATE_BATCH_MINUTES = [(1, 2, 3), (4, 5), (30,), (6, 24)]


def create_micro_batches(spark, *batches):
    return [make_events_df(spark, batch) for batch in batches]


def create_late_micro_batches(spark):
    return create_micro_batches(
        spark,
        *(
            [make_event(noon_plus(minute)) for minute in batch]
            for batch in LATE_BATCH_MINUTES
        ),
    )


def as_messages(events):
    return encode_events(events).select("msg_key", "msg_value", "received_at")


def replay_with_crashes(batches, folder, start_job):
    """Run a job, crashing between each micro-batch's write and commit so that it is rewritten on restart."""
    for stream in stream_batches(batches, f"{folder}/inbox"):
        for group_type in (CrashingGroup, StreamGroup):
            with group_type(
                stream.sparkSession, f"{folder}/checkpoints", catch_up=True
            ) as group:
                start_job(group, stream)


def test_late_event_does_not_update_closed_window(spark, folder):
    store = open_store(spark, folder)
    counters = replay(
        create_late_micro_batches(spark),
        folder,
        partial(metrics.start_path_metrics, store=store),
    )
    assert sorted_rows(store.by_path.read(), "window_start", "hit_count") == [
        (noon_plus(0), 5),
        (noon_plus(20), 1),
        (noon_plus(30), 1),
    ]
    assert counters["late_updates_dropped"] == 1


def test_window_closes_and_evicts_state_at_watermark_boundary(spark, folder):
    store = open_store(spark, folder)
    batches = [
        [make_event(), make_event(noon_plus(15, microseconds=-1))],
        [make_event(), make_event(noon_plus(15))],
        [make_event(), make_event(noon_plus(16))],
    ]
    for stream in stream_batches(
        create_micro_batches(spark, *batches), f"{folder}/inbox"
    ):
        with StreamGroup(spark, f"{folder}/checkpoints", catch_up=True) as group:
            metrics.start_path_metrics(group, stream, store)
    assert sorted_rows(store.by_path.read(), "window_start", "hit_count") == [
        (noon_plus(0), 2),
        (noon_plus(10), 3),
    ]
    assert group.queries["by_path"].lastProgress.stateOperators[0].numRowsTotal == 1


def test_state_partitions_do_not_preallocate_disk_space(spark, folder):
    start_job = partial(metrics.start_path_metrics, store=open_store(spark, folder))
    replay(create_micro_batches(spark, [make_event()]), folder, start_job)
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    manifest_stats = [
        file.stat() for file in local_dir.glob("StateStoreId*/workingDir*/MANIFEST-*")
    ]
    assert max(stat.st_blocks * 512 - stat.st_size for stat in manifest_stats) < 2**20


def test_replay_resumes_from_snapshots_without_changelogs(spark, folder):
    store = open_store(spark, folder)
    replay(
        create_micro_batches(spark, [make_event()], [make_event()]),
        folder,
        partial(metrics.start_path_metrics, store=store),
    )
    assert {file.name for file in Path(folder).rglob("*.zip")} == {"1.zip", "2.zip"}
    assert not list(Path(folder).rglob("*.changelog"))
    assert rows(store.by_path.read(), "hit_count") == [(2,)]


def test_appends_only_closed_windows_exactly_once(spark, folder):
    replay(
        create_late_micro_batches(spark),
        folder,
        partial(metrics.start_closed_windows, folder=f"{folder}/closed"),
    )
    closed_windows = read_append_table(
        spark, f"{folder}/closed", metrics.CLOSED_WINDOW_SCHEMA
    )
    assert rows(closed_windows) == [("2xx", NOON, 5, NOON.date())]


def test_far_future_event_is_quarantined_without_advancing_watermark(spark, folder):
    store = open_store(spark, folder)
    batches = create_micro_batches(
        spark,
        [make_event(), make_event(noon_plus(days=4000), received_at=NOON)],
        [make_event(noon_plus(1))],
    )
    start_job = partial(metrics.start_metric_store, store=store, quarantine=folder)
    counters = replay(map(as_messages, batches), folder, start_job)
    assert rows(store.by_status.read(), "window_start", "count") == [(NOON, 2)]
    assert rows(spark.read.parquet(f"{folder}/{metrics.SET_ASIDE}"), "event_time") == [
        (noon_plus(days=4000),)
    ]
    assert (counters["admitted"], counters["set_aside"]) == (2, 1)


def test_spike_spanning_replayed_micro_batches_is_counted_exactly_once(spark, folder):
    store = open_store(spark, folder)
    settings = MetricSettings(ip_floor=4, status_floor=5, lateness_minutes=None)
    batches = create_micro_batches(
        spark, [make_event(status=404)] * 3, [make_event(noon_plus(9), status=404)] * 2
    )
    start_job = partial(
        metrics.start_metric_store, store=store, quarantine=folder, settings=settings
    )

    replay_with_crashes(map(as_messages, batches), folder, start_job)

    assert len(list(Path(store.by_path.folder).rglob("write=*/_SUCCESS"))) == 4
    assert rows(store.by_path.read(), "hit_count", "byte_total") == [(5, 50)]
    assert rows(store.leaderboard.read(), "client_ip", "request_count") == [
        ("10.0.0.1", 5)
    ]
    assert sorted_rows(store.anomalies.read(), "subject", "value", "threshold") == [
        ("10.0.0.1", 5, 4),
        ("4xx", 5, 5),
    ]


def test_staged_backlog_is_decoded_and_counted_once_across_crash(
    spark, odd_archive, folder
):
    read_table(spark, odd_archive, "log_messages").repartition(3).write.parquet(
        table_path(folder, "log_messages")
    )
    store = open_store(spark, folder)
    messages = stream_table(spark, folder, "log_messages", f"{folder}/inbox")
    with CrashingGroup(spark, f"{folder}/checkpoints", catch_up=True) as group:
        metrics.start_metric_store(
            group,
            messages,
            store,
            folder,
            BACKFILL_SETTINGS,
            staging=f"{folder}/decoded",
        )
    plans = {
        name: query._jsq.explainInternal(False) for name, query in group.queries.items()
    }
    assert plans.keys() == {"decoded", "by_path", "by_ip", "by_status"}
    assert [name for name, plan in plans.items() if "from_json" in plan] == ["decoded"]
    count_before_restart = export_store_contents(store.read()).count()

    resumed_result = streams.stream_metric_store(spark, folder, output=folder).toArrow()

    assert 0 < count_before_restart < len(resumed_result)
    assert_matches_sql(resumed_result, odd_archive, streams_sql.STREAM_METRIC_STORE)


def test_staging_does_not_increase_micro_batch_or_task_size(spark, tmp_path):
    spark.range(120, numPartitions=12).write.parquet(str(tmp_path / "input"))
    stream = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 6)
        .parquet(str(tmp_path / "input"))
    )
    original_conf, batch_sizes = spark.conf.getAll, []
    with StreamGroup(spark, str(tmp_path / "checkpoints"), catch_up=True) as group:
        staged_stream = group.stage(
            "staged", stream.repartition(10), str(tmp_path / "staged")
        )
        with finished_tasks(spark, tmp_path / "events") as tasks:
            group.for_each_batch(
                "reader",
                staged_stream,
                lambda batch, _: batch_sizes.append(len(batch.collect())),
            )
            group.wait()
    assert batch_sizes == [60, 60]
    assert [task["Input Metrics"]["Records Read"] for task in tasks] == [6] * 20
    assert spark.conf.getAll == original_conf


def test_backfill_disables_state_row_count_tracking(spark, folder, monkeypatch):
    start_spy = Mock(wraps=metrics.start_metric_store)
    monkeypatch.setattr(metrics, "start_metric_store", start_spy)
    as_messages(make_events_df(spark, [make_event()])).coalesce(1).write.parquet(
        table_path(folder, "log_messages")
    )
    assert rows(streams.stream_metric_store(spark, folder), "value") == [(1,)] * 4
    (state_operator,) = (
        start_spy.call_args.args[0].queries["by_path"].lastProgress.stateOperators
    )
    assert (state_operator.numRowsUpdated, state_operator.numRowsTotal) == (1, 0)


def test_query_failure_stops_group_and_restores_session_config(spark, folder):
    def fail_write(batch, label):
        raise OSError("the store is full")

    stream = next(
        stream_batches(create_micro_batches(spark, [make_event()]), f"{folder}/inbox")
    )
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="the store is full"):
        with StreamGroup(spark, f"{folder}/checkpoints", interval_seconds=1) as group:
            metrics.start_path_metrics(
                group, stream, open_store(spark, folder), BACKFILL_SETTINGS
            )
            group.for_each_batch("failing", stream, fail_write)
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_archive_writes_replayed_micro_batch_exactly_once(spark, folder):
    # A synthetic non-JSON message, sent in the same batch as a valid one.
    malformed_messages = make_events_df(spark, [make_event()]).selectExpr(
        "X'00' AS msg_key", "X'FF7B' AS msg_value", "received_at"
    )
    stream = next(
        stream_batches(
            [
                as_messages(make_events_df(spark, [make_event()])).union(
                    malformed_messages
                )
            ],
            f"{folder}/inbox",
        )
    )
    for _ in range(2):
        with StreamGroup(spark, f"{folder}/checkpoints", catch_up=True) as group:
            ingest.start_event_archive(group, stream, folder)
        for commit in Path(folder).glob("checkpoints/*/commits/*"):
            commit.unlink()
    assert rows(ingest.read_archive(spark, folder), "event_time", "day") == [
        (NOON, NOON.date())
    ]
    assert rows(ingest.read_dead_letters(spark, folder), "msg_key", "msg_value") == [
        (b"\x00", b"\xff{")
    ]


def test_alert_fires_once_with_arrival_time_of_event_reaching_threshold(spark, folder):
    batches = create_micro_batches(
        spark,
        *(
            [make_event(received_at=noon_plus(m)) for m in batch]
            for batch in [(1, 1), (9, 3, 2), (20, 21)]
        ),
    )
    start_job = partial(
        alerts.start_spike_alerts,
        folder=folder,
        settings=replace(BACKFILL_SETTINGS, ip_floor=4),
    )
    replay_with_crashes(batches, folder, start_job)
    stored_alerts = ParquetTable(spark, folder, alerts.ALERTS).read_versions()
    assert rows(stored_alerts.drop("day")) == [
        (NOON, "ip_request_spike", "10.0.0.1", 4, noon_plus(3))
    ]


def test_late_request_merges_sessions_across_midnight(spark, folder):
    batches = create_micro_batches(
        spark,
        [
            make_event(noon_plus(690)),
            make_event(noon_plus(750)),
            make_event(noon_plus(780, microseconds=1)),
        ],
        [make_event(noon_plus(720))],
    )
    replay_with_crashes(
        batches, folder, partial(sessions.start_sessions, folder=folder)
    )
    stored_sessions = ParquetTable(spark, folder, sessions.SESSIONS).read()
    assert sorted_rows(stored_sessions, "session_start", "session_end", "requests") == [
        (noon_plus(690), noon_plus(750), 3),
        (noon_plus(780, microseconds=1), noon_plus(780, microseconds=1), 1),
    ]


def test_matches_failures_to_retries_regardless_of_arrival_order(spark, folder):
    rng = Random(3)
    times = [
        noon_plus(705 + rng.randrange(30), microseconds=rng.choice([0, 0, 1]))
        for _ in range(90)
    ]
    events = [
        make_event(
            time, path=rng.choice("abc"), status=rng.choice([200, 404, 500, 503])
        )
        for time in times
    ]
    failures = [
        (event["path"], event["event_time"])
        for event in events
        if event["status"] >= 500
    ]
    successes = [
        (event["path"], event["event_time"])
        for event in events
        if event["status"] == 200
    ]

    def find_recovery_time(path, failed_at):
        return min(
            (
                t
                for p, t in successes
                if p == path and failed_at < t <= failed_at + timedelta(minutes=5)
            ),
            default=None,
        )

    batches = create_micro_batches(spark, events[:30], events[30:60], events[60:])
    replay_with_crashes(
        batches, folder, partial(recovery.start_failure_recovery, folder=folder)
    )

    stored_failures = ParquetTable(spark, folder, recovery.FAILURES).read()
    assert sorted_rows(
        stored_failures, "path", "failed_at", "failures", "recovered_at"
    ) == [
        (*failure, failures.count(failure), find_recovery_time(*failure))
        for failure in sorted(set(failures))
    ]


def test_logs_exact_count_of_dropped_late_events(spark, tmp_path, caplog):
    late_events = [make_event(received_at=noon_plus(days=7))] * 3
    archive = write_archive(
        tmp_path,
        access_events=[make_event(noon_plus(30)), make_event(path=None), *late_events],
    )
    with caplog.at_level("INFO", "logtide"):
        assert rows(streams.stream_late_data(spark, archive), "window_start") == [
            (noon_plus(30),)
        ]
    assert "1 events set aside, 3 dropped as late" in caplog.text


def test_logs_late_events_without_scanning_stored_table(
    spark, tmp_path, caplog, monkeypatch
):
    original_read = ParquetTable.read
    monkeypatch.setattr(
        ParquetTable,
        "read",
        lambda table: original_read(table).filter("raise_error('scanned') IS NULL"),
    )
    archive = write_archive(
        tmp_path,
        access_events=[
            make_event(noon_plus(30)),
            make_event(received_at=noon_plus(days=7)),
        ],
    )
    with caplog.at_level("INFO", "logtide"):
        streams.stream_late_data(spark, archive)
    assert "0 events set aside, 1 dropped as late" in caplog.text


@pytest.mark.parametrize(
    ("settings", "late"),
    [(MetricSettings(), 4), (MetricSettings(window_minutes=60, lateness_minutes=0), 1)],
)
def test_every_edge_case_event_is_counted_quarantined_or_reported_late(
    spark, tmp_path, caplog, settings, late
):
    pre_epoch_time = utc("1969-12-31T23:00")
    times = [
        noon_plus(20),
        noon_plus(20, microseconds=-1),
        NOON,
        NOON,
        pre_epoch_time,
        None,
        noon_plus(days=4000),
    ]
    events = [
        make_event(noon_plus(25), bytes=None),
        make_event(pre_epoch_time, received_at=NOON),
        make_event(path=None, received_at=noon_plus(days=7)),
        *(make_event(time, path="", received_at=noon_plus(days=14)) for time in times),
    ]
    with caplog.at_level("INFO", "logtide"):
        stored_metrics = streams.stream_late_data(
            spark, write_archive(tmp_path, access_events=events), settings=settings
        )
    assert f"3 events set aside, {late} dropped as late" in caplog.text
    assert (
        sum(hits for (hits,) in rows(stored_metrics, "hit_count"))
        == len(events) - 3 - late
    )


def test_multi_file_table_is_streamed_in_place(spark, odd_archive, folder):
    read_events(spark, odd_archive).repartition(7).write.parquet(
        table_path(folder, "access_events")
    )
    registry = streams.stream_client_registry(spark, folder, f"{folder}/run")
    assert_matches_sql(registry, odd_archive, streams_sql.STREAM_CLIENT_REGISTRY)
    assert not Path(folder, "run", "inbox").exists()
    assert len(list(Path(folder, "run", "client_registry").rglob("write=*"))) == 4


@pytest.mark.parametrize("files", [1, 6])
def test_watermarked_replay_is_independent_of_file_count(spark, folder, files):
    # The first week ends with the watermark at minute 25, so in the second week minute 6 is late and minute 24 is not.
    first_week = [
        make_event(noon_plus(30)),
        make_event(noon_plus(1), received_at=noon_plus(days=1)),
        make_event(noon_plus(2), received_at=noon_plus(days=2)),
    ]
    second_week = [
        make_event(noon_plus(minute), received_at=noon_plus(minute, days=7))
        for minute in (6, 24, 31)
    ]
    messages = as_messages(make_events_df(spark, second_week + first_week))
    messages.repartition(files).write.parquet(table_path(folder, "log_messages"))
    stored_metrics = streams.stream_status_metrics(
        spark, folder, settings=MetricSettings(lateness_minutes=5)
    )
    assert sorted_rows(stored_metrics, "window_start", "count") == [
        (NOON, 2),
        (noon_plus(20), 1),
        (noon_plus(30), 2),
    ]


CLOCK_SKEWED_TIMESTAMP = utc("2001-01-01T12:00")
HISTORY_TIMESTAMPS = [
    noon_plus(minutes, days=day) for day in range(-5, 6) for minutes in (-60, 0, 3)
]


def create_history_table(spark, folder, layout, records):
    table = ParquetTable(spark, folder, layout)
    table.replace(make_df(spark, layout.schema, records))
    return table


def test_count_lookup_reads_only_batch_windows_and_keys(spark, folder):
    counts_table = create_history_table(
        spark,
        folder,
        alerts.COUNTS,
        [(time, "m", key, 1) for time in HISTORY_TIMESTAMPS for key in "ab"],
    )
    counts_table.upsert(make_df(spark, alerts.COUNTS.schema, [(NOON, "m", "a", 2)]))
    batch = make_df(
        spark,
        alerts.COUNTS.schema,
        [(NOON, "m", "a", 1), (CLOCK_SKEWED_TIMESTAMP, "m", "a", 1)],
    )
    stored_counts = alerts.read_stored_counts(counts_table, batch)
    assert rows(stored_counts, "window_start", "subject", "value") == [(NOON, "a", 2)]
    assert get_scanned_partition_dates(stored_counts) == {"2001-01-01", "2025-03-12"}
    plan = get_executed_plan(stored_counts)
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_failure_and_retry_lookups_read_only_recovery_window(spark, folder):
    failures_table = create_history_table(
        spark,
        folder,
        recovery.FAILURES,
        [("a", "/", time, 1, None) for time in HISTORY_TIMESTAMPS],
    )
    successes_table = create_history_table(
        spark,
        folder,
        recovery.SUCCESSES,
        [(client, "/", time) for time in HISTORY_TIMESTAMPS for client in "ab"],
    )
    batch = make_events_df(
        spark,
        [
            make_event(noon_plus(1), "a", "/"),
            make_event(CLOCK_SKEWED_TIMESTAMP, "a", "/"),
        ],
    )
    candidate_failures = recovery.read_candidate_failures(failures_table, batch)
    candidate_successes = recovery.read_candidate_successes(
        successes_table, batch.withColumnRenamed("event_time", "failed_at")
    )
    assert (rows(candidate_failures, "failed_at"), rows(candidate_successes)) == (
        [(NOON,)],
        [("a", "/", noon_plus(3))],
    )
    assert (
        get_scanned_partition_dates(candidate_failures)
        == get_scanned_partition_dates(candidate_successes)
        == {"2001-01-01", "2025-03-12"}
    )


def test_session_lookup_prunes_partitions_to_possible_end_dates(spark, folder):
    sessions_table = create_history_table(
        spark,
        folder,
        sessions.SESSIONS,
        [("a", time, time, 1, 0) for time in HISTORY_TIMESTAMPS],
    )
    fragments = build_session_fragments(
        make_events_df(
            spark,
            [make_event(noon_plus(31), "a"), make_event(CLOCK_SKEWED_TIMESTAMP, "b")],
        )
    )
    candidate_sessions = sessions.read_candidate_sessions(
        sessions_table, ParquetTable(spark, folder, sessions.LONG_SESSIONS), fragments
    )
    assert rows(candidate_sessions, "session_end") == [(noon_plus(3),)]
    assert get_scanned_partition_dates(candidate_sessions) == {
        "2001-01-01",
        "2001-01-02",
        "2025-03-12",
        "2025-03-13",
    }


def test_late_request_merges_into_multi_day_session(spark, folder):
    batches = create_micro_batches(
        spark,
        [make_event(noon_plus(30 * step)) for step in range(200)],
        [make_event(noon_plus(-30)), make_event(noon_plus(1))],
    )
    replay_with_crashes(
        batches, folder, partial(sessions.start_sessions, folder=folder)
    )
    stored_sessions = ParquetTable(spark, folder, sessions.SESSIONS).read()
    assert rows(stored_sessions, "session_start", "session_end", "requests") == [
        (noon_plus(-30), noon_plus(30 * 199), 202)
    ]
