import pytest

from logtide import MetricSettings
from logtide.operators.history import detect_branch_faults
from logtide.operators.incidents import detect_sliding_window_spikes
from logtide.operators.metrics import (
    metrics_by_ip,
    metrics_by_path,
    aggregate_status_metrics,
    rank_clients,
)
from logtide.operators.spikes import find_anomalies
from logtide.plans.metrics import (
    REJECTED_LINES,
    backfill,
    load_metric_store,
    export_store_contents,
)
from logtide.sources.archive import read_events
from logtide.sources.store import open_store
from logtide.sources.tables import ParquetTable
from tests.support import (
    NOON,
    noon_plus,
    make_event,
    make_events_df,
    make_log_line,
    rows,
    sorted_rows,
    utc,
)

BURST_EVENTS = [make_event(client_ip="10.66.66.66")] * 1500 + [
    make_event(client_ip=f"10.0.0.{n % 250}", status=404) for n in range(600)
]


def test_windows_are_half_open_including_before_epoch(spark):
    times = [
        NOON,
        noon_plus(10, microseconds=-1),
        noon_plus(10),
        utc("1969-12-31T23:59:59"),
        None,
    ]
    counts = metrics_by_path(
        make_events_df(spark, [make_event(time, bytes=None) for time in times])
    )
    assert sorted_rows(counts) == [
        ("/a", utc("1969-12-31T23:50"), 1, 0),
        ("/a", NOON, 2, 0),
        ("/a", noon_plus(10), 1, 0),
    ]


def test_burst_triggers_ip_and_status_spike_rules(spark):
    assert sorted_rows(find_anomalies(make_events_df(spark, BURST_EVENTS))) == [
        (NOON.date(), NOON, "ip_request_spike", "10.66.66.66", 1500, 500),
        (NOON.date(), NOON, "status_4xx_spike", "4xx", 600, 200),
    ]


def test_client_rank_ties_break_lexicographically(spark):
    ranked = sorted_rows(
        rank_clients(metrics_by_ip(make_events_df(spark, BURST_EVENTS))),
        "rank",
        "client_ip",
    )
    assert ranked[:4] == [
        (1, "10.66.66.66"),
        (2, "10.0.0.0"),
        (3, "10.0.0.1"),
        (4, "10.0.0.10"),
    ]
    assert [rank for rank, _ in ranked] == list(range(1, 252))


def test_configured_thresholds_are_inclusive_and_error_classes_are_counted_separately(
    spark,
):
    events = (
        [make_event(noon_plus(0), "a")] * 5
        + [make_event(noon_plus(1), "a")] * 4
        + [make_event(noon_plus(2), None, status=500)] * 3
    )
    events += [
        make_event(noon_plus(3), None, status=status) for status in (404, 404, 500, 500)
    ]
    anomalies = find_anomalies(
        make_events_df(spark, events),
        MetricSettings(window_minutes=1, ip_floor=5, status_floor=3),
    )
    assert sorted_rows(anomalies, "window_start", "subject", "threshold") == [
        (noon_plus(0), "a", 5),
        (noon_plus(2), "5xx", 3),
    ]


def test_detects_spike_across_window_boundary_with_microsecond_precision(spark):
    within_window = [
        make_event(time, "caught")
        for time in (noon_plus(5, microseconds=1), noon_plus(9), noon_plus(15))
    ]
    exceeding_window = [
        make_event(time, "slow") for time in (noon_plus(5), noon_plus(9), noon_plus(15))
    ]
    spikes = detect_sliding_window_spikes(
        make_events_df(spark, within_window + exceeding_window),
        MetricSettings(ip_floor=3),
    )
    assert rows(spikes) == [
        ("caught", NOON.date(), noon_plus(15), 3, noon_plus(15), True)
    ]


@pytest.mark.parametrize(
    "setting", [{"window_minutes": 0}, {"ip_floor": 0}, {"lateness_minutes": -1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MetricSettings(**setting)


def test_backfill_is_idempotent_and_preserves_existing_history(spark, tmp_path, folder):
    for day in (11, 12):
        (tmp_path / f"logs{day}").mkdir()
        line = make_log_line(time=f"{day}/Mar/2025:12:00:00 +0000")
        (tmp_path / f"logs{day}" / "access.log").write_text(
            f"{line}\n{line}\njunk\njunk\n"
        )
    store = open_store(spark, folder)

    for day in (11, 12, 12):
        backfill(
            spark, f"{folder}/logs{day}", store, folder, MetricSettings(ip_floor=2)
        )

    table_names = sorted(table.layout.name for table in store)
    stored = sorted_rows(
        export_store_contents(store.read()), "table_name", "window_start", "value"
    )
    assert stored == [
        (name, start, 2) for name in table_names for start in (noon_plus(days=-1), NOON)
    ]
    rejected = ParquetTable(spark, folder, REJECTED_LINES).read()
    assert rows(rejected, "line", "reason", "count") == [("junk", "format", 2)] * 2


def test_late_lines_are_counted_once_and_raising_threshold_clears_anomaly(
    spark, tmp_path, folder
):
    store = open_store(spark, folder)

    def run_backfill(dir_name, line_count, settings=MetricSettings()):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / "access.log").write_text(
            f"{make_log_line()}\n" * line_count
        )
        backfill(spark, f"{folder}/{dir_name}", store, folder, settings)
        return [
            value for (value,) in rows(export_store_contents(store.read()), "value")
        ]

    assert run_backfill("first", 600) == [600] * 5
    assert (
        run_backfill("late", 1)
        == run_backfill("first", 600)
        == run_backfill("late", 1)
        == [601] * 5
    )
    assert run_backfill("late", 2, MetricSettings(ip_floor=700)) == [602] * 4


def test_loading_partial_window_does_not_lower_streamed_count(spark, folder):
    store = open_store(spark, folder)
    store.by_ip.upsert(metrics_by_ip(make_events_df(spark, [make_event()] * 600)))
    load_metric_store(make_events_df(spark, [make_event()]), store)
    assert (
        rows(store.by_ip.read(), "request_count")
        == rows(store.anomalies.read(), "value")
        == [(600,)]
    )


def test_audit_passes_healthy_store_and_reports_stalled_branch(spark, medium_archive):
    events = read_events(spark, medium_archive)
    by_path = metrics_by_path(events)
    by_status = aggregate_status_metrics(events)
    assert rows(detect_branch_faults(by_path, metrics_by_ip(events), by_status)) == []
    stale_by_ip = metrics_by_ip(events.filter("received_at < '2025-03-20T00:00:00Z'"))
    faults = detect_branch_faults(by_path, stale_by_ip, by_status).filter(
        "window_start BETWEEN '2025-03-21' AND '2025-03-31'"
    )
    assert set(rows(faults, "branch", "problem")) == {("ip", "lagging")}
