from datetime import date, datetime
from random import Random

import pytest

from logtide.operators import lookups, reads
from logtide.operators import ranges as range_reads
from logtide.operators.lookups import InvalidRequest
from logtide.operators.ranges import get_range_rows, compute_range_totals
from logtide.operators.requests import validate_requests
from logtide.plans.reads import load_current_tables
from logtide.sources import pruning
from logtide.sources.store import open_store
from tests.support import (
    NOON,
    noon_plus,
    get_scanned_partition_dates,
    get_executed_plan,
    make_df,
    rows,
    sorted_rows,
)

MARCH_RANGE = ("2025-03-01", "2025-04-01T00:00:00Z")
SERIES_SCHEMA = "metric string, subject string, window_start timestamp, value bigint"
RANGES_SCHEMA = "request_id bigint, metric string, subject string, from_time timestamp, to_time timestamp"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    store = open_store(spark, str(tmp_path_factory.mktemp("store")))
    table_data = [
        [
            ("/i", noon_plus(0), 10, 1024),
            ("/i", noon_plus(10), 8, 800),
            ("/i", noon_plus(20), 12, 1200),
            ("/index", noon_plus(0), 1, 1),
        ],
        [
            ("10.0.0.1", noon_plus(0), 10),
            ("10.0.0.1", noon_plus(days=1), 15),
            ("10.0.0.01", noon_plus(0), 3),
        ],
        [("2xx", noon_plus(0), 1000), ("2xx", noon_plus(10), 900)],
        [
            (NOON, "10.0.0.9", 600),
            (NOON, "10.0.0.10", 600),
            (NOON, "10.0.0.3", 900),
            (noon_plus(10), "10.0.0.4", 999),
        ],
        [
            (NOON.date(), NOON, "status_4xx_spike", "4xx", 600, 200),
            (NOON.date(), NOON, "ip_request_spike", "10.0.0.3", 900, 500),
            (NOON.date(), noon_plus(10), "status_5xx_spike", "5xx", 200, 200),
        ],
    ]
    for table, records in zip(store, table_data):
        table.replace(make_df(spark, table.layout.schema, records))
    return store.read()


def test_series_is_sorted_newest_first_with_inclusive_unrounded_bounds(tables):
    series = lookups.path_series(
        tables.by_path, "/i", datetime(2025, 3, 12, 12, 5), "2025-03-12T08:20:00-04:00"
    )
    assert rows(series) == [
        ("/i", noon_plus(20), 12, 1200),
        ("/i", noon_plus(10), 8, 800),
    ]
    assert rows(lookups.ip_series(tables.by_ip, "10.0.0.01", NOON, NOON)) == [
        ("10.0.0.01", NOON, 3)
    ]
    assert rows(
        lookups.status_series(tables.by_status, "2xx", date(2025, 3, 12), noon_plus(9))
    ) == [("2xx", NOON, 1000)]


def test_totals_sum_latest_windows_up_to_limit(tables):
    assert rows(lookups.path_totals(tables.by_path, "/i", *MARCH_RANGE)) == [
        ("/i", 30, 3024, 3)
    ]
    assert rows(lookups.path_totals(tables.by_path, "/i", *MARCH_RANGE, limit=2)) == [
        ("/i", 20, 2000, 2)
    ]
    assert rows(
        lookups.ip_totals(tables.by_ip, "10.0.0.1", *MARCH_RANGE, limit=None)
    ) == [("10.0.0.1", 25, 2)]
    assert rows(lookups.status_totals(tables.by_status, "2xx", *MARCH_RANGE)) == [
        ("2xx", 1900, 2)
    ]
    assert rows(lookups.path_totals(tables.by_path, "/unknown", *MARCH_RANGE)) == []


def test_top_ips_breaks_ties_and_requires_exact_window_start(tables):
    assert rows(lookups.top_ips(tables.leaderboard, NOON, 2)) == [
        ("10.0.0.3", 900),
        ("10.0.0.10", 600),
    ]
    assert lookups.top_ips(tables.leaderboard, NOON).count() == 3
    assert rows(lookups.top_ips(tables.leaderboard, noon_plus(1))) == []


def test_anomalies_are_listed_newest_first_then_by_metric(tables):
    anomalies = lookups.anomalies_for_day(tables.anomalies, NOON.date())
    assert rows(anomalies, "subject") == [("5xx",), ("10.0.0.3",), ("4xx",)]
    assert rows(lookups.anomalies_for_day(tables.anomalies, "2025-03-13")) == []


@pytest.mark.parametrize(
    "lookup, table, arguments, error",
    [
        (lookups.path_series, "by_path", ("  ", *MARCH_RANGE), "bad_subject"),
        (lookups.path_totals, "by_path", ("/i", None, "bad"), "missing_argument"),
        (lookups.ip_series, "by_ip", ("10.0.0.256", *MARCH_RANGE), "bad_subject"),
        (lookups.ip_series, "by_ip", ("10.0.0.1\n", *MARCH_RANGE), "bad_subject"),
        (lookups.ip_totals, "by_ip", ("10.0.0.1", "yesterday", "tomorrow"), "bad_from"),
        (lookups.ip_totals, "by_ip", ("10.0.0.1", "2025-03-01", "2025-3-7"), "bad_to"),
        (lookups.status_series, "by_status", ("6xx", *MARCH_RANGE), "bad_subject"),
        (
            lookups.status_totals,
            "by_status",
            ("2xx", *reversed(MARCH_RANGE)),
            "reversed_range",
        ),
        (lookups.top_ips, "leaderboard", (NOON, 101), "bad_n"),
        (lookups.top_ips, "leaderboard", (NOON, -1), "bad_n"),
        (lookups.anomalies_for_day, "anomalies", ("03-12-2025",), "bad_day"),
    ],
)
def test_invalid_arguments_raise_with_error_code(
    tables, lookup, table, arguments, error
):
    with pytest.raises(InvalidRequest) as exc_info:
        lookup(getattr(tables, table), *arguments)
    assert exc_info.value.error == error


def test_lookup_prunes_partitions_and_pushes_down_subject_filter(tables):
    plan = get_executed_plan(lookups.path_series(tables.by_path, "/i", *MARCH_RANGE))
    assert ">= 2025-03-01" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "EqualTo(path,/i)" in plan


@pytest.fixture
def bulk_reads(spark, monkeypatch):
    """Map each bulk read to a function that takes the tables and returns its scan DataFrame for a one-hour request."""
    request_args = ("2025-03-12T12:00:00", "2025-03-12T13:00:00", "2025-03-12", None)
    request_rows = [
        (1, "ip_volume", "10.0.0.1", *request_args),
        (2, "top_ips", None, *request_args),
        (3, "anomalies", None, *request_args),
    ]
    validated = validate_requests(make_df(spark, "metric_requests", request_rows))
    captured_dfs = []
    original_materialize = range_reads.materialize
    monkeypatch.setattr(
        range_reads,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )

    def capture_materialize_input(read_fn):
        return lambda tables: (
            read_fn(validated, tables.by_ip, reads.IP_SERIES),
            captured_dfs[-1],
        )[1]

    return {
        "series": capture_materialize_input(reads.read_series),
        "totals": capture_materialize_input(reads.read_totals),
        "top_ips": lambda tables: reads.read_top_ips(validated, tables.leaderboard),
        "anomalies": lambda tables: reads.read_anomalies(validated, tables.anomalies),
    }


@pytest.mark.parametrize("read", ["series", "totals", "top_ips", "anomalies"])
def test_bulk_read_scans_only_requested_time_range(
    spark, tables, small_archive, bulk_reads, read
):
    assert get_scanned_partition_dates(bulk_reads[read](tables)) == {"2025-03-12"}
    plan = (
        bulk_reads[read](load_current_tables(spark, small_archive))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scans = [line for line in plan.splitlines() if "_writes.parquet" in line]
    assert scans and all("GreaterThanOrEqual(window_start," in scan for scan in scans)


def test_pruning_merges_closest_ranges_when_over_limit(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MOST_STRETCHES", 2)
    times = make_df(
        spark, "time timestamp", [(noon_plus(hours=hour),) for hour in range(12)]
    )
    periods = make_df(
        spark,
        "time timestamp",
        [(None,), *((noon_plus(hours=hour),) for hour in (1, 3, 9))],
    )
    assert sorted_rows(pruning.during(times, "time", periods, "time", "time")) == [
        (noon_plus(hours=h),) for h in (1, 2, 3, 9)
    ]


@pytest.mark.parametrize("limit", [1, 7, None])
def test_bulk_range_reads_match_per_request_scans(spark, limit):
    rng = Random(limit)
    times = [noon_plus(hours=5 * n) for n in range(40)]
    series = [
        ("m", subject, time, rng.randint(-5, 99))
        for subject in "ab"
        for time in rng.sample(times, 25)
    ]
    bounds = times + [
        noon_plus(hours=5 * n, microseconds=offset)
        for n in range(-3, 44)
        for offset in (-1, 1)
    ]
    ranges = [
        (n, "m", rng.choice("aabc"), *sorted(rng.choices(bounds, k=2)))
        for n in range(150)
    ]
    expected_windows = {
        n: sorted(
            (
                (t, value)
                for _, s, t, value in series
                if s == subject and start <= t <= end
            ),
            reverse=True,
        )[:limit]
        for n, _, subject, start, end in ranges
    }
    input_dfs = make_df(spark, RANGES_SCHEMA, ranges), make_df(
        spark, SERIES_SCHEMA, series
    )

    assert sorted_rows(
        get_range_rows(*input_dfs, limit),
        "request_id",
        "position",
        "window_start",
        "value",
    ) == [
        (n, position, *window)
        for n, windows in expected_windows.items()
        for position, window in enumerate(windows, 1)
    ]
    assert sorted_rows(
        compute_range_totals(*input_dfs, limit),
        "request_id",
        "value",
        "windows_aggregated",
    ) == [
        (n, sum(value for _, value in windows) if windows else None, len(windows))
        for n, windows in expected_windows.items()
    ]


def test_range_total_is_correct_when_cumulative_sum_exceeds_bigint(spark):
    series = make_df(
        spark, SERIES_SCHEMA, [("m", "a", noon_plus(10 * n), 2**62) for n in range(5)]
    )
    assert rows(
        compute_range_totals(
            make_df(
                spark, RANGES_SCHEMA, [(1, "m", "a", noon_plus(40), noon_plus(40))]
            ),
            series,
        ),
        "value",
    ) == [(2**62,)]
