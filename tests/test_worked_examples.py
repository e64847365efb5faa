"""Test reports and maintenance jobs on small boundary-case inputs with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from logtide.cli import ARCHIVE_JOBS
from tests.support import NOON, noon_plus, make_event, sorted_rows, utc, write_archive

DAY = NOON.date()
NEXT_DAY = date(2025, 3, 13)
MIDNIGHT = noon_plus(720)
MONDAY = date(2025, 3, 10)
NEXT_MONDAY = date(2025, 3, 17)
IP_SPIKE = "ip_request_spike"
A = "10.0.0.1"
B = "10.0.0.2"


class Example(NamedTuple):
    tables: dict
    expected: list
    shown: str = "true"


def access_event_tables(*events):
    return {"access_events": list(events)}


def repeat_event(count, *args, **kwargs):
    return [make_event(*args, **kwargs)] * count


def build_metric_writes(subject, counts, *extra_values):
    return [
        (1, subject, noon_plus(10 * window_index), count, *extra_values)
        for window_index, count in enumerate(counts)
        if count
    ]


EXAMPLES = {
    # Synthetic messages: one valid, one malformed, one with no timestamp and a mismatched key, and one with only a timestamp.
    "message_quality_report": Example(
        {
            "log_messages": [
                (
                    0,
                    0,
                    b"a",
                    b'{"client_ip":"a","timestamp":"2025-03-12T12:00:00","path":"/","status":0}',
                    NOON,
                ),
                (1, 0, None, b"junk", noon_plus(720, microseconds=-1)),
                (2, 0, b"b", b'{"client_ip":"a"}', NOON),
                (3, 0, None, b'{"timestamp":"2025-03-12T12:00:00"}', MIDNIGHT),
            ]
        },
        [(0, DAY, 3, 1, 1, 0, 0, 0, 1, 1), (0, NEXT_DAY, 1, 0, 0, 1, 1, 1, 1, 0)],
    ),
    "repeated_event_audit": Example(
        access_event_tables(
            make_event(path=None),
            make_event(path=None, received_at=noon_plus(5)),
            make_event(),
            make_event(client_ip=B),
            *repeat_event(2, None),
        ),
        [(A, DAY, 3, 2, 1, 2)],
    ),
    # The noon window ends at minute 10, so a max event time of minute 15 closes it for watermark delays of up to 5 minutes.
    "lateness_profile": Example(
        access_event_tables(
            make_event(noon_plus(15)),
            make_event(received_at=noon_plus(15)),
            *(
                make_event(received_at=time)
                for time in (
                    noon_plus(15, microseconds=1),
                    noon_plus(16),
                    noon_plus(days=1),
                )
            ),
            make_event(noon_plus(500), received_at=NOON),
        ),
        [
            (0, 5, 3, 1),
            (1, 5, 3, 1),
            (5, 5, 3, 1),
            (15, 5, 0, 0),
            (60, 5, 0, 0),
            (360, 5, 0, 0),
            (1440, 5, 0, 0),
        ],
    ),
    "rebuild_leaderboard": Example(
        {
            "ip_writes": [
                (1, "9", NOON, 8),
                (2, "9", NOON, 3),
                (2, "9", NOON, 3),
                (0, "9", NOON, 3),
                (1, "10", NOON, 3),
            ]
        },
        [(NOON, "10", 3, 1, 0), (NOON, "9", 3, 2, 1)],
    ),
    "compact_metric_store": Example(
        {
            "ip_writes": [
                (1, A, NOON, 9),
                (2, A, NOON, 4),
                (2, A, NOON, 4),
                (1, A, noon_plus(10), 1),
                (1, B, MIDNIGHT, 2),
            ]
        },
        [("metrics_by_ip", DAY, 4, 2, 1, 5), ("metrics_by_ip", NEXT_DAY, 1, 1, 1, 2)],
    ),
    "merge_backfill": Example(
        {
            "path_writes": [(1, "/a", NOON, 9, 90), (1, "/b", NOON, 2, None)],
            **access_event_tables(make_event(), make_event(noon_plus(10), bytes=None)),
        },
        [
            ("/a", NOON, 1, 10, "replaced"),
            ("/a", noon_plus(10), 1, 0, "inserted"),
            ("/b", NOON, 2, 0, "kept"),
        ],
    ),
    "reconcile_store": Example(
        {
            "ip_writes": build_metric_writes(A, [1, 5, 0, 7]),
            **access_event_tables(
                make_event(),
                make_event(noon_plus(10)),
                make_event(noon_plus(20)),
                make_event(MIDNIGHT),
            ),
        },
        [
            (A, noon_plus(10), 5, 1, "different"),
            (A, noon_plus(20), None, 1, "missing"),
            (A, noon_plus(30), 7, None, "extra"),
        ],
    ),
    # Status metrics start one window earlier. Path totals are 15, then 16, below 100 and miss a window; IP metrics stop early.
    "audit_branch_totals": Example(
        {
            "status_writes": build_metric_writes("2xx", [100] * 6),
            "path_writes": build_metric_writes("/", [0, 85, 84, 0, 100, 100], 0),
            "ip_writes": [
                *build_metric_writes(A, [0, 100, 100, 100]),
                (1, A, utc("2036-01-01"), 1),
            ],
        },
        [
            (noon_plus(20), "path", "short", 84, 100),
            (noon_plus(30), "path", "missing", 0, 100),
            (noon_plus(40), "ip", "lagging", 0, 100),
            (noon_plus(50), "ip", "lagging", 0, 100),
        ],
    ),
    "downsample_old_metrics": Example(
        {
            "path_writes": [
                (1, "/", utc(window_start), 2, byte_total)
                for window_start, byte_total in [
                    ("2025-02-25", None),
                    ("2025-02-25T23:50", 5),
                    ("2025-02-26", 7),
                    ("2025-03-12", 1),
                ]
            ]
        },
        [
            ("/", utc("2025-02-25"), "day", 4, 5, 2),
            ("/", utc("2025-02-26"), "window", 2, 7, 1),
            ("/", utc("2025-03-12"), "window", 2, 1, 1),
        ],
    ),
    "path_rollups": Example(
        access_event_tables(
            make_event(),
            make_event(noon_plus(59), bytes=None),
            make_event(noon_plus(60)),
            make_event(path=None),
        ),
        [
            ("day", "/a", utc("2025-03-12"), 3, 20, 3),
            ("hour", "/a", NOON, 2, 10, 2),
            ("hour", "/a", noon_plus(60), 1, 10, 1),
            ("month", "/a", utc("2025-03-01"), 3, 20, 3),
        ],
    ),
    "status_share_series": Example(
        access_event_tables(
            *(make_event(status=status) for status in (99, 100, 400, 599, 600, None))
        ),
        [(NOON, 5, 1, 0, 0, 1, 1, 2, 0.4), (noon_plus(10), 0, 0, 0, 0, 0, 0, 0, None)],
        "window_start BETWEEN '2025-03-12T12:00:00Z' AND '2025-03-12T12:10:00Z'",
    ),
    "daily_traffic_summary": Example(
        access_event_tables(
            *repeat_event(500, noon_plus(10), bytes=None),
            *repeat_event(200, NOON, None, None, 404),
            *repeat_event(199, NOON, B, "/A", 500),
            *repeat_event(101, NOON, None, status=None),
        ),
        [(DAY, 1000, 5000, 2, 2, 200, 199, NOON, 500, 2)],
    ),
    # A 10% error rate is a burn rate of 20. An hour later, only the six-hour lookback window still includes the error.
    "error_budget_burn": Example(
        access_event_tables(
            make_event(status=500),
            *repeat_event(9),
            *repeat_event(10, noon_plus(60)),
            make_event(status=None),
        ),
        [
            (NOON, 10, 20.0, 20.0, 20.0, 20.0, "fast"),
            (noon_plus(60), 10, 0.0, 0.0, 0.0, 10.0, None),
        ],
    ),
    "traffic_gaps": Example(
        access_event_tables(
            make_event(),
            *repeat_event(2, noon_plus(39)),
            make_event(noon_plus(70)),
            make_event(None),
        ),
        [(noon_plus(40), noon_plus(70), 3, 2, 1)],
    ),
    "top_paths_by_day": Example(
        access_event_tables(
            *(make_event(path=path, bytes=None) for path in "abcdefghijkkkkkk"),
            make_event(path=None),
        ),
        [
            (DAY, "bytes", 1, "a", 0, None),
            (DAY, "bytes", 10, "j", 0, None),
            (DAY, "hits", 1, "k", 6, 6 / 16),
            (DAY, "hits", 10, "i", 1, 1 / 16),
        ],
        "rank = 1 OR rank >= 10",
    ),
    "broken_paths": Example(
        access_event_tables(
            *(
                make_event(NOON, client, path, 404)
                for client, path in [(A, "/tie"), (A, "/back"), (None, "/never")]
            ),
            *(
                make_event(time, A, path, status)
                for time, path, status in [
                    (NOON, "/tie", 200),
                    (noon_plus(1), "/back", 399),
                ]
            ),
            make_event(noon_plus(1), A, "/never", 400),
        ),
        [
            ("/back", 1, 1, NOON, NOON, noon_plus(1), "recovered"),
            ("/never", 1, 0, NOON, NOON, None, "never_worked"),
            ("/tie", 1, 1, NOON, NOON, NOON, "broken"),
        ],
    ),
    "directory_rollup": Example(
        access_event_tables(
            make_event(None, A, "/a//b?x=/y/", 404),
            make_event(NOON, None, "/a/c", bytes=None),
            make_event(path="a/b/"),
        ),
        [("/", 0, 2, 10, 1, 1), ("/a/", 1, 2, 10, 1, 1), ("/a//", 2, 1, 10, 1, 1)],
    ),
    # The last week is excluded from the comparison because the preceding week has no traffic.
    "weekly_path_movers": Example(
        access_event_tables(
            *(make_event(utc("2025-03-16T23:59:59"), path=path) for path in "aab"),
            *(make_event(utc("2025-03-17"), path=path) for path in "bdc"),
            make_event(utc("2025-03-31")),
        ),
        [
            (NEXT_MONDAY, "down", 1, "a", 0, 2, -2),
            (NEXT_MONDAY, "up", 1, "c", 1, 0, 1),
            (NEXT_MONDAY, "up", 2, "d", 1, 0, 1),
        ],
    ),
    "anomaly_episodes": Example(
        access_event_tables(
            *repeat_event(500, noon_plus(710)),
            *repeat_event(500, noon_plus(720)),
            *repeat_event(499, noon_plus(730)),
            *repeat_event(501, noon_plus(740)),
        ),
        [
            (IP_SPIKE, A, noon_plus(710), noon_plus(730), 2, 1000, 500, noon_plus(710)),
            (IP_SPIKE, A, noon_plus(740), noon_plus(750), 1, 501, 501, noon_plus(740)),
        ],
    ),
    "anomaly_top_paths": Example(
        access_event_tables(
            *repeat_event(493, path=None),
            *(make_event(path=path) for path in "abcdeff"),
        ),
        [(NOON, IP_SPIKE, A, 1, "f", 2, 0.004), (NOON, IP_SPIKE, A, 5, "d", 1, 0.002)],
        "rank = 1 OR rank >= 5",
    ),
    "error_spike_sources": Example(
        access_event_tables(
            *(
                event
                for client in (A, B)
                for event in repeat_event(100, NOON, client, status=404)
            ),
            *repeat_event(400, NOON, B, status=None),
            *repeat_event(200, NOON, None, status=503),
            *repeat_event(199, noon_plus(10), status=404),
        ),
        [(NOON, "4xx", 200, 2, A, 100, 100), (NOON, "5xx", 200, 0, None, None, 0)],
    ),
    "flagged_client_profiles": Example(
        access_event_tables(
            *repeat_event(500),
            *repeat_event(501, MIDNIGHT, path=None),
            make_event(noon_plus(10), A, "/b", 599),
            *repeat_event(499, NOON, B),
        ),
        [(A, 2, 2, NOON, MIDNIGHT, 501, 1002, 3, 2, 1)],
    ),
    "spike_floor_sweep": Example(
        access_event_tables(
            *repeat_event(49),
            make_event(noon_plus(5)),
            *repeat_event(50, noon_plus(10)),
        ),
        [
            (IP_SPIKE, 1, 50, 1, 1, 1),
            (IP_SPIKE, 5, 50, 1, 1, 1),
            (IP_SPIKE, 10, 50, 2, 1, 1),
        ]
        + [(IP_SPIKE, 60, 50, 1, 1, 1), (IP_SPIKE, 60, 100, 1, 1, 1)],
        "anomaly_count > 0",
    ),
    "subnet_spikes": Example(
        access_event_tables(
            *repeat_event(250),
            *repeat_event(249, NOON, "010.0.00.001"),
            make_event(NOON, B),
            make_event(NOON, "10.0.0.256"),
        ),
        [("10.0.0.0/24", NOON, 500, 2, 499, True)],
    ),
    # The historical counts 0, 0, 5, 10, 15, 20, 30 have a median of 10 and a median absolute deviation of 10.
    "baseline_status_anomalies": Example(
        access_event_tables(
            *(
                event
                for days_ago, count in zip(range(7, 2, -1), (5, 10, 15, 20, 30))
                for event in repeat_event(count, noon_plus(days=-days_ago))
            ),
            *repeat_event(70),
            *repeat_event(20, status=404),
            *repeat_event(19, status=500),
        ),
        [("2xx", NOON, 70, 10, 10, 70), ("4xx", NOON, 20, 0, 0, 20)],
    ),
    "client_sessions": Example(
        access_event_tables(
            *(make_event(NOON, path=path) for path in ("/b", "/a")),
            make_event(noon_plus(30), A, None, 404, bytes=None),
            make_event(noon_plus(60, microseconds=1), path=None),
        ),
        [
            (A, NOON, noon_plus(30), 3, 20, 1, 2, "/a", "/b"),
            (A, *[noon_plus(60, microseconds=1)] * 2, 1, 10, 0, 0, None, None),
        ],
    ),
    "path_transitions": Example(
        access_event_tables(
            *repeat_event(2),
            make_event(noon_plus(30), A, "/b"),
            make_event(noon_plus(60, microseconds=1), A, "/c"),
            *(make_event(NOON, B, path) for path in ("/c", None, "/a")),
        ),
        [("/a", "/b", 1, 1, 0.5), ("/a", "/c", 1, 1, 0.5)],
    ),
    "client_retention": Example(
        access_event_tables(
            make_event(),
            make_event(utc("2025-03-16T23:59:59"), B),
            *repeat_event(2, utc("2025-03-17"), B),
            make_event(NOON, None),
        ),
        [(MONDAY, MONDAY, 2, 2, 1.0), (MONDAY, NEXT_MONDAY, 1, 2, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, keyed by name. They run concurrently because they mostly wait on Spark."""

    def run_example(name, folder):
        result = ARCHIVE_JOBS[name](
            spark.newSession(), write_archive(folder, **EXAMPLES[name].tables)
        )
        return sorted_rows(result.filter(EXAMPLES[name].shown))

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[name].result() == EXAMPLES[name].expected
