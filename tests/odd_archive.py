"""Generate a small test archive of edge cases. All data, including the malformed text, is synthetic."""

import json
from datetime import timedelta, timezone
from random import Random

from tests.support import make_event, make_log_line, utc

# Includes a Sunday-night week boundary and the night of the North American daylight saving time transition.
BASE_TIMESTAMPS = [
    utc(text)
    for text in (
        "2025-03-02T23:50",
        "2025-03-09T05:20",
        "2025-03-10T00:00",
        "2025-03-12T14:20",
    )
]
IMPLAUSIBLE_TIMESTAMPS = [
    utc(text)
    for text in ("1582-10-10T12:00", "1969-12-31T23:59:59.999999", "9996-02-29T00:00")
]
CLIENTS = ["10.1.0.1"] * 4 + [
    "10.1.0.10",
    "10.1.0.9",
    "10.001.000.001",
    "10.10.0.1",
    "999.1.1.1",
    "::1",
    "10.1",
    "",
]
PATHS = ["/"] * 3 + [
    "/a",
    "/A",
    "/a/",
    "/a/b/c.html",
    "/a//b?x=/y/",
    "/é/😀",
    "/é/￮",
    '/q"\\ ',
    "*",
    "?/",
    "",
]
STATUSES = [200] * 4 + [
    0,
    99,
    101,
    304,
    399,
    400,
    404,
    404,
    499,
    500,
    503,
    599,
    600,
    999,
    -1,
    -404,
    -(2**31),
]
SIZES = [0, 1, 512, 5_000_000_000, -3]
OFFSET_MICROS = [
    0,
    0,
    1,
    -1,
    59_000_000,
    300_000_000,
    600_000_000,
    599_999_999,
    1_800_000_000,
    1_800_000_001,
]


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    return {
        "access_events": _generate_events(rng),
        "log_lines": [
            (f"edge{n % 3}.log", n, _generate_log_line(rng, event))
            for n, event in enumerate(_generate_events(rng))
        ],
        "log_messages": [
            _generate_message(rng, n, event)
            for n, event in enumerate(_generate_events(rng))
        ],
        "path_writes": [
            (*write, [None, *SIZES][write[0] % 6]) for write in _writes(rng, PATHS)
        ],
        "ip_writes": _writes(rng, CLIENTS),
        "status_writes": _writes(rng, ["0xx", "2xx", "4xx", "5xx", "9xx"]),
        "metric_requests": [_generate_request(rng, n) for n in range(400)],
        "operator_questions": [
            (1, None, "top_ips", False),
            (2, "", None, True),
            (3, "hits for /a", "bogus", False),
        ],
        "client_labels": [
            ("10.1.0.1", True, False),
            ("10.1.0.9", None, False),
            ("unseen", False, False),
        ],
    }


def _generate_events(rng):
    def choose_or_none(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    events = []
    for _ in range(500):
        timestamp = rng.choice(BASE_TIMESTAMPS) + timedelta(
            microseconds=sum(rng.choices(OFFSET_MICROS, k=3))
        )
        received_at = timestamp + timedelta(
            minutes=rng.choice([0] * 6 + [1, 15, 400, 9000, -60, -61])
        )
        event_time = choose_or_none([timestamp] * 30 + IMPLAUSIBLE_TIMESTAMPS)
        event = make_event(
            event_time,
            choose_or_none(CLIENTS),
            choose_or_none(PATHS),
            choose_or_none(STATUSES),
            bytes=choose_or_none(SIZES),
            received_at=received_at,
        )
        events += [event] * rng.choice([1, 1, 1, 3])
    for client_ip, status, start, count, duration_seconds in [
        ("10.6.6.6", 200, BASE_TIMESTAMPS[0], 1000, 1200),
        ("10.6.6.7", 404, BASE_TIMESTAMPS[1], 499, 50),
        ("10.6.6.8", 200, BASE_TIMESTAMPS[1] + timedelta(minutes=5), 520, 600),
        (None, 503, BASE_TIMESTAMPS[2], 200, 30),
        ("10.1.0.1", 500, BASE_TIMESTAMPS[3], 510, 300),
    ]:
        timestamps = (
            start + timedelta(seconds=duration_seconds * n // count)
            for n in range(count)
        )
        events += [
            make_event(timestamp, client_ip, choose_or_none(PATHS), status)
            for timestamp in timestamps
        ]
    events += [
        make_event(None, f"10.9.0.{n}", f"/missing/{(n + step) // 2}", 404)
        for n in range(9)
        for step in (0, n % 5)
    ]
    rng.shuffle(events)
    return events


def _to_random_timezone(rng, event):
    return (event["event_time"] or BASE_TIMESTAMPS[0]).astimezone(
        timezone(timedelta(minutes=rng.choice([0, -240, 330])))
    )


def _generate_log_line(rng, event):
    timestamp = _to_random_timezone(rng, event).strftime("%d/%b/%Y:%H:%M:%S %z")
    path = (event["path"] or "-").strip()
    line = make_log_line(
        event["client_ip"] or "host.example",
        timestamp,
        f"GET {path} HTTP/1.1",
        f"{event['status'] or '-'} 7",
    )
    malformed_lines = [
        "",
        line[:40],
        f"\xa0{line}\t",
        line.replace("/20", "/x0"),
        line.replace("GET", "G3T"),
    ]
    malformed_lines.append(f"{line}\r{line}")
    return rng.choice(malformed_lines) if rng.random() < 0.02 else line


def _generate_message(rng, offset, event):
    fields = {
        name: value
        for name, value in event.items()
        if name not in ("event_time", "received_at")
    }
    fields["timestamp"] = event["event_time"] and _to_random_timezone(
        rng, event
    ).isoformat(rng.choice("T "))
    value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    malformed_values = [
        None,
        b"",
        b"[1]",
        value[:30],
        json.dumps({**fields, "status": "200", "bytes": 1.5}).encode(),
    ]
    key = rng.choice([None, b"other"] + [(event["client_ip"] or "").encode()] * 20)
    return (
        offset,
        offset % 3,
        key,
        rng.choice(malformed_values) if rng.random() < 0.01 else value,
        event["received_at"],
    )


def _writes(rng, subjects):
    writes = []
    for batch_id in rng.sample(range(-5, 900), 250):
        window_start = rng.choice(BASE_TIMESTAMPS) + timedelta(
            minutes=rng.choice([0, 0, 10, 20, 7, -20160, -20170, -44640])
        )
        count = rng.choice([0, 1, 1, 2, 199, 200, 499, 500, 800])
        writes += [(batch_id, rng.choice(subjects), window_start, count)] * rng.choice(
            [1, 1, 2]
        )
    return writes


def _generate_request(rng, request_id):
    status_classes = ["2xx", "4xx", "5xx", "9xx"]
    subjects_by_metric = {
        "hits_for_path": PATHS + [" \t"],
        "ip_volume": CLIENTS,
        "status_distribution": status_classes,
    }
    metric = rng.choice(
        [*subjects_by_metric, *subjects_by_metric, "top_ips", "anomalies"] * 4
        + [None, "Top_ips"]
    )
    invalid_times = [
        None,
        "",
        "yesterday",
        "2025-3-7",
        "2025-02-30",
        "2025-03-10T24:00:00",
        "2025-03-10T00:00:00+19:00",
    ]
    start_times = [
        "2025-01-01",
        "2025-03-02T23:50:00",
        "2025-03-10",
        "2025-03-12T10:20:00-04:00",
    ]
    start_times.append("2025-03-09 05:20:00.0000009Z")
    end_times = [
        "2025-03-10",
        "2025-03-12T19:50:00+05:30",
        "2025-03-12T14:19:59.999999",
        "2030-01-01",
    ]
    start = rng.choice(start_times * 9 + invalid_times)
    end = rng.choice(end_times * 9 + invalid_times)
    if rng.random() < 0.25:
        start = end = rng.choice(
            ["2025-03-12T01:00:00", "2025-03-20", "2024-01-31T23:00:00-05:00"]
        )
    day = rng.choice(
        ["2025-03-02", "2025-03-10", "2025-03-12", "2025-03-20"] * 3 + invalid_times
    )
    subject = rng.choice([None, *subjects_by_metric.get(metric, ["unused"]) * 3])
    return (
        request_id,
        metric,
        subject,
        start,
        end,
        day,
        rng.choice([None, 0, 1, 3, 100, 101, -1]),
    )
