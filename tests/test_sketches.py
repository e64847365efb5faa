"""Compare sketch estimates with exact counts on input large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from logtide.plans import estimates, streams
from tests.support import noon_plus, make_event, rows, write_archive


@pytest.fixture(scope="module")
def events():
    rng = Random(11)

    def sample_client():
        heavy_hitter = rng.choices(
            ["", "at-1.1%", "at-0.4%", None], [30, 1.1, 0.4, 68.5]
        )[0]
        return (
            f"client-{rng.randrange(150_000)}" if heavy_hitter is None else heavy_hitter
        )

    return [
        make_event(
            noon_plus(days=rng.choice([0] * 12 + [1, 6, 7, 29, 30])),
            sample_client(),
            f"/section{int(rng.paretovariate(1.2))}/page",
            rng.choice([200, 200, 404]),
            bytes=int(rng.lognormvariate(8, 3)),
        )
        for _ in range(120_000)
    ]


@pytest.fixture(scope="module")
def archive(events, tmp_path_factory):
    invalid_events = [
        make_event(None, path="/"),
        make_event(None, None),
        make_event(None, path="/a?b/"),
    ]
    return write_archive(
        tmp_path_factory.mktemp("wide"), access_events=events + invalid_events
    )


def group_values_by_key(events, key_fn, column):
    groups = defaultdict(list)
    for event in events:
        groups[key_fn(event)].append(event[column])
    return groups


def day_of(each):
    return each["event_time"].date()


def approx_count(count, of=None):
    return pytest.approx(count, abs=max(2, 0.05 * (of or count)))


def test_path_visitors(spark, archive, events):
    clients = group_values_by_key(
        events, lambda each: (each["path"], day_of(each)), "client_ip"
    )
    actual = {
        (path, day): counts
        for path, day, *counts in rows(estimates.approx_path_visitors(spark, archive))
    }
    assert actual == {
        key: [len(ips), approx_count(len(set(ips)))] for key, ips in clients.items()
    }


def test_rolling_clients(spark, archive, events):
    clients_by_day = group_values_by_key(events, day_of, "client_ip")

    def count_active_clients(end_date, window_days):
        return len(
            {
                client
                for day, ips in clients_by_day.items()
                if 0 <= (end_date - day).days < window_days
                for client in ips
            }
        )

    actual = {
        day: counts
        for day, *counts in rows(estimates.approx_rolling_clients(spark, archive))
    }
    assert actual == {
        day: [
            len(clients_by_day[day]),
            *(
                approx_count(count_active_clients(day, window_days))
                for window_days in (1, 7, 30)
            ),
        ]
        for day in clients_by_day
    }


def test_size_percentiles(spark, archive, events):
    groups = group_values_by_key(
        events, lambda each: (day_of(each), f"{each['status'] // 100}xx"), "bytes"
    )
    actual = rows(estimates.approx_size_percentiles(spark, archive))
    assert len(actual) == len(groups)
    for day, status_class, response_count, max_size, *percentiles in actual:
        sizes = sorted(groups[day, status_class])
        assert (response_count, max_size) == (len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.95, 0.99), percentiles):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.005) * response_count + 1
            assert bisect_right(sizes, size) >= (quantile - 0.005) * response_count - 1


def test_heavy_clients(spark, archive, events):
    actual = {
        (day, client): counts
        for day, client, *counts in rows(estimates.approx_heavy_clients(spark, archive))
    }
    for day, ips in group_values_by_key(events, day_of, "client_ip").items():
        for client, count in Counter(ips).items():
            if (day, client) in actual:
                assert count >= 0.005 * len(ips)
                assert actual[day, client] == [
                    len(ips),
                    pytest.approx(count, abs=0.005 * len(ips)),
                ]
            else:
                assert count < 0.01 * len(ips)


def test_section_overlap(spark, archive, events):
    clients = group_values_by_key(
        events, lambda each: each["path"].removesuffix("page"), "client_ip"
    )
    top_sections = sorted(
        clients, key=lambda section: (-len(clients[section]), section)
    )[:20]
    distinct_clients = {
        section: set(clients[section]) for section in sorted(top_sections)
    }
    actual = {
        (a, b): counts
        for a, b, *counts in rows(estimates.approx_section_overlap(spark, archive))
    }
    expected = {}
    for a, b in combinations(distinct_clients, 2):
        union_size = len(distinct_clients[a] | distinct_clients[b])
        expected[a, b] = [
            approx_count(len(distinct_clients[a] & distinct_clients[b]), of=union_size),
            approx_count(union_size),
        ]
    assert actual == expected


def test_streaming_distinct_counts(spark, archive, events):
    clients, paths = (
        group_values_by_key(events, lambda each: each["event_time"], column)
        for column in ("client_ip", "path")
    )
    actual = {
        start: counts
        for start, *counts in rows(streams.stream_approx_clients(spark, archive))
    }
    assert actual == {
        start: [
            len(ips),
            approx_count(len(set(ips))),
            approx_count(len(set(paths[start]))),
        ]
        for start, ips in clients.items()
    }
