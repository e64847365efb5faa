from random import Random

import pytest

from logtide.operators.caching import TTL_SECONDS, compute_cache_savings
from logtide.plans import reports
from tests.support import (
    NOON,
    noon_plus,
    make_event,
    make_events_df,
    query_archive,
    sorted_rows,
)


def simulate_cache(requests):
    daily_totals, expiry = {}, {}
    for path, time, size in sorted(
        requests, key=lambda row: (row[1].replace(microsecond=0), -(row[2] or 0))
    ):
        second, size = time.replace(microsecond=0).timestamp(), size or 0
        for ttl in TTL_SECONDS:
            if not (hit := second < expiry.get((path, ttl), second)):
                expiry[path, ttl] = second + ttl
            previous = daily_totals.get((ttl, time.date()), [0] * 4)
            daily_totals[ttl, time.date()] = [
                sum(pair) for pair in zip(previous, (1, size, hit, hit * size))
            ]
    return sorted(
        (*key, *totals, totals[2] / totals[0]) for key, totals in daily_totals.items()
    )


def test_hit_does_not_refresh_ttl_and_entry_expires_on_exact_second(spark):
    sizes = {0: 5, 0.9: 7, 59.9: None, 60: 100, 119: 1}
    events = [
        make_event(noon_plus(seconds=second), bytes=size)
        for second, size in sizes.items()
    ]
    events += [
        make_event(status=304),
        make_event(method="get"),
        make_event(None),
        make_event(path=None),
    ]
    assert sorted_rows(compute_cache_savings(make_events_df(spark, events), [60])) == [
        (60, NOON.date(), 5, 113, 3, 6, 0.6)
    ]


def test_dense_traffic_across_day_boundaries_matches_simulation(spark):
    rng = Random(9)
    times = [
        noon_plus(720, days=rng.randrange(4), seconds=rng.randrange(-900, 900))
        for _ in range(3000)
    ]
    requests = [(rng.choice("aab"), time, rng.randrange(50)) for time in times]
    events = make_events_df(
        spark,
        [make_event(time, path=path, bytes=size) for path, time, size in requests],
    )
    assert sorted_rows(compute_cache_savings(events)) == simulate_cache(requests)


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive"])
def test_cache_savings_job_matches_simulation(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    cacheable = "method = 'GET' AND status = 200 AND path IS NOT NULL AND event_time IS NOT NULL"
    requests = query_archive(
        archive_dir,
        f"SELECT path, event_time, bytes FROM access_events WHERE {cacheable}",
    )
    assert sorted_rows(reports.cache_savings(spark, archive_dir)) == simulate_cache(
        requests
    )
