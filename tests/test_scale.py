"""Tests for query plans and for the code paths that handle large or skewed data, forced on small inputs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from logtide import folders, relational
from logtide.functions.addresses import network_prefix
from logtide.operators import incidents, visits
from logtide.operators.metrics import rank_clients
from logtide.plans import ingest, metrics, reports, reports_sql, streams, streams_sql
from logtide.session import session_options
from logtide.sources.archive import read_events
from logtide.sources.store import BY_IP
from logtide.sources.tables import ParquetTable
from logtide.streaming import recovery
from tests.support import (
    NOON,
    assert_matches_sql,
    noon_plus,
    get_executed_plan,
    make_df,
    count_shuffled_rows,
    sorted_rows,
)

SMALL_DATA_SKEW_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("busy_rows", [1, 300])
def test_skew_handling_preserves_sessions_and_transitions(
    spark, odd_archive, busy_rows
):
    events = read_events(spark, odd_archive)
    assert_matches_sql(
        visits.sessionize(events, busy_rows=busy_rows),
        odd_archive,
        reports_sql.CLIENT_SESSIONS,
    )
    graph = visits.with_transition_shares(
        visits.build_navigation_graph(events, busy_rows=busy_rows)
    )
    assert_matches_sql(graph, odd_archive, reports_sql.PATH_TRANSITIONS)


def test_results_match_sql_when_keys_exceed_broadcast_limit(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_KEY_LIMIT", 0)
    events = read_events(spark, odd_archive)
    assert_matches_sql(
        incidents.top_paths_of_anomalies(events),
        odd_archive,
        reports_sql.ANOMALY_TOP_PATHS,
    )
    assert_matches_sql(
        incidents.profile_flagged_clients(events),
        odd_archive,
        reports_sql.FLAGGED_CLIENT_PROFILES,
    )
    assert_matches_sql(
        incidents.detect_sliding_window_spikes(events),
        odd_archive,
        reports_sql.SLIDING_IP_SPIKES,
    )


def test_bloom_prefilter_drops_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_KEY_LIMIT", 0)
    df = spark.range(100_000).select(
        "id", F.nullif("id", F.lit(0)).cast("string").alias("key")
    )
    is_match = F.col("id") % 20 == 0
    filtered_df = relational.bloom_prefilter(df.union(df), df.filter(is_match), ["key"])
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 10_000 and false_positives < 1_900


def test_results_match_sql_when_bloom_filter_exceeds_capacity(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(relational, "FILTER_BLOCK_LIMIT", 1)
    for job, sql in [
        (streams.stream_failure_recovery, streams_sql.STREAM_FAILURE_RECOVERY),
        (streams.stream_spike_alerts, streams_sql.STREAM_SPIKE_ALERTS),
    ]:
        assert_matches_sql(job(spark, odd_archive), odd_archive, sql)


def test_out_of_range_successes_are_not_shuffled_when_failures_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_KEY_LIMIT", 0)
    failure_rows = [("a", "/", noon_plus(minute)) for minute in range(0, 10_000, 500)]
    failures = make_df(
        spark, "client_ip string, path string, failed_at timestamp", failure_rows
    )
    successes = make_df(
        spark,
        recovery.SUCCESSES.schema,
        [("a", "/", noon_plus(minute)) for minute in range(10_000)],
    )
    matched = recovery.with_next_success(failures, successes)
    assert sorted_rows(matched, "recovered_at") == [
        (noon_plus(minute),) for minute in range(1, 10_000, 500)
    ]
    assert len(failure_rows) <= count_shuffled_rows(matched) < 1_000


def test_stored_successes_only_match_failures_from_same_client(spark, folder):
    successes = ParquetTable(spark, folder, recovery.SUCCESSES)
    success_rows = [
        (client, "/", noon_plus(minute)) for client in "ab" for minute in (6, 36)
    ]
    successes.replace(make_df(spark, recovery.SUCCESSES.schema, success_rows))
    failures = make_df(
        spark,
        "client_ip string, path string, failed_at timestamp",
        [("a", "/", noon_plus(1)), ("b", "/", noon_plus(35))],
    )
    assert sorted_rows(recovery.read_candidate_successes(successes, failures)) == [
        ("a", "/", noon_plus(6)),
        ("b", "/", noon_plus(36)),
    ]


def test_bucketed_next_success_matches_brute_force_for_dense_timestamps(spark):
    rng = Random(7)
    times = [
        noon_plus(m, seconds=s, microseconds=u)
        for m in (0, 4, 5, 10)
        for s in (0, 1, 59)
        for u in (0, 1, 2, 999_999)
    ]
    events = [("a", f"/{path:02d}", time) for path in range(40) for time in times]
    failure_rows = sorted(rng.sample(events, 900))
    success_rows = rng.choices(events, k=300)

    def find_recovery_time(client, path, failed_at):
        return min(
            (
                t
                for _, p, t in success_rows
                if p == path and failed_at < t <= failed_at + (noon_plus(5) - NOON)
            ),
            default=None,
        )

    failures = make_df(
        spark, "client_ip string, path string, failed_at timestamp", failure_rows
    )
    matched = recovery.with_next_success(
        failures, make_df(spark, recovery.SUCCESSES.schema, success_rows)
    )
    assert sorted_rows(matched) == [
        (*failure, find_recovery_time(*failure)) for failure in failure_rows
    ]


def test_bucketed_ranks_match_global_sort_for_arbitrary_strings(spark):
    rng = Random(5)
    names = {
        "".join(rng.choices("01.-é😀￮\n", k=rng.randrange(7))) for _ in range(1500)
    }
    names |= {f"2001:db8:{name}" for name in sorted(names)[::3]}
    counts = [(name, NOON, rng.randint(1, 3)) for name in sorted(names)]
    expected_order = sorted(counts, key=lambda row: (-row[2], row[0]))
    ranked = sorted_rows(
        rank_clients(make_df(spark, BY_IP.schema, counts)), "rank", "client_ip"
    )
    assert ranked == [(rank, row[0]) for rank, row in enumerate(expected_order, 1)]


def test_join_summary_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=4).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    with session_options(spark, SMALL_DATA_SKEW_CONFIG):
        assert "skew=true" in get_executed_plan(
            relational.join_summary(df, df.groupBy("key").count(), ["key"])
        )


def test_ip_metrics_read_two_columns_and_shuffle_once(spark, small_archive):
    plan = get_executed_plan(metrics.metrics_by_ip(spark, small_archive))
    assert "ReadSchema: struct<client_ip:string,event_time:timestamp>" in plan
    assert "IsNotNull(event_time)" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_top_paths_apply_partial_limit_before_shuffle(spark, small_archive):
    assert "10, Partial" in get_executed_plan(
        reports.top_paths_by_day(spark, small_archive)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_traffic_summary,
        reports.top_paths_by_day,
        reports.weekly_path_movers,
    ],
)
def test_report_scans_events_once(spark, small_archive, job):
    assert get_executed_plan(job(spark, small_archive)).count("FileScan") == 1


def test_status_spikes_push_down_error_status_filter(spark, odd_archive):
    assert "GreaterThanOrEqual(status,400)" in get_executed_plan(
        metrics.status_spikes(spark, odd_archive)
    )


def test_ipv6_addresses_are_grouped_by_network_prefix(spark):
    addresses = spark.range(5000).select(
        F.format_string("2001:db8:%d::%x", F.col("id") % 7, "id").alias("address")
    )
    assert addresses.select(network_prefix(F.col("address"))).distinct().count() == 7


def test_log_parsing_evaluates_regex_once_without_python_udfs(spark, small_archive):
    plan = get_executed_plan(ingest.parse_access_log(spark, small_archive))
    assert plan.count("(?<host>") == 1
    assert "Python" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = folders.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_folder_path(spark, "anything")
