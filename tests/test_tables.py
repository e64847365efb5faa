import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logtide.plans import maintenance
from logtide.session import run_concurrently
from logtide.sources import tables
from logtide.sources.store import ANOMALIES, BY_IP
from logtide.sources.tables import ConnectorTable, ParquetTable
from tests.support import (
    NOON,
    noon_plus,
    make_event,
    make_events_df,
    make_df,
    rows,
    sorted_rows,
)

TOMORROW = noon_plus(days=1)


@pytest.fixture
def table(spark, folder):
    return ParquetTable(spark, folder, BY_IP)


@pytest.fixture
def counts(spark):
    return lambda *records: make_df(spark, BY_IP.schema, records)


def read_sorted_rows(table):
    return sorted_rows(table.read().drop("day"))


def list_partition_files(table, timestamp):
    return {
        path for path in table.read().inputFiles() if f"day={timestamp.date()}" in path
    }


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert read_sorted_rows(table) == []
    assert table.read().dtypes == [
        (*column.split(),) for column in f"{BY_IP.schema}, day date".split(",")
    ]


def test_last_write_wins_even_with_smaller_count(table, counts):
    table.upsert(counts(("a", NOON, 9), ("b", NOON, 1)))
    table.upsert(counts(("a", NOON, 2)))
    assert read_sorted_rows(table) == [("a", NOON, 2), ("b", NOON, 1)]


def test_upsert_ignores_older_version_even_after_compaction(spark, folder):
    table = ParquetTable(spark, folder, maintenance.VERSIONED_PATHS)
    for record in [("/a", NOON, 1, 0, 7), ("/a", NOON, 5, 50, 6)]:
        table.upsert(make_df(spark, table.layout.schema, [record]))
        table.compact()
    assert read_sorted_rows(table) == [("/a", NOON, 1, 0, 7)]


def test_labelled_write_is_idempotent(table, counts):
    table.upsert(counts(("a", NOON, 1)), "batch-1")
    table.upsert(counts(("a", NOON, 2)), "batch-11")
    table.upsert(counts(("a", NOON, 1)), "batch-1")
    assert read_sorted_rows(table) == [("a", NOON, 2)]


def test_uncommitted_write_is_ignored_and_can_be_retried(table, counts):
    table.upsert(counts(("a", NOON, 1)))
    table.upsert(counts(("a", NOON, 2)), "second")
    next(Path(table.folder).rglob("*second/_SUCCESS")).unlink()
    assert read_sorted_rows(table) == [("a", NOON, 1)]
    table.upsert(counts(("a", NOON, 2)), "second")
    assert read_sorted_rows(table) == [("a", NOON, 2)]


def test_merge_rewrites_only_affected_partitions(table, counts):
    table.merge(counts(("a", NOON, 1), ("a", TOMORROW, 1), ("b", TOMORROW, 1)))
    original_files = list_partition_files(table, NOON)
    table.merge(counts(("a", TOMORROW, 5)))
    assert read_sorted_rows(table) == [
        ("a", NOON, 1),
        ("a", TOMORROW, 5),
        ("b", TOMORROW, 1),
    ]
    assert list_partition_files(table, NOON) == original_files != set()


def test_replace_overwrites_table_but_preserves_reader_snapshot(table, counts):
    table.upsert(counts(("a", NOON, 1)))
    snapshot = table.read()
    table.replace(counts())
    assert read_sorted_rows(table) == []
    assert snapshot.count() == 1


def test_partition_emptied_by_delete_stays_empty_after_compaction(table, counts):
    table.replace(counts(("a", NOON, 1)))
    table.upsert(counts(("a", TOMORROW, 2)), delete=counts(("a", NOON, 1)))
    assert read_sorted_rows(table) == [("a", TOMORROW, 2)]
    table.compact()
    assert read_sorted_rows(table) == [("a", TOMORROW, 2)]


def test_upserts_auto_compact_and_superseded_folders_are_safe_to_delete(
    table, counts, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    for batch_id, window_start in enumerate([NOON, TOMORROW, TOMORROW, TOMORROW]):
        table.upsert(counts(("a", window_start, batch_id)), f"batch-{batch_id}")
    assert all("day=" in path for path in table.read().inputFiles())

    superseded_folders = table.superseded_folders()
    for superseded_folder in superseded_folders:
        shutil.rmtree(superseded_folder)

    assert len(superseded_folders) == 5
    assert read_sorted_rows(table) == [("a", NOON, 0), ("a", TOMORROW, 3)]
    assert table.has_write("batch-3")


def test_replace_without_manifest_is_ignored(table, counts):
    table.upsert(counts(("a", NOON, 1)))
    table.replace(counts(("b", NOON, 2)))
    next(Path(table.folder).rglob("_contents.json")).unlink()
    assert read_sorted_rows(table) == [("a", NOON, 1)]


def test_concurrent_writers_auto_compact_shared_table(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 4)

    def upsert_anomalies(metric):
        for value in range(4):
            records = [
                (None, NOON, metric, "every batch", value, 1),
                (None, noon_plus(days=value), metric, "once", value, 1),
            ]
            ParquetTable(spark, folder, ANOMALIES).upsert(
                make_df(spark, ANOMALIES.schema, records)
            )

    run_concurrently(
        spark, partial(upsert_anomalies, "clients"), partial(upsert_anomalies, "errors")
    )

    anomalies = ParquetTable(spark, folder, ANOMALIES).read()
    assert all("day=" in path for path in anomalies.inputFiles())
    assert sorted_rows(anomalies, "metric", "value") == [
        (m, n) for m in ("clients", "errors") for n in (0, 1, 2, 3, 3)
    ]


def test_directory_listing_cost_stays_bounded_as_history_grows(
    table, counts, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    monkeypatch.setattr(tables, "FAN_OUT", 3)
    listed_write_counts = []
    original_list_names = tables.list_names

    def list_names_spy(*args):
        names = original_list_names(*args)
        listed_write_counts[-1] += sum(name.startswith("write=") for name in names)
        return names

    monkeypatch.setattr(tables, "list_names", list_names_spy)
    for batch_id in range(12):
        listed_write_counts.append(0)
        table.upsert(
            counts(("a", noon_plus(days=batch_id), batch_id)), f"batch-{batch_id}"
        )
        table.read()
    assert listed_write_counts[-2:] == listed_write_counts[2:4]
    assert read_sorted_rows(table) == [
        ("a", noon_plus(days=batch_id), batch_id) for batch_id in range(12)
    ]


def test_deleting_superseded_folders_preserves_load_history(spark, tmp_path, counts):
    table = ParquetTable(spark, str(tmp_path / "a folder, oddly named"), BY_IP)
    table.replace(counts(("a", NOON, 1)))
    table.replace_days(counts(("a", NOON, 2)), "load-1")
    table.replace_days(counts(("a", NOON, 3)), "load-2")
    for superseded_folder in table.superseded_folders():
        shutil.rmtree(superseded_folder)

    table.replace_days(counts(("a", NOON, 2)), "load-1")

    assert read_sorted_rows(table) == [("a", NOON, 3)]
    assert len(list(Path(table.folder).rglob("*.parquet"))) == 1


def test_connector_writes_only_declared_columns(spark, folder, counts):
    table = ConnectorTable(spark, "parquet", BY_IP, {"path": folder})
    table.upsert(counts(("a", NOON, 1)).withColumn("extra", F.lit(1)))
    assert spark.read.parquet(folder).columns == [
        "client_ip",
        "window_start",
        "request_count",
    ]
    assert rows(table.read()) == [("a", NOON, 1, NOON.date())]


def test_interrupted_or_repeated_load_is_applied_exactly_once(spark, folder):
    table = ParquetTable(spark, folder, maintenance.LOADED_IPS)
    first_load = make_events_df(spark, [make_event(), make_event(TOMORROW)])
    second_load = make_events_df(spark, [make_event(TOMORROW)])
    maintenance.apply_incremental_load(table, first_load, "2025-03-10")
    original_files = list_partition_files(table, NOON)

    with pytest.raises(PySparkException):
        maintenance.apply_incremental_load(
            table,
            second_load.filter(F.assert_true(F.lit(False)).isNull()),
            "2025-03-17",
        )
    for events, week_start in [
        (second_load, "2025-03-17"),
        (second_load, "2025-03-17"),
        (first_load, "2025-03-10"),
    ]:
        maintenance.apply_incremental_load(table, events, week_start)

    assert sorted_rows(table.read(), "window_start", "request_count") == [
        (NOON, 1),
        (TOMORROW, 2),
    ]
    assert list_partition_files(table, NOON) == original_files


def test_refresh_separates_active_and_withdrawn_anomalies(spark, odd_archive, folder):
    anomalies = maintenance.refresh_anomalies(spark, odd_archive, folder)
    for layout, state in [
        (ANOMALIES, "active"),
        (maintenance.WITHDRAWN_ANOMALIES, "withdrawn"),
    ]:
        expected = sorted_rows(anomalies.filter(F.col("state") == state), *layout.key)
        assert (
            sorted_rows(ParquetTable(spark, folder, layout).read(), *layout.key)
            == expected
            != []
        )


@pytest.mark.parametrize(
    "job", [maintenance.compact_metric_store, maintenance.downsample_old_metrics]
)
def test_maintenance_job_is_idempotent(spark, odd_archive, folder, job):
    assert sorted_rows(job(spark, odd_archive, folder)) == sorted_rows(
        job(spark, odd_archive, folder)
    )
