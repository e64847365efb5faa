"""Helpers for building test data and asserting on results."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from logtide.sources.archive import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NOON = datetime(2025, 3, 12, 12, tzinfo=timezone.utc)


def noon_plus(minutes=0, **timedelta_kwargs):
    """Return a timestamp offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_event(
    event_time=NOON, client_ip="10.0.0.1", path="/a", status=200, **overrides
):
    defaults = {
        "host": client_ip,
        "method": "GET",
        "protocol": "HTTP/1.1",
        "bytes": 10,
        "received_at": event_time or NOON,
    }
    return {
        **defaults,
        "event_time": event_time,
        "client_ip": client_ip,
        "path": path,
        "status": status,
        **overrides,
    }


def make_log_line(
    host="10.0.0.1",
    time="12/Mar/2025:08:00:00 -0400",
    request="GET /a HTTP/1.0",
    status_and_bytes="200 10",
):
    return f'{host} - - [{time}] "{request}" {status_and_bytes}'


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts and a Spark DDL schema such as ``"name string, n int"``."""
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_events_df(spark, events):
    return make_df(spark, "access_events", events)


def write_archive(folder, **tables):
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def collect_as_dicts(df):
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect rows as tuples, preserving row order."""
    return [
        tuple(record.values())
        for record in collect_as_dicts(df.select(*columns or "*"))
    ]


def sorted_rows(df, *columns):
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def connect_to_archive(archive):
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(archive, name)}'"
        )
    return conn


def query_archive(archive, sql):
    with connect_to_archive(archive) as conn:
        return conn.execute(sql).fetchall()


def assert_matches_sql(result, archive, sql):
    """Assert that a DataFrame or Arrow table has the query's schema and rows, rounding doubles to nine decimals."""
    with connect_to_archive(archive) as conn:
        conn.register(
            "actual", result if isinstance(result, pa.Table) else result.toArrow()
        )
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.execute(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema
        columns = ", ".join(
            f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in actual_schema
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff = conn.execute(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            assert diff.fetchall() == [], f"rows only in {left}"


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def get_scanned_partition_dates(df):
    """Return the dates that appear in the partition filters of the executed plan."""
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", get_executed_plan(df))
    return set(re.findall(r"\d{4}-\d\d-\d\d", " ".join(filters)))


@contextmanager
def finished_tasks(spark, folder):
    """Yield a list that is filled with the block's task metrics on exit. Creates ``folder`` for the event log."""
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    log_entries = map(json.loads, (folder / "log").read_bytes().splitlines())
    task_metrics.extend(
        entry["Task Metrics"] for entry in log_entries if "Task Metrics" in entry
    )


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing the worker and all its shuffle output as each job starts. Yields the affected job IDs."""
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()
    affected_job_ids, stop_event = set(), Event()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                scheduler.workerRemoved("worker", host, "lost for the test")
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
