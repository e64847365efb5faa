import json
import os
import shlex

import pytest

from logtide.cli import main
from logtide.plans.reads import ANSWERS
from logtide.sources.archive import table_path
from logtide.sources.tables import ParquetTable
from logtide.streaming.alerts import ALERTS
from logtide.streaming.sessions import SESSIONS
from logtide.streaming.summaries import AUDIENCE, CLIENT_REGISTRY, ERROR_RATES
from tests.support import make_log_line, rows, sorted_rows, utc, write_archive

MARCH_ARGS = "--from 2025-03-01 --to 2025-04-01"


@pytest.fixture
def logtide(spark, capsys):
    """Provide a CLI runner that asserts the command succeeds and returns its stdout lines."""

    def run(command):
        assert main(shlex.split(command)) == 0
        return capsys.readouterr().out.splitlines()

    return run


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "first.log").write_text(
        "\n".join([make_log_line(), make_log_line(), make_log_line("10.0.0.2"), "junk"])
    )
    return tmp_path / "logs"


def test_publish_stream_and_read_end_to_end(spark, logtide, logs, folder):
    (counts,) = logtide(f"publish-logs --logs {logs} --topic {folder}/topic")
    assert json.loads(counts)["sent"] == 3

    stream_args = (
        f"--topic {folder}/topic --checkpoints {folder}/checkpoints --catch-up"
    )
    logtide(f"stream-metrics {stream_args} --store {folder}/store --ip-floor 2")
    logtide(
        f"stream error-rates {stream_args} --output {folder}/rates --window-minutes 30"
    )

    (totals,) = logtide(
        f"read path-totals --store {folder}/store --subject /a {MARCH_ARGS}"
    )
    assert json.loads(totals) == {
        "path": "/a",
        "total_hits": 3,
        "total_bytes": 30,
        "windows_aggregated": 1,
    }
    (top_ip,) = logtide(
        f"read top-ips --store {folder}/store --window 2025-03-12T12:00:00Z --n 1"
    )
    assert json.loads(top_ip) == {"client_ip": "10.0.0.1", "request_count": 2}
    logtide(f"compact --store {folder}/store")
    (anomaly,) = logtide(f"read anomalies --store {folder}/store --day 2025-03-12")
    assert json.loads(anomaly)["threshold"] == 2
    assert rows(
        ParquetTable(spark, f"{folder}/rates", ERROR_RATES).read(), "requests"
    ) == [(3,), (3,)]


def test_alert_pipeline_resumes_from_checkpoint_and_reads_only_new_files(
    logtide, logs, folder
):
    path_args = f"--logs {logs} --topic {folder}/topic --store {folder}/store --checkpoints {folder}/checkpoints"
    alerts_cmd = f"stream-alerts {path_args} --catch-up --ip-floor 3"
    read_cmd = f"read anomalies --store {folder}/store"
    assert json.loads(logtide(alerts_cmd)[0])["skipped"] == 1
    assert logtide(f"{read_cmd} --day 2025-03-12") == []

    new_lines = [
        make_log_line(time="12/Mar/2025:17:30:59 +0530"),
        make_log_line(time="12/Mar/2025:12:01:00 Z"),
    ]
    (logs / "restored.log").write_text("\n".join(new_lines))
    os.utime(logs / "restored.log", (1e9, 1e9))

    assert json.loads(logtide(alerts_cmd)[0])["lines"] == 2
    assert [
        json.loads(line)["value"] for line in logtide(f"{read_cmd} --day 2025-03-12")
    ] == [3]


def test_answers_requests_and_questions_from_backfilled_store(
    spark, logtide, logs, folder, medium_archive
):
    request_rows = [
        (1, "ip_volume", "10.0.0.1", "2025-03-01", "2025-04-01", None, None),
        (2, "weather", *[None] * 5),
    ]
    requests_path = table_path(
        write_archive(folder, metric_requests=request_rows), "metric_requests"
    )
    logtide(f"backfill --logs {logs} --store {folder}/store")

    logtide(
        f"answer --requests {requests_path} --store {folder}/store --output {folder}/out"
    )
    answers = ParquetTable(spark, f"{folder}/out", ANSWERS).read()
    assert sorted_rows(answers, "request_id", "outcome", "value") == [
        (1, "answered", 2),
        (2, "unknown_metric", None),
    ]

    logtide(
        f"run classify_question_metric --data {medium_archive} --output {folder}/router"
    )
    question = "'how many hits to /a in March 2025'"
    (answer,) = logtide(
        f"ask {question} --store {folder}/store --model {folder}/router/work/000001"
    )
    assert answer.startswith("/a had 3 hits and served 30 bytes")


@pytest.mark.parametrize(
    "name, layout, column, expected",
    [
        ("audience", AUDIENCE, "clients", [2]),
        ("client-registry", CLIENT_REGISTRY, "requests", [1, 2]),
        ("sessions", SESSIONS, "requests", [1, 2]),
        ("spike-alerts", ALERTS, "subject", ["10.0.0.1"]),
    ],
)
def test_stream_command_populates_table_from_topic(
    spark, logtide, logs, folder, name, layout, column, expected
):
    logtide(f"publish-logs --logs {logs} --topic {folder}/topic")
    path_args = (
        f"--topic {folder}/topic --output {folder} --checkpoints {folder}/checkpoints"
    )
    logtide(f"stream {name} {path_args} --catch-up --ip-floor 2")
    assert [
        value
        for (value,) in sorted_rows(ParquetTable(spark, folder, layout).read(), column)
    ] == expected


def test_passes_options_to_archive_job(spark, logtide, empty_archive, folder):
    logtide(
        f"run forecast_status_traffic --data {empty_archive} --output {folder} --cutoff 2025-03-20"
    )
    assert min(rows(spark.read.parquet(f"{folder}/result"), "hour_start")) == (
        utc("2025-03-20"),
    )


def test_read_rejects_invalid_subject(spark, capsys, folder):
    assert (
        main(
            shlex.split(
                f"read ip-series --store {folder} --subject not-an-address {MARCH_ARGS}"
            )
        )
        == 2
    )
    assert "bad_subject" in capsys.readouterr().err


@pytest.mark.parametrize("name", ["sessions", "failure-recovery", "spike-alerts"])
def test_stream_that_keeps_late_events_rejects_lateness_limit(
    spark, capsys, folder, name
):
    path_args = (
        f"--topic {folder}/topic --output {folder} --checkpoints {folder}/checkpoints"
    )
    assert (
        main(shlex.split(f"stream {name} {path_args} --catch-up --lateness-minutes 5"))
        == 2
    )
    assert "no lateness limit" in capsys.readouterr().err
