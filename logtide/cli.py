"""Access-log analytics on Spark. Master, memory and spark.checkpoint.dir come from spark-submit."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logtide.functions.times import MINUTES_PER_DAY
from logtide.operators import lookups
from logtide.operators.messages import decode_messages
from logtide.plans import (
    estimates,
    ingest,
    learning,
    maintenance,
    metrics,
    reads,
    reports,
    streams,
)
from logtide.session import build_session
from logtide.settings import DEFAULT_SETTINGS, MetricSettings
from logtide.sources.archive import SCHEMAS, read_events
from logtide.sources.log_files import stream_log_lines
from logtide.sources.store import MetricStore, open_connector_store, open_store
from logtide.sources.topics import DEFAULT_PARTITIONS, Topic, open_topic
from logtide.streaming.alerts import start_spike_alerts
from logtide.streaming.group import StreamGroup
from logtide.streaming.ingest import start_event_archive, start_log_alerts
from logtide.streaming.metrics import start_closed_windows, start_metric_store
from logtide.streaming.recovery import start_failure_recovery
from logtide.streaming.sessions import start_sessions
from logtide.streaming.summaries import (
    start_audience,
    start_client_registry,
    start_error_rates,
)

# The public functions of the plans that run on a folder of archived tables.
ARCHIVE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        metrics,
        reads,
        maintenance,
        streams,
        reports,
        estimates,
        learning,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
    and inspect.signature(job).return_annotation == "DataFrame"
}

# The streaming jobs that keep one table current from decoded events.
EVENT_STREAMS: dict[str, Callable[..., None]] = {
    "audience": start_audience,
    "client-registry": start_client_registry,
    "closed-windows": start_closed_windows,
    "error-rates": start_error_rates,
    "failure-recovery": start_failure_recovery,
    "sessions": start_sessions,
    "spike-alerts": start_spike_alerts,
}

# The reads over a time range, each with the table that serves it.
RANGE_READS = {
    "path-series": (lookups.path_series, "by_path"),
    "path-totals": (lookups.path_totals, "by_path"),
    "ip-series": (lookups.ip_series, "by_ip"),
    "ip-totals": (lookups.ip_totals, "by_ip"),
    "status-series": (lookups.status_series, "by_status"),
    "status-totals": (lookups.status_totals, "by_status"),
}


def publish_logs(spark: SparkSession, args: Namespace) -> None:
    """Parse log files and publish the accepted lines as keyed JSON messages."""
    print(json.dumps(ingest.publish_logs(spark, args.logs, _topic_from_args(args))))


def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived events again."""
    print(
        json.dumps(
            ingest.publish_events(read_events(spark, args.data), _topic_from_args(args))
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load log files into the metric store in batch."""
    metrics.backfill(
        spark,
        args.logs,
        _store_from_args(spark, args),
        args.store,
        _settings_from_args(args),
    )


def stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Keep the metric store current from a topic."""
    with _stream_group_from_args(spark, args) as group:
        start_metric_store(
            group,
            _topic_from_args(args).stream(spark),
            _store_from_args(spark, args),
            args.store,
            _settings_from_args(args),
        )


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Publish log files as they arrive, and keep the anomaly table current from the messages."""
    with _stream_group_from_args(spark, args) as group:
        lines = stream_log_lines(spark, args.logs, args.files_per_batch)
        start_log_alerts(
            group,
            lines,
            _topic_from_args(args),
            _store_from_args(spark, args).anomalies,
            _settings_from_args(args),
        )
    print(json.dumps(group.counters))


def stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Land a topic exactly once in an event table and a dead-letter table."""
    with _stream_group_from_args(spark, args) as group:
        start_event_archive(group, _topic_from_args(args).stream(spark), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep one more table current from a topic, such as visits or spike alerts."""
    start = EVENT_STREAMS[args.table]
    with _stream_group_from_args(spark, args) as group:
        events = decode_messages(_topic_from_args(args).stream(spark))
        start(group, events, args.output, **_build_optional_kwargs(start, args))


def read(spark: SparkSession, args: Namespace) -> None:
    """Print one read of the metric store as JSON lines."""
    store = _store_from_args(spark, args)
    if args.read == "top-ips":
        rows = lookups.top_ips(store.leaderboard.read(), args.window, args.n)
    elif args.read == "anomalies":
        rows = lookups.anomalies_for_day(store.anomalies.read(), args.day)
    else:
        lookup, table = RANGE_READS[args.read]
        rows = lookup(getattr(store, table).read(), args.subject, args.start, args.end)
    for line in rows.toJSON().toLocalIterator():
        print(line)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of structured requests from the metric store."""
    asked = spark.read.schema(SCHEMAS["metric_requests"]).parquet(args.requests)
    reads.write_answers(asked, _store_from_args(spark, args).read(), args.output)


def ask(spark: SparkSession, args: Namespace) -> None:
    """Answer a question in plain English from the metric store."""
    for (sentence,) in learning.ask(
        args.question, args.model, _store_from_args(spark, args).read()
    ).toLocalIterator():
        print(sentence)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold pending upserts into the Parquet store's days. No other job may be writing to it."""
    for table in open_store(spark, args.store):
        table.compact()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of the Parquet store that new reads no longer use."""
    for table in open_store(spark, args.store):
        for folder in table.superseded_folders():
            print(folder)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job over the archived tables and write what it returns to OUTPUT/result."""
    job = ARCHIVE_JOBS[args.job]
    job(spark, args.data, **_build_optional_kwargs(job, args)).write.parquet(
        f"{args.output}/result"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Namespace], None], *option_groups: Callable
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for add_options in option_groups:
            add_options(options)
        return options

    command(publish_logs, _logs_option, _topic_options)
    command(publish_events, _data_option, _topic_options)
    command(backfill, _logs_option, _store_options, _metric_options)
    command(
        stream_metrics,
        _topic_options,
        _store_options,
        _metric_options,
        _lateness_options,
        _stream_options,
    )
    command(stream_archive, _topic_options, _output_option, _stream_options)

    options = command(
        stream_alerts,
        _logs_option,
        _topic_options,
        _store_options,
        _metric_options,
        _lateness_options,
        _stream_options,
    )
    options.add_argument(
        "--files-per-batch", type=int, help="most log files to read in one micro-batch"
    )
    # Each server hands over a whole day's log at once, so windows must outlast the slowest of them.
    options.set_defaults(window_minutes=1, lateness_minutes=2 * MINUTES_PER_DAY)

    options = command(
        stream,
        _topic_options,
        _output_option,
        _metric_options,
        _lateness_options,
        _stream_options,
    )
    options.add_argument("table", choices=EVENT_STREAMS)

    options = command(read, _store_options)
    options.add_argument("read", choices=[*RANGE_READS, "top-ips", "anomalies"])
    options.add_argument("--subject", help="the path, client address or status class")
    options.add_argument("--from", dest="start", help="earliest window start, ISO-8601")
    options.add_argument("--to", dest="end", help="latest window start, ISO-8601")
    options.add_argument("--window", help="for top-ips: the window's start")
    options.add_argument("--n", type=int, help="for top-ips: how many, 10 by default")
    options.add_argument("--day", help="for anomalies: the UTC day, yyyy-MM-dd")

    options = command(answer, _store_options, _output_option)
    options.add_argument("--requests", required=True, help="Parquet table of requests")

    options = command(ask, _store_options)
    options.add_argument("question")
    options.add_argument(
        "--model",
        required=True,
        help="folder saved by the job classify_question_metric",
    )

    for upkeep in (compact, superseded):
        command(upkeep).add_argument(
            "--store", required=True, help="folder of the metric store"
        )

    options = command(
        run, _data_option, _output_option, _metric_options, _lateness_options
    )
    options.add_argument(
        "job", choices=sorted(ARCHIVE_JOBS), metavar="JOB", help="one of: %(choices)s"
    )
    options.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=SUPPRESS,
        help="start of a forecast week",
    )
    options.add_argument(
        "--today",
        type=date.fromisoformat,
        default=SUPPRESS,
        help="the day questions were asked",
    )
    options.add_argument(
        "--stop-at",
        type=datetime.fromisoformat,
        default=SUPPRESS,
        help="when a drill crashes",
    )
    options.add_argument(
        "--default-period",
        type=datetime.fromisoformat,
        nargs=2,
        default=SUPPRESS,
        metavar=("FROM", "TO"),
        help="first and last window of a question that names no time",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("logtide").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as refusal:
        print(refusal, file=sys.stderr)
        return 2
    return 0


def _logs_option(options: ArgumentParser) -> None:
    options.add_argument("--logs", required=True, help="folder of Latin-1 log files")


def _data_option(options: ArgumentParser) -> None:
    options.add_argument("--data", required=True, help="folder of the archived tables")


def _output_option(options: ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="folder to write to")


def _topic_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="a folder, or kafka://host:port/name"
    )
    options.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="partitions of a folder topic",
    )
    _add_key_value_option(
        options,
        "--topic-option",
        "option for Spark's source or sink, such as maxOffsetsPerTrigger",
    )


def _store_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--store",
        required=True,
        help="folder of the metric store and of quarantined input",
    )
    options.add_argument(
        "--store-format",
        help="keep the metric tables in the database of this Spark connector",
    )
    _add_key_value_option(
        options, "--store-option", "option for that connector, such as keyspace"
    )


def _add_key_value_option(options: ArgumentParser, name: str, meaning: str) -> None:
    options.add_argument(
        name,
        action="append",
        default=[],
        nargs=2,
        metavar=("KEY", "VALUE"),
        help=meaning,
    )


def _metric_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--window-minutes", type=int, default=SUPPRESS, help="window length"
    )
    options.add_argument(
        "--ip-floor",
        type=int,
        default=SUPPRESS,
        help="requests of one client that make a spike",
    )
    options.add_argument(
        "--status-floor",
        type=int,
        default=SUPPRESS,
        help="errors of one class that make a spike",
    )


def _lateness_options(options: ArgumentParser) -> None:
    lateness = {"dest": "lateness_minutes", "default": SUPPRESS}
    choice = options.add_mutually_exclusive_group()
    choice.add_argument(
        "--lateness-minutes",
        type=int,
        help="close a window this long after its end",
        **lateness,
    )
    choice.add_argument(
        "--backlog",
        action="store_const",
        const=None,
        help="drop nothing as late",
        **lateness,
    )


def _stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoints", required=True, help="shared folder from which the job resumes"
    )
    options.add_argument(
        "--catch-up", action="store_true", help="read what is there and stop"
    )
    options.add_argument(
        "--interval-seconds", type=int, default=30, help="time between micro-batches"
    )


def _topic_from_args(args: Namespace) -> Topic:
    return open_topic(args.topic, args.partitions, dict(args.topic_option))


def _store_from_args(spark: SparkSession, args: Namespace) -> MetricStore:
    if args.store_format:
        return open_connector_store(spark, args.store_format, dict(args.store_option))
    return open_store(spark, args.store)


def _settings_from_args(
    args: Namespace, defaults: MetricSettings = DEFAULT_SETTINGS
) -> MetricSettings:
    return replace(
        defaults,
        **{
            name: value for name, value in vars(args).items() if hasattr(defaults, name)
        },
    )


def _stream_group_from_args(spark: SparkSession, args: Namespace) -> StreamGroup:
    return StreamGroup(spark, args.checkpoints, args.catch_up, args.interval_seconds)


def _build_optional_kwargs(job: Callable, args: Namespace) -> dict:
    """The optional arguments that the job takes. The options that were given amend its own defaults."""
    parameters = inspect.signature(job).parameters
    arguments = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "settings" in parameters:
        arguments["settings"] = _settings_from_args(
            args, parameters["settings"].default
        )
    elif getattr(args, "lateness_minutes", None) is not None:
        raise ValueError(
            f"{job.__name__} counts events of any age, so it takes no lateness limit"
        )
    if "output" in parameters:
        arguments["output"] = f"{args.output}/work"
    return arguments
