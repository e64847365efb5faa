"""Jobs that fit a model on the archived tables, save it, and apply it.

Each run writes to a new versioned folder under ``output``, with its run statistics in ``report``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.folders import materialize, new_folder_path, next_version_path
from logtide.functions.periods import with_period
from logtide.functions.times import timestamp_literal, plus_minutes, utc_day
from logtide.models import forecast, robots, routing, segments, unusual
from logtide.operators import questions, templates
from logtide.operators.intents import extract_intents
from logtide.plans.reads import load_current_tables
from logtide.relational import union_all
from logtide.sources.archive import read_events, read_table
from logtide.sources.store import MetricTables
from logtide.sources.tables import ParquetTable, TableLayout

log = logging.getLogger(__name__)

FORECAST_CUTOFF = datetime(2025, 3, 25, tzinfo=timezone.utc)

# The first and last window to use when a dated question does not specify a time range.
DEFAULT_PERIOD = datetime(2025, 3, 1, tzinfo=timezone.utc), datetime(
    2025, 4, 1, tzinfo=timezone.utc
)

PATH_TEMPLATES = TableLayout(
    "path_templates",
    "path string, template string, hits bigint, total_bytes bigint, errors bigint",
    key=("path",),
)


def forecast_status_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast hourly requests per status class for the week starting at ``cutoff``, and report the forecast error."""
    hourly_counts = materialize(
        forecast.hourly_counts(read_events(spark, data_dir), cutoff)
    )
    predictions = materialize(forecast.forecast_week(hourly_counts))
    write_report(
        spark,
        _next_run_folder(spark, output, "forecast"),
        forecast.forecast_errors(predictions, hourly_counts),
    )
    hour_start = plus_minutes(timestamp_literal(cutoff), 60 * F.col("hour"))
    return predictions.select(
        "status_class", hour_start.alias("hour_start"), "forecast"
    )


def classify_robot_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a bot classifier on labelled IP addresses, score every client, and report held-out evaluation metrics."""
    folder = _next_run_folder(spark, output, "robots")
    labels = read_table(spark, data_dir, "client_labels")
    features = materialize(
        robots.build_behaviour_features(read_events(spark, data_dir))
    )
    model = robots.fit(features, labels)
    scores = robots.score(features, _save_and_reload(model, folder))
    hit_iteration_limit = (
        model is not None and model.summary.totalIterations >= model.getMaxIter()
    )
    write_report(
        spark,
        folder,
        {
            **robots.evaluate_held_out(scores, labels),
            "hit_iteration_limit": hit_iteration_limit,
        },
    )
    return scores


def cluster_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster clients into five behavioural segments, and report the feature scaling, cluster centres and sizes."""
    features = materialize(segments.build_client_features(read_events(spark, data_dir)))
    scaling = segments.fit_scaling(features)
    scaled_features = segments.standardize(features, scaling)
    model = segments.fit_segments(scaled_features)
    centres = (
        [] if model is None else [centre.tolist() for centre in model.clusterCenters()]
    )
    sizes = [] if model is None else model.summary.clusterSizes
    hit_iteration_limit = (
        model is not None and model.summary.numIter >= model.getMaxIter()
    )
    report = {
        "scaling": scaling,
        "centres": centres,
        "sizes": sizes,
        "hit_iteration_limit": hit_iteration_limit,
    }
    write_report(spark, _next_run_folder(spark, output, "segments"), report)
    return segments.assign_clusters(scaled_features, model)


def score_unusual_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each window from its traffic volume, client and error features.

    The report holds the fitted parameters: use ``WindowModel(**read_report(spark, folder))`` to score new windows.
    """
    features = materialize(unusual.build_window_features(read_events(spark, data_dir)))
    model = unusual.fit(features)
    write_report(spark, _next_run_folder(spark, output, "windows"), asdict(model))
    return unusual.score(features, model)


def classify_question_metric(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the routing model, predict the metric each question asks for, and report the held-out accuracy."""
    return _classify_questions(spark, data_dir, output).select(
        "question_id", "predicted_metric"
    )


def resolve_question_periods(
    spark: SparkSession,
    data_dir: str,
    default_period: tuple[datetime, datetime] = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each dated question's first and last window, or a ``bad_period`` error if its period cannot be parsed."""
    periods = with_period(
        read_table(spark, data_dir, "dated_questions"),
        utc_day("asked_at"),
        default_period,
    )
    error = F.when(F.col("from_time").isNull(), "bad_period")
    return periods.select("question_id", "from_time", "to_time", error.alias("error"))


def extract_question_intents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_period: tuple[datetime, datetime] = DEFAULT_PERIOD,
) -> DataFrame:
    """Parse each dated question into validated requests with its predicted metric, subjects, period and row limit."""
    predictions = _classify_questions(spark, data_dir, output, "dated_questions")
    return extract_intents(
        with_period(predictions, utc_day("asked_at"), default_period)
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Answer every operator question in natural language, using the metrics in the archived write histories.

    ``today`` is the reference date for phrases such as "last week". It defaults to the latest day with stored metrics.
    """
    histories = (
        read_table(spark, data_dir, name)
        for name in ("path_writes", "ip_writes", "status_writes")
    )
    requests = questions.to_requests(
        _classify_questions(spark, data_dir, output),
        *_resolve_date_bounds(histories, today),
    )
    return questions.answer_questions(requests, load_current_tables(spark, data_dir))


def ask(
    question: str, model_folder: str, tables: MetricTables, today: date | None = None
) -> DataFrame:
    """Return the ordered answer sentences for one question, using the model saved by ``classify_question_metric``."""
    spark = tables.by_status.sparkSession
    routes = read_report(spark, model_folder)["routes"]
    model = NaiveBayesModel.load(f"{model_folder}/model") if routes else None
    question_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("question_id"), F.lit(question).alias("question")
    )
    requests = questions.to_requests(
        routing.predict_routes(question_df, model, routes),
        *_resolve_date_bounds([tables.by_status], today),
    )
    return (
        questions.answer_questions(requests, tables)
        .orderBy("part", "position")
        .select("answer")
    )


def mine_path_templates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer route templates from the raw paths, store each path's template, and aggregate traffic per route."""
    table = ParquetTable(
        spark, output or new_folder_path(spark, "templates"), PATH_TEMPLATES
    )
    table.replace(
        templates.with_templates(
            materialize(templates.aggregate_path_traffic(read_events(spark, data_dir)))
        )
    )
    return templates.aggregate_route_traffic(table.read())


def write_report(spark: SparkSession, folder: str, figures: dict) -> None:
    """Log a run's statistics and write them as a single line of JSON."""
    log.info("%s: %s", folder, figures)
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(figures))).write.text(
        f"{folder}/report"
    )


def read_report(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/report").first().value)


def _classify_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str = "operator_questions",
) -> DataFrame:
    folder = _next_run_folder(spark, output, "routing")
    questions_df = read_table(spark, data_dir, table)
    model, routes = routing.fit(questions_df)
    predictions = materialize(
        routing.predict_routes(questions_df, _save_and_reload(model, folder), routes)
    )
    write_report(
        spark, folder, {"routes": routes, **routing.held_out_accuracy(predictions)}
    )
    return predictions


def _resolve_date_bounds(
    series: Iterable[DataFrame], today: date | None
) -> tuple[date, date]:
    """Return the earliest day with metrics and ``today``, which defaults to the latest day with metrics."""
    first_day, last_day = (
        union_all(series)
        .agg(utc_day(F.min("window_start")), utc_day(F.max("window_start")))
        .first()
    )
    today = today or last_day or datetime.now(timezone.utc).date()
    return min(first_day or today, today), today


def _next_run_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    return next_version_path(spark, output or new_folder_path(spark, purpose))


def _save_and_reload(model: MLWritable | None, folder: str):
    """Save and reload a model so that predictions come from the persisted version."""
    if model is None:
        return None
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")
