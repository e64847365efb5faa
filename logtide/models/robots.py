"""Classify clients as robots or humans from their behaviour, using manually labelled IP addresses."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import is_error, is_not_found, all_not_null, total
from logtide.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, window_start
from logtide.relational import union_all
from logtide.settings import WINDOW_MINUTES

_PAGE_ASSET = r"(?i)\.(css|js|png|gif|jpe?g|svg|ico|webp|woff2?)(\?|\z)"


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build one ``features`` vector per client. The IP address itself is not a feature."""
    path = F.col("path")
    method = F.upper("method")
    status = F.col("status")
    predicates = [
        path.rlike(_PAGE_ASSET),
        path.contains("?"),
        path.endswith("/"),
        path == "/robots.txt",
        method == "HEAD",
        method == "POST",
        F.col("protocol") == "HTTP/1.0",
        status == 304,
        is_not_found(),
        is_error(),
    ]
    client_events = events.filter(all_not_null("client_ip"))
    hour = (
        F.pmod(F.unix_micros("event_time"), MICROS_PER_DAY) / (60 * MICROS_PER_MINUTE)
    ).cast("int")
    totals = client_events.groupBy("client_ip").agg(
        F.count("*").alias("requests"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias(
            "hours_of_day"
        ),
        *(
            F.count_if(predicate).alias(f"habit_{i}")
            for i, predicate in enumerate(predicates)
        ),
    )
    # Aggregate the distinct counts separately; otherwise each task would hold all these counters per path and window.
    counts = union_all(
        [
            totals,
            _count_distinct_paths(client_events),
            _count_distinct_windows(client_events),
        ]
    )
    requests = total("requests")
    paths = total("paths")
    windows = total("windows")
    features = F.array(
        *(F.log1p(count) for count in (requests, paths, windows)),
        paths / requests,
        windows / requests,
        total("hours_of_day"),
        *(total(f"habit_{i}") / requests for i in range(len(predicates))),
    )
    return counts.groupBy("client_ip").agg(array_to_vector(features).alias("features"))


def _count_distinct_paths(events: DataFrame) -> DataFrame:
    return events.groupBy("client_ip").agg(F.count_distinct("path").alias("paths"))


def _count_distinct_windows(events: DataFrame) -> DataFrame:
    """Count active ``windows`` per client, using bitmaps that pack 64 consecutive windows into one row."""
    window_index = F.floor(
        F.unix_seconds(window_start("event_time")) / (60 * WINDOW_MINUTES)
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(window_index, 64).cast("int")
    )
    bitmaps = events.groupBy("client_ip", F.floor(window_index / 64)).agg(
        F.bit_or(bit).alias("active")
    )
    return bitmaps.groupBy("client_ip").agg(
        F.sum(F.bit_count("active")).alias("windows")
    )


def fit(clients: DataFrame, labels: DataFrame) -> LogisticRegressionModel | None:
    """Fit a class-balanced logistic regression on non-holdout labels. Return ``None`` if either class is missing."""
    training_labels = labels.filter(all_not_null("is_robot") & ~F.col("holdout"))
    training = clients.join(training_labels, "client_ip").select(
        "features", F.col("is_robot").cast("double").alias("label")
    )
    num_robots, num_humans = training.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not num_robots or not num_humans:
        return None
    weighted = training.withColumn(
        "weight", F.when(F.col("label") == 1, num_humans / num_robots).otherwise(1.0)
    )
    return LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(
        weighted
    )


def score(clients: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return each client's ``robot_score`` (0 to 1, or 0 without a model) and ``predicted_robot`` (score >= 0.5)."""
    if model is None:
        scored = clients.withColumn("robot_score", F.lit(0.0))
    else:
        scored = model.transform(clients).withColumn(
            "robot_score", vector_to_array("probability")[1]
        )
    return scored.select(
        "client_ip",
        "robot_score",
        (F.col("robot_score") >= 0.5).alias("predicted_robot"),
    )


def evaluate_held_out(scores: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Return class counts, per-class recall and balanced accuracy on the holdout set."""
    is_robot = F.col("is_robot")
    is_correct = (F.col("predicted_robot") == is_robot).cast("double")
    robot_recall = F.avg(F.when(is_robot, is_correct))
    human_recall = F.avg(F.when(~is_robot, is_correct))
    metrics = scores.join(labels.filter("holdout"), "client_ip").agg(
        F.count_if(is_robot).alias("robots"),
        F.count_if(~is_robot).alias("people"),
        robot_recall.alias("robot_recall"),
        human_recall.alias("people_recall"),
        ((robot_recall + human_recall) / 2).alias("balanced_accuracy"),
    )
    return metrics.first().asDict()
