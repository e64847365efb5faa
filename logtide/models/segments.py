"""K-means segmentation of clients by behaviour, such as brief visitors, regulars, heavy users and scanners."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import is_error, all_not_null
from logtide.operators.metrics import with_windows
from logtide.relational import cached
from logtide.session import run_concurrently

FEATURES = ("log_requests", "log_paths", "log_windows", "error_share")
NUM_SEGMENTS = 5
NUM_RESTARTS = 3

# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12

Scaling = dict[str, dict[str, float]]


def build_client_features(events: DataFrame) -> DataFrame:
    """Compute ``requests`` and ``FEATURES`` for each client."""
    return (
        with_windows(events.filter(all_not_null("client_ip")))
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("requests"),
            F.log1p(F.count("*")).alias("log_requests"),
            F.log1p(F.count_distinct("path")).alias("log_paths"),
            F.log1p(F.count_distinct("window_start")).alias("log_windows"),
            (F.count_if(is_error()) / F.count("*")).alias("error_share"),
        )
    )


def fit_scaling(clients: DataFrame) -> Scaling:
    """Compute the ``mean`` and population standard ``deviation`` of each feature."""
    feature_stats = [
        F.struct(
            F.zeroifnull(F.avg(name)).alias("mean"),
            F.zeroifnull(F.stddev_pop(name)).alias("deviation"),
        ).alias(name)
        for name in FEATURES
    ]
    return clients.agg(*feature_stats).first().asDict(recursive=True)


def standardize(clients: DataFrame, scaling: Scaling) -> DataFrame:
    """Add a ``features`` vector scaled to zero mean and unit variance. Constant features become 0."""
    scaled = [
        (
            (F.col(name) - stats["mean"]) / stats["deviation"]
            if stats["deviation"] > _MIN_STDDEV
            else F.lit(0.0)
        )
        for name, stats in scaling.items()
    ]
    return clients.withColumn("features", array_to_vector(F.array(*scaled)))


def fit_segments(
    clients: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_restarts: int = NUM_RESTARTS,
) -> KMeansModel | None:
    """Fit k-means with several seeds and return the lowest-cost model, or ``None`` if no two clients differ.

    Restarts are needed because a single fit can converge to a poor local optimum.
    """
    with cached(clients.select("features")) as features:
        if features.filter(
            F.exists(vector_to_array("features"), lambda feature: feature != 0)
        ).isEmpty():
            return None
        k_means = partial(
            KMeans, k=num_segments, tol=0.01, maxIter=40, predictionCol="cluster"
        )
        estimators = [k_means(seed=seed) for seed in range(num_restarts)]
        models = run_concurrently(
            clients.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_clusters(clients: DataFrame, model: KMeansModel | None) -> DataFrame:
    """Return each client's ``requests`` and nearest ``cluster``, which is 0 if there is no model."""
    predictions = (
        clients.withColumn("cluster", F.lit(0))
        if model is None
        else model.transform(clients)
    )
    return predictions.select("client_ip", "requests", "cluster")
