"""Multivariate anomaly scoring of windows by volume, distinct clients and error rates, without fixed thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.events import is_client_error, is_server_error
from logtide.operators.metrics import aggregate_by_window

FEATURES = ("log_requests", "log_clients", "log_paths", "share_4xx", "share_5xx")

# Feature variances and correlation matrix eigenvalues below these limits are floating-point noise.
_MIN_VARIANCE = 1e-24
_MIN_EIGENVALUE = 1e-10


@dataclass(frozen=True)
class WindowModel:
    """The mean and population covariance of ``FEATURES``."""

    mean: list[float]
    covariance: list[list[float]]

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix for centred features, with one row per principal component of nonzero variance.

        The rank comes from the correlation matrix, so a small-scale feature, such as a rare error, is not dropped.
        """
        covariance = np.array(self.covariance)
        variances = covariance.diagonal()
        inv_stddev = np.where(variances > _MIN_VARIANCE, variances, np.inf) ** -0.5
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance * np.outer(inv_stddev, inv_stddev)
        )
        has_variance = eigenvalues > _MIN_EIGENVALUE
        return (
            eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
        ).T * inv_stddev


def build_window_features(events: DataFrame) -> DataFrame:
    """Compute ``requests`` and ``FEATURES`` for each window with traffic."""
    request_count = F.count("*")
    return aggregate_by_window(
        events,
        [],
        request_count.alias("requests"),
        F.log1p(request_count).alias("log_requests"),
        F.log1p(F.count_distinct("client_ip")).alias("log_clients"),
        F.log1p(F.count_distinct("path")).alias("log_paths"),
        (F.count_if(is_client_error()) / request_count).alias("share_4xx"),
        (F.count_if(is_server_error()) / request_count).alias("share_5xx"),
    )


def fit(windows: DataFrame) -> WindowModel:
    mean = F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURES))
    covariance = F.array(
        *(
            F.array(*(F.zeroifnull(F.covar_pop(a, b)) for b in FEATURES))
            for a in FEATURES
        )
    )
    return WindowModel(*windows.agg(mean, covariance).first())


def score(windows: DataFrame, model: WindowModel) -> DataFrame:
    """Score each window by its Mahalanobis distance from the model's mean."""
    centred = [F.col(name) - mean for name, mean in zip(FEATURES, model.mean)]
    whitened = [
        sum(feature * weight for feature, weight in zip(centred, row))
        for row in model.whitening().tolist()
    ]
    distance = F.sqrt(sum((component**2 for component in whitened), F.lit(0.0)))
    return windows.select("window_start", "requests", distance.alias("score"))
