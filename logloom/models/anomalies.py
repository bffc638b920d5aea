"""Detect anomalous daily host behaviour using Mahalanobis distance."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, sqrt, struct

from logloom.functions.requests import has_time, log_date
from logloom.models.behaviour import (
    aggregate_behaviour,
    log_scale,
    log_scaled_request_rate,
)
from logloom.sources.scratch import materialize

_SUSPICIOUS_FLAGS = ("not_found", "refusals", "server_errors", "heads", "other_methods")

# Smoothing term added to the denominator of each share, so a single 404 does not give a 100% error rate.
_PRIOR_REQUESTS = 10

# Added to each variance, so a feature that is constant on normal days still has a non-zero scale.
_VARIANCE_FLOOR = 0.03**2


@dataclass(frozen=True)
class _Norm:
    """A multivariate normal distribution over named feature columns."""

    names: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, names: list[str]) -> "_Norm":
        n_features = len(names)
        pairs = list(combinations_with_replacement(range(n_features), 2))
        terms = [*names, *[f"{names[i]} * {names[j]}" for i, j in pairs]]
        moments_row = df.selectExpr(*[f"avg({term})" for term in terms]).first()
        moments = np.array([value or 0.0 for value in moments_row])
        mean = moments[:n_features]
        second_moments = np.zeros((n_features, n_features))
        for (i, j), moment in zip(pairs, moments[n_features:], strict=True):
            second_moments[i, j] = second_moments[j, i] = moment
        return cls(
            names,
            mean,
            second_moments
            - np.outer(mean, mean)
            + _VARIANCE_FLOOR * np.eye(n_features),
        )

    def distance(self) -> Column:
        """Return each row's Mahalanobis distance from the mean, which accounts for feature correlations."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        centred = [
            f"({name} - {mean:.17e})"
            for name, mean in zip(self.names, self.mean, strict=True)
        ]
        components = [
            " + ".join(
                f"{weight:.17e} * {term}"
                for weight, term in zip(weights, centred, strict=True)
                if weight
            )
            for weights in np.tril(whitening)
        ]
        return sqrt(
            expr(" + ".join(f"pow({component}, 2)" for component in components))
        )

    def farthest_feature(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance))
        abs_z_scores = [
            struct(
                (F.abs(col(name) - float(mean)) / float(stddev)).alias("gap"),
                lit(name).alias("name"),
            )
            for name, mean, stddev in zip(self.names, self.mean, stddevs, strict=True)
        ]
        return greatest(*abs_z_scores)["name"]


def unusual_host_days(
    log: DataFrame,
    outlier_fraction: float = 0.02,
    support_fraction: float = 0.75,
    n_refits: int = 2,
) -> DataFrame:
    """Compute an anomaly score for each known host and date.

    Features cover daily volume, distinct endpoints, request rate, errors, unusual HTTP methods and the
    increase over the host's own average volume.

    The baseline is fitted to all host days and then refitted to the ``support_fraction`` closest to the previous
    fit, so that attack traffic does not inflate its variance. ``reason`` names the feature with the largest
    absolute z-score, and ``is_unusual`` flags approximately the top ``outlier_fraction`` of scores.
    """
    requests = col("requests")
    host_mean_volume = avg(log_scale(requests)).over(Window.partitionBy("host"))
    features = {
        "volume": log_scale(requests),
        "surge": greatest(log_scale(requests) - host_mean_volume, lit(0)),
        "breadth": log_scale(col("endpoints")),
        "pace": log_scaled_request_rate(),
        # Measured in gigabytes so that a few videos stay near zero and only bulk downloads stand out.
        "gigabytes": log_scale(col("mean_size") * requests / 1e9),
        **{
            f"{name}_share": col(name) / (requests + _PRIOR_REQUESTS)
            for name in _SUSPICIOUS_FLAGS
        },
    }
    output_cols = ["host", "log_date", "requests", "endpoints", "not_found"]
    host_days = aggregate_behaviour(
        log.filter(has_time()), "host", log_date()
    ).withColumns(features)
    host_days = materialize(host_days.select(*output_cols, *features), "host-days")

    baseline = _Norm.fit(host_days, list(features))
    for _ in range(n_refits):
        distance = baseline.distance()
        baseline = _Norm.fit(
            host_days.filter(
                distance <= _quantile(host_days, distance, support_fraction)
            ),
            baseline.names,
        )
    score = baseline.distance()
    return host_days.select(
        *output_cols,
        score.alias("anomaly_score"),
        baseline.farthest_feature().alias("reason"),
        (score > _quantile(host_days, score, 1 - outlier_fraction)).alias("is_unusual"),
    )


def _quantile(df: DataFrame, value: Column, probability: float) -> float:
    quantiles = df.select(value.alias("value")).approxQuantile(
        "value", [probability], 0.001
    )
    return quantiles[0] if quantiles else 0.0
