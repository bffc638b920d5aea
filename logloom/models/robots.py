"""Classify hosts as robots or humans with a model trained on manually labelled hosts."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_if,
    exp,
    lit,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)

from logloom.models.behaviour import (
    aggregate_behaviour,
    log_scale,
    log_scaled_request_rate,
    request_flags,
)
from logloom.sources.scratch import materialize_with_totals

logger = logging.getLogger(__name__)

_SCORE_COLUMNS = ("host", "requests", "robot_score", "predicted_robot")


@dataclass(frozen=True)
class HeldOutMetrics:
    """Evaluation metrics on the held-out labelled hosts. Undefined metrics are None."""

    robots: int
    people: int
    accuracy: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class RobotScores:
    scores: DataFrame
    quality: HeldOutMetrics
    model: LogisticRegressionModel | None


def classify_robots(log: DataFrame, labels: DataFrame) -> RobotScores:
    """Assign each known host a ``robot_score`` from 0 to 1 by logistic regression on its behavioural features.

    Training uses only non-null labels that are not held out. If either class is missing from the training
    set, no model is fitted and every host's score is the share of robots in that set.
    """
    hosts = (
        _build_host_features(log)
        .join(labels, "host", "left")
        .withColumn("label", col("is_robot").cast("double"))
    )
    is_training = ~col("held_out") & col("label").isNotNull()
    robot_share_expr = zeroifnull(avg(when(is_training, col("label"))))
    hosts, (robot_share,) = materialize_with_totals(
        hosts, "robot-features", robot_share_expr
    )
    if 0 < robot_share < 1:
        # Regularisation limits the effect of the few mislabelled hosts on the coefficients.
        model = LogisticRegression(regParam=0.02, tol=1e-4).fit(
            hosts.filter(is_training)
        )
        scored = _score_hosts(model, hosts)
    else:
        model = None
        scored = _add_prediction_columns(hosts, lit(robot_share))

    metrics = _evaluate_held_out(
        scored.filter(col("held_out") & col("label").isNotNull())
    )
    logger.info("robot classifier: %s", metrics)
    return RobotScores(scored.select(*_SCORE_COLUMNS), metrics, model)


def score_robots(log: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score the hosts of another log with a model from ``classify_robots``, which may have been saved and reloaded."""
    return _score_hosts(model, _build_host_features(log)).select(*_SCORE_COLUMNS)


def _score_hosts(model: LogisticRegressionModel, hosts: DataFrame) -> DataFrame:
    """Score hosts directly from the coefficients, so the model itself is not sent to executors.

    A fitted model references its session, which an ``Observation`` makes non-serializable.
    """
    terms = zip_with(
        vector_to_array("features"),
        lit(model.coefficients.toArray().tolist()),
        lambda x, w: x * w,
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return _add_prediction_columns(hosts, 1 / (1 + exp(-log_odds)))


def _add_prediction_columns(hosts: DataFrame, score: Column) -> DataFrame:
    return hosts.withColumn("robot_score", score).withColumn(
        "predicted_robot", col("robot_score") >= 0.5
    )


def _build_host_features(log: DataFrame) -> DataFrame:
    requests = col("requests")
    endpoint_ratio = col("endpoints") / requests
    features = array(
        log_scale(requests),
        log_scale(col("mean_size")),
        log_scaled_request_rate(),
        endpoint_ratio,
        # Robots occur at both extremes: a monitor polls one endpoint, while a crawler requests each one once.
        endpoint_ratio * (1 - endpoint_ratio),
        *[sqrt(col(name) / requests) for name in request_flags()],
    )
    return aggregate_behaviour(log, "host").select(
        "host", "requests", array_to_vector(features).alias("features")
    )


def _evaluate_held_out(held_out: DataFrame) -> HeldOutMetrics:
    is_correct = (col("predicted_robot") == col("is_robot")).cast("double")
    n_robots, n_people, accuracy = held_out.agg(
        count_if("is_robot"), count_if(~col("is_robot")), avg(is_correct)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score", numBins=0)
    return HeldOutMetrics(
        n_robots,
        n_people,
        accuracy,
        evaluator.evaluate(held_out) if n_robots and n_people else None,
    )
