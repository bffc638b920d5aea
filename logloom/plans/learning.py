"""Queries that fit a model to the archive."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from logloom import models
from logloom.plans.inputs import read_archive
from logloom.sources import read_table, scratch_folder
from logloom.sources.files import Files


def robot_host_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each host is a robot.

    Holdout metrics are logged and saved as ``evaluation.json`` in ``output`` or a scratch directory.
    """
    result = models.classify_robots(
        read_archive(spark, data_dir), read_table(spark, data_dir, "host_labels")
    )
    _save_evaluation(
        spark, asdict(result.quality), output or scratch_folder(spark, "robots")
    )
    return result.scores


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five groups by behaviour."""
    return models.host_behaviour_clusters(read_archive(spark, data_dir))


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast hourly traffic for the last week of the archive.

    The mean absolute errors of the model and of a constant baseline are logged and saved as
    ``evaluation.json`` in ``output`` or a scratch directory.
    """
    result = models.forecast_hourly_traffic(read_archive(spark, data_dir))
    metrics = {
        "mean_absolute_error": result.error,
        "constant_mean_absolute_error": result.constant_error,
    }
    _save_evaluation(spark, metrics, output or scratch_folder(spark, "forecast"))
    return result.hours


def unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each host and date, with the reason for the score."""
    return models.unusual_host_days(read_archive(spark, data_dir))


def endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and errors by learned URI template."""
    return models.endpoint_templates(read_archive(spark, data_dir))


def _save_evaluation(spark: SparkSession, figures: dict, folder: str) -> None:
    Files(spark).create_text(f"{folder}/evaluation.json", json.dumps(figures))
