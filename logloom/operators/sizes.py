"""Response size statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, zeroifnull

from logloom.functions.requests import request_count
from logloom.operators.cleaning import drop_missing_status
from logloom.operators.percentiles import exact_percentiles


def size_statistics(column: str = "content_size") -> dict[str, Column]:
    """Return the five summary aggregates by name. ``stddev`` is the sample standard deviation, null below two rows."""
    return {
        "count": count(column),
        "mean": avg(column),
        "stddev": stddev_samp(column),
        "min": F.min(column),
        "max": F.max(column),
    }


def describe_content_size(log: DataFrame, column: str = "content_size") -> DataFrame:
    """Return one row per ``summary`` statistic of a numeric column, as doubles where ``describe`` gives strings."""
    statistics = size_statistics(column)
    wide_df = log.agg(
        *[value.cast("double").alias(name) for name, value in statistics.items()]
    )
    return wide_df.unpivot([], list(statistics), "summary", column)


def content_size_stats(log: DataFrame) -> DataFrame:
    """Return the content size statistics as a single row, preserving each statistic's type."""
    statistics = size_statistics()
    prefixes = {
        "min": "min",
        "max": "max",
        "mean": "mean",
        "stddev": "std",
        "count": "count",
    }
    return log.agg(
        *[
            statistics[name].alias(f"{prefix}_content_size")
            for name, prefix in prefixes.items()
        ]
    )


def missing_size_by_status(parsed_df: DataFrame) -> DataFrame:
    """Count null content sizes per status, and compare the mean before and after filling them with zero."""
    size = col("content_size")
    null_count = count_if(size.isNull())
    return (
        drop_missing_status(parsed_df)
        .groupBy("status")
        .agg(
            request_count(),
            null_count.alias("missing"),
            count_if(size == 0).alias("zeros"),
            (null_count / count("*")).alias("missing_share"),
            avg(size).alias("mean_logged"),
            avg(zeroifnull(size)).alias("mean_filled"),
        )
    )


def content_size_percentiles(log: DataFrame, group_by: str = "status") -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum content size per group, without interpolation."""
    size_counts = log.groupBy(group_by, "content_size").agg(request_count())
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_size": 100}
    return exact_percentiles(
        size_counts, group_by, "content_size", "requests", percentiles
    )
