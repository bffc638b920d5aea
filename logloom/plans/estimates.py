"""Approximate aggregations based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import read_archive, read_clean_requests
from logloom.sources import scratch_folder


def approx_unique_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one host sketch per date, then read them back to estimate distinct hosts per day, week and month.

    The sketches are written to ``output``, which must not exist yet, or to a scratch directory.
    """
    sketches = ops.daily_host_sketches(read_archive(spark, data_dir))
    output = output or scratch_folder(spark, "host-sketches")
    sketches.write.parquet(output)
    return ops.approx_unique_hosts(spark.read.schema(sketches.schema).parquet(output))


def approx_endpoint_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts per endpoint."""
    return ops.approx_endpoint_audience(read_archive(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size percentiles per date."""
    return ops.approx_size_percentiles(read_archive(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hosts and endpoints account for at least 0.5% of the requests in the raw lines."""
    return ops.approx_heavy_hitters(read_clean_requests(spark, data_dir))
