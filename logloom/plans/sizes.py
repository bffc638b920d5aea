"""Reports on response sizes."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import (
    PARSED_LINES_SQL,
    read_archive,
    read_clean_requests,
    read_parsed_requests,
)


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, standard deviation and count of response sizes in the raw lines."""
    return ops.content_size_stats(read_clean_requests(spark, data_dir))


CONTENT_SIZE_STATS_SQL = f"""{PARSED_LINES_SQL}
SELECT min(content_size) AS min_content_size, max(content_size) AS max_content_size,
       avg(content_size) AS mean_content_size, stddev_samp(content_size) AS std_content_size,
       count(*) AS count_content_size
FROM log
"""


def describe_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize response sizes in the archive, with one row per statistic."""
    return ops.describe_content_size(read_archive(spark, data_dir))


DESCRIBE_CONTENT_SIZE_SQL = """
SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
       unnest([count(size), avg(size), stddev_samp(size), min(size), max(size)]) AS content_size
FROM (SELECT content_size AS size FROM request_archive)
"""


def missing_size_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null response sizes per status code and compute the mean before and after filling them with 0."""
    return ops.missing_size_by_status(read_parsed_requests(spark, data_dir))


MISSING_SIZE_BY_STATUS_SQL = """
SELECT status, count(*) AS requests, count(*) - count(content_size) AS missing,
       count(*) FILTER (content_size = 0) AS zeros, missing / requests AS missing_share,
       avg(content_size) AS mean_logged, avg(coalesce(content_size, 0)) AS mean_filled
FROM parsed_requests WHERE status IS NOT NULL GROUP BY status
"""


def content_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per status code."""
    return ops.content_size_percentiles(read_archive(spark, data_dir))


CONTENT_SIZE_PERCENTILES_SQL = """
SELECT status, len(sizes) AS requests, sizes[(50 * requests + 99) // 100] AS p50,
       sizes[(90 * requests + 99) // 100] AS p90, sizes[(99 * requests + 99) // 100] AS p99, sizes[-1] AS max_size
FROM (SELECT status, list(content_size ORDER BY content_size) AS sizes FROM request_archive GROUP BY status)
"""
