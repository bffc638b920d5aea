"""Traffic reports by status code, endpoint and time period."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import (
    PARSED_LINES_SQL,
    read_archive,
    read_clean_requests,
    ranking_sql,
    raw_lines,
)


def status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each status code in the raw lines and the number of distinct codes."""
    return ops.status_overview(read_clean_requests(spark, data_dir))


STATUS_FREQUENCY_SQL = f"""{PARSED_LINES_SQL}
SELECT status, count(*) AS count, ln(count(*)) AS log_count, count(*) OVER () AS n_statuses FROM log GROUP BY status
"""


def archived_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived requests per status code and add the natural logarithm of each count."""
    return ops.with_log_count(ops.status_frequency(read_archive(spark, data_dir)))


ARCHIVED_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS count, ln(count(*)) AS log_count FROM request_archive GROUP BY status
"""


def distinct_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct status codes in the archive."""
    return ops.distinct_status_count(read_archive(spark, data_dir))


DISTINCT_STATUS_COUNT_SQL = (
    "SELECT count(DISTINCT status) AS n_statuses FROM request_archive"
)


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested endpoints in the raw lines."""
    return ops.top_endpoints(read_clean_requests(spark, data_dir))


TOP_ENDPOINTS_SQL = PARSED_LINES_SQL + ranking_sql("endpoint", 20)


def count_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method."""
    return ops.count_by(read_archive(spark, data_dir), "method")


COUNT_BY_METHOD_SQL = (
    "SELECT method, count(*) AS count FROM request_archive GROUP BY method"
)


def count_by_request_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method, protocol and status code."""
    return ops.count_by(read_archive(spark, data_dir), "method", "protocol", "status")


COUNT_BY_REQUEST_KIND_SQL = "SELECT method, protocol, status, count(*) AS count FROM request_archive GROUP BY ALL"


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw lines, ordered by log name and line text."""
    return ops.preview(raw_lines(spark, data_dir), order_by=["log_name", "value"])


PREVIEW_LINES_SQL = (
    "SELECT * FROM access_lines ORDER BY log_name, value NULLS FIRST LIMIT 10"
)


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest requests in the archive."""
    return ops.earliest_requests(read_archive(spark, data_dir))


PREVIEW_REQUESTS_SQL = """
SELECT (row_number() OVER earliest)::INT AS row_no, * FROM request_archive
WINDOW earliest AS (ORDER BY time NULLS LAST, host, endpoint, method, protocol, status, content_size)
QUALIFY row_no <= 10
"""


def requests_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests with a day-of-month column."""
    return ops.with_day(read_archive(spark, data_dir))


REQUESTS_WITH_DAY_SQL = "SELECT *, day(time)::INT AS day FROM request_archive"


def requests_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests with an hour-of-day column."""
    return ops.with_hour(read_archive(spark, data_dir))


REQUESTS_WITH_HOUR_SQL = "SELECT *, hour(time)::INT AS hour FROM request_archive"


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct hosts and endpoints, bytes and errors per date."""
    return ops.daily_traffic_summary(read_archive(spark, data_dir))


DAILY_TRAFFIC_SUMMARY_SQL = """
SELECT time::DATE AS log_date, count(*) AS requests, count(DISTINCT host) AS unique_hosts,
       count(DISTINCT endpoint) AS unique_endpoints, requests / unique_hosts AS requests_per_host,
       sum(content_size)::BIGINT AS bytes, count(*) FILTER (status <> 200) AS non_200,
       count(*) FILTER (status = 404) AS not_found
FROM request_archive GROUP BY log_date
"""


def weekday_hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per weekday, hour and status class."""
    return ops.weekday_hour_status(read_archive(spark, data_dir))


WEEKDAY_HOUR_STATUS_SQL = """
SELECT isodow(time)::INT AS weekday, hour(time)::INT AS hour, count(*) AS requests,
       count(*) FILTER (status // 100 = 2) AS n_2xx, count(*) FILTER (status // 100 = 3) AS n_3xx,
       count(*) FILTER (status // 100 = 4) AS n_4xx, count(*) FILTER (status // 100 = 5) AS n_5xx,
       requests - n_2xx - n_3xx - n_4xx - n_5xx AS n_other, avg((status = 404)::INT) AS not_found_share
FROM request_archive WHERE time IS NOT NULL GROUP BY 1, 2
"""


def directory_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per directory, including its subdirectories."""
    return ops.directory_traffic(read_archive(spark, data_dir))


DIRECTORY_TRAFFIC_SQL = """
WITH split AS (
    SELECT *, string_split(split_part(endpoint, '?', 1), '/') AS parts FROM request_archive WHERE endpoint LIKE '/%'
), levels AS (
    SELECT *, unnest(range(1, len(parts)))::INT AS depth FROM split
)
SELECT array_to_string(parts[1:depth], '/') || '/' AS directory, depth, count(*) AS requests,
       sum(content_size)::BIGINT AS bytes, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (status = 404) AS not_found
FROM levels GROUP BY 1, 2
"""


def daily_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested endpoints for each date."""
    return ops.daily_top_endpoints(read_archive(spark, data_dir))


DAILY_TOP_ENDPOINTS_SQL = """
SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY count DESC, endpoint))::INT AS rank,
       endpoint, count, count / sum(count) OVER (PARTITION BY log_date) AS share
FROM (SELECT time::DATE AS log_date, endpoint, count(*) AS count FROM request_archive GROUP BY ALL)
WHERE log_date IS NOT NULL QUALIFY rank <= 20
"""


def monthly_endpoint_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in requests per endpoint, flagging new and no longer requested ones."""
    return ops.monthly_endpoint_change(read_archive(spark, data_dir))


MONTHLY_ENDPOINT_CHANGE_SQL = """
WITH this AS (
    SELECT date_trunc('month', time)::DATE AS month_start, endpoint, count(*) AS n
    FROM request_archive WHERE time IS NOT NULL GROUP BY ALL
), past AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, endpoint, n FROM this
)
SELECT month_start, endpoint, coalesce(this.n, 0) AS requests, coalesce(past.n, 0) AS previous_requests,
       requests - previous_requests AS delta,
       CASE WHEN past.n IS NULL THEN 'new' WHEN this.n IS NULL THEN 'gone'
            ELSE ['down', 'same', 'up'][sign(delta) + 2] END AS trend
FROM this FULL JOIN past USING (month_start, endpoint)
WHERE month_start IN (SELECT month_start FROM this INTERSECT SELECT month_start FROM past)
"""
