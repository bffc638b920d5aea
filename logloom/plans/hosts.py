"""Reports on hosts and their sessions."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import (
    PARSED_LINES_SQL,
    read_archive,
    read_clean_requests,
    ranking_sql,
)

KNOWN_VISITORS_SQL = """
WITH known AS (SELECT *, time::DATE AS log_date FROM request_archive WHERE host <> '' AND time IS NOT NULL)"""


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 hosts with the most requests in the raw lines."""
    return ops.top_hosts(read_clean_requests(spark, data_dir))


TOP_HOSTS_SQL = PARSED_LINES_SQL + ranking_sql("host", 10)


def host_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host ranked ninth by request count in the archive."""
    return ops.host_at_rank(read_archive(spark, data_dir))


HOST_AT_RANK_SQL = """
SELECT host, count(*) AS count FROM request_archive GROUP BY host ORDER BY count DESC, host LIMIT 1 OFFSET 8
"""


def distinct_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (host, day of the month) pairs."""
    return ops.distinct_host_days(read_archive(spark, data_dir))


DISTINCT_HOST_DAYS_SQL = (
    "SELECT DISTINCT host, day(time)::INT AS day FROM request_archive"
)


def daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts in the raw lines by day of the month."""
    return ops.daily_unique_hosts(read_clean_requests(spark, data_dir))


DAILY_UNIQUE_HOSTS_SQL = f"""{PARSED_LINES_SQL}
SELECT day(time)::INT AS day, count(DISTINCT host) AS count FROM log GROUP BY 1
"""


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a usage profile for each host."""
    return ops.host_profiles(read_archive(spark, data_dir))


HOST_PROFILES_SQL = """
SELECT host, count(*) AS requests, sum(content_size)::BIGINT AS bytes, count(DISTINCT endpoint) AS unique_endpoints,
       count(DISTINCT time::DATE) AS active_dates, avg((status <> 200)::INT) AS non_200_share,
       first(endpoint ORDER BY uses DESC, endpoint) AS top_endpoint
FROM (SELECT *, count(*) OVER (PARTITION BY host, endpoint) AS uses FROM request_archive) GROUP BY host
"""


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning hosts per date."""
    return ops.new_and_returning_hosts(read_archive(spark, data_dir))


NEW_AND_RETURNING_HOSTS_SQL = f"""{KNOWN_VISITORS_SQL},
firsts AS (SELECT host, min(log_date) AS first_date FROM known GROUP BY host)
SELECT log_date, count(DISTINCT host) AS unique_hosts,
       count(DISTINCT host) FILTER (first_date = log_date) AS new_hosts,
       count(DISTINCT host) FILTER (first_date < log_date) AS returning_hosts,
       (SELECT count(*) FROM firsts AS f WHERE f.first_date <= log_date) AS hosts_so_far
FROM known JOIN firsts USING (host) GROUP BY log_date
"""


def rolling_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active hosts over rolling 1-, 7- and 30-day windows."""
    return ops.rolling_unique_hosts(read_archive(spark, data_dir))


ROLLING_UNIQUE_HOSTS_SQL = f"""{KNOWN_VISITORS_SQL},
remembered AS (SELECT host, log_date AS visited, unnest(range(30))::INT AS age FROM known)
SELECT visited + age AS log_date, count(DISTINCT host) FILTER (age < 1) AS hosts_1d,
       count(DISTINCT host) FILTER (age < 7) AS hosts_7d, count(DISTINCT host) AS hosts_30d
FROM remembered GROUP BY 1 HAVING hosts_1d > 0
"""


def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping hosts by the week they were first seen."""
    return ops.weekly_host_retention(read_archive(spark, data_dir))


WEEKLY_HOST_RETENTION_SQL = f"""{KNOWN_VISITORS_SQL},
firsts AS (SELECT host, date_trunc('week', min(time))::DATE AS first_week FROM known GROUP BY host),
cohorts AS (SELECT first_week, count(*) AS size FROM firsts GROUP BY first_week)
SELECT first_week, ((log_date - first_week) // 7)::INT AS weeks_later, count(DISTINCT host) AS hosts,
       hosts / size AS share
FROM known JOIN firsts USING (host) JOIN cohorts USING (first_week) GROUP BY first_week, weeks_later, size
"""


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by /24 subnet or parent domain."""
    return ops.network_traffic(read_archive(spark, data_dir))


NETWORK_TRAFFIC_SQL = r"""
SELECT CASE WHEN regexp_full_match(host, '(\d{1,3}\.){3}\d{1,3}') THEN array_to_string(labels[:3], '.') || '.0/24'
            WHEN regexp_full_match(lower(host), '[^.]*\.(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}')
            THEN lower(host)
            ELSE lower(if(len(labels) > 2, array_to_string(labels[2:], '.'), host)) END AS network,
       count(DISTINCT host) AS hosts, count(*) AS requests, sum(content_size)::BIGINT AS bytes,
       count(*) FILTER (status = 404) AS not_found, max(own) / count(*) AS top_host_share
FROM (SELECT *, string_split(host, '.') AS labels, count(*) OVER (PARTITION BY host) AS own FROM request_archive)
WHERE host <> '' GROUP BY network
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests, starting a new session after more than 30 minutes of inactivity."""
    return ops.host_sessions(read_archive(spark, data_dir))


HOST_SESSIONS_SQL = f"""{KNOWN_VISITORS_SQL},
marked AS (
    SELECT *, coalesce(time > lag(time) OVER (PARTITION BY host ORDER BY time) + INTERVAL 30 MINUTE, true) AS opens
    FROM known
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY time) AS session_no FROM marked
)
SELECT host, session_no, min(time) AS start_time, max(time) AS end_time,
       first(endpoint ORDER BY time, endpoint) AS entry_endpoint,
       last(endpoint ORDER BY time, endpoint) AS exit_endpoint,
       count(*) AS requests, sum(content_size)::BIGINT AS bytes, count(*) FILTER (status = 404) AS not_found
FROM numbered GROUP BY host, session_no
"""


def landing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate, mean request count and mean duration of sessions per entry endpoint."""
    return ops.landing_endpoints(host_sessions(spark, data_dir))


LANDING_ENDPOINTS_SQL = f"""
SELECT entry_endpoint, count(*) AS sessions, avg((requests = 1)::INT) AS bounce_share, avg(requests) AS mean_requests,
       avg(date_diff('second', start_time, end_time)) AS mean_seconds
FROM ({HOST_SESSIONS_SQL}) GROUP BY entry_endpoint
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per date."""
    return ops.peak_concurrent_sessions(host_sessions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
SELECT minute::DATE AS log_date, count(*) AS peak_sessions, minute AS peak_minute FROM (
    SELECT unnest(generate_series(date_trunc('minute', start_time), end_time, INTERVAL 1 MINUTE)) AS minute
    FROM ({HOST_SESSIONS_SQL})
) GROUP BY minute QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, minute) = 1
"""


def host_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak request count over a 60-second sliding window."""
    return ops.host_peak_rate(read_archive(spark, data_dir))


HOST_PEAK_RATE_SQL = f"""{KNOWN_VISITORS_SQL},
rates AS (
    SELECT host, time, count(*) OVER (
        PARTITION BY host ORDER BY epoch_us(time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM known
)
SELECT host, count(*) AS requests, max(rate) AS peak_requests, first(time ORDER BY rate DESC, time) AS peak_time
FROM rates GROUP BY host
"""
