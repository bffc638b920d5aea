"""Streaming jobs. Each replays the stored feed over several runs and returns the final output table."""

from pyspark.sql import DataFrame, SparkSession

from logloom import streaming
from logloom.plans.inputs import (
    CLEAN_COLUMNS_SQL,
    PARSED_FEED_SQL,
    read_line_feed,
    ranking_sql,
)
from logloom.streaming import replay


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and ingest each request in the feed exactly once."""
    return replay(read_line_feed(spark, data_dir), streaming.CleanIngest).read()


STREAM_CLEAN_INGEST_SQL = (
    f"{PARSED_FEED_SQL} SELECT line_id, server, {CLEAN_COLUMNS_SQL} FROM log"
)


def stream_status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts and content size statistics per status code."""
    return replay(read_line_feed(spark, data_dir), streaming.StatusFrequency).read()


STREAM_STATUS_FREQUENCY_SQL = f"""{PARSED_FEED_SQL}
SELECT status, count(*) AS count, min(content_size) AS min_content_size, max(content_size) AS max_content_size,
       avg(content_size) AS mean_content_size
FROM log GROUP BY status
"""


def stream_hourly_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, 404s and late-arriving lines per server and UTC hour."""
    return replay(read_line_feed(spark, data_dir), streaming.HourlyNotFound).read()


STREAM_HOURLY_NOT_FOUND_SQL = f"""{PARSED_FEED_SQL}
SELECT server, date_trunc('hour', time_utc) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (date_trunc('second', shipped_at) > time_utc + INTERVAL 1 HOUR) AS late
FROM log WHERE time_utc IS NOT NULL GROUP BY 1, 2
"""


def stream_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of distinct hosts per date."""
    return replay(read_line_feed(spark, data_dir), streaming.DailyUniqueHosts).read()


STREAM_DAILY_UNIQUE_HOSTS_SQL = f"""{PARSED_FEED_SQL}
SELECT time::DATE AS log_date, count(DISTINCT host) AS unique_hosts FROM log WHERE time IS NOT NULL GROUP BY log_date
"""


def stream_top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 20 endpoints by 404 count."""
    return replay(
        read_line_feed(spark, data_dir), streaming.TopNotFoundEndpoints
    ).read()


STREAM_TOP_NOT_FOUND_ENDPOINTS_SQL = PARSED_FEED_SQL + ranking_sql(
    "endpoint", 20, "log WHERE status = 404"
)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by host across all servers."""
    return replay(read_line_feed(spark, data_dir), streaming.HostSessions).read()


STREAM_HOST_SESSIONS_SQL = f"""{PARSED_FEED_SQL},
marked AS (
    SELECT *, time_utc > lag(time_utc) OVER (PARTITION BY host ORDER BY time_utc) + INTERVAL 30 MINUTE AS opens
    FROM log WHERE host <> '' AND time_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY time_utc) AS session_no FROM marked
)
SELECT host, min(time_utc) AS start_time, max(time_utc) AS end_time, count(*) AS requests,
       sum(content_size)::BIGINT AS bytes
FROM numbered GROUP BY host, session_no
"""


def stream_not_found_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for hosts with at least five 404s in a ten-minute sliding window."""
    return replay(read_line_feed(spark, data_dir), streaming.NotFoundBursts).read()


STREAM_NOT_FOUND_BURSTS_SQL = f"""{PARSED_FEED_SQL},
placed AS (
    SELECT host, time_utc, time_bucket(INTERVAL 5 MINUTE, time_utc) - to_minutes(unnest([0, 5])) AS window_start
    FROM log WHERE status = 404 AND host <> '' AND time_utc IS NOT NULL
)
SELECT host, window_start, count(*) AS not_found, min(time_utc) AS first_time, max(time_utc) AS last_time
FROM placed GROUP BY host, window_start HAVING not_found >= 5
"""
