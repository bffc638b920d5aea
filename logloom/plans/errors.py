"""Reports on HTTP errors, mainly 404s."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import (
    PARSED_LINES_SQL,
    read_archive,
    read_not_found_requests,
    read_clean_requests,
    ranking_sql,
)
from logloom.sources import cached, materialize


def non_200_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived requests with a status other than 200."""
    return ops.non_200_requests(read_archive(spark, data_dir))


NON_200_REQUESTS_SQL = "SELECT * FROM request_archive WHERE status <> 200"


def not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived requests with status 404."""
    return ops.not_found_requests(read_archive(spark, data_dir))


NOT_FOUND_REQUESTS_SQL = "SELECT * FROM request_archive WHERE status = 404"


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 endpoints with the most non-200 responses in the raw lines."""
    return ops.top_error_endpoints(read_clean_requests(spark, data_dir))


TOP_ERROR_ENDPOINTS_SQL = PARSED_LINES_SQL + ranking_sql(
    "endpoint", 20, "log WHERE status <> 200"
)


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 endpoints with the most 404s in the raw lines."""
    return ops.top_not_found_endpoints(read_not_found_requests(spark, data_dir))


TOP_NOT_FOUND_ENDPOINTS_SQL = PARSED_LINES_SQL + ranking_sql(
    "endpoint", 20, "log WHERE status = 404"
)


def not_found_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s in the raw lines."""
    return ops.not_found_total(read_not_found_requests(spark, data_dir))


NOT_FOUND_TOTAL_SQL = (
    f"{PARSED_LINES_SQL} SELECT count(*) AS n_not_found FROM log WHERE status = 404"
)


def not_found_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s in the raw lines by day of the month."""
    return ops.not_found_by_day(read_not_found_requests(spark, data_dir))


NOT_FOUND_BY_DAY_SQL = f"""{PARSED_LINES_SQL}
SELECT day(time)::INT AS day, count(*) AS count FROM log WHERE status = 404 GROUP BY 1
"""


def not_found_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s in the raw lines by hour of the day."""
    return ops.not_found_by_hour(read_not_found_requests(spark, data_dir))


NOT_FOUND_BY_HOUR_SQL = f"""{PARSED_LINES_SQL}
SELECT hour(time)::INT AS hour, count(*) AS count FROM log WHERE status = 404 GROUP BY 1
"""


def not_found_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 404 counts by endpoint, day and hour. The 404s are cached so they are parsed only once."""
    with cached(
        ops.not_found_requests(read_not_found_requests(spark, data_dir))
    ) as not_found_df:
        reports = {
            "endpoint": ops.top_not_found_endpoints(not_found_df),
            "day": ops.not_found_by_day(not_found_df),
            "hour": ops.not_found_by_hour(not_found_df),
        }
        return materialize(ops.stack_reports(reports), "not-found")


NOT_FOUND_OVERVIEW_SQL = f"""
SELECT 'endpoint' AS report, endpoint AS label, count::DOUBLE AS amount FROM ({TOP_NOT_FOUND_ENDPOINTS_SQL})
UNION ALL SELECT 'day', coalesce(day::VARCHAR, 'unknown'), count FROM ({NOT_FOUND_BY_DAY_SQL})
UNION ALL SELECT 'hour', coalesce(hour::VARCHAR, 'unknown'), count FROM ({NOT_FOUND_BY_HOUR_SQL})
"""


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error counts and rates per endpoint."""
    return ops.endpoint_error_rates(read_archive(spark, data_dir))


ENDPOINT_ERROR_RATES_SQL = """
SELECT endpoint, count(*) AS requests, count(*) FILTER (status <> 200) AS non_200,
       count(*) FILTER (status = 404) AS not_found, count(*) FILTER (status // 100 = 5) AS server_errors,
       non_200 / requests AS non_200_share, avg((status // 100 IN (4, 5))::INT) AS failure_share
FROM request_archive GROUP BY endpoint
"""


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 hosts with the most 404s."""
    return ops.top_not_found_hosts(read_archive(spark, data_dir))


TOP_NOT_FOUND_HOSTS_SQL = """
SELECT (row_number() OVER (ORDER BY not_found DESC, host))::INT AS rank, * FROM (
    SELECT host, count(*) FILTER (status = 404) AS not_found,
           count(DISTINCT endpoint) FILTER (status = 404) AS missing_endpoints, count(*) AS requests
    FROM request_archive GROUP BY host HAVING not_found > 0
) QUALIFY rank <= 20
"""


def broken_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that have returned 404s since their last successful response."""
    return ops.broken_endpoints(read_archive(spark, data_dir))


BROKEN_ENDPOINTS_SQL = """
SELECT endpoint, last_ok, min(time) AS broken_since, count(*) AS not_found, count(DISTINCT host) AS unique_hosts
FROM (SELECT *, max(time) FILTER (status IN (200, 304)) OVER (PARTITION BY endpoint) AS last_ok FROM request_archive)
WHERE endpoint <> '' AND status = 404 AND time > last_ok GROUP BY endpoint, last_ok
"""


def not_found_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in hourly 404 counts, using the preceding week as a rolling baseline."""
    return ops.not_found_spikes(read_archive(spark, data_dir))


NOT_FOUND_SPIKES_SQL = """
WITH busy AS (
    SELECT date_trunc('hour', time) AS hour_start, count(*) FILTER (status = 404) AS n FROM request_archive GROUP BY 1
), every_hour AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM busy
), counts AS (
    SELECT hour_start, coalesce(n, 0) AS not_found FROM every_hour LEFT JOIN busy USING (hour_start)
)
SELECT *, avg(not_found) OVER week AS baseline_mean, stddev_samp(not_found) OVER week AS baseline_std,
       not_found > baseline_mean + 3 * baseline_std AS is_spike
FROM counts WINDOW week AS (ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY not_found > 0 AND count(*) OVER week = 168
"""


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours into incidents when each has at least three 5xx errors and a 5xx rate of 5% or more."""
    return ops.server_error_incidents(read_archive(spark, data_dir))


SERVER_ERROR_INCIDENTS_SQL = """
WITH failing AS (
    SELECT date_trunc('hour', time) AS hour, count(*) AS n, count(*) FILTER (status // 100 = 5) AS errors
    FROM request_archive WHERE time IS NOT NULL GROUP BY 1 HAVING errors >= 3 AND errors * 20 >= n
), runs AS (
    SELECT *, max(hour) FILTER (hour - INTERVAL 1 HOUR NOT IN (SELECT hour FROM failing))
              OVER (ORDER BY hour) AS start_time
    FROM failing
)
SELECT start_time, max(hour) + INTERVAL 1 HOUR AS end_time, sum(n)::BIGINT AS requests,
       sum(errors)::BIGINT AS server_errors, max(errors / n) AS worst_share
FROM runs GROUP BY start_time
"""


def not_found_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a redirect for each mistyped path, based on edit distance."""
    return ops.not_found_suggestions(read_archive(spark, data_dir))


# DuckDB's levenshtein counts bytes, so multibyte characters in each pair are first mapped to single-byte ones.
NOT_FOUND_SUGGESTIONS_SQL = """
WITH paths AS (
    SELECT split_part(endpoint, '?', 1) AS path, count(*) FILTER (status = 200) AS successes,
           count(*) FILTER (status = 404) AS not_found
    FROM request_archive WHERE path <> '' GROUP BY path
), missing AS (
    SELECT path, not_found FROM paths WHERE successes = 0 AND not_found > 0
), pairs AS (
    SELECT m.path, w.path AS suggestion, w.successes, m.path || w.path AS joined
    FROM missing AS m JOIN paths AS w ON w.successes > 0 AND abs(length(m.path) - length(w.path)) <= 2
), spelt AS (
    SELECT *, CASE WHEN strlen(joined) > length(joined)
                   THEN array_to_string(list_sort(list_distinct(string_split(joined, ''))), '') END AS wide,
           (SELECT string_agg(chr(code::INT), '' ORDER BY code) FROM range(1, 128) AS codes(code)) AS narrow
    FROM pairs
), closest AS (
    SELECT path, suggestion,
           (CASE WHEN wide IS NULL THEN levenshtein(path, suggestion)
                 ELSE levenshtein(translate(path, wide, narrow), translate(suggestion, wide, narrow))
            END)::INT AS distance
    FROM spelt WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY distance, successes DESC, suggestion) = 1
)
SELECT * FROM missing LEFT JOIN closest USING (path)
"""


def not_found_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components, linking those that probe the same rare 404 endpoints."""
    return ops.not_found_host_groups(read_archive(spark, data_dir))


NOT_FOUND_HOST_GROUPS_SQL = """
WITH RECURSIVE rare AS (
    SELECT host, endpoint FROM request_archive WHERE status = 404 AND host <> '' AND endpoint <> ''
    GROUP BY host, endpoint QUALIFY count(*) OVER (PARTITION BY endpoint) BETWEEN 2 AND 10
), links AS (
    SELECT DISTINCT a.host, b.host AS other FROM rare AS a JOIN rare AS b USING (endpoint)
), reach AS (
    SELECT * FROM links
    UNION SELECT reach.host, links.other FROM reach JOIN links ON reach.other = links.host
)
SELECT host, min(other) AS group_host, count(*) AS group_size FROM reach GROUP BY host
"""
