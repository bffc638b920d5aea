"""Data quality checks on raw lines, parsed rows and the line feed."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import (
    CLIENT_PATTERN_SQL,
    HOST_PATTERN_SQL,
    PARSED_FEED_SQL,
    PARSED_LINES_SQL,
    REQUEST_PATTERN_SQL,
    SIZE_PATTERN_SQL,
    STATUS_PATTERN_SQL,
    TIMESTAMP_PATTERN_SQL,
    read_line_feed,
    read_parsed_requests,
    raw_lines,
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of the raw lines table."""
    return ops.table_shape(raw_lines(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 2 AS n_columns, 'log_name,value' AS column_names FROM access_lines"


def null_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose ``value`` is null."""
    return ops.null_lines(raw_lines(spark, data_dir))


NULL_LINES_SQL = "SELECT * FROM access_lines WHERE value IS NULL"


def lines_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines without a status code."""
    return ops.lines_missing_status(raw_lines(spark, data_dir))


LINES_MISSING_STATUS_SQL = (
    f"SELECT * FROM access_lines WHERE NOT regexp_matches(value, {STATUS_PATTERN_SQL})"
)


def lines_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines without a numeric response size."""
    return ops.lines_missing_size(raw_lines(spark, data_dir))


LINES_MISSING_SIZE_SQL = (
    f"SELECT * FROM access_lines WHERE NOT regexp_matches(value, {SIZE_PATTERN_SQL})"
)


def inspect_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected during cleaning, with any fields that can still be parsed."""
    return ops.inspect_rejects(raw_lines(spark, data_dir))


INSPECT_REJECTS_SQL = f"""{PARSED_LINES_SQL}
SELECT log_name, value, host, timestamp, method, endpoint, protocol
FROM parsed WHERE status IS NULL AND value IS NOT NULL
"""


def line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each defect type in the raw lines, with line and log counts and an example."""
    return ops.line_defects(raw_lines(spark, data_dir))


LINE_DEFECTS_SQL = rf"""{PARSED_LINES_SQL},
found AS (
    SELECT *, unnest(CASE
        WHEN value IS NULL THEN ['null line']
        WHEN regexp_full_match(value, '[[:space:]]*') THEN ['empty line']
        WHEN status IS NULL THEN ['no status']
        ELSE [if(len(regexp_extract_all(value, ' \[\d\d/[A-Za-z]{{3}}/')) > 1, 'lines run together', NULL),
              if(host = '', 'no host', NULL), if(method = '', 'no request', NULL),
              if(content_size IS NULL, 'no size', NULL),
              CASE WHEN timestamp = '' THEN 'no time' WHEN time IS NULL THEN 'impossible time'
                   WHEN time_utc IS NULL THEN 'impossible offset' END] END) AS defect
    FROM parsed
)
SELECT defect, status IS NULL AS is_dropped, count(*) AS n_lines, count(DISTINCT log_name) AS n_logs,
       min(value) AS example
FROM found WHERE defect IS NOT NULL GROUP BY 1, 2
"""


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched lines for each field regex."""
    return ops.pattern_coverage(raw_lines(spark, data_dir))


PATTERN_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS pattern, count(*) FILTER (regexp_matches(value, {pattern})) AS matched,
               count(*) FILTER (NOT regexp_matches(value, {pattern})) AS unmatched FROM access_lines"""
    for name, pattern in {
        "host": HOST_PATTERN_SQL,
        "timestamp": TIMESTAMP_PATTERN_SQL,
        "request": REQUEST_PATTERN_SQL,
        "status": STATUS_PATTERN_SQL,
        "content_size": SIZE_PATTERN_SQL,
    }.items()
)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per field after each stage: parsing, dropping rows without a status and filling null sizes."""
    return ops.missing_value_audit(ops.parse_access_log(raw_lines(spark, data_dir)))


MISSING_VALUE_AUDIT_SQL = f"""{PARSED_LINES_SQL},
seven AS (SELECT status, content_size, host, timestamp, method, endpoint, protocol FROM parsed),
dropped AS (SELECT * FROM seven WHERE status IS NOT NULL),
filled AS (SELECT * REPLACE (coalesce(content_size, 0) AS content_size) FROM dropped)
SELECT 'parsed' AS stage, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM seven
UNION ALL SELECT 'dropped', count(*), count(*) - count(COLUMNS(*)) FROM dropped
UNION ALL SELECT 'filled', count(*), count(*) - count(COLUMNS(*)) FROM filled
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage from raw to clean, per log and in total."""
    return ops.stage_counts(raw_lines(spark, data_dir), by="log_name").drop(
        "rows_with_nulls"
    )


STAGE_COUNTS_SQL = f"""{PARSED_LINES_SQL}
SELECT log_name, count(*) AS raw_rows, count(*) - count(value) AS null_lines,
       count(*) - count(status) AS missing_status, count(*) - count(content_size) AS missing_size,
       count(status) AS clean_rows
FROM parsed GROUP BY ROLLUP (log_name)
"""


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows with a null in any field."""
    return ops.rows_with_nulls(read_parsed_requests(spark, data_dir))


ROWS_WITH_NULLS_SQL = """
SELECT * FROM parsed_requests EXCEPT ALL SELECT * FROM parsed_requests WHERE COLUMNS(*) IS NOT NULL
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each parsed column."""
    return ops.null_counts(read_parsed_requests(spark, data_dir))


NULL_COUNTS_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM parsed_requests"


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty strings in each parsed string column."""
    return ops.blank_counts(read_parsed_requests(spark, data_dir))


BLANK_COUNTS_SQL = """
SELECT count(CASE WHEN COLUMNS(* EXCLUDE (status, content_size)) = '' THEN 1 END) FROM parsed_requests
"""


def null_and_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings, returning one row per parsed column."""
    return ops.null_and_blank_counts(read_parsed_requests(spark, data_dir))


NULL_AND_BLANK_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER ({name}::VARCHAR = '') AS n_blank FROM parsed_requests"""
    for name in (
        "status",
        "content_size",
        "host",
        "timestamp",
        "method",
        "endpoint",
        "protocol",
    )
)


def blank_host_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down requests with an empty parsed host by their raw client field."""
    return ops.blank_host_breakdown(raw_lines(spark, data_dir))


BLANK_HOST_BREAKDOWN_SQL = f"""{PARSED_LINES_SQL}
SELECT regexp_extract(value, {CLIENT_PATTERN_SQL}, 1) AS client,
       count(*) AS requests, count(*) FILTER (status = 404) AS not_found
FROM log WHERE host = '' GROUP BY client
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw lines with their occurrence counts."""
    return ops.repeated_lines(raw_lines(spark, data_dir))


REPEATED_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT log_name) AS n_logs, min(log_name) AS first_log
FROM access_lines WHERE value IS NOT NULL GROUP BY value HAVING copies > 1
"""


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive requests in each log."""
    return ops.logging_gaps(raw_lines(spark, data_dir))


LOGGING_GAPS_SQL = f"""{PARSED_LINES_SQL},
neighbours AS (
    SELECT log_name, lag(time_utc) OVER (PARTITION BY log_name ORDER BY time_utc) AS gap_start, time_utc AS gap_end
    FROM log WHERE time_utc IS NOT NULL
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM neighbours WHERE gap_seconds > 3600
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line delivery counts and delays per server."""
    return ops.feed_lateness(read_line_feed(spark, data_dir))


FEED_LATENESS_SQL = f"""{PARSED_FEED_SQL},
delays AS (SELECT server, copies, date_diff('second', time_utc, date_trunc('second', shipped_at)) AS delay FROM parsed)
SELECT server, sum(copies)::BIGINT AS deliveries, count(*) AS n_lines, count(*) - count(delay) AS untimed,
       count(*) FILTER (delay > 3600) AS late,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay, max(delay) AS max_delay
FROM delays GROUP BY server
"""


def sample_lines_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 15 raw lines per status code, treating rejected lines as a separate group."""
    return ops.sample_lines_by_status(raw_lines(spark, data_dir))
