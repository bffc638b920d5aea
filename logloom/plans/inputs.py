"""Input readers for the named queries, and DuckDB SQL equivalents of the line parsing rules."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.requests import NOT_FOUND
from logloom.operators import clean_access_log, lines_that_mention
from logloom.sources import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def read_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines and clean them on the fly."""
    return clean_access_log(raw_lines(spark, data_dir))


def read_not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_clean_requests``, but filter out lines that cannot be 404s before parsing."""
    return clean_access_log(lines_that_mention(raw_lines(spark, data_dir), NOT_FOUND))


def read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parsed_requests")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_archive")


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_feed")


def _sql_pattern(pattern: str) -> str:
    # DuckDB's \s does not match the vertical tab.
    return (
        "'" + pattern.replace(r"\s", "[[:space:]]").replace(r"\S", "[^[:space:]]") + "'"
    )


# Plain versions of the field regexes, as SQL string literals.
HOST_PATTERN_SQL = _sql_pattern(r"^(\S+\.\S{2,})\s")
CLIENT_PATTERN_SQL = _sql_pattern(r"^(\S+)\s")
TIMESTAMP_PATTERN_SQL = _sql_pattern(
    r"\[(\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]"
)
REQUEST_PATTERN_SQL = _sql_pattern(r'\]\s"(\S+)\s(\S+)(?:\s+(\S*))?"(?:\s|$)')
STATUS_PATTERN_SQL = _sql_pattern(r'"\s(\d{3})\s')
SIZE_PATTERN_SQL = _sql_pattern(r'"\s\d{3}\s(\d+)(?:\s|$)')

CLOCKS_SQL = r"""
    CASE WHEN regexp_full_match(timestamp, '\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} [+-]\d{4}')
          AND timestamp[8:11] <> '0000'
         THEN try_strptime(timestamp[1:20], '%d/%b/%Y:%H:%M:%S') END AS time,
    CASE WHEN time IS NOT NULL AND timestamp[25] < '6' AND timestamp[23:26] <= '1800'
         THEN (timestamp[22] || '1')::INT * (60 * timestamp[23:24]::INT + timestamp[25:26]::INT) END AS offset_minutes,
    time - to_minutes(offset_minutes) AS time_utc
"""


def parsing_ctes_sql(source: str) -> str:
    """Build a WITH clause defining the CTEs ``parsed`` (all lines of ``source``) and ``log`` (its clean requests)."""
    return f"""
WITH fields AS (
    SELECT *,
        TRY_CAST(regexp_extract(value, {STATUS_PATTERN_SQL}, 1) AS INT) AS status,
        TRY_CAST(regexp_extract(value, {SIZE_PATTERN_SQL}, 1) AS BIGINT) AS content_size,
        regexp_extract(value, {HOST_PATTERN_SQL}, 1) AS host,
        regexp_extract(value, {TIMESTAMP_PATTERN_SQL}, 1) AS timestamp,
        regexp_extract(value, {REQUEST_PATTERN_SQL}, 1) AS method,
        regexp_extract(value, {REQUEST_PATTERN_SQL}, 2) AS endpoint,
        regexp_extract(value, {REQUEST_PATTERN_SQL}, 3) AS protocol
    FROM {source}
), parsed AS (
    SELECT *, {CLOCKS_SQL} FROM fields
), log AS (
    SELECT * REPLACE (coalesce(content_size, 0) AS content_size) FROM parsed WHERE status IS NOT NULL
)"""


PARSED_LINES_SQL = parsing_ctes_sql("access_lines")
PARSED_FEED_SQL = parsing_ctes_sql(
    "(SELECT *, count(*) AS copies FROM line_feed GROUP BY ALL)"
)

CLEAN_COLUMNS_SQL = "status, content_size, host, method, endpoint, protocol, time"


def ranking_sql(key: str, k: int, source: str = "log") -> str:
    """Build a query that ranks the ``k`` most frequent values of ``key`` in ``source``."""
    return f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, {key}))::INT AS rank, {key}, count(*) AS count
FROM {source} GROUP BY {key} QUALIFY rank <= {k}"""
