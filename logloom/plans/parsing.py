"""Queries for the individual parsing and cleaning steps and for the full pipeline."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom import functions
from logloom import operators as ops
from logloom.functions.times import MONTHS
from logloom.plans.inputs import (
    CLEAN_COLUMNS_SQL,
    CLIENT_PATTERN_SQL,
    CLOCKS_SQL,
    PARSED_LINES_SQL,
    read_parsed_requests,
    raw_lines,
)


def line_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's host, along with its unvalidated first token as ``client``."""
    client = functions.extract_host("value", "any").alias("client")
    return raw_lines(spark, data_dir).select(functions.extract_host("value"), client)


LINE_HOSTS_SQL = f"{PARSED_LINES_SQL} SELECT host, regexp_extract(value, {CLIENT_PATTERN_SQL}, 1) AS client FROM parsed"


def line_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's timestamp string."""
    return raw_lines(spark, data_dir).select(functions.extract_timestamp("value"))


LINE_TIMESTAMPS_SQL = f"{PARSED_LINES_SQL} SELECT timestamp FROM parsed"


def line_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's method, endpoint and protocol."""
    return raw_lines(spark, data_dir).select(*functions.extract_request("value"))


LINE_REQUESTS_SQL = f"{PARSED_LINES_SQL} SELECT method, endpoint, protocol FROM parsed"


def line_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's status code."""
    return raw_lines(spark, data_dir).select(functions.extract_status("value"))


LINE_STATUSES_SQL = f"{PARSED_LINES_SQL} SELECT status FROM parsed"


def line_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's response size."""
    return raw_lines(spark, data_dir).select(functions.extract_content_size("value"))


LINE_SIZES_SQL = f"{PARSED_LINES_SQL} SELECT content_size FROM parsed"


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into its seven fields."""
    return ops.parse_access_log(raw_lines(spark, data_dir))


PARSE_ACCESS_LOG_SQL = f"""{PARSED_LINES_SQL}
SELECT status, content_size, host, timestamp, method, endpoint, protocol FROM parsed
"""


def drop_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed rows with a null status."""
    return ops.drop_missing_status(read_parsed_requests(spark, data_dir))


DROP_MISSING_STATUS_SQL = "SELECT * FROM parsed_requests WHERE status IS NOT NULL"


def fill_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null response sizes in the parsed rows with 0."""
    return ops.fill_missing_size(read_parsed_requests(spark, data_dir))


FILL_MISSING_SIZE_SQL = (
    "SELECT * REPLACE (coalesce(content_size, 0) AS content_size) FROM parsed_requests"
)


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each parsed row's timestamp string with a local (wall-clock) timestamp."""
    return ops.parse_log_time(read_parsed_requests(spark, data_dir))


PARSE_LOG_TIME_SQL = (
    f"SELECT {CLEAN_COLUMNS_SQL} FROM (SELECT *, {CLOCKS_SQL} FROM parsed_requests)"
)


def parse_log_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each parsed row's local time, UTC offset and UTC time."""
    return ops.with_both_clocks(
        read_parsed_requests(spark, data_dir).select("host", "endpoint", "timestamp")
    )


PARSE_LOG_TIME_UTC_SQL = (
    f"SELECT host, endpoint, timestamp, {CLOCKS_SQL} FROM parsed_requests"
)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps with a Python UDF, as an example of deriving a column with custom code."""
    return ops.derive_column(
        read_parsed_requests(spark, data_dir),
        _make_iso_time_parser(),
        "timestamp",
        "time",
        "timestamp_ntz",
    )


def _make_iso_time_parser() -> Callable[[str | None], str | None]:
    # Closures are serialized by value, so executors don't need this package installed.
    pattern = re.compile(
        r"(\d\d)/(\w{3})/(?!0000)(\d{4}):(\d\d:\d\d:\d\d) [+-]\d{4}", re.ASCII
    )
    months = MONTHS

    def parse_timestamp(text: str | None) -> str | None:
        match = pattern.fullmatch(text or "")
        if match is None or match[2] not in months:
            return None
        day, month, year, time_of_day = match.groups()
        return f"{year}-{months.index(month) + 1:02d}-{day} {time_of_day}"

    return parse_timestamp


DERIVE_COLUMN_SQL = PARSE_LOG_TIME_SQL


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean request table after checking for remaining nulls and for lost or duplicated rows."""
    lines = raw_lines(spark, data_dir)
    ops.verify_cleaning(lines, ops.clean_access_log)
    return ops.clean_access_log(lines)


CLEAN_ACCESS_LOG_SQL = f"{PARSED_LINES_SQL} SELECT {CLEAN_COLUMNS_SQL} FROM log"
