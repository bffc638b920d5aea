"""Predicates, derived columns and aggregates on clean requests, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, substring_index

OK = 200
NOT_MODIFIED = 304
NOT_FOUND = 404


def is_not_found() -> Column:
    return col("status") == NOT_FOUND


def is_non_200() -> Column:
    """Match any status other than 200, including redirects and cache hits."""
    return col("status") != OK


def is_successful() -> Column:
    """Match requests served by the server (200) or from the client's cache (304)."""
    return col("status").isin(OK, NOT_MODIFIED)


def is_http_error() -> Column:
    return col("status").between(400, 599)


def is_server_error() -> Column:
    return col("status").between(500, 599)


def has_time() -> Column:
    return col("time").isNotNull()


def has_host() -> Column:
    """Match non-empty hosts. The empty host conflates many visitors, so per-visitor analyses exclude it."""
    return col("host") != ""


def log_date() -> Column:
    return col("time").cast("date").alias("log_date")


def path() -> Column:
    """Return the endpoint without its query string."""
    return substring_index("endpoint", "?", 1).alias("path")


def request_count() -> Column:
    return count("*").alias("requests")


def byte_total() -> Column:
    return F.sum("content_size").alias("bytes")


def not_found_count() -> Column:
    return count_if(is_not_found()).alias("not_found")


def non_200_count() -> Column:
    return count_if(is_non_200()).alias("non_200")


def unique_host_count() -> Column:
    return count_distinct("host").alias("unique_hosts")


def sum_columns(*names: str) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]
