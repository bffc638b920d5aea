"""Behavioural features derived from each host's requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, hour, lit, log1p, substring_index, when

from logloom.functions.columns import ColumnOrName
from logloom.functions.requests import (
    NOT_MODIFIED,
    has_host,
    is_not_found,
    is_server_error,
    path,
)
from logloom.functions.times import MINUTE, period_number
from logloom.operators.skew import sums_and_distinct_counts

# Static asset types that a browser fetches automatically when rendering a page.
ASSET_TYPES = (
    "css",
    "js",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "png",
    "svg",
    "webp",
    "woff",
    "woff2",
)


def request_flags() -> dict[str, Column]:
    """Return the per-request boolean features used to distinguish types of visitor."""
    return {
        "assets": substring_index(path(), ".", -1).isin(*ASSET_TYPES),
        "queries": col("endpoint").contains("?"),
        "robots_txt": path() == "/robots.txt",
        "heads": col("method") == "HEAD",
        "other_methods": ~col("method").isin("GET", "HEAD"),
        "cache_hits": col("status") == NOT_MODIFIED,
        "refusals": col("status").isin(400, 401, 403),
        "not_found": is_not_found(),
        "server_errors": is_server_error(),
        "at_night": hour("time") < 6,
    }


def aggregate_behaviour(log: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate known hosts' requests by ``keys``: count, mean size, endpoints, active minutes and flag counts."""
    indicators = {
        name: when(flag, 1).otherwise(0) for name, flag in request_flags().items()
    }
    sum_exprs = {
        "requests": lit(1),
        "size": col("content_size").cast("double"),
        **indicators,
    }
    distinct_exprs = {
        "endpoints": col("endpoint"),
        "minutes": period_number("time", MINUTE),
    }
    counts = sums_and_distinct_counts(
        log.filter(has_host()), keys, sum_exprs, distinct_exprs
    )
    return counts.withColumn("mean_size", col("size") / col("requests")).drop("size")


def log_scale(value: Column) -> Column:
    """Apply ``log1p`` to values spanning many orders of magnitude, clamping negatives to zero."""
    return log1p(greatest(value, lit(0)))


def log_scaled_request_rate() -> Column:
    """Return the log-scaled number of requests per active minute."""
    return log_scale(col("requests") / greatest("minutes", lit(1)))
