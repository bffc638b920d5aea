"""Error reports for unsuccessful requests, with a focus on 404s."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number, sqrt, when

from logloom.functions.requests import (
    has_time,
    is_http_error,
    is_non_200,
    is_not_found,
    is_successful,
    is_server_error,
    non_200_count,
    not_found_count,
    request_count,
    sum_columns,
    unique_host_count,
)
from logloom.functions.times import HOUR, period_number, period_start
from logloom.operators.calendar import with_day, with_hour
from logloom.operators.ranking import count_by, first_rows, most_frequent
from logloom.operators.skew import join_lookup, with_trailing_sums


def non_200_requests(log: DataFrame) -> DataFrame:
    """Return requests with a non-200 status, including redirects and cache hits."""
    return log.filter(is_non_200())


def not_found_requests(log: DataFrame) -> DataFrame:
    """Return requests with status 404."""
    return log.filter(is_not_found())


def top_error_endpoints(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` endpoints with the most non-200 responses."""
    return most_frequent(non_200_requests(log), "endpoint", k)


def top_not_found_endpoints(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` endpoints with the most 404s."""
    return most_frequent(not_found_requests(log), "endpoint", k)


def not_found_total(log: DataFrame) -> DataFrame:
    """Return the total 404 count as a single row with the column ``n_not_found``."""
    return not_found_requests(log).agg(F.count("*").alias("n_not_found"))


def not_found_by_day(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Return the ``count`` of 404s per ``day``."""
    return count_by(with_day(not_found_requests(log), grain), "day")


def not_found_by_hour(log: DataFrame) -> DataFrame:
    """Return the ``count`` of 404s per ``hour`` of the day, summed across all days."""
    return count_by(with_hour(not_found_requests(log)), "hour")


def endpoint_error_rates(log: DataFrame) -> DataFrame:
    """Compute error counts and rates per endpoint, to distinguish failing endpoints from high-traffic ones."""
    return log.groupBy("endpoint").agg(
        request_count(),
        non_200_count(),
        not_found_count(),
        count_if(is_server_error()).alias("server_errors"),
        (non_200_count() / request_count()).alias("non_200_share"),
        (count_if(is_http_error()) / request_count()).alias("failure_share"),
    )


def top_not_found_hosts(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` hosts with the most 404s, with counts of distinct missing endpoints and total requests."""
    per_host = (
        log.groupBy("host", when(is_not_found(), col("endpoint")).alias("missing"))
        .agg(not_found_count(), request_count())
        .groupBy("host")
        .agg(
            *sum_columns("not_found"),
            F.count("missing").alias("missing_endpoints"),
            *sum_columns("requests"),
        )
    )
    return first_rows(
        per_host.filter(col("not_found") > 0), k, [desc("not_found"), "host"]
    )


def broken_endpoints(log: DataFrame) -> DataFrame:
    """Find previously working endpoints that have returned 404s since their last successful response."""
    timestamped = log.filter(has_time() & (col("endpoint") != ""))
    last_success = (
        timestamped.filter(is_successful())
        .groupBy("endpoint")
        .agg(F.max("time").alias("last_ok"))
    )
    return (
        join_lookup(not_found_requests(timestamped), last_success, "endpoint")
        .filter(col("time") > col("last_ok"))
        .groupBy("endpoint", "last_ok")
        .agg(
            F.min("time").alias("broken_since"),
            F.count("*").alias("not_found"),
            unique_host_count(),
        )
    )


def not_found_spikes(
    log: DataFrame, baseline_hours: int = 168, z_threshold: float = 3.0
) -> DataFrame:
    """Return each hour with 404s and a full trailing baseline, flagging those whose z-score exceeds ``z_threshold``.

    Hours without 404s count as zeros in the baseline. They do not affect its sum or sum of squares,
    so no gap filling is needed.
    """
    n, count = baseline_hours, col("not_found")
    hourly = (
        log.filter(has_time())
        .groupBy(period_number("time", HOUR).alias("hour"))
        .agg(not_found_count())
    )
    # The unpartitioned window is safe: there is only one row per calendar hour.
    hourly = hourly.withColumn(
        "first_hour", F.min("hour").over(Window.partitionBy())
    ).filter(count > 0)

    # Decimal arithmetic keeps the variance exact, so a constant baseline has a standard deviation of exactly zero.
    count_dec = count.cast("decimal(15, 0)")
    rolling_sums = with_trailing_sums(
        hourly,
        [],
        "hour",
        n + 1,
        {"total": count_dec, "squares": count_dec * count_dec},
    )
    total = col("total") - count_dec
    sum_squares = col("squares") - count_dec * count_dec
    mean = total.cast("double") / n
    stddev = sqrt((n * sum_squares - total * total).cast("double") / (n * (n - 1)))
    return rolling_sums.filter(col("hour") >= col("first_hour") + n).select(
        period_start("hour", HOUR).alias("hour_start"),
        count,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_std"),
        (count > mean + z_threshold * stddev).alias("is_spike"),
    )


def server_error_incidents(
    log: DataFrame,
    period: timedelta = HOUR,
    min_error_rate: float = 0.05,
    min_errors: int = 3,
) -> DataFrame:
    """Detect user-facing outages: runs of consecutive periods that meet the 5xx count and rate thresholds.

    ``end_time`` is the end of the run's last period. Only the failing periods are sorted.
    """
    errors = col("server_errors")
    requests = col("requests")
    failing_periods = (
        log.filter(has_time())
        .groupBy(period_number("time", period).alias("period"))
        .agg(request_count(), count_if(is_server_error()).alias("server_errors"))
        .filter((errors >= min_errors) & (errors / requests >= min_error_rate))
    )
    return (
        failing_periods.withColumn(
            "run", col("period") - row_number().over(Window.orderBy("period"))
        )
        .groupBy("run")
        .agg(
            period_start(F.min("period"), period).alias("start_time"),
            period_start(F.max("period") + 1, period).alias("end_time"),
            *sum_columns("requests", "server_errors"),
            F.max(errors / requests).alias("worst_share"),
        )
        .drop("run")
    )
