"""Traffic reports by endpoint, time and HTTP status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hour,
    lit,
    ln,
    row_number,
    sequence,
    size,
    split,
    trunc,
    weekday,
    when,
)

from logloom.functions.requests import (
    byte_total,
    has_time,
    is_non_200,
    is_not_found,
    log_date,
    not_found_count,
    path,
    request_count,
    sum_columns,
    unique_host_count,
)
from logloom.operators.ranking import count_by, first_rows, most_frequent
from logloom.operators.skew import sums_and_distinct_counts


def status_frequency(log: DataFrame) -> DataFrame:
    """Return the request ``count`` per ``status``, sorted by ascending status."""
    return count_by(log, "status")


def with_log_count(counts: DataFrame) -> DataFrame:
    """Add the natural logarithm of ``count``, which makes rare and common values fit on one chart."""
    return counts.withColumn("log_count", ln("count"))


def distinct_status_count(log: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct status codes, ``n_statuses``."""
    return log.agg(count_distinct("status").alias("n_statuses"))


def status_overview(log: DataFrame) -> DataFrame:
    """Compute status counts, their logarithms and the number of distinct statuses in one pass over the log."""
    # The unpartitioned window is small: one row per three-digit status code.
    n_statuses = count("*").over(Window.partitionBy())
    return (
        with_log_count(log.groupBy("status").count())
        .withColumn("n_statuses", n_statuses)
        .orderBy("status")
    )


def top_endpoints(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most requested endpoints, including query strings."""
    return most_frequent(log, "endpoint", k)


def earliest_requests(log: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` requests by time, breaking ties on every other column for a deterministic preview."""
    sort_keys = [
        asc_nulls_last("time"),
        "host",
        "endpoint",
        "method",
        "protocol",
        "status",
        "content_size",
    ]
    return first_rows(log, n, sort_keys, number_as="row_no")


def daily_traffic_summary(log: DataFrame) -> DataFrame:
    """Summarize volume, unique hosts and endpoints, and errors per date. Requests without a time get a null date."""
    error_flags = {
        "non_200": is_non_200().cast("int"),
        "not_found": is_not_found().cast("int"),
    }
    sum_exprs = {"requests": lit(1), "bytes": col("content_size"), **error_flags}
    distinct_exprs = {"unique_hosts": col("host"), "unique_endpoints": col("endpoint")}
    requests_per_host = (col("requests") / col("unique_hosts")).alias(
        "requests_per_host"
    )
    daily_totals = sums_and_distinct_counts(
        log, [log_date()], sum_exprs, distinct_exprs
    )
    return daily_totals.select(
        "log_date",
        "requests",
        *distinct_exprs,
        requests_per_host,
        "bytes",
        *error_flags,
    )


def weekday_hour_status(log: DataFrame) -> DataFrame:
    """Count requests per weekday (1 is Monday), hour and status class."""
    status = col("status")
    return (
        log.filter(has_time())
        .groupBy((weekday("time") + 1).alias("weekday"), hour("time").alias("hour"))
        .agg(
            request_count(),
            *[
                count_if(status.between(100 * n, 100 * n + 99)).alias(f"n_{n}xx")
                for n in (2, 3, 4, 5)
            ],
            count_if(~status.between(200, 599)).alias("n_other"),
            (not_found_count() / request_count()).alias("not_found_share"),
        )
    )


def directory_traffic(log: DataFrame) -> DataFrame:
    """Roll up traffic through the directory tree: '/a/b/c.html' counts towards '/', '/a/' and '/a/b/'.

    Requests are pre-aggregated per host and leaf directory, and only those totals are exploded
    to the ancestor directories.
    """
    slash_count = size(split(path(), "/")) - 1
    leaf_totals = (
        log.filter(col("endpoint").startswith("/"))
        .groupBy(
            call_function("substring_index", path(), lit("/"), slash_count).alias(
                "inner"
            ),
            "host",
        )
        .agg(request_count(), byte_total(), not_found_count())
    )
    depths = sequence(lit(1), size(split("inner", "/")))
    directory = concat(
        call_function("substring_index", col("inner"), lit("/"), col("depth")), lit("/")
    )
    return (
        leaf_totals.withColumn("depth", explode(depths))
        .groupBy(directory.alias("directory"), "depth")
        .agg(
            *sum_columns("requests", "bytes"),
            unique_host_count(),
            *sum_columns("not_found"),
        )
    )


def daily_top_endpoints(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` endpoints per date and their share of that date's requests.

    Each task keeps only its local top ``k`` per date before the shuffle by date.
    """
    counts = log.filter(has_time()).groupBy(log_date(), "endpoint").count()
    rank_window = Window.partitionBy("log_date").orderBy(desc("count"), "endpoint")
    top_k_df = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    daily_totals = counts.groupBy("log_date").agg(F.sum("count").alias("total"))
    share = (col("count") / col("total")).alias("share")
    return top_k_df.join(daily_totals, "log_date").select(
        "log_date", "rank", "endpoint", "count", share
    )


def monthly_endpoint_change(log: DataFrame) -> DataFrame:
    """Compute the month-over-month change in requests per endpoint, for consecutive months that both have traffic."""
    month = col("month_start")
    current = col("requests")
    previous = col("previous_requests")
    counts = (
        log.filter(has_time())
        .groupBy(trunc(log_date(), "month").alias("month_start"), "endpoint")
        .count()
    )

    # Emit each count twice: for its own month, and as the previous value for the next month.
    month_offset = col("age")
    exploded_counts = counts.withColumn("age", explode(lit([0, 1]))).withColumn(
        "month_start", add_months(month, month_offset)
    )
    request_sums = [
        F.sum(col("count") * (1 - month_offset)).alias("requests"),
        F.sum(col("count") * month_offset).alias("previous_requests"),
    ]
    comparable_months = (
        exploded_counts.groupBy("month_start")
        .agg(*request_sums)
        .filter((current > 0) & (previous > 0))
    )
    trend = (
        when(previous == 0, "new")
        .when(current == 0, "gone")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("same")
    )
    return (
        # Safe to broadcast: at most one row per calendar month.
        exploded_counts.join(broadcast(comparable_months), "month_start", "semi")
        .groupBy("month_start", "endpoint")
        .agg(*request_sums)
        .withColumns({"delta": current - previous, "trend": trend})
    )
