"""Host reports: rankings, profiles and exact distinct counts.

Each report first aggregates the log to one row per host and date, endpoint or timestamp, so a proxy
that generates most of the requests causes little skew in later stages.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    trunc,
    when,
)

from logloom.functions.requests import (
    byte_total,
    has_host,
    has_time,
    log_date,
    non_200_count,
    not_found_count,
    request_count,
    sum_columns,
)
from logloom.functions.times import MICROSECOND, MINUTE, period_number, period_start
from logloom.operators.calendar import with_day
from logloom.operators.ranking import count_by, most_frequent
from logloom.operators.skew import with_trailing_sums

# Common second-level public suffixes under country-code TLDs, such as co.uk.
SECOND_LEVEL_SUFFIX_PATTERN = r"(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}"


def top_hosts(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` hosts with the most requests. The blank host is included to surface missing values."""
    return most_frequent(log, "host", k)


def host_at_rank(log: DataFrame, rank: int = 9) -> DataFrame:
    """Return the ``host`` and ``count`` at a 1-based rank, or no rows if there are too few hosts."""
    if rank < 1:
        raise ValueError(f"ranks start at 1, not {rank}")
    return top_hosts(log, rank).filter(col("rank") == rank).drop("rank")


def distinct_host_days(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Return the distinct (``host``, ``day``) pairs."""
    return with_day(log, grain).select("host", "day").distinct()


def daily_unique_hosts(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Return the ``count`` of distinct hosts per ``day``. All blank hosts count as one."""
    return count_by(distinct_host_days(log, grain), "day")


def host_profiles(log: DataFrame) -> DataFrame:
    """Summarize each host's traffic volume, distinct endpoints, active dates, non-200 rate and top endpoint."""
    top_endpoint = F.min(struct(-col("requests"), "endpoint"))["endpoint"]
    usage = (
        log.groupBy("host", "endpoint")
        .agg(request_count(), byte_total(), non_200_count())
        .groupBy("host")
        .agg(
            *sum_columns("requests", "bytes"),
            F.count("*").alias("unique_endpoints"),
            (F.sum("non_200") / F.sum("requests")).alias("non_200_share"),
            top_endpoint.alias("top_endpoint"),
        )
    )
    activity = log.groupBy("host").agg(count_distinct(log_date()).alias("active_dates"))
    return usage.join(activity, "host").select(
        "host",
        "requests",
        "bytes",
        "unique_endpoints",
        "active_dates",
        "non_200_share",
        "top_endpoint",
    )


def new_and_returning_hosts(log: DataFrame) -> DataFrame:
    """Count new and returning hosts per date, along with the cumulative number of distinct hosts."""
    is_new = col("log_date") == F.min("log_date").over(Window.partitionBy("host"))
    per_date = (
        _host_dates(log)
        .withColumn("is_new", is_new)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("unique_hosts"),
            count_if("is_new").alias("new_hosts"),
            count_if(~col("is_new")).alias("returning_hosts"),
        )
    )
    # The unpartitioned window is safe: there is only one row per calendar date.
    return per_date.withColumn(
        "hosts_so_far", F.sum("new_hosts").over(Window.orderBy("log_date"))
    )


def rolling_unique_hosts(
    log: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct host counts over trailing windows of ``window_days``, for each date with traffic.

    Each visit counts its host until it leaves the window or the host's next visit supersedes it. This
    yields one +1 and one -1 event per visit regardless of window size, and the cumulative sum of these
    events by date is the distinct count.
    """
    date, count = col("log_date"), col("count")
    col_names = {days: f"hosts_{days}d" for days in window_days}
    visits = _host_dates(log).withColumn(
        "next_date", lead(date).over(Window.partitionBy("host").orderBy(date))
    )
    cohorts = visits.groupBy(
        date, least("next_date", date_add(date, max(window_days))).alias("until")
    ).count()

    start_event = struct(date, count.alias("change"))
    end_event = struct(
        least("until", date_add(date, "span")).alias("log_date"),
        (-count).alias("change"),
    )
    deltas = [
        F.sum(when(col("span") == days, col("change"))).alias(name)
        for days, name in col_names.items()
    ]
    return (
        cohorts.withColumn("span", explode(lit(list(col_names))))
        .select("span", inline(array(start_event, end_event)))
        .groupBy("log_date")
        .agg(bool_or(col("change") > 0).alias("has_traffic"), *deltas)
        # The unpartitioned window is safe: there is only one row per calendar date.
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("log_date"))
                for name in col_names.values()
            }
        )
        .filter("has_traffic")
        .select("log_date", *col_names.values())
    )


def weekly_host_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention counts and rates for host cohorts by first-seen week. Weeks start on Monday."""
    weeks = (
        log.filter(has_host() & has_time())
        .select("host", trunc(log_date(), "week").alias("week"))
        .distinct()
    )
    return (
        weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("host")))
        .groupBy(
            "first_week",
            (datediff("week", "first_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("hosts"))
        .withColumn(
            "share",
            col("hosts") / F.max("hosts").over(Window.partitionBy("first_week")),
        )
    )


def network_traffic(log: DataFrame) -> DataFrame:
    """Aggregate traffic from known hosts by network, to expose clients that rotate addresses.

    An IPv4 address maps to its /24 subnet, and a hostname to its lowercased parent domain. A hostname
    with only two labels, or directly under a second-level public suffix (``alpha.co.uk``), is its own network.
    """
    host = col("host")
    network = when(
        host.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}\z"),
        concat(substring_index(host, ".", 3), lit(".0/24")),
    ).otherwise(
        regexp_replace(
            lower(host),
            rf"^[^.]*+\.(?=[^.]*+\.)(?!{SECOND_LEVEL_SUFFIX_PATTERN}\z)",
            "",
        )
    )
    per_host = (
        log.filter(has_host())
        .groupBy("host")
        .agg(request_count(), byte_total(), not_found_count())
    )
    return per_host.groupBy(network.alias("network")).agg(
        F.count("*").alias("hosts"),
        *sum_columns("requests", "bytes", "not_found"),
        (F.max("requests") / F.sum("requests")).alias("top_host_share"),
    )


def host_peak_rate(log: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Return each host's peak request count in a sliding window of ``window_size``, and when it was first reached."""
    counts = (
        log.filter(has_host() & has_time())
        .groupBy("host", period_number("time", MICROSECOND).alias("instant"))
        .agg(request_count())
    )
    rates = with_trailing_sums(
        counts,
        ["host"],
        "instant",
        window_size // MICROSECOND,
        {"rate": col("requests")},
    )
    by_rate = rates.groupBy("host", "rate").agg(
        *sum_columns("requests"), F.min("instant").alias("instant")
    )
    return by_rate.groupBy("host").agg(
        *sum_columns("requests"),
        F.max("rate").alias("peak_requests"),
        period_start(max_by("instant", "rate"), MICROSECOND).alias("peak_time"),
    )


def _host_dates(log: DataFrame) -> DataFrame:
    return log.filter(has_host() & has_time()).select("host", log_date()).distinct()
