"""Sessionization: group each host's requests into sessions with no gap longer than an idle timeout.

Sorting a host's requests would put a busy proxy into a single task. Instead, time is bucketed into slices as
long as the timeout. A session cannot time out between requests in one slice, so each slice is pre-aggregated
to one row, and only those rows (at most 48 a day for a 30-minute timeout) are sorted and merged.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from logloom.functions.columns import integer_divide
from logloom.functions.requests import (
    byte_total,
    has_host,
    has_time,
    not_found_count,
    request_count,
    sum_columns,
)
from logloom.functions.times import MINUTE, period_number, period_start, seconds_between
from logloom.operators.skew import join_lookup

SESSION_TIMEOUT = timedelta(minutes=30)


def host_sessions(log: DataFrame, idle: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per session, with its totals and its entry and exit endpoints."""
    request = struct("time", "endpoint")
    slices = session_slices(
        log,
        idle,
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
        not_found_count(),
    )
    sessions = merge_slices(
        slices,
        idle,
        F.min("entry")["endpoint"].alias("entry_endpoint"),
        F.max("exit")["endpoint"].alias("exit_endpoint"),
        *sum_columns("not_found"),
    )
    boundary_columns = ["start_time", "end_time", "entry_endpoint", "exit_endpoint"]
    return sessions.select(
        "host", "session_no", *boundary_columns, "requests", "bytes", "not_found"
    )


def session_slices(
    log: DataFrame, idle: timedelta = SESSION_TIMEOUT, *aggregates: Column
) -> DataFrame:
    """Aggregate requests per ``host`` and ``slice``, with any extra ``aggregates``. Also supports streaming input."""
    return (
        log.filter(has_host() & has_time())
        .groupBy("host", period_number("time", idle).alias("slice"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            request_count(),
            byte_total(),
            *aggregates,
        )
    )


def merge_slices(
    slices: DataFrame, idle: timedelta = SESSION_TIMEOUT, *aggregates: Column
) -> DataFrame:
    """Merge slices or partial sessions that overlap or are within ``idle``. ``session_no`` starts at 1 per host."""
    return (
        _with_session_start_flag(slices, idle)
        .withColumn("session_no", count_if("opens").over(_host_time_window()))
        .groupBy("host", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *sum_columns("requests", "bytes"),
            *aggregates,
        )
    )


def visit_slices(log: DataFrame, idle: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return each ``host`` and ``slice`` with its session start (``visit_start``) and new-session flag (``opens``)."""
    slices = log.filter(has_host() & has_time()).groupBy(
        "host", period_number("time", idle).alias("slice")
    )
    slices = _with_session_start_flag(
        slices.agg(F.min("time").alias("start_time"), F.max("time").alias("end_time")),
        idle,
    )
    session_start = F.max(when(col("opens"), col("start_time"))).over(
        _host_time_window()
    )
    return slices.select("host", "slice", "opens", session_start.alias("visit_start"))


def with_visit(
    requests: DataFrame, slices: DataFrame, idle: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Add ``visit_start`` from the same log's ``visit_slices``, dropping requests that belong to no session."""
    sliced_requests = requests.withColumn("slice", period_number("time", idle))
    return join_lookup(sliced_requests, slices.drop("opens"), "host", "slice").drop(
        "slice"
    )


def landing_endpoints(sessions: DataFrame) -> DataFrame:
    """Compute session metrics per entry endpoint. A bounce is a session with a single request."""
    return sessions.groupBy("entry_endpoint").agg(
        count("*").alias("sessions"),
        (count_if(col("requests") == 1) / count("*")).alias("bounce_share"),
        avg("requests").alias("mean_requests"),
        avg(seconds_between("start_time", "end_time")).alias("mean_seconds"),
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return each date's peak number of sessions active in one minute, and the first minute at that peak.

    Sessions are split at midnight, and each segment emits +1 at its first minute and -1 after its
    last. Each date's running sum is then independent of other dates and spans at most 1441 rows.
    """
    minutes_per_day = timedelta(days=1) // MINUTE
    first_minute = period_number("start_time", MINUTE)
    last_minute = period_number("end_time", MINUTE)
    day_start = col("day") * minutes_per_day
    start_event = struct(
        greatest(first_minute, day_start).alias("minute"), lit(1).alias("change")
    )
    end_event = struct(
        least(last_minute + 1, day_start + minutes_per_day).alias("minute"),
        lit(-1).alias("change"),
    )
    peak_minute = period_start(max_by("minute", struct("open", -col("minute"))), MINUTE)
    return (
        sessions.withColumn(
            "day",
            explode(
                sequence(
                    integer_divide(first_minute, minutes_per_day),
                    integer_divide(last_minute, minutes_per_day),
                )
            ),
        )
        .select("day", inline(array(start_event, end_event)))
        .groupBy("day", "minute")
        .agg(*sum_columns("change"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
        )
        .groupBy("day")
        .agg(F.max("open").alias("peak_sessions"), peak_minute.alias("peak_minute"))
        .select(
            col("peak_minute").cast("date").alias("log_date"),
            "peak_sessions",
            "peak_minute",
        )
    )


def _host_time_window() -> WindowSpec:
    return Window.partitionBy("host").orderBy("start_time")


def _with_session_start_flag(slices: DataFrame, idle: timedelta) -> DataFrame:
    gap = col("start_time") - F.max("end_time").over(
        _host_time_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return slices.withColumn("opens", coalesce(gap > idle, lit(True)))
