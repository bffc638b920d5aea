"""Log completeness and timeliness checks: coverage gaps and late-arriving lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from logloom.functions.requests import sum_columns
from logloom.functions.times import HOUR, period_number, seconds_between, utc_clock
from logloom.operators.cleaning import clean_access_log
from logloom.operators.parsing import parse_access_log
from logloom.operators.percentiles import exact_percentiles
from logloom.sources.scratch import materialize


def logging_gaps(lines: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each log, using UTC so that DST transitions are not reported.

    No such gap fits inside one period of length ``gap_threshold``, so only each period's first and last
    timestamps are compared. The rows sorted per log scale with its time span, not with its traffic.
    """
    periods = (
        clean_access_log(lines, zone="utc", keep=["log_name"])
        .groupBy("log_name", period_number("time", gap_threshold))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
    log_window = Window.partitionBy("log_name").orderBy("first_time")
    return (
        periods.select(
            "log_name",
            lag("last_time").over(log_window).alias("gap_start"),
            col("first_time").alias("gap_end"),
        )
        .filter(col("gap_end") - col("gap_start") > gap_threshold)
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def feed_lateness(feed: DataFrame, lateness_threshold: timedelta = HOUR) -> DataFrame:
    """Report duplicate deliveries and the delay in seconds from event time to ``shipped_at``, per server."""
    delivery_counts = (
        parse_access_log(feed, ["timestamp"], keep=["line_id", "server", "shipped_at"])
        .groupBy(
            "line_id",
            "server",
            seconds_between(utc_clock("timestamp"), "shipped_at").alias("delay"),
        )
        .count()
    )
    delays = materialize(
        delivery_counts.groupBy("server", "delay").agg(
            F.sum("count").alias("deliveries"), count("*").alias("n_lines")
        ),
        "delays",
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_lines")).otherwise(0))

    totals = delays.groupBy("server").agg(
        *sum_columns("deliveries", "n_lines"),
        count_lines_if(col("delay").isNull()).alias("untimed"),
        count_lines_if(col("delay") > lateness_threshold.total_seconds()).alias("late"),
    )
    delay_percentiles = exact_percentiles(
        delays, "server", "delay", "n_lines", {"median_delay": 50, "max_delay": 100}
    )
    return totals.join(delay_percentiles.drop("n_lines"), "server", "left")
