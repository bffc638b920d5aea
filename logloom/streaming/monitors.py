"""Streaming reports whose final results are independent of batching, ordering, redelivery and restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from logloom.functions.requests import (
    NOT_FOUND,
    has_host,
    has_time,
    log_date,
    not_found_count,
    request_count,
)
from logloom.functions.times import HOUR, period_number, period_start, seconds_between
from logloom.operators.ranking import top_counts
from logloom.operators.sizes import size_statistics
from logloom.schemas import schema_of
from logloom.streaming.feed import (
    parse_feed_requests,
    deduplicate_by_key,
    deduplicate_deliveries,
)
from logloom.streaming.job import RunningTotals


class StatusFrequency(RunningTotals):
    """Request counts and content size statistics per status."""

    schema = schema_of(
        status="integer",
        count="long",
        min_content_size="long",
        max_content_size="long",
        mean_content_size="double",
    )
    key = ("status",)

    def totals(self, feed: DataFrame) -> DataFrame:
        size_aggregates = [
            size_statistics()[name].alias(f"{name}_content_size")
            for name in ("min", "max", "mean")
        ]
        requests = deduplicate_deliveries(
            parse_feed_requests(feed), "status", "content_size"
        )
        return requests.groupBy("status").agg(
            count("*").alias("count"), *size_aggregates
        )


class HourlyNotFound(RunningTotals):
    """Request, 404 and late-line counts per server and UTC hour. Late lines update their event-time hour."""

    schema = schema_of(
        server="string",
        hour_start="timestamp_ntz",
        requests="long",
        not_found="long",
        late="long",
    )
    key = ("server", "hour_start")
    late_after = HOUR

    def totals(self, feed: DataFrame) -> DataFrame:
        is_late = (
            seconds_between("time", "shipped_at") > self.late_after.total_seconds()
        )
        return (
            deduplicate_deliveries(
                parse_feed_requests(feed, zone="utc"),
                "server",
                "shipped_at",
                "status",
                "time",
            )
            .filter(has_time())
            .groupBy(
                "server",
                period_start(period_number("time", HOUR), HOUR).alias("hour_start"),
            )
            .agg(request_count(), not_found_count(), count_if(is_late).alias("late"))
        )


class DailyUniqueHosts(RunningTotals):
    """Exact distinct host count per date. Redeliveries cannot add a host, so line IDs are not kept in state."""

    schema = schema_of(log_date="date", unique_hosts="long")
    key = ("log_date",)

    def totals(self, feed: DataFrame) -> DataFrame:
        daily_hosts = deduplicate_by_key(
            parse_feed_requests(feed).select(log_date(), "host"), ["log_date", "host"]
        )
        return (
            daily_hosts.filter(col("log_date").isNotNull())
            .groupBy("log_date")
            .agg(count("*").alias("unique_hosts"))
        )


class TopNotFoundEndpoints(RunningTotals):
    """The top N endpoints by 404 count.

    Counts only increase, so an endpoint can enter the top N only in a batch that updates it. Ranking the previous
    top N together with the batch's updates is therefore exact, and the long tail stays in the state store.
    """

    schema = schema_of(rank="integer", endpoint="string", count="long")
    key = ("endpoint",)
    places = 20

    def totals(self, feed: DataFrame) -> DataFrame:
        return (
            deduplicate_deliveries(
                parse_feed_requests(feed, status=NOT_FOUND), "endpoint"
            )
            .groupBy("endpoint")
            .count()
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        counts = updates_df.unionByName(self.read().drop("rank"))
        candidates = counts.groupBy("endpoint").agg(F.max("count").alias("count"))
        self.table.replace(
            top_counts(candidates, "endpoint", self.places), f"batch {batch_id}"
        )


class NotFoundBursts(RunningTotals):
    """One alert per host and sliding UTC window with at least ``threshold`` 404s from that host."""

    schema = schema_of(
        host="string",
        window_start="timestamp_ntz",
        not_found="long",
        first_time="timestamp_ntz",
        last_time="timestamp_ntz",
    )
    key = ("host", "window_start")
    threshold = 5
    length = timedelta(minutes=10)
    slide = timedelta(minutes=5)

    def totals(self, feed: DataFrame) -> DataFrame:
        window = F.window(
            "time",
            *[
                f"{duration.total_seconds()} seconds"
                for duration in (self.length, self.slide)
            ],
        )
        return (
            deduplicate_deliveries(
                parse_feed_requests(feed, zone="utc", status=NOT_FOUND), "host", "time"
            )
            .filter(has_host())
            .groupBy("host", window)
            .agg(
                count("*").alias("not_found"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
            .filter(col("not_found") >= self.threshold)
            .withColumn("window_start", col("window.start"))
        )
