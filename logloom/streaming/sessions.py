"""Incremental sessionization of the feed by host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, collect_set, explode, when
from pyspark.sql.streaming import DataStreamWriter

from logloom.operators.sessions import SESSION_TIMEOUT, merge_slices, session_slices
from logloom.schemas import schema_of
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.scratch import cached
from logloom.streaming.feed import parse_feed_requests, deduplicate_deliveries
from logloom.streaming.job import FeedJob

_KEY_COLUMNS = ("host", "start_time")
_METRIC_TYPES = {"end_time": "timestamp_ntz", "requests": "long", "bytes": "long"}
_SESSION_SCHEMA = schema_of(host="string", start_time="timestamp_ntz", **_METRIC_TYPES)


class HostSessions(FeedJob):
    """Sessions per host across all servers, in UTC.

    Each batch's new lines are aggregated into time slices and merged with stored sessions within the idle timeout.
    A late line that bridges two sessions therefore merges them into one, and all other sessions are unchanged.
    """

    idle = SESSION_TIMEOUT
    compact_after = 50

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder, state_partitions)
        self.table = KeyedTable(
            spark, self.table_path, _SESSION_SCHEMA, _KEY_COLUMNS, self.compact_after
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        requests = deduplicate_deliveries(
            parse_feed_requests(feed, zone="utc"), "host", "time", "content_size"
        )
        return requests.writeStream.foreachBatch(self.store)

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, requests: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch {batch_id}"
        latest_commit = next(self.table.ledger.history(), None)
        with cached(session_slices(requests, self.idle).drop("slice")) as slices:
            # A batch retried after a crash must still be evaluated so that its line IDs reach the deduplication state.
            if slices.count() and not (
                latest_commit and latest_commit.delivery == delivery_id
            ):
                self.table.upsert(self._changes(slices), delivery_id)

    def _changes(self, slices: DataFrame) -> DataFrame:
        """Return new and extended sessions, plus a tombstone (null metrics) for each superseded start time."""
        start = col("start_time")
        end = col("end_time")
        lower_bound = F.min(start - self.idle).alias("since")
        upper_bound = F.max(end + self.idle).alias("until")
        host_bounds = slices.groupBy("host").agg(lower_bound, upper_bound)
        affected_sessions = (
            self.table.read(among=host_bounds.select("host"))
            .join(host_bounds, "host")
            .filter((end >= col("since")) & (start <= col("until")))
            .select(*_SESSION_SCHEMA.names, start.alias("old_start"))
        )
        intervals = affected_sessions.unionByName(slices, allowMissingColumns=True)
        merged_sessions = merge_slices(
            intervals, self.idle, collect_set("old_start").alias("old_starts")
        )
        return merged_sessions.withColumn(
            "key", explode(array_union("old_starts", array(start)))
        ).select(
            "host",
            col("key").alias("start_time"),
            *[
                when(col("key") == start, col(name)).alias(name)
                for name in _METRIC_TYPES
            ],
        )
