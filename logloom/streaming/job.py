"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logloom.session import SHUFFLE_PARTITIONS, temporary_settings
from logloom.sources.files import Files
from logloom.sources.keyed_table import KeyedTable

# State store defaults, used unless the session config overrides them.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


class FeedJob(ABC):
    """A streaming job that incrementally updates a table from the feed.

    The table and the checkpoint are both stored under ``folder``, so a new instance with the same ``folder``
    resumes where the last one stopped. The number of ``state_partitions`` is fixed on the first run and defaults
    to the session's number of shuffle partitions. Requesting a different number later raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.state_partitions = state_partitions
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Transform ``feed`` and return a stream writer configured with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the job is running."""

    def start(self, feed: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with ``every`` as its processing-time trigger interval."""
        return self._start(feed, processingTime=every)

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available lines, then stop."""
        self._start(feed, availableNow=True).awaitTermination()

    def _start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        self._check_state_partitions()
        writer = (
            self.writer(feed)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger_options)
        )
        # A query copies the session config on start, so the original settings can be restored right afterwards.
        with _START_LOCK:
            settings = {
                key: feed.sparkSession.conf.get(key, default)
                for key, default in STATE_DEFAULTS.items()
            }
            if self.state_partitions:
                settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
            with temporary_settings(feed.sparkSession, settings):
                return writer.start()

    def _check_state_partitions(self) -> None:
        if self.state_partitions and Files(self.spark).exists(
            f"{self.checkpoint_path}/state"
        ):
            metadata = (
                self.spark.read.format("state-metadata")
                .load(self.checkpoint_path)
                .first()
            )
            if metadata and metadata.numPartitions != self.state_partitions:
                raise ValueError(
                    f"{self.checkpoint_path} has {metadata.numPartitions} state partitions, not {self.state_partitions}"
                )


class RunningTotals(FeedJob):
    """A streaming aggregation whose updated rows are upserted into a table after each batch.

    Rows hold cumulative totals rather than increments, so rewriting a batch after a crash is idempotent.
    """

    schema: ClassVar[StructType]
    key: ClassVar[tuple[str, ...]]
    compact_after = 50

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder, state_partitions)
        self.table = KeyedTable(
            spark, self.table_path, self.schema, self.key, self.compact_after
        )

    @abstractmethod
    def totals(self, feed: DataFrame) -> DataFrame:
        """Return the aggregation over the entire stream."""

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates_df, f"batch {batch_id}")

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            self.totals(feed).writeStream.outputMode("update").foreachBatch(self.store)
        )

    def read(self) -> DataFrame:
        return self.table.read()
