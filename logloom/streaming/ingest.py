"""Streaming ingestion that cleans the feed and writes it to a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logloom.operators.cleaning import repair_lines
from logloom.schemas import CLEAN_LOG, LINE_FEED, schema_of
from logloom.sources.files import Files
from logloom.sources.tables import empty_table
from logloom.streaming.feed import deduplicate_deliveries
from logloom.streaming.job import FeedJob

_STORED_SCHEMA = StructType([*LINE_FEED, *CLEAN_LOG, *schema_of(kind="string")])


class CleanIngest(FeedJob):
    """Writes each line exactly once: as a clean request, or to quarantine if it has no status.

    Both outputs are partitions of one Parquet sink, so they share deduplication state and commit atomically.
    """

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        is_invalid = col("status").isNull()
        lines = repair_lines(
            deduplicate_deliveries(feed, "server", "shipped_at", "value"),
            keep=LINE_FEED.names,
        ).withColumns(
            {
                "value": when(is_invalid, col("value")),
                "kind": when(is_invalid, "quarantine").otherwise("requests"),
            }
        )
        return (
            lines.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", self.table_path)
        )

    def read(self) -> DataFrame:
        return self._stored("requests").select("line_id", "server", *CLEAN_LOG.names)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that have no status, including null lines."""
        return self._stored("quarantine").select(*LINE_FEED.names)

    def _stored(self, kind: str) -> DataFrame:
        if not Files(self.spark).exists(self.table_path):
            return empty_table(self.spark, _STORED_SCHEMA)
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .parquet(self.table_path)
            .filter(col("kind") == kind)
        )
