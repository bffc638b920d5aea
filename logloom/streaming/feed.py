"""Read, parse and deduplicate the stream of shipped log lines.

Log shippers provide at-least-once delivery, so a line may be duplicated or arrive days late. A watermark would
drop late lines or evict their deduplication state, so these jobs don't set one. Their state therefore grows with
the feed, and is kept on disk in RocksDB rather than on the heap.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logloom.operators.cleaning import clean_access_log, lines_that_mention
from logloom.schemas import LINE_FEED


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(LINE_FEED).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def parse_feed_requests(
    feed: DataFrame, zone: str = "local", status: int | None = None
) -> DataFrame:
    """Return clean requests with their feed metadata, optionally filtered by ``status``. Duplicates are kept."""
    metadata_columns = ["line_id", "server", "shipped_at"]
    if status is None:
        return clean_access_log(feed, zone=zone, keep=metadata_columns)
    requests = clean_access_log(
        lines_that_mention(feed, status), zone=zone, keep=metadata_columns
    )
    return requests.filter(requests["status"] == status)


def deduplicate_deliveries(stream: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``line_id``, selecting ``columns`` first so that no others are parsed or shuffled."""
    return deduplicate_by_key(stream.select("line_id", *columns), ["line_id"])


def deduplicate_by_key(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Drop duplicate rows, assuming that rows with the same ``key_columns`` are identical.

    On a stream, Spark shuffles all duplicates of a key to the same task before dropping any. Each Arrow batch
    is therefore deduplicated map-side first, so only one in several thousand duplicates is shuffled.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )
