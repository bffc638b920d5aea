"""Replay a stored feed through a streaming job to backfill its table or rebuild it after a logic change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from logloom.sources.files import Files
from logloom.sources.scratch import scratch_folder
from logloom.streaming.feed import read_feed
from logloom.streaming.job import FeedJob


def replay(
    feed: DataFrame,
    job_class: type[FeedJob],
    folder: str | None = None,
    deliveries: int = 3,
    state_partitions: int | None = None,
) -> FeedJob:
    """Replay ``feed`` through a new job in ``folder`` (a scratch directory by default) and return the job.

    Rows are split round-robin into ``deliveries`` partitions regardless of event time, as the jobs handle
    out-of-order data. For each partition the job resumes from its checkpoint, catches up and stops, like a scheduled run.
    ``state_partitions`` cannot be changed later and defaults to the session's number of shuffle partitions.
    """
    spark = feed.sparkSession
    folder = folder or scratch_folder(spark, "replay")
    files = Files(spark)
    partitioned_df = feed.withColumn(
        "delivery", monotonically_increasing_id() % deliveries
    )
    partitioned_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")

    for delivery_id in range(deliveries):
        partition_path = f"{folder}/waiting/delivery={delivery_id}"
        if files.exists(partition_path):
            files.rename(partition_path, f"{folder}/inbox/{delivery_id}")
            job_class(spark, folder, state_partitions).catch_up(
                read_feed(spark, f"{folder}/inbox")
            )
    return job_class(spark, folder, state_partitions)
