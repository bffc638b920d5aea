"""Publish a pseudonymised copy of the clean log for sharing.

Pseudonymisation is not anonymisation: anyone who knows when a person visited may still re-identify them.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    when,
    zeroifnull,
)

from logloom.functions.requests import has_host, path, request_count
from logloom.functions.times import MINUTE, period_number, period_start
from logloom.operators.integrity import require_equal
from logloom.operators.ranking import numbered
from logloom.operators.skew import join_lookup
from logloom.sources.files import Files


def pseudonymised(log: DataFrame, min_hosts: int = 5) -> DataFrame:
    """Replace each host with a ``visitor`` ID, truncate times to the minute and strip query strings.

    Visitors are numbered from 1 in order of first request; a blank host maps to null. Paths requested by fewer
    than ``min_hosts`` known hosts are also set to null.
    """
    with_host = log.filter(has_host())
    first_seen = with_host.groupBy("host").agg(F.min("time").alias("time"))
    visitor_ids = numbered(
        first_seen, [asc_nulls_last("time"), "host"], "visitor"
    ).drop("time")
    hosts_per_path = with_host.groupBy(path()).agg(
        count_distinct("host").alias("hosts")
    )
    common_paths = hosts_per_path.filter(col("hosts") >= min_hosts)
    requests = join_lookup(log.select("*", path()), visitor_ids, "host", how="left")
    return join_lookup(requests, common_paths, "path", how="left").select(
        "visitor",
        period_start(period_number("time", MINUTE), MINUTE).alias("minute_start"),
        "method",
        when(col("hosts").isNotNull(), col("path")).alias("path"),
        "protocol",
        "status",
        "content_size",
    )


def publish_pseudonymised(log: DataFrame, output: str, min_hosts: int = 5) -> DataFrame:
    """Write the pseudonymised log to the new directory ``output`` and return the published data.

    The data is written to a staging path and renamed only after validating that the row count matches and that
    no rare path or query string is exposed.
    """
    spark = log.sparkSession
    files = Files(log.sparkSession)
    output = output.rstrip("/")
    if files.exists(output):
        raise FileExistsError(output)
    masked_log = pseudonymised(log, min_hosts)
    staging_path = f"{output}.{uuid4().hex}.draft"
    masked_log.write.parquet(staging_path)

    path_stats = (
        spark.read.schema(masked_log.schema).parquet(staging_path).groupBy("path")
    )
    path_stats = path_stats.agg(
        request_count(), count_distinct("visitor").alias("visitors")
    )
    is_identifying = col("path").contains("?") | col("path").isNotNull() & (
        col("visitors") < min_hosts
    )
    n_rows, n_identifying = path_stats.agg(
        zeroifnull(F.sum("requests")), count_if(is_identifying)
    ).first()
    require_equal("published rows", log.count(), n_rows)
    require_equal("rare paths and query strings", 0, n_identifying)
    files.rename(staging_path, output)
    return spark.read.schema(masked_log.schema).parquet(output)
