"""Detect coordinated scans: different hosts probing the same rare endpoints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from logloom.functions.requests import has_host, is_not_found
from logloom.operators.graphs import connected_components


def not_found_host_groups(log: DataFrame, max_hosts: int = 10) -> DataFrame:
    """Find connected components of hosts linked by 404s on the same rare endpoints.

    An endpoint is rare if at most ``max_hosts`` hosts got a 404 for it, so keeping ``max_hosts + 1``
    hosts per endpoint is enough to decide. An edge from each host to the endpoint's smallest host
    yields the same components as edges between all pairs.
    """
    probes = (
        log.filter(is_not_found() & has_host() & (col("endpoint") != ""))
        .select("endpoint", "host")
        .distinct()
    )
    endpoint_window = Window.partitionBy("endpoint")
    edges = (
        probes.withColumn("place", row_number().over(endpoint_window.orderBy("host")))
        .filter(col("place") <= max_hosts + 1)
        .withColumns(
            {
                "hosts": count("*").over(endpoint_window),
                "target": F.min("host").over(endpoint_window),
            }
        )
        .filter(col("hosts") <= max_hosts)
        .select(col("host").alias("source"), "target")
    )
    return connected_components(edges).toDF("host", "group_host", "group_size")
