"""Unsupervised clustering of hosts by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
)

from logloom.functions.requests import has_host, is_not_found
from logloom.sources.scratch import materialize


def host_behaviour_clusters(log: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each known host's four features and its ``cluster`` from k-means on the standardised features."""
    requests = count("*")
    features = {
        "log_requests": ln(requests),
        "endpoint_ratio": count_distinct("endpoint") / requests,
        "not_found_share": count_if(is_not_found()) / requests,
        "zero_size_share": count_if(col("content_size") == 0) / requests,
    }
    hosts = (
        log.filter(has_host())
        .groupBy("host")
        .agg(*[value.alias(name) for name, value in features.items()])
    )
    hosts = materialize(hosts, "cluster-features")

    # Compare min and max to detect constant features, as floating-point error can leave a non-zero stddev.
    feature_stats = hosts.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name)).alias(name)
            for name in features
        ]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            features, feature_stats, strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return hosts.withColumn("cluster", lit(0))
    host_vectors = hosts.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster").fit(
        host_vectors
    )
    return model.transform(host_vectors).drop("features")
