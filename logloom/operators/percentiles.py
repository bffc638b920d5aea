"""Exact percentiles of integer values, without sorting a whole group in a single task."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, signum, sqrt, when

from logloom.operators.skew import join_lookup


def exact_percentiles(
    counts: DataFrame, key: str, value: str, weight: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the total ``weight`` n per ``key`` and, for each named percentile K, the ceil(K*n/100)-th smallest value.

    ``counts`` has one row per key and value; null values are ignored. Values are bucketed by their
    square root, so both the number of buckets and the values per bucket are near the square root of
    the largest value, regardless of row count. Cumulative bucket weights identify the bucket containing
    each percentile, and only those buckets are sorted.
    """
    bucket = (signum(value) * floor(sqrt(F.abs(col(value).cast("double"))))).cast(
        "long"
    )
    bucketed_df = counts.filter(col(value).isNotNull()).select(
        key, value, weight, bucket.alias("band")
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("total") * percentile

    key_window = Window.partitionBy(key)
    buckets = bucketed_df.groupBy(key, "band").agg(F.sum(weight).alias("size"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("size").over(key_window.orderBy("band")) - col("size"),
            "total": F.sum("size").over(key_window),
        }
    )
    rank_offset = col("below")
    contains_percentile = reduce(
        or_,
        [
            ~reaches_percentile(rank_offset, p)
            & reaches_percentile(rank_offset + col("size"), p)
            for p in percentiles.values()
        ],
    )

    rank = rank_offset + F.sum(weight).over(
        Window.partitionBy(key, "band").orderBy(value)
    )
    return (
        join_lookup(bucketed_df, buckets.filter(contains_percentile), key, "band")
        .withColumn("rank", rank)
        .groupBy(key)
        .agg(
            F.max("total").alias(weight),
            *[
                F.min(when(reaches_percentile(col("rank"), p), col(value))).alias(name)
                for name, p in percentiles.items()
            ],
        )
    )
