"""Approximate aggregations using bounded-size sketches, for when shuffling every distinct value is too expensive.

Each input partition builds a partial sketch per group. The sketches are merged in two stages, first within
salt buckets and then across them, so that no single task merges a hot key's sketches from all partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from logloom.functions.requests import has_time, log_date, request_count, sum_columns

_MERGE_BUCKETS = 256


def daily_host_sketches(log_df: DataFrame, precision: int = 14) -> DataFrame:
    """Return the request count and ``hosts`` HLL sketch per date (by default at most 16 KB, 0.8% standard error)."""
    return (
        _group_with_salt(log_df.filter(has_time()), log_date())
        .agg(request_count(), _host_sketch(precision).alias("hosts"))
        .groupBy("log_date")
        .agg(*sum_columns("requests"), hll_union_agg("hosts").alias("hosts"))
    )


def approx_unique_hosts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct hosts per day, week, month and overall, using only the output of ``daily_host_sketches``."""
    starts = {
        "day": col("log_date"),
        "week": trunc("log_date", "week"),
        "month": trunc("log_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches_df.select("requests", "hosts", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            *sum_columns("requests"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def approx_endpoint_audience(log_df: DataFrame, precision: int = 13) -> DataFrame:
    """Return the request count and approximate distinct host count per endpoint.

    HLL sketches start small, so low-traffic endpoints use little memory.
    """
    return (
        _group_with_salt(log_df, col("endpoint"))
        .agg(request_count(), _host_sketch(precision).alias("hosts"))
        .groupBy("endpoint")
        .agg(
            *sum_columns("requests"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def approx_size_percentiles(log_df: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate the p50, p90 and p99 content size per date using KLL sketches.

    Each estimate is an observed value, with a rank error typically within 0.03% at the default sketch size.
    """
    percentiles = [
        kll_sketch_get_quantile_bigint("sizes", lit(p / 100)).alias(f"p{p}")
        for p in (50, 90, 99)
    ]
    return (
        _group_with_salt(log_df, log_date())
        .agg(
            request_count(),
            kll_sketch_agg_bigint("content_size", sketch_size).alias("sizes"),
        )
        .groupBy("log_date")
        .agg(
            *sum_columns("requests"),
            kll_merge_agg_bigint("sizes", sketch_size).alias("sizes"),
        )
        .select("log_date", "requests", *percentiles)
    )


def approx_heavy_hitters(
    log_df: DataFrame,
    share: float = 0.005,
    error: float = 0.001,
    kinds: Sequence[str] = ("host", "endpoint"),
) -> DataFrame:
    """Find values of the string columns in ``kinds`` that account for at least ``share`` of requests, in one pass.

    There are no false negatives, no value with a share below ``share - error`` is returned, and counts are
    accurate to within ``error`` times the total request count.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    # A frequent-items sketch with m counters has an error bound of 3.5 / m and a load factor of 0.75.
    max_tracked = math.ceil(0.75 * 3.5 / (error / 2))
    top_k = math.ceil(1 / (share - error))

    partial_sketches_df = _group_with_salt(log_df).agg(
        request_count(),
        *[
            call_function("approx_top_k_accumulate", col(kind), lit(max_tracked)).alias(
                kind
            )
            for kind in kinds
        ],
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(min(top_k, max_tracked))
    )
    return (
        partial_sketches_df.unpivot("requests", list(kinds), "kind", "sketch")
        .groupBy("kind")
        .agg(F.sum("requests").alias("total_requests"), merged_sketch.alias("sketch"))
        .select(
            "kind", inline(top_items).alias("item", "approx_requests"), "total_requests"
        )
        .filter(col("approx_requests") >= (share - error / 2) * col("total_requests"))
    )


def _group_with_salt(log_df: DataFrame, *keys: Column) -> GroupedData:
    return log_df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "lane"
    )


def _host_sketch(precision: int) -> Column:
    # Hash the host first because hll_sketch_agg ignores empty strings.
    return hll_sketch_agg(xxhash64("host"), precision)
