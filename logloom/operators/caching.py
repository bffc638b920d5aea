"""Simulate an LRU cache of endpoints to measure hit rates at different capacities.

A request is a hit if its reuse distance (the number of distinct endpoints requested since the last access to its
own) is below the capacity. Requests are range-partitioned into consecutive blocks. A prefix scan computes the state
of the largest cache at the start of each block, so each block can compute exact reuse distances independently.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from logloom.functions.columns import integer_divide
from logloom.functions.requests import (
    OK,
    byte_total,
    has_time,
    request_count,
    sum_columns,
)
from logloom.sources.scratch import materialize, materialize_with_totals

_METRICS = ("requests", "bytes", "hits", "hit_bytes")
_SCAN_WIDTH = 4


def cache_sizing(
    log: DataFrame,
    capacities: Sequence[int] = (10, 100, 1000, 10_000, 100_000),
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Return total and cache-hit request and byte counts for successful GETs at each capacity (in endpoints).

    Requests with the same timestamp are ordered by endpoint and then by size.
    """
    capacities = sorted(set(capacities))
    if not capacities or capacities[0] < 1:
        raise ValueError("give at least one capacity, and only positive ones")
    cacheable = log.filter(
        (col("method") == "GET")
        & (col("status") == OK)
        & has_time()
        & (col("endpoint") != "")
    )
    # Among requests with the same endpoint and timestamp, only the first can be a cache miss.
    accesses = cacheable.groupBy("time", "endpoint").agg(
        request_count(), byte_total(), F.min("content_size").alias("size")
    )
    # Each block receives a full cache state, so use only as many as the row count and parallelism require.
    n_blocks = max(
        log.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cacheable.count() / block_rows),
    )
    accesses = accesses.repartitionByRange(n_blocks, "time", "endpoint").withColumn(
        "block", spark_partition_id()
    )
    accesses, (last_block,) = materialize_with_totals(
        accesses, "uses", zeroifnull(F.max("block"))
    )
    cache_states = materialize(
        _compute_initial_cache_states(accesses, last_block + 1, capacities[-1]), "held"
    )

    blocks = accesses.groupBy("block").cogroup(cache_states.groupBy("block"))
    block_metrics = blocks.applyInArrow(
        _make_hit_counter(capacities), f"capacity int, {' long, '.join(_METRICS)} long"
    )
    zero_metrics = log.sparkSession.range(1).select(
        explode(lit(capacities)), *[lit(0)] * len(_METRICS)
    )
    totals = (
        block_metrics.union(zero_metrics)
        .groupBy("capacity")
        .agg(*sum_columns(*_METRICS))
    )
    return totals.withColumn("hit_share", try_divide("hits", "requests"))


def _compute_initial_cache_states(
    accesses: DataFrame, n_blocks: int, capacity: int
) -> DataFrame:
    """Return the ``endpoint`` and last access ``time`` of every cache entry at the start of each ``block``.

    Adjacent blocks are grouped, and each group's initial state is computed recursively. A block then needs only its
    group's state and the earlier blocks in that group, so the rows shuffled per block don't grow with the block count.
    """
    block = col("block")
    group = integer_divide(block, _SCAN_WIDTH).cast("int")
    recent = materialize(_most_recently_used(accesses, capacity), "recent")

    def explode_to_group_end(start_block: Column) -> Column:
        return explode(
            sequence(
                start_block, start_block - start_block % _SCAN_WIDTH + _SCAN_WIDTH - 1
            )
        )

    propagated = recent.filter((block + 1) % _SCAN_WIDTH != 0).withColumn(
        "block", explode_to_group_end(block + 1)
    )
    if n_blocks > _SCAN_WIDTH:
        group_states = _compute_initial_cache_states(
            recent.withColumn("block", group),
            math.ceil(n_blocks / _SCAN_WIDTH),
            capacity,
        )
        propagated = propagated.union(
            group_states.withColumn("block", explode_to_group_end(block * _SCAN_WIDTH))
        )
    return _most_recently_used(
        propagated.filter(block < n_blocks).repartition("block"), capacity
    )


def _most_recently_used(accesses: DataFrame, capacity: int) -> DataFrame:
    """Return the ``capacity`` most recently used endpoints per ``block``, each with its last access ``time``."""
    recency_rank = row_number().over(
        Window.partitionBy("block").orderBy(desc("time"), desc("endpoint"))
    )
    latest = accesses.groupBy("block", "endpoint").agg(F.max("time").alias("time"))
    return (
        latest.withColumn("recency", recency_rank)
        .filter(col("recency") <= capacity)
        .drop("recency")
    )


def _make_hit_counter(
    capacities: list[int],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block hit counter as a closure, so it can be serialized to executors that lack this package."""

    def count_inversions(values: np.ndarray) -> np.ndarray:
        """Count the greater values preceding each element, one rank bit at a time. Values must be distinct."""
        ranks = np.argsort(np.argsort(values))
        order = np.arange(len(values))
        counts = np.zeros(len(values), np.int64)
        for bit in reversed(range(len(values).bit_length())):
            is_set = ranks[order] >> bit & 1
            ones_before = np.cumsum(is_set) - is_set
            counts[order] += (
                ones_before - ones_before[ranks[order] >> (bit + 1) << (bit + 1)]
            ) * (1 - is_set)
            order = order[np.argsort(ranks[order] >> bit, kind="stable")]
        return counts

    def count_hits(accesses: pa.Table, cache_state: pa.Table) -> pa.Table:
        accesses, cache_state = (
            table.sort_by([("time", "ascending"), ("endpoint", "ascending")])
            for table in (accesses, cache_state)
        )
        endpoints = [
            table["endpoint"].cast(pa.large_string()).combine_chunks()
            for table in (cache_state, accesses)
        ]
        endpoint_ids = (
            pa.concat_arrays(endpoints).dictionary_encode().indices.to_numpy()
        )
        sorted_idx = np.argsort(endpoint_ids, kind="stable")
        prev_idx = np.full(len(endpoint_ids), -1)
        prev_idx[sorted_idx[1:]] = np.where(
            np.diff(endpoint_ids[sorted_idx]) == 0, sorted_idx[:-1], -1
        )
        # Subtract duplicates between consecutive accesses to an endpoint, so each intervening endpoint counts once.
        repeat_idx = np.flatnonzero(prev_idx >= 0)
        reuse_distance = np.full(len(endpoint_ids), np.inf)
        reuse_distance[repeat_idx] = (
            repeat_idx
            - prev_idx[repeat_idx]
            - 1
            - count_inversions(prev_idx[repeat_idx])
        )

        total_requests, total_bytes = (
            sum(accesses[name].to_numpy().tolist()) for name in ("requests", "bytes")
        )
        miss_sizes = [
            accesses["size"].to_numpy()[reuse_distance[len(cache_state) :] >= capacity]
            for capacity in capacities
        ]
        metrics = {
            "capacity": pa.array(capacities, pa.int32()),
            "requests": [total_requests] * len(capacities),
            "bytes": [total_bytes] * len(capacities),
            "hits": [total_requests - len(sizes) for sizes in miss_sizes],
            "hit_bytes": [total_bytes - int(sizes.sum()) for sizes in miss_sizes],
        }
        return pa.table(metrics)

    return count_hits
