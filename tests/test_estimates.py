"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from logloom import operators as ops
from logloom.plans import estimates
from logloom.plans.inputs import PARSED_LINES_SQL
from tests.support import connect_duckdb


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_unique_hosts_per_period(spark, data):
    sql = """
        SELECT grain, start::DATE, count(*), count(DISTINCT host) FROM (
            SELECT host, unnest(['day', 'week', 'month', 'all']) AS grain,
                   unnest([time, date_trunc('week', time), date_trunc('month', time), NULL]) AS start
            FROM request_archive WHERE time IS NOT NULL
        ) GROUP BY ALL
    """
    exact_counts = {
        row[:2]: row[2:] for row in connect_duckdb(data).sql(sql).fetchall()
    }
    actual = estimates.approx_unique_hosts(spark, data).collect()
    assert len(actual) == len(exact_counts)
    for grain, start, requests, hosts in actual:
        assert requests == exact_counts[grain, start][0]
        assert is_within_tolerance(hosts, exact_counts[grain, start][1], 0.05, 2)


def test_host_sketch_size_is_bounded(spark):
    log_df = spark.range(1_000_000).select(
        col("id").cast("string").alias("host"),
        lit("2024-01-01").cast("timestamp_ntz").alias("time"),
    )
    sketches_df = ops.daily_host_sketches(log_df)
    assert len(sketches_df.first().hosts) < 17_000
    assert all(
        is_within_tolerance(row.approx_hosts, 1_000_000, 0.03, 0)
        for row in ops.approx_unique_hosts(sketches_df).collect()
    )


def test_endpoint_audience(spark, data):
    sql = "SELECT endpoint, count(*), count(DISTINCT host) FROM request_archive GROUP BY ALL"
    exact_counts = {row[0]: row[1:] for row in connect_duckdb(data).sql(sql).fetchall()}
    actual = estimates.approx_endpoint_audience(spark, data).collect()
    assert len(actual) == len(exact_counts)
    for endpoint, requests, hosts in actual:
        assert requests == exact_counts[endpoint][0]
        assert hosts >= 1 and is_within_tolerance(
            hosts, exact_counts[endpoint][1], 0.05, 2
        )


def test_size_percentiles(spark, data):
    sql = "SELECT time::DATE, list(content_size ORDER BY content_size) FROM request_archive GROUP BY ALL"
    sizes_by_date = dict(connect_duckdb(data).sql(sql).fetchall())
    actual = estimates.approx_size_percentiles(spark, data).collect()
    assert len(actual) == len(sizes_by_date)
    for log_date, n, *percentiles in actual:
        sizes = sizes_by_date[log_date]
        assert n == len(sizes)
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_size_percentiles_for_high_volume_date_with_large_values(spark):
    n, base = 2_000_000, 2**62
    log_df = spark.range(n, numPartitions=300).select(
        (col("id") * 2 + base + 1).alias("content_size"),
        lit(None).cast("timestamp_ntz").alias("time"),
    )
    _, requests, *percentiles = ops.approx_size_percentiles(log_df).first()
    assert requests == n
    for quantile, size in zip((0.5, 0.9, 0.99), percentiles, strict=True):
        assert size % 2 == 1
        assert abs((size - base) // 2 - quantile * n) <= 0.001 * n


def assert_heavy_hitters(actual, exact_counts, total):
    approx_counts = {(row.kind, row.item): row.approx_requests for row in actual}
    assert all(row.total_requests == total for row in actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters(spark, data):
    sql = f"""{PARSED_LINES_SQL}
        SELECT 'host', host, count(*) FROM log GROUP BY ALL
        UNION ALL SELECT 'endpoint', endpoint, count(*) FROM log GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in connect_duckdb(data).sql(sql).fetchall()}
    assert_heavy_hitters(
        estimates.approx_heavy_hitters(spark, data).collect(),
        exact_counts,
        sum(exact_counts.values()) // 2,
    )


def test_heavy_hitters_at_threshold_with_long_tail(spark):
    bucket = col("id") % 10_000
    host = (
        when(bucket < 50, "")
        .when(bucket < 89, "just under")
        .otherwise(col("id").cast("string"))
    )
    log_df = spark.range(1_000_000, numPartitions=13).select(host.alias("host"))
    exact_counts = {("host", ""): 5000, ("host", "just under"): 3900}
    assert_heavy_hitters(
        ops.approx_heavy_hitters(log_df, kinds=["host"]).collect(),
        exact_counts,
        1_000_000,
    )
