"""Scalability tests covering physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, timestamp_seconds, when

from logloom import operators as ops
from logloom.operators.graphs import _expand_frontier
from logloom.operators.skew import join_lookup
from logloom.plans import errors, estimates, hosts, named_queries, traffic
from logloom.session import temporary_settings
from logloom.sources import materialize
from tests.support import get_executed_plan

# Lower the thresholds so that Spark plans a few megabytes as it would terabytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(
    "name",
    [
        "top_hosts",
        "top_endpoints",
        "top_error_endpoints",
        "top_not_found_endpoints",
        "host_at_rank",
    ],
)
def test_ranking_uses_one_scan_one_shuffle_and_no_global_sort(spark, sample_data, name):
    plan = get_executed_plan(named_queries()[name](spark, sample_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "missing_value_audit",
        "stage_counts",
        "pattern_coverage",
        "null_and_blank_counts",
        "status_frequency",
        "logging_gaps",
        "approx_heavy_hitters",
        "content_size_percentiles",
        "daily_top_endpoints",
        "monthly_endpoint_change",
        "rolling_unique_hosts",
        "host_sessions",
        "host_peak_rate",
        "not_found_spikes",
        "daily_traffic_summary",
        "referrer_agent_report",
    ],
)
def test_input_is_scanned_once(spark, sample_data, name):
    assert (
        get_executed_plan(named_queries()[name](spark, sample_data)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "name, parsed_scans", [("log_analysis_run", [1, 3]), ("clean_access_log", [])]
)
def test_full_pipeline_scans_raw_lines_twice(
    spark, sample_data, plan_log, name, parsed_scans
):
    with plan_log.recording() as plans:
        named_queries()[name](spark, sample_data).collect()

    def count_scans(table):
        return [
            count
            for plan in plans
            if (count := len(re.findall(rf"Location: .*/{table}\]", plan)))
        ]

    assert count_scans("access_lines.parquet") == [1, 1]
    assert count_scans("parsed") == parsed_scans


def test_plan_log_captures_materialized_table_plans(spark, plan_log):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
    assert any("NestedLoopJoin" in plan for plan in plan_log.unchecked())


def test_hot_endpoint_sketches_merge_in_two_stages(spark, sample_data):
    plan = get_executed_plan(estimates.approx_endpoint_audience(spark, sample_data))
    keys = [
        re.findall(r"(\w+)#", exchange)
        for exchange in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert keys == [["endpoint"], ["endpoint", "lane"]]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    assert "StringContains(value,404)" in get_executed_plan(
        errors.not_found_total(spark, sample_data)
    )
    assert "EqualTo(status,404)" in get_executed_plan(
        errors.broken_endpoints(spark, sample_data)
    )
    assert "struct<host:string,time:timestamp_ntz>" in get_executed_plan(
        hosts.host_peak_rate(spark, sample_data)
    )


def test_report_evaluates_only_required_regexes_once_each(spark, sample_data):
    assert (
        get_executed_plan(errors.not_found_total(spark, sample_data)).count(
            "regexp_extract"
        )
        == 1
    )
    assert (
        get_executed_plan(errors.top_error_endpoints(spark, sample_data)).count(
            "regexp_extract"
        )
        == 2
    )
    assert (
        get_executed_plan(hosts.daily_unique_hosts(spark, sample_data)).count(
            "regexp_extract"
        )
        == 3
    )


def test_daily_top_endpoints_applies_group_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(traffic.daily_top_endpoints(spark, sample_data)),
    )


def test_join_lookup_uses_skew_join_between_two_aggregations(spark):
    facts = spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = facts.groupBy("key").agg(F.max("id").alias("last"))

    def get_aggregate_plan(joined):
        return get_executed_plan(
            joined.groupBy("key")
            .agg(F.sum(col("last") - col("id")).alias("lag"))
            .filter("lag > 0")
        )

    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_aggregate_plan(join_lookup(facts, lookup, "key"))
        assert "skew=true" not in get_aggregate_plan(facts.join(lookup, "key"))


def test_broken_endpoints_uses_skew_join_for_hot_endpoint(spark):
    row_id = col("id")
    log = spark.range(300_000, numPartitions=8).select(
        when(row_id < 3000, 200).otherwise(404).alias("status"),
        when(row_id % 3 == 0, "/hot")
        .otherwise(format_string("/p%d", row_id % 3000))
        .alias("endpoint"),
        format_string("h%d", row_id).alias("host"),
        timestamp_seconds(row_id).cast("timestamp_ntz").alias("time"),
    )
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        result = ops.broken_endpoints(log)
        assert "skew=true" in get_executed_plan(result)
    assert max(row.not_found for row in result.collect()) == 99_000


def test_frontier_expansion_uses_skew_join_for_high_degree_node(spark):
    edges = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS source", "id + 1 AS target"
    )
    frontier = spark.range(1000).selectExpr(
        "id AS node", "0 AS depth", "CAST(NULL AS BIGINT) AS via"
    )
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_executed_plan(_expand_frontier(frontier, edges))
