"""Audit and report tests on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from logloom import operators as ops
from logloom.schemas import schema_of
from tests.awkward import SECONDS_PER_DAY, EDGE_CASE_LINES
from tests.support import (
    timestamp_at,
    make_log_line,
    make_lines_df,
    make_log_df,
    make_request,
    rows,
    table,
)


@pytest.fixture(scope="module")
def lines(spark):
    return make_lines_df(spark, EDGE_CASE_LINES)


@pytest.fixture(scope="module")
def log(lines):
    return ops.clean_access_log(lines)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_nulls_and_blanks_are_counted_separately(lines):
    parsed = ops.parse_access_log(lines)
    assert collect_tuples(ops.null_counts(parsed)) == [(1, 6, 0, 0, 0, 0, 0)]
    assert collect_tuples(ops.blank_counts(parsed)) == [(3, 1, 2, 2, 3)]
    assert collect_tuples(ops.stage_counts(lines)) == [(16, 0, 6, 1, 6, 15)]
    assert [
        ops.rows_with_nulls(parsed, cols).count()
        for cols in (None, ["status"], ["host"], [])
    ] == [6, 1, 0, 0]


def test_audits_handle_special_characters_in_column_names(spark):
    df = table(spark, [("", None)], schema_of(a="string", b="integer")).toDF(
        "a.b", "c`d"
    )
    assert rows(ops.null_and_blank_counts(df)) == [("a.b", 1, 0, 1), ("c`d", 1, 1, 0)]


def test_pattern_coverage_accepts_custom_patterns(lines):
    assert collect_tuples(ops.pattern_coverage(lines, {"agent": "agent/"})) == [
        ("agent", 1, 15)
    ]


def test_verification_detects_lost_rows_and_remaining_nulls(lines):
    ops.verify_cleaning(lines)
    with pytest.raises(ops.IntegrityError, match="clean plus dropped"):
        ops.verify_cleaning(
            lines, lambda raw: ops.clean_access_log(raw).filter("status <> 404")
        )
    with pytest.raises(ops.IntegrityError, match="null status or size"):
        ops.verify_cleaning(
            lines, lambda raw: ops.drop_missing_status(ops.parse_access_log(raw))
        )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*records):
        return ops.fingerprint(table(spark, records, schema_of(a="string", b="string")))

    assert fingerprint_rows(("x", None), ("y", "z")) == fingerprint_rows(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows(("x", None)),
                fingerprint_rows((None, "x")),
                fingerprint_rows(("x", "")),
                fingerprint_rows(("x", None), ("x", None)),
            }
        )
        == 5
    )


def test_frequency_tables_are_sorted_by_key(log):
    assert collect_tuples(ops.status_frequency(log)) == [
        (200, 9),
        (302, 1),
        (304, 1),
        (400, 1),
        (404, 3),
    ]
    assert collect_tuples(ops.daily_unique_hosts(log)) == [
        (None, 1),
        (1, 3),
        (2, 3),
        (3, 1),
    ]
    assert collect_tuples(ops.not_found_by_hour(log)) == [(3, 1), (10, 1), (23, 1)]
    assert collect_tuples(ops.not_found_by_day(log, "date")) == [
        (date(1995, 7, day), 1) for day in (1, 2, 3)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_rankings_break_ties_by_key_regardless_of_partitioning(log, partitions):
    log = log.repartition(partitions)
    assert collect_tuples(ops.top_hosts(log, 3)) == [
        (1, "c.example.com", 7),
        (2, "b.example.com", 3),
        (3, "", 2),
    ]
    assert collect_tuples(ops.top_not_found_endpoints(log)) == [
        (1, "/gone", 2),
        (2, "/user", 1),
    ]
    assert collect_tuples(ops.host_at_rank(log, 4)) == [("a.example.com", 2)]
    assert collect_tuples(ops.host_at_rank(log, 9)) == []


def test_size_statistics_include_zero_filled_values(spark):
    stats = ops.content_size_stats(
        ops.clean_access_log(make_lines_df(spark, EDGE_CASE_LINES[:9]))
    )
    assert collect_tuples(stats) == [(0, 3000, 562.5, pytest.approx(1050.085), 8)]
    assert collect_tuples(
        ops.content_size_stats(make_log_df(spark, [make_request(size=4)]))
    ) == [(4, 4, 4.0, None, 1)]


def test_percentiles_of_extreme_and_negative_values(spark):
    values = [-(2**63), -10, -9, -1, 0, 1, 2**62, 2**62 + 1, 2**63 - 2, 2**63 - 1]
    counts = table(
        spark,
        [(None, value, 3) for value in [*values, None]],
        schema_of(k="string", v="long", n="long"),
    )
    percentiles = {f"p{percent}": percent for percent in range(10, 101, 10)}
    assert collect_tuples(
        ops.exact_percentiles(counts, "k", "v", "n", percentiles)
    ) == [(None, 30, *values)]


def test_gap_equal_to_idle_timeout_continues_session(spark):
    log = make_log_df(
        spark, [make_request(seconds=seconds) for seconds in (0, 1800, 3600, 5401)]
    )
    sessions = ops.host_sessions(log).select("session_no", "start_time", "end_time")
    assert rows(sessions) == [
        (1, timestamp_at(0), timestamp_at(3600)),
        (2, timestamp_at(5401), timestamp_at(5401)),
    ]
    assert ops.host_sessions(log, idle=timedelta(minutes=29)).count() == 4


def test_peak_rate_is_independent_of_window_alignment(spark):
    offsets = (0, 1, 60, 60, 200)
    log = make_log_df(
        spark,
        [
            make_request(f"h{start}", start + offset)
            for start in range(2500)
            for offset in offsets
        ],
    )
    assert rows(ops.host_peak_rate(log)) == sorted(
        (f"h{start}", 5, 3, timestamp_at(start + 60)) for start in range(2500)
    )


def test_rolling_windows_count_dates_without_traffic(spark):
    log = make_log_df(
        spark,
        [
            make_request("a", 0),
            make_request("b", 2 * SECONDS_PER_DAY),
            make_request("c", 3 * SECONDS_PER_DAY),
            make_request("a", 9 * SECONDS_PER_DAY),
        ],
    )
    assert [row[1:] for row in rows(ops.rolling_unique_hosts(log, [3, 10]))] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (1, 3),
    ]


def test_spike_is_flagged_only_when_constant_baseline_is_exceeded(spark):
    hours = [*range(170), 169]
    spikes = ops.not_found_spikes(
        make_log_df(
            spark, [make_request(seconds=3600 * hour, status=404) for hour in hours]
        )
    )
    assert rows(spikes) == [
        (timestamp_at(168 * 3600), 1, 1.0, 0.0, False),
        (timestamp_at(169 * 3600), 2, 1.0, 0.0, True),
    ]


def test_consecutive_failing_hours_merge_into_one_incident(spark):
    server_errors = [
        make_request(seconds=3600 * hour, status=503) for hour in (1, 2, 4)
    ] * 3
    log = make_log_df(
        spark,
        [
            *server_errors,
            *[make_request(seconds=3600)] * 57,
            make_request(seconds=3 * 3600, status=500),
        ],
    )
    assert rows(ops.server_error_incidents(log)) == [
        (timestamp_at(3600), timestamp_at(3 * 3600), 63, 6, 1.0),
        (timestamp_at(4 * 3600), timestamp_at(5 * 3600), 3, 3, 1.0),
    ]


def test_host_groups_ignore_404_endpoints_shared_by_many_hosts(spark):
    not_found = [(f"a{n}", "/rare") for n in range(10)] + [
        (f"b{n}", "/common") for n in range(11)
    ]
    groups = ops.not_found_host_groups(
        make_log_df(
            spark, [make_request(host, 0, path, 404) for host, path in not_found * 2]
        )
    )
    assert rows(groups) == [(f"a{n}", "a0", 10) for n in range(10)]


def test_sample_draws_without_replacement_from_every_group(spark):
    values = (
        [make_log_line(size=n) for n in range(2000)]
        + [make_log_line(status=404)] * 3
        + ["", "junk", None]
    )
    sample = ops.sample_lines_by_status(make_lines_df(spark, values)).collect()
    group_sizes = {None: 2, 404: 3, 200: 2000}
    expected = [
        (status, n + 1, size)
        for status, size in group_sizes.items()
        for n in range(min(size, 15))
    ]
    assert Counter(row[:3] for row in sample) == Counter(expected)
    assert Counter(row.value for row in sample) <= Counter(values)


def test_sample_is_not_biased_by_partition_size(spark):
    def make_partition(endpoint, size):
        return spark.range(size, numPartitions=1).select(
            lit(make_log_line(endpoint=endpoint)).alias("value")
        )

    lines = make_partition("/small", 2000).union(make_partition("/large", 18_000))
    sampled = [
        row.value
        for seed in range(4)
        for row in ops.sample_lines_by_status(lines, 250, seed * 100).collect()
    ]
    assert sum("/small" in value for value in sampled) / len(sampled) == pytest.approx(
        0.1, abs=0.03
    )
