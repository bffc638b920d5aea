"""Boundary-value tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

from logloom import operators as ops
from logloom import streaming
from logloom.schemas import LINE_FEED
from tests.awkward import SECONDS_PER_DAY
from tests.support import (
    timestamp_at,
    make_log_line,
    make_lines_df,
    make_log_df,
    make_request,
    rows,
    table,
)


def test_404_is_attributed_to_page_view_within_previous_30_minutes(spark):
    log = [
        *[
            make_request("a", 0, "/b.html"),
            make_request("a", 0, "/a.html?x", 304),
            make_request("a", 5, "/logo.gif"),
        ],
        *[
            make_request("a", seconds, "/gone", 404)
            for seconds in (-1, 0, 1800, 1800, 1801, None)
        ],
        *[
            make_request("b", 0, "/moved/", 302),
            make_request("b", 1, "/gone", 404),
            make_request("", 1, "/gone", 404),
        ],
        *[
            make_request("c", 0, "/a.html"),
            make_request("c", 1, "/z/"),
            make_request("c", 2, "", 404),
        ],
    ]
    expected = [("", "/z/", 1, 1), ("/gone", None, 3, 2), ("/gone", "/a.html", 3, 1)]
    assert rows(ops.not_found_sources(make_log_df(spark, log))) == expected


def test_transition_requires_different_page_within_30_minutes(spark):
    views = [
        (0, "/"),
        (0, "/a/"),
        (1800, "/b/"),
        (3601, "/"),
        (3602, "/?again"),
        (3603, "/x.css"),
        (3604, "/b/"),
    ]
    log = [make_request("a", *view) for view in views]
    log += [
        make_request("b", 0, "/"),
        make_request("b", 1, "/c/", 404),
        make_request("b", 2, "/a/"),
        make_request("b", 2, "/a/"),
    ]
    log += [make_request("", 0, "/"), make_request("", 1, "/a/")]
    expected = [
        ("/", "/a/", 2, 2, 2 / 3),
        ("/", "/b/", 1, 1, 1 / 3),
        ("/a/", "/b/", 1, 1, 1.0),
    ]
    assert rows(ops.page_transitions(make_log_df(spark, log))) == expected


def test_broken_endpoints_count_only_404s_strictly_after_last_success(spark):
    log = [
        *[
            make_request("a", 0, "/x", 200),
            make_request("a", 5, "/x", 304),
            make_request("a", 5, "/x", 404),
        ],
        *[
            make_request("a", 6, "/x", 404),
            make_request("", 7, "/x", 404),
            make_request("", 7, "/x", 404),
            make_request("a", 8, "/x", 302),
        ],
        *[
            make_request("a", None, "/x", 200),
            make_request("a", 0, "/never", 404),
            make_request("a", 0, "", 200),
        ],
        *[
            make_request("a", 1, "", 404),
            make_request("a", 0, "/mended", 404),
            make_request("a", 1, "/mended", 200),
        ],
    ]
    assert rows(ops.broken_endpoints(make_log_df(spark, log))) == [
        ("/x", timestamp_at(5), timestamp_at(6), 3, 2)
    ]


def test_detects_gaps_over_one_hour_per_log_in_utc(spark):
    values = [
        make_log_line(seconds=0),
        make_log_line(seconds=3600),
        make_log_line(seconds=10_800, offset="+0100"),
        make_log_line(seconds=10_801),
    ]
    values += [
        make_log_line(seconds=9000, offset="+1900"),
        make_log_line(seconds=9000).removesuffix(" 200 10"),
    ]
    lines_df = make_lines_df(spark, values).union(
        make_lines_df(spark, [make_log_line(seconds=9000)], "other")
    )
    assert rows(ops.logging_gaps(lines_df)) == [
        ("web", timestamp_at(7200), timestamp_at(10_801), 3601)
    ]


def test_feed_lateness_deduplicates_lines_and_uses_whole_seconds(spark):
    truncated = make_log_line().removesuffix(" 200 10")
    feed = [
        (1, "s", timestamp_at(3600.9), make_log_line()),
        (3, "s", timestamp_at(-0.5), make_log_line()),
        (4, "s", timestamp_at(7), truncated),
        (5, "s", timestamp_at(0), None),
    ]
    feed += [(2, "s", timestamp_at(3601), make_log_line())] * 3 + [
        (6, "t", timestamp_at(0), "junk")
    ]
    expected = [("s", 7, 5, 1, 1, 7, 3601), ("t", 1, 1, 1, 0, None, None)]
    assert rows(ops.feed_lateness(table(spark, feed, LINE_FEED))) == expected


def test_requests_roll_up_to_all_ancestor_directories(spark):
    log = [
        make_request("a", 0, "/a/b/c.html?u=/x/", 404, 1),
        make_request("", 0, "/a/", size=2),
        make_request("a", 0, "/a", size=4),
    ]
    log += [
        make_request("a", None, "//", size=8),
        make_request(endpoint="a/b/"),
        make_request(endpoint=""),
    ]
    expected = [
        ("/", 1, 4, 15, 2, 1),
        ("//", 2, 1, 8, 1, 0),
        ("/a/", 2, 2, 3, 2, 1),
        ("/a/b/", 3, 1, 1, 1, 1),
    ]
    assert rows(ops.directory_traffic(make_log_df(spark, log))) == expected


def test_compares_only_consecutive_months_with_traffic(spark):
    march_start = -8 * SECONDS_PER_DAY
    log = [
        make_request("a", march_start - 1, endpoint)
        for endpoint in ("/gone", "/same", "/up", "/down", "/down")
    ]
    log += [
        make_request("a", march_start, endpoint)
        for endpoint in ("", "/same", "/up", "/up", "/down")
    ]
    log += [
        make_request("a", 60 * SECONDS_PER_DAY, "/may"),
        make_request("a", None, "/untimed"),
    ]
    changes = [
        ("", 1, 0, 1, "new"),
        ("/down", 1, 2, -1, "down"),
        ("/gone", 0, 1, -1, "gone"),
    ]
    changes += [("/same", 1, 1, 0, "same"), ("/up", 2, 1, 1, "up")]
    assert rows(ops.monthly_endpoint_change(make_log_df(spark, log))) == [
        (date(2024, 3, 1), *row) for row in changes
    ]


def test_hourly_streaming_window_includes_start_boundary_and_late_lines(spark):
    feed = [
        (1, "s", timestamp_at(3600.9), make_log_line()),
        *[(2, "s", timestamp_at(7200), make_log_line(seconds=3599, status=404))] * 2,
    ]
    feed += [
        (3, "s", timestamp_at(0), make_log_line(offset="-0100")),
        (4, "s", timestamp_at(0), make_log_line(offset="+1801")),
        (5, "s", timestamp_at(0), "junk"),
    ]
    job = streaming.replay(
        table(spark, feed, LINE_FEED),
        streaming.HourlyNotFound,
        deliveries=2,
        state_partitions=1,
    )
    assert rows(job.read()) == [
        ("s", timestamp_at(0), 2, 1, 1),
        ("s", timestamp_at(3600), 1, 0, 0),
    ]


def test_burst_requires_five_404s_in_end_exclusive_window(spark):
    not_found = [("a.example", seconds) for seconds in (0, 300, 300, 300, 599, 600)]
    not_found += [("b.example", seconds) for seconds in (0, 1, 2, 3, 600)] + [
        ("dotless", 0)
    ] * 5
    feed = [
        (n, "s", timestamp_at(0), make_log_line(host, seconds, status=404))
        for n, (host, seconds) in enumerate(not_found)
    ]
    duplicated_df = table(spark, feed * 2, LINE_FEED)
    job = streaming.replay(
        duplicated_df, streaming.NotFoundBursts, deliveries=2, state_partitions=1
    )
    assert rows(job.read()) == [
        ("a.example", timestamp_at(0), 5, timestamp_at(0), timestamp_at(599)),
        ("a.example", timestamp_at(300), 5, timestamp_at(300), timestamp_at(600)),
    ]


def test_classifies_each_line_defect_type(spark):
    # These lines are intentionally malformed.
    malformed_lines = {
        "null line": None,
        "empty line": " \t",
        "no status": "notice",
        "lines run together": f"{make_log_line()} {make_log_line()}",
        "no host": make_log_line("dotless"),
        "no time": make_log_line(offset=""),
        "impossible time": make_log_line().replace("Mar", "mar"),
        "impossible offset": make_log_line(offset="+1801"),
        "no request": make_log_line(endpoint="/a b"),
        "no size": make_log_line(size="-"),
    }
    dropped_defects = ("null line", "empty line", "no status")
    lines_df = make_lines_df(
        spark, [*malformed_lines.values(), make_log_line(offset="+1800")] * 2
    )
    expected = [
        (defect, defect in dropped_defects, 2, 1, line)
        for defect, line in malformed_lines.items()
    ]
    assert rows(ops.line_defects(lines_df)) == sorted(expected)


def test_retention_weeks_begin_on_monday(spark):
    monday = 2 * SECONDS_PER_DAY
    log = [
        make_request("a", monday - 1),
        make_request("a", monday),
        make_request("b", 0),
        make_request("b", monday + 7 * SECONDS_PER_DAY),
    ]
    log += [
        make_request("c", monday),
        make_request("c", monday + 7 * SECONDS_PER_DAY - 1),
        make_request("", 0),
        make_request("d", None),
    ]
    first_cohort = date(2024, 3, 4)
    second_cohort = date(2024, 3, 11)
    expected = [
        (first_cohort, 0, 2, 1.0),
        (first_cohort, 1, 1, 0.5),
        (first_cohort, 2, 1, 0.5),
        (second_cohort, 0, 1, 1.0),
    ]
    assert rows(ops.weekly_host_retention(make_log_df(spark, log))) == expected


def test_hosts_roll_up_into_their_networks(spark):
    hosts = ["10.0.0.1"] * 3 + [
        "10.0.0.2",
        "10.0.1.1",
        "A.Example.org",
        "example.org",
        "",
    ]
    hosts += ["alpha.co.uk", "www.alpha.co.uk", "beta.co.uk"]
    traffic_df = ops.network_traffic(
        make_log_df(spark, [make_request(host) for host in hosts])
    )
    assert rows(
        traffic_df.select("network", "hosts", "requests", "top_host_share")
    ) == [
        ("10.0.0.0/24", 2, 4, 0.75),
        ("10.0.1.0/24", 1, 1, 1.0),
        ("alpha.co.uk", 2, 2, 0.5),
        ("beta.co.uk", 1, 1, 1.0),
        ("example.org", 2, 2, 0.5),
    ]


def test_single_request_session_counts_as_bounce(spark):
    log = [
        make_request("a", 0, "/z"),
        make_request("a", 0, "/"),
        make_request("a", 1800, "/x"),
        make_request("a", 3601, "/x"),
    ]
    sessions_df = ops.host_sessions(
        make_log_df(spark, [*log, make_request("b", 0, "/")])
    )
    assert rows(ops.landing_endpoints(sessions_df)) == [
        ("/", 2, 0.5, 2.0, 900.0),
        ("/x", 1, 1.0, 1.0, 0.0),
    ]


def test_session_stays_active_through_last_minute_and_across_midnight(spark):
    log = [
        make_request("a", SECONDS_PER_DAY - 120),
        make_request("a", SECONDS_PER_DAY + 60),
        make_request("b", SECONDS_PER_DAY - 1),
        make_request("c", SECONDS_PER_DAY + 119),
    ]
    log += [
        make_request("d", SECONDS_PER_DAY + 120),
        make_request("e", SECONDS_PER_DAY + 120),
        make_request("f", 0),
    ]
    expected = [
        (date(2024, 3, 9), 2, timestamp_at(SECONDS_PER_DAY - 60)),
        (date(2024, 3, 10), 2, timestamp_at(SECONDS_PER_DAY + 60)),
    ]
    assert (
        rows(ops.peak_concurrent_sessions(ops.host_sessions(make_log_df(spark, log))))
        == expected
    )
