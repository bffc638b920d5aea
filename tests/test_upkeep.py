"""Tests for request history, log line repair and pseudonymised publishing. The malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col, desc

from logloom.jobs import (
    RequestHistory,
    history,
    publish_pseudonymised,
    repair_damaged_lines,
    sharing,
)
from logloom.operators import IntegrityError, numbered
from logloom.session import temporary_settings
from tests.awkward import SECONDS_PER_DAY
from tests.support import (
    timestamp_at,
    sort_rows,
    make_log_line,
    make_lines_df,
    make_log_df,
    make_request,
    rows,
)


def test_reloading_a_source_overwrites_only_that_source(spark, tmp_path):
    request_history = RequestHistory(spark, str(tmp_path))
    assert request_history.load(
        "archive", make_log_df(spark, [make_request("old")]), history.from_requests
    )
    assert request_history.load(
        "raw",
        make_lines_df(spark, [make_log_line("first.example"), "junk"]),
        history.from_lines,
    )
    replacement_df = make_lines_df(spark, [make_log_line("second.example"), None])
    assert [
        request_history.load("raw", replacement_df, history.from_lines)
        for _ in range(2)
    ] == [True, False]
    with pytest.raises(IntegrityError, match="rows of raw"):
        request_history.load(
            "raw",
            make_lines_df(spark, [make_log_line()] * 2),
            lambda lines_df: history.from_lines(lines_df).distinct(),
        )
    assert rows(request_history.requests().select("source", "host")) == [
        ("archive", "old"),
        ("raw", "second.example"),
    ]
    assert rows(request_history.quarantine()) == [("raw", None)]
    assert any(
        "/log_date=2024-03-09/" in path
        for path in request_history.requests().inputFiles()
    )


def test_each_repair_is_applied_once_and_recorded(spark, tmp_path):
    def strip_utc_offset(line):
        return line.replace(" +0000]", "]")

    fully_repaired_line = make_log_line(endpoint="/a%20b%20c", size="-", offset="+0100")
    expected_repairs = {
        f" \t{make_log_line()}": make_log_line(),
        strip_utc_offset(make_log_line(endpoint="/a b c"))
        .replace("Mar", "mAR")
        .removesuffix(" 10"): fully_repaired_line,
        f"{make_log_line()} {make_log_line()}".replace(
            "Mar", "MAR"
        ): f"{make_log_line()} {make_log_line().replace('Mar', 'MAR')}",
    }
    offset_reference_lines = [
        make_log_line(offset=offset) for offset in ("+0100", "-0500", "+2500", "+2500")
    ] * 4
    unchanged_lines = [
        *offset_reference_lines,
        None,
        "",
        strip_utc_offset(make_log_line(seconds=SECONDS_PER_DAY)),
        make_log_line().replace("Mar", "xyz"),
    ]
    lines_df = make_lines_df(
        spark, [*expected_repairs, f" \t{make_log_line()}", *unchanged_lines]
    )
    changes_df = repair_damaged_lines(
        lines_df.union(
            make_lines_df(spark, [strip_utc_offset(make_log_line())], "other")
        ),
        f"{tmp_path}/out",
    )
    assert rows(changes_df.select("value", "repaired")) == sorted(
        [*expected_repairs.items(), (f" \t{make_log_line()}", make_log_line())]
    )
    assert rows(changes_df.filter(col("repaired") == fully_repaired_line))[0][3:] == (
        200,
        "a.example",
        "/a%20b%20c",
        timestamp_at(-3600),
    )
    output_df = spark.read.parquet(f"{tmp_path}/out").filter("log_name = 'web'")
    assert rows(output_df.select("value")) == sort_rows(
        (expected_repairs.get(line, line),) for _, line in lines_df.collect()
    )
    with pytest.raises(FileExistsError):
        repair_damaged_lines(lines_df, f"{tmp_path}/out")


def test_publish_assigns_visitor_ids_and_suppresses_rare_paths(spark, tmp_path):
    first_seen_by_host = {"e": 1, "c": 2, "d": 2, "b": 61, "a": None, "": 0}
    requests = [
        make_request(host, seconds, f"/all?by={host}")
        for host, seconds in first_seen_by_host.items()
    ]
    requests += [
        make_request(host, 120, "/few") for host in ("b", "c", "d", "e", "e", "")
    ]
    published_df = publish_pseudonymised(
        make_log_df(spark, requests), f"{tmp_path}/out"
    )
    assert rows(
        published_df.filter("path = '/all'").select("visitor", "minute_start")
    ) == [
        *[(visitor, timestamp_at(0)) for visitor in (None, 1, 2, 3)],
        *[(4, timestamp_at(60)), (5, None)],
    ]
    assert rows(published_df.filter("path is null").select("visitor")) == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    with pytest.raises(FileExistsError):
        publish_pseudonymised(make_log_df(spark, requests), f"{tmp_path}/out")


def test_publish_aborts_if_a_rare_path_would_be_exposed(spark, tmp_path, monkeypatch):
    original_pseudonymised = sharing.pseudonymised
    monkeypatch.setattr(
        sharing,
        "pseudonymised",
        lambda log_df, min_hosts: original_pseudonymised(log_df, 1),
    )
    with pytest.raises(IntegrityError, match="rare paths"):
        publish_pseudonymised(make_log_df(spark, [make_request()]), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows(numbered(spark.range(500), [desc("id")], "n")) == [
            (n, 500 - n) for n in range(500)
        ]
