import random
import re
import time
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logloom import operators as ops
from logloom.schemas import CLEAN_LOG, PARSED_LOG, schema_of
from logloom.session import temporary_settings
from tests.awkward import EDGE_CASE_LINES, EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_log_line, make_lines_df, rows, table

EDGE_CASE_FIELDS = [
    (
        200,
        1000,
        "a.example.com",
        "GET",
        "/index.html",
        "HTTP/1.0",
        datetime(1995, 7, 1, 0, 0, 1),
    ),
    (304, 0, "10.0.0.1", "GET", "/logo.gif", "HTTP/1.0", datetime(1995, 7, 1, 0, 30)),
    (
        404,
        None,
        "a.example.com",
        "GET",
        "/gone",
        "HTTP/1.0",
        datetime(1995, 7, 1, 23, 59, 59),
    ),
    (
        302,
        None,
        "b.example.com",
        "GET",
        "/moved",
        "HTTP/1.0",
        datetime(1995, 8, 1, 0, 35, 41),
    ),
    (200, 3000, "", "GET", "/index.html", "HTTP/1.0", datetime(1995, 7, 2, 10)),
    (404, None, "", "GET", "/gone", "HTTP/1.0", datetime(1995, 7, 2, 10, 0, 1)),
    (200, 500, "b.example.com", "GET", "/old", "", datetime(1995, 7, 2, 11)),
    (400, None, "b.example.com", "", "", "", datetime(1995, 7, 2, 12)),
    (None, None, "", "", "", "", None),
    (200, 10, "c.example.com", "GET", "/east", "HTTP/1.0", datetime(1995, 7, 3, 1)),
    (200, 10, "c.example.com", "GET", "/month", "HTTP/1.0", None),
    (200, 10, "c.example.com", "GET", "/date", "HTTP/1.0", None),
    (
        200,
        3_000_000_000,
        "c.example.com",
        "GET",
        "/big.iso",
        "HTTP/1.0",
        datetime(1995, 7, 3, 2),
    ),
    (404, None, "c.example.com", "GET", "/user", "HTTP/1.0", datetime(1995, 7, 3, 3)),
    (200, 77, "c.example.com", "GET", "/tail", "HTTP/1.1", datetime(1995, 7, 3, 4)),
    (
        200,
        10,
        "c.example.com",
        "GET",
        "/q?a=1,2",
        "HTTP/1.0",
        datetime(1995, 4, 2, 2, 30),
    ),
]

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def parse_by_plain_search(value):
    if value is None:
        return (None,) * 7

    def extract(pattern, group=1):
        match = re.search(pattern, value, re.ASCII)
        return (match and match[group]) or ""

    status = extract(r'"\s(\d{3})\s')
    size = extract(r'"\s\d{3}\s(\d+)(?:\s|\Z)')
    return (
        int(status) if status else None,
        int(size) if size and int(size) < 2**63 else None,
        extract(r"^(\S+\.\S{2,})\s"),
        extract(r"\[(\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]"),
        *[
            extract(r'\]\s"(\S+)\s(\S+)(?:\s+(\S*))?"(?:\s|\Z)', group)
            for group in (1, 2, 3)
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_edge_case_lines(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = ops.parse_log_time(
            ops.parse_access_log(make_lines_df(spark, EDGE_CASE_LINES))
        )
        assert [tuple(row) for row in parsed.collect()] == EDGE_CASE_FIELDS


def test_cleaning_drops_invalid_rows_and_fills_null_sizes(spark):
    log = ops.clean_access_log(
        make_lines_df(spark, [*EDGE_CASE_LINES, *EDGE_CASE_STRINGS])
    )
    assert_same_rows(
        log.collect(),
        [
            (status, size or 0, *rest)
            for status, size, *rest in EDGE_CASE_FIELDS
            if status
        ],
    )


def test_results_match_declared_schemas(spark):
    lines = make_lines_df(spark, EDGE_CASE_LINES)
    assert (
        ops.parse_access_log(lines).schema.simpleString() == PARSED_LOG.simpleString()
    )
    assert ops.clean_access_log(lines).schema.simpleString() == CLEAN_LOG.simpleString()


def test_fast_paths_match_reference_parser_on_corrupted_lines(spark):
    # The synthetic corruption targets the characters that the parser's fast paths rely on.
    rng = random.Random(3)
    noise = [
        *'"""  ][.-0\t\n\r\x0b\x0c\x00\x1f\x85\u2028\xa0é🙂٣',
        '" 404 ',
        '] "',
        '" ',
        make_log_line(status=500),
    ]
    values = []
    for _ in range(30_000):
        value = rng.choice(EDGE_CASE_LINES)
        for _ in range(rng.randint(1, 3)):
            boundaries = [match.start() for match in re.finditer(r'["\]]|\Z', value)]
            start = (
                max(0, rng.choice(boundaries) + rng.randint(-1, 2))
                if rng.random() < 0.5
                else rng.randint(0, len(value))
            )
            value = (
                value[:start]
                + rng.choice(["", *noise])
                + value[start + rng.choice([0, 0, 1, 4, 99]) :]
            )
        values.append(value)
    for value, row in zip(
        values,
        ops.parse_access_log(make_lines_df(spark, values)).collect(),
        strict=True,
    ):
        assert tuple(row) == parse_by_plain_search(value), value


@hypothesis_settings
@given(st.lists(st.none() | st.text(), min_size=50))
def test_parses_arbitrary_text(spark, values):
    assert_same_rows(
        ops.parse_access_log(make_lines_df(spark, values)).collect(),
        map(parse_by_plain_search, values),
    )


words = st.text(
    st.characters(categories=["L", "N", "P", "S"], exclude_characters='"'),
    min_size=2,
    max_size=12,
)
timestamps = st.datetimes(min_value=datetime(1000, 1, 1)).map(
    lambda timestamp: timestamp.replace(microsecond=0)
)
clean_rows = st.tuples(
    st.integers(0, 999),
    st.integers(0, 2**63 - 1),
    words.map("h.{}".format),
    words,
    words,
    words,
    timestamps,
)


@hypothesis_settings
@given(st.lists(clean_rows, min_size=20))
def test_formatted_requests_round_trip_through_cleaning(spark, requests):
    values = [
        f'{host} - - [{timestamp:%d/%b/%Y:%H:%M:%S} -0700] "{method} {endpoint} {protocol}" {status:03d} {size}'
        for status, size, host, method, endpoint, protocol, timestamp in requests
    ]
    assert_same_rows(
        ops.clean_access_log(make_lines_df(spark, values)).collect(), requests
    )


def test_long_lines_parse_in_linear_time(spark):
    values = [
        "a." * 500_000,
        '] "' * 300_000,
        '] "a ' + '"b' * 500_000,
        '" 200 ' + "9" * 1_000_000 + "x",
    ]
    start = time.monotonic()
    assert [
        row.host for row in ops.parse_access_log(make_lines_df(spark, values)).collect()
    ] == [""] * 4
    assert time.monotonic() - start < 60


def test_fields_and_host_rule_are_configurable(spark):
    lines = make_lines_df(spark, [make_log_line(host="gateway")])
    parsed = ops.parse_access_log(lines, ["endpoint", "host"], "any", keep=["log_name"])
    assert rows(parsed) == [("web", "/", "gateway")]
    with pytest.raises(ValueError, match="agent"):
        ops.parse_access_log(lines, ["agent"])
    with pytest.raises(ValueError, match="strict"):
        ops.parse_access_log(lines, host_rule="strict")


def test_normalizes_time_zone_offsets_to_utc(spark):
    lines = make_lines_df(
        spark,
        [
            make_log_line(seconds=0, offset="-0530"),
            make_log_line(seconds=7.5 * 3600, offset="+0200"),
        ],
    )
    assert rows(ops.clean_access_log(lines, zone="utc").select("time").distinct()) == [
        (datetime(2024, 3, 9, 5, 30),)
    ]
    with pytest.raises(ValueError, match="Paris"):
        ops.clean_access_log(lines, zone="Paris")


def test_derive_column_returns_null_when_cast_fails(spark):
    df = table(
        spark, [("v12",), ("vx",), ("v99999999999",), (None,)], schema_of(text="string")
    )
    derived = ops.derive_column(
        df, lambda text: text and text[1:], "text", "number", "int", drop_source=False
    )
    assert rows(derived) == [
        (None, None),
        ("v12", 12),
        ("v99999999999", None),
        ("vx", None),
    ]
    assert ops.derive_column(df, str, "text", "number", "int").columns == ["number"]
    assert ops.derive_column(df, str, "text", "text", "int").dtypes == [("text", "int")]
