"""Edge-case test data. All of it is synthetic, including the corrupted text."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from logloom.sources.old_exports import CSV_HEADER
from logloom.sources.tables import TABLES
from tests.support import arrow_table, timestamp_at, make_log_line, make_request

SECONDS_PER_DAY = 86_400

EDGE_CASE_LINES = [
    'a.example.com - - [01/Jul/1995:00:00:01 -0400] "GET /index.html HTTP/1.0" 200 1000',
    '10.0.0.1 - - [01/Jul/1995:00:30:00 -0400] "GET /logo.gif HTTP/1.0" 304 0',
    'a.example.com - - [01/Jul/1995:23:59:59 -0400] "GET /gone HTTP/1.0" 404 -',
    'b.example.com - - [01/Aug/1995:00:35:41 -0400] "GET /moved HTTP/1.0" 302 -',
    'gateway - - [02/Jul/1995:10:00:00 -0400] "GET /index.html HTTP/1.0" 200 3000',
    'a.b - - [02/Jul/1995:10:00:01 -0400] "GET /gone HTTP/1.0" 404 -',
    'b.example.com - - [02/Jul/1995:11:00:00 -0400] "GET /old" 200 500',
    'b.example.com - - [02/Jul/1995:12:00:00 -0400] "GET /a b HTTP/1.0" 400 -',
    "cut.example.c",
    'c.example.com - - [03/Jul/1995:01:00:00 +0200] "GET /east HTTP/1.0" 200 10',
    'c.example.com - - [03/Xyz/1995:01:00:00 -0400] "GET /month HTTP/1.0" 200 10',
    'c.example.com - - [31/Feb/1995:01:00:00 -0400] "GET /date HTTP/1.0" 200 10',
    'c.example.com - - [03/Jul/1995:02:00:00 -0400] "GET /big.iso HTTP/1.0" 200 3000000000',
    'c.example.com - 123 [03/Jul/1995:03:00:00 -0400] "GET /user HTTP/1.0" 404 -',
    'c.example.com - - [03/Jul/1995:04:00:00 -0400] "GET /tail HTTP/1.1" 200 77 "-" "agent/1.0"',
    'c.example.com - - [02/Apr/1995:02:30:00 -0500] "GET /q?a=1,2 HTTP/1.0" 200 10',
]

EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "\t",
        "  padded  ",
        "value",
        "null",
        "# a notice",
        "\x00",
        "\x00 first",
        "\ufeffmarked",
    ],
    *['"', '""', 'a"b', ",", "a,b", "\\", "ends\\", '\\"', r"\N", r"\\N", r"x\N", "N"],
    *[
        "two\nlines",
        "\n",
        "cr\rlf\r\n",
        "\r",
        "地図",
        "🙂",
        "\u2028",
        "\x85",
        "x" * 20_000,
    ],
]

TIMESTAMPS = [
    *[
        None,
        "",
        "10/Mar/2024:02:30:00 -0500",
        "03/Nov/2024:01:30:00 -0400",
        "29/Feb/2024:23:59:59 +0530",
    ],
    *[
        "29/Feb/2023:00:00:00 +0000",
        "01/JAN/2024:00:00:00 +0000",
        "01/jan/2024:00:00:00 +0000",
    ],
    *[
        "01/Jan/2024:24:00:00 +0000",
        "01/Jan/2024:23:59:60 +0000",
        "01/Jan/2024:23:60:00 +0000",
    ],
    *[
        "00/Jan/2024:00:00:00 +0000",
        "01/Jan/0000:00:00:00 +0000",
        "31/Dec/1969:23:59:59 -0000",
    ],
    *[
        "01/Jan/2024:00:00:00 +1800",
        "01/Jan/2024:00:00:00 -1801",
        "01/Jan/2024:00:00:00 +0060",
    ],
    *[
        "01/Jan/2024:00:00:00 -0030",
        " 01/Jan/2024:00:00:00 +0000",
        "01/Jan/2024:00:00:00 +0000\n",
    ],
    *[
        "01/Jan/2024:00:00:00",
        "٠١/Jan/2024:00:00:00 +0000",
        "10/Oct/1582:12:00:00 +0100",
    ],
]

HOSTS = [
    "",
    "A.example",
    "a.example",
    "é.example",
    "～.example",
    "🙂.example",
    *[f"h{n}.example" for n in range(20)],
]
ENDPOINTS = [
    *[
        "",
        "/",
        "/?x=1",
        "//",
        "/a/",
        "/a//b/",
        "/a/b.html",
        "/a/b.htm",
        "/a/b.html?u=/x/y",
        "/A/b.html",
        "?q",
        "*",
    ],
    *[
        "/地図/",
        "/地/",
        "/🙂.html",
        "/～.html",
        "http://proxy.invalid/a/",
        '/q?"a",b',
        *[f"/p{n}/" for n in range(25)],
    ],
]


def good_json(**overrides):
    fields = {
        "status": 200,
        "content_size": 5,
        "host": "h",
        "method": "GET",
        "endpoint": "/é",
        "protocol": "",
    }
    return json.dumps({**fields, "time": "2023-10-05T14:03:09", **overrides})


GOOD_JSON = [
    good_json(),
    good_json(time=None),
    good_json(time="2024-03-10T02:30:00.123"),
    good_json(status=-(2**31), content_size=2**63 - 1),
    good_json(extra=[1, {"a": 10**40}], Status="x", seal={"a": 1}),
    good_json(host='"\\\n🙂'),
    good_json().replace(', "time": "2023-10-05T14:03:09"', ""),
    f" {good_json()}\t",
]

BAD_JSON = [
    *[
        None,
        "",
        " ",
        "{}",
        "null",
        "7",
        '"text"',
        f"[{good_json()}]",
        good_json()[:-1],
        good_json()[:30],
    ],
    *[good_json() + suffix for suffix in (" x", "}", ",", good_json(), ',"seal":1}')],
    *[
        good_json() + suffix
        for suffix in (
            ',"x":1',
            f',"x":{good_json()}',
            ',"protocol":"H","time":"2023-10-05T14:03:09"',
        )
    ],
    *[
        good_json() + suffix
        for suffix in ("]", f",{good_json()}", ",null", ',{"seal":"1"}]')
    ],
    *[prefix + good_json() for prefix in ('null,"record":', "null,", "{},", "[", ",")],
    good_json().replace('"', "'"),
    good_json().replace('"status"', '"Status"'),
    good_json().replace("200", "0200"),
    *[
        good_json(status=status)
        for status in ("200", "", 200.0, 2**31, None, True, [200])
    ],
    *[good_json(content_size=size) for size in (2**63, "-", 1e3)],
    *[good_json(host=host) for host in (None, 7, False, {"a": "b"}, ["h"])],
    *[
        good_json(time=time)
        for time in ("", 5, "2023-10-05", "2023-10-05 14:03:09", "2023-02-29T00:00:00")
    ],
    *[
        good_json(time=f"2023-10-05T{time}")
        for time in ("24:00:00", "14:03:60", "14:03:09.1", "14:03:09Z")
    ],
]

GOOD_CSV = [
    "200,5,h,GET,/,HTTP/1.1,2023-09-01T02:21:01",
    '200,5,"",,"/q?""a"",b",HTTP/1.1,2024-03-10T02:30:00.123',
    '"200","9223372036854775807", h ,GET,"/a\\",\\N,',
    '-1,007,"""","a\nb",/地図,#,""',
    '200,5,h,GET,"' + 'x""' * 20_000 + '",p,',
]

BAD_CSV = [
    *[
        None,
        "",
        ",,,,,,",
        CSV_HEADER.upper(),
        "200,5,h,GET,/,p",
        "200,5,h,GET,/,p,,",
        '200,5,h,GET,/,p,"',
    ],
    *[
        f"{numeric_fields},h,GET,/,p,"
        for numeric_fields in (
            "n/a,5",
            "200,",
            " 200,5",
            "200.0,5",
            "2147483648,5",
            f"200,{2**63}",
        )
    ],
    *[
        f"200,5,h,GET,/,p,{time}"
        for time in (" ", "2023", "2023-09-31T00:00:00", "2023-09-01T02:21:01.5")
    ],
    '200,5,h,GET,"/open,p,2023-09-01T02:21:01',
]


def generate_edge_case_requests(rng):
    """Generate request bursts with gaps at and around each threshold, a third of them skewed to one host."""
    requests = []
    for _ in range(150):
        host = "proxy.example" if rng.random() < 1 / 3 else rng.choice(HOSTS)
        seconds = (
            rng.choice([-70, -69, -40, -33, -8, -1, 0, 1, 1, 2, 9, 23, 31, 100])
            * SECONDS_PER_DAY
            + rng.randrange(8) * 1800
        )
        for _ in range(rng.randint(1, 16)):
            seconds += rng.choice(
                [0, 0, 0.5, 1, 59, 59.5, 60, 61, 1799, 1800, 1800.5, 1801]
            )
            status = rng.choice([200] * 6 + [404] * 3 + [304, 302, 500, 0, 999])
            endpoint = (
                f"/probe{rng.randrange(150)}"
                if status == 404 and rng.random() < 0.3
                else rng.choice(ENDPOINTS)
            )
            size = rng.choice([0, 1, 3_000_000_000, rng.randrange(5000)])
            request = make_request(
                host, None if rng.random() < 0.03 else seconds, endpoint, status, size
            )
            requests += [request] * rng.choice([1, 1, 1, 3])
    return requests


def generate_edge_case_lines(rng):
    lines = (
        EDGE_CASE_LINES
        + EDGE_CASE_STRINGS
        + [
            f'a.example - 404 [{timestamp}] "GET / HTTP/1.1" 200 404'
            for timestamp in TIMESTAMPS
        ]
    )
    for _ in range(700):
        seconds = rng.choice(
            [0, 3600, 7201, SECONDS_PER_DAY + 7200, 30 * SECONDS_PER_DAY]
        ) + rng.choice([0, 299, 300, 600, 2400, 2401])
        size = rng.choice(["-", 0, 17, 2**63, "12x", '5 "-" "a b"'])
        offset = rng.choice(["+0000", "+0000", "+0000", "-0500", "+2500"])
        status = rng.choice([200, 404, 0])
        lines.append(
            make_log_line(
                rng.choice(HOSTS[:8]),
                seconds,
                rng.choice(ENDPOINTS),
                status,
                size,
                offset,
            )
        )
    return lines + lines[:80]


def write_edge_case_tables(data_dir):
    rng = random.Random(1)
    lines = generate_edge_case_lines(rng)
    requests = generate_edge_case_requests(rng)
    feed = [
        (
            line_id,
            rng.choice(["s", "S", ""]),
            timestamp_at(3600)
            + timedelta(seconds=rng.choice([-1, 0, 0.9, 1, SECONDS_PER_DAY])),
            line,
        )
        for line_id, line in enumerate(lines, start=-5)
    ] + [(2**62, "untimed", timestamp_at(0), None)]
    parsed_rows = [
        tuple(
            None if rng.random() < 0.1 else value
            for value in (*request[:3], rng.choice(TIMESTAMPS), *request[3:6])
        )
        for request in requests
    ]
    write_tables(
        data_dir,
        access_lines=[
            (rng.choice(["web", "Web", "", "a/b=c", "é"]), line) for line in lines
        ]
        + [("empty", None)],
        parsed_requests=[*parsed_rows, (None,) * 7],
        request_archive=requests,
        line_feed=feed + feed[::7] + feed[::49],
        json_export_lines=[("part-0", line) for line in (GOOD_JSON + BAD_JSON) * 2],
        csv_export_lines=[
            ("part-0", line) for line in [CSV_HEADER, *GOOD_CSV, *BAD_CSV] * 2
        ],
        host_labels=[
            (host, rng.choice([True, False, None]), rng.random() < 0.3)
            for host in [*HOSTS, "absent"]
        ],
    )


def write_tables(data_dir, **rows_by_table):
    """Write every standard table to Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
