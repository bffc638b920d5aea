"""Tests for referrers, funnels, frequent page sets and cache sizing against hand-computed or simulated results."""

import random
from collections import OrderedDict
from datetime import date

from pyspark.sql.functions import col

from logloom import operators as ops
from tests.awkward import SECONDS_PER_DAY
from tests.support import (
    assert_same_rows,
    make_log_line,
    make_lines_df,
    make_log_df,
    make_request,
    rows,
    measure_shuffle_bytes,
)


def test_referrers_and_user_agents_are_labelled(spark):
    lines = [
        make_log_line("a.example", endpoint="/b")
        + ' "HTTPS://News.Éx:8080/x" "Bot/1.0 (x)"',
        make_log_line("b.example", endpoint="/a", status=404, size="-")
        + ' "http://news.Éx?q" "Bot x"',
        make_log_line() + ' "news.example" ""',
        make_log_line(),
        'no status "http://x" "y"',
    ]
    assert rows(ops.referrer_agent_report(make_lines_df(spark, lines))) == [
        ("agent", None, 1, 1, 0, "/"),
        ("agent", "", 1, 1, 0, "/"),
        ("agent", "Bot", 2, 2, 1, "/a"),
        ("referrer", None, 1, 1, 0, "/"),
        ("referrer", "-", 1, 1, 0, "/"),
        ("referrer", "news.Éx", 2, 2, 1, "/a"),
    ]


def test_custom_funnel_stages_require_strict_time_order_within_a_visit(spark):
    stages = [col("endpoint") == endpoint for endpoint in ("/cart", "/pay", "/cart")]
    requests = [
        make_request("a", SECONDS_PER_DAY - 10, "/cart"),
        make_request("a", SECONDS_PER_DAY - 10, "/pay"),
        make_request("a", SECONDS_PER_DAY + 1790, "/x", 500),
    ]
    requests += [
        make_request("a", SECONDS_PER_DAY + 3590, "/pay", 399),
        make_request("a", SECONDS_PER_DAY + 5391, "/cart"),
    ]
    requests += [
        make_request("b", 0, "/pay"),
        make_request("b", 1, "/cart"),
        make_request("b", 2, "/pay", 400),
        make_request("c", 0, "/x"),
    ]
    first_day = date(2024, 3, 9)
    second_day = date(2024, 3, 10)
    assert rows(ops.visit_funnel(make_log_df(spark, requests), stages)) == [
        *[
            (first_day, 1, 3, 2, 0.0),
            (first_day, 2, 3, 1, 3600.0),
            (first_day, 3, 3, 0, None),
        ],
        *[
            (second_day, 1, 1, 1, 0.0),
            (second_day, 2, 1, 0, None),
            (second_day, 3, 1, 0, None),
        ],
    ]


def test_page_sets_require_minimum_support_of_five_visits(spark):
    visits = (
        [["/a/", "/b/", "/c/"]] * 4
        + [["/a/", "/b/?x", "/b/"]]
        + [["/a/"]] * 3
        + [["/d/"]] * 2
    )
    requests = [
        make_request("a", 1801 * i, page)
        for i, pages in enumerate(visits)
        for page in pages
    ]
    actual = ops.pages_viewed_together(make_log_df(spark, requests)).collect()
    assert_same_rows(
        actual, [("/a/", "/b/", 5, 5 / 8, 1.25), ("/b/", "/a/", 5, 1.0, 1.25)]
    )


def test_cache_hits_across_blocks_match_lru_simulation(spark):
    rng = random.Random(4)
    accesses = sorted(
        (rng.randrange(2000), f"/{int(rng.paretovariate(0.5))}", rng.randrange(99))
        for _ in range(4000)
    )
    expected = []
    for capacity in (1, 2, 7, 60):
        cache, hit_sizes = OrderedDict(), []
        for _, endpoint, size in accesses:
            hit_sizes += [size] * cache.pop(endpoint, False)
            cache[endpoint] = True
            if len(cache) > capacity:
                cache.popitem(last=False)
        expected.append((capacity, len(hit_sizes), sum(hit_sizes)))
    log_df = make_log_df(
        spark,
        [
            make_request("a", seconds, endpoint, size=size)
            for seconds, endpoint, size in accesses
        ],
    )
    actual_df = ops.cache_sizing(log_df, [1, 2, 7, 60], block_rows=100)
    assert rows(actual_df.select("capacity", "hits", "hit_bytes")) == expected


def test_cache_sizing_shuffle_bytes_scale_linearly_with_request_count(spark):
    def measure_cache_sizing_shuffle(n_requests):
        log_df = make_log_df(
            spark,
            [
                make_request("a", second, f"/{random.Random(second).random()}")
                for second in range(n_requests)
            ],
        )
        return measure_shuffle_bytes(
            spark, lambda: ops.cache_sizing(log_df, [500], block_rows=1000).collect()
        )

    assert measure_cache_sizing_shuffle(
        80_000
    ) < 1.3 * 5 * measure_cache_sizing_shuffle(16_000)
