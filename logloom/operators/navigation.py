"""Clickstream analysis, with navigation inferred without a referrer field.

A page view is a successful request, with a timestamp and a known host, for a path ending in '/' or '.html'.
A transition (move) is two consecutive views of different pages by one host, within the idle timeout.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, last, lit, struct, when

from logloom.functions.requests import (
    has_host,
    has_time,
    is_not_found,
    is_successful,
    path,
    sum_columns,
    unique_host_count,
)
from logloom.functions.times import period_number
from logloom.operators.graphs import pagerank, shortest_paths
from logloom.operators.sessions import SESSION_TIMEOUT
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize


def page_views(log: DataFrame) -> DataFrame:
    """Return the ``host``, ``time`` and ``page`` of every page view, including duplicates."""
    successful = log.filter(is_successful() & has_time() & has_host()).select(
        "host", "time", path().alias("page")
    )
    return successful.filter(col("page").endswith("/") | col("page").endswith(".html"))


def page_moves(log: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return the ``host``, ``from_page`` and ``to_page`` of every transition."""
    views = _with_previous_page(page_views(log).distinct(), timeout)
    return views.filter(col("previous_page") != col("page")).select(
        "host", col("previous_page").alias("from_page"), col("page").alias("to_page")
    )


def page_transitions(log: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Count transitions and distinct hosts per page pair, with its share of all transitions out of ``from_page``."""
    pairs = (
        page_moves(log, timeout)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), unique_host_count())
    )
    pairs = materialize(pairs, "transitions")
    totals = pairs.groupBy("from_page").agg(F.sum("moves").alias("total"))
    return (
        join_lookup(pairs, totals, "from_page")
        .withColumn("share", col("moves") / col("total"))
        .drop("total")
    )


def not_found_sources(
    log: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Locate broken links by counting 404s per endpoint and the host's last viewed page, if any."""
    views = page_views(log).groupBy("host", "time").agg(F.min("page").alias("page"))
    not_found_counts = (
        log.filter(is_not_found() & has_time() & has_host())
        .groupBy("host", "time", "endpoint")
        .agg(count("*").alias("not_found"))
    )
    return (
        _with_previous_page(views, timeout, not_found_counts)
        .filter(col("page").isNull())
        .groupBy("endpoint", col("previous_page").alias("source_page"))
        .agg(*sum_columns("not_found"), unique_host_count())
    )


def page_graph(
    log: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> tuple[DataFrame, DataFrame]:
    """Build the page nodes (``node``, ``views``) and transition edges (``source``, ``target``, ``weight``).

    Both are derived from one scratch table of view counts by page and previous page.
    """
    views = (
        page_views(log).groupBy("host", "time", "page").agg(count("*").alias("views"))
    )
    pair_counts = (
        _with_previous_page(views, timeout)
        .groupBy(col("previous_page").alias("source"), col("page").alias("target"))
        .agg(count("*").alias("weight"), *sum_columns("views"))
    )
    pair_counts = materialize(pair_counts, "page-graph")
    pages = pair_counts.groupBy(col("target").alias("node")).agg(*sum_columns("views"))
    return pages, pair_counts.filter(col("source") != col("target")).drop("views")


def page_importance(
    log: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each viewed page with its view count and PageRank in the transition graph. Scores sum to 1."""
    pages, edges = page_graph(log)
    return pages.join(
        pagerank(pages, edges, damping, tolerance), "node"
    ).withColumnRenamed("node", "page")


def page_click_depth(log: DataFrame, home: str = "/") -> DataFrame:
    """Return each viewed page with its minimum click depth from ``home`` and its predecessor on that path."""
    pages, edges = page_graph(log)
    depths = shortest_paths(pages.filter(col("node") == home), edges)
    return (
        pages.select("node")
        .join(depths, "node", "left")
        .withColumnRenamed("node", "page")
    )


def _with_previous_page(
    views: DataFrame, timeout: timedelta, other_events: DataFrame | None = None
) -> DataFrame:
    """Add the host's last viewed page within ``timeout`` to already deduplicated ``views`` and any ``other_events``.

    To avoid sorting a host's entire history, events are partitioned into time buckets of length ``timeout``.
    Each bucket's last view is carried forward into the next, which is the only earlier state that bucket needs.
    """
    view = struct("time", "page")
    time_bucket = period_number("time", timeout).alias("slice")
    carryover_views = (
        views.groupBy("host", time_bucket)
        .agg(F.max(view).alias("view"))
        .select(
            "host", "view.*", (col("slice") + 1).alias("slice"), lit(True).alias("lent")
        )
    )
    events = (
        views
        if other_events is None
        else views.unionByName(other_events, allowMissingColumns=True)
    )
    preceding_window = (
        Window.partitionBy("host", "slice")
        .orderBy("time", asc_nulls_last("page"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.select("*", time_bucket)
        .unionByName(carryover_views, allowMissingColumns=True)
        .withColumn(
            "previous",
            last(when(col("page").isNotNull(), view), ignorenulls=True).over(
                preceding_window
            ),
        )
        .filter(col("lent").isNull())
        .select(
            *events.columns,
            when(
                col("time") - col("previous.time") <= timeout, col("previous.page")
            ).alias("previous_page"),
        )
    )
