"""Visit-level analysis: conversion funnels and association rules for pages viewed together."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from logloom.functions.columns import integer_divide
from logloom.functions.requests import path
from logloom.functions.times import MICROSECOND, SECOND
from logloom.operators.navigation import page_views
from logloom.operators.sessions import visit_slices, with_visit
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

_VISIT_KEY = ("host", "visit_start")


def default_funnel_stages() -> list[Column]:
    """Return the default stage conditions: home page, section, article and form submission."""
    return [
        path() == "/",
        path().rlike(r"^/[^/]+/\z"),
        path().endswith(".html"),
        col("method") == "POST",
    ]


def visit_funnel(log: DataFrame, stages: Sequence[Column] | None = None) -> DataFrame:
    """Compute visits started, visits reaching the stage and mean time since the first stage, per date and stage.

    Each stage is a predicate on requests with a status from 200 to 399. A visit reaches a stage at its first
    match strictly after reaching the previous stage. Stages are computed by aggregation to avoid sorting visits.
    """
    stages = default_funnel_stages() if stages is None else stages
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    slices = materialize(visit_slices(log), "slices")
    stage = col("stage")
    time = col("time")
    stage_ids = array(
        *[
            when(condition, stage_id)
            for stage_id, condition in enumerate(stages, start=1)
        ]
    )
    matches = log.filter(col("status").between(200, 399)).select(
        "host", "time", explode(stage_ids).alias("stage")
    )
    matches = materialize(
        with_visit(matches.filter(stage.isNotNull()), slices), "matches"
    )

    first_stage = (
        matches.filter(stage == 1)
        .groupBy(*_VISIT_KEY, stage)
        .agg(F.min(time).alias("entered"))
    )
    stage_dfs = [first_stage.withColumn("reached_at", col("entered"))]
    for stage_id in range(2, len(stages) + 1):
        candidates = join_lookup(
            matches.filter(stage == stage_id), stage_dfs[-1].drop("stage"), *_VISIT_KEY
        )
        candidates = candidates.filter(time > col("reached_at")).groupBy(
            *_VISIT_KEY, stage, "entered"
        )
        stage_dfs.append(candidates.agg(F.min(time).alias("reached_at")))

    log_date = col("visit_start").cast("date").alias("log_date")
    elapsed_seconds = integer_divide(
        col("reached_at") - col("entered"), MICROSECOND
    ) / (SECOND / MICROSECOND)
    stage_stats = reduce(DataFrame.union, stage_dfs).groupBy(log_date, stage)
    stage_stats = stage_stats.agg(
        count("*").alias("reached"), avg(elapsed_seconds).alias("mean_seconds")
    )
    return (
        slices.groupBy(log_date)
        .agg(count_if("opens").alias("visits"))
        .select(
            "log_date",
            explode(sequence(lit(1), lit(len(stages)))).alias("stage"),
            "visits",
        )
        .join(stage_stats, ["log_date", "stage"], "left")
        .fillna({"reached": 0})
    )


def pages_viewed_together(
    log: DataFrame, min_visits: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Mine association rules from ``other_pages`` to ``page``, using frequent itemsets of pages viewed per visit.

    Infrequent pages are filtered out before baskets are collected, so even long-running proxy visits stay small.
    """
    views = page_views(log)
    slices = materialize(visit_slices(views), "slices")
    n_visits = slices.filter("opens").count()
    min_count = max(min_visits, math.ceil(n_visits * min_support), 1)
    visit_pages = materialize(
        with_visit(views, slices).select(*_VISIT_KEY, "page").distinct(), "views"
    )
    frequent_pages = materialize(
        visit_pages.groupBy("page").count().filter(col("count") >= min_count), "pages"
    )
    baskets = (
        join_lookup(visit_pages, frequent_pages, "page")
        .groupBy(*_VISIT_KEY)
        .agg(collect_list("page").alias("items"))
    )
    baskets = materialize(baskets.select("items"), "baskets")

    fp_growth = FPGrowth(minSupport=min(1, (min_count - 0.5) / max(baskets.count(), 1)))
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("items"), col("freq").alias("visits")
    )
    itemsets = materialize(itemsets, "sets")
    rules = itemsets.filter(size("items") > 1).withColumn("page", explode("items"))
    rules = rules.withColumn("others", array_except("items", array("page")))
    confidence = col("visits") / col("other_visits")
    return join_lookup(
        join_lookup(rules, itemsets.toDF("others", "other_visits"), "others"),
        frequent_pages,
        "page",
    ).select(
        array_join("others", " ").alias("other_pages"),
        "page",
        "visits",
        confidence.alias("confidence"),
        (confidence * n_visits / col("count")).alias("lift"),
    )
