"""Reports on how visitors navigate between pages."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import read_archive

VIEWS_AND_MOVES_SQL = """
WITH RECURSIVE views AS (
    SELECT host, time, split_part(endpoint, '?', 1) AS page FROM request_archive
    WHERE status IN (200, 304) AND time IS NOT NULL AND host <> '' AND (page LIKE '%/' OR page LIKE '%.html')
), steps AS (
    SELECT host, lag(page) OVER visit AS from_page, page AS to_page FROM views
    WINDOW visit AS (PARTITION BY host ORDER BY time, page)
    QUALIFY from_page <> to_page AND time <= lag(time) OVER visit + INTERVAL 30 MINUTE
)"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return ops.page_transitions(read_archive(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""{VIEWS_AND_MOVES_SQL}
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT host) AS unique_hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page
"""


def not_found_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s by endpoint and referring page, inferred from the host's preceding page view."""
    return ops.not_found_sources(read_archive(spark, data_dir))


NOT_FOUND_SOURCES_SQL = f"""{VIEWS_AND_MOVES_SQL},
misses AS (
    SELECT host, endpoint, (
        SELECT page FROM views
        WHERE views.host = miss.host AND views.time BETWEEN miss.time - INTERVAL 30 MINUTE AND miss.time
        ORDER BY views.time DESC, page LIMIT 1) AS source_page
    FROM request_archive AS miss WHERE status = 404 AND time IS NOT NULL AND host <> ''
)
SELECT endpoint, source_page, count(*) AS not_found, count(DISTINCT host) AS unique_hosts FROM misses GROUP BY ALL
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the page transition graph."""
    return ops.page_importance(read_archive(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return ops.page_click_depth(read_archive(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = f"""{VIEWS_AND_MOVES_SQL},
reached(page, depth, via) USING KEY (page) AS (
    SELECT DISTINCT page, 0, NULL::VARCHAR FROM views WHERE page = '/'
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page) FROM reached JOIN steps ON page = from_page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached) GROUP BY to_page
)
SELECT * FROM (SELECT DISTINCT page FROM views) LEFT JOIN reached USING (page)
"""
