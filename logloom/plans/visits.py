"""Reports on traffic sources, session behaviour and simulated cache hit rates."""

from pyspark.sql import DataFrame, SparkSession

from logloom import operators as ops
from logloom.plans.inputs import PARSED_LINES_SQL, read_archive, raw_lines
from logloom.plans.navigation import VIEWS_AND_MOVES_SQL

# Defines the ``visited`` CTE, which sessionizes ``views`` by adding each row's session start time.
VISITED_SQL = """
marked AS (
    SELECT *, (time <= lag(time) OVER (PARTITION BY host ORDER BY time) + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM views
), visited AS (
    SELECT *, max(time) FILTER (opens) OVER (PARTITION BY host ORDER BY time) AS visit_start FROM marked
)"""


def referrer_agent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and 404s by referrer domain and by user agent."""
    return ops.referrer_agent_report(raw_lines(spark, data_dir))


REFERRER_AGENT_REPORT_SQL = PARSED_LINES_SQL + r""",
combined AS (
    SELECT *, regexp_extract(
        value, '(")[[:space:]]\d{3}[[:space:]][^[:space:]]+[[:space:]]"([^"]*)"[[:space:]]"([^"]*)"',
        ['found', 'referrer', 'agent']) AS tail
    FROM log
), labelled AS (
    SELECT host, endpoint, status, unnest(['referrer', 'agent']) AS kind, unnest(if(tail.found = '', [NULL, NULL], [
        coalesce(nullif(translate(regexp_extract(tail.referrer, '^[A-Za-z]+://([^/:?#[:space:]]+)', 1),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '-'),
        regexp_extract(tail.agent, '^[^/[:space:]]*')
    ])) AS label
    FROM combined
)
SELECT kind, label, count(*) AS requests, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (status = 404) AS not_found, first(endpoint ORDER BY own DESC, endpoint) AS top_endpoint
FROM (SELECT *, count(*) OVER (PARTITION BY kind, label, endpoint) AS own FROM labelled)
GROUP BY kind, label
"""


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per date that reach each funnel stage: home page, section, article and form submission."""
    return ops.visit_funnel(read_archive(spark, data_dir))


VISIT_FUNNEL_SQL = f"""
WITH views AS (
    SELECT *, split_part(endpoint, '?', 1) AS path FROM request_archive WHERE host <> '' AND time IS NOT NULL
), {VISITED_SQL},
visits AS (
    SELECT visit_start, list(struct_pack(time, path, method)) FILTER (status BETWEEN 200 AND 399) AS seen
    FROM visited GROUP BY host, visit_start
), timed AS (
    SELECT visit_start,
        list_min([one.time FOR one IN seen IF one.path = '/']) AS home,
        list_min([one.time FOR one IN seen IF one.time > home AND regexp_full_match(one.path, '/[^/]+/')]) AS section,
        list_min([one.time FOR one IN seen IF one.time > section AND ends_with(one.path, '.html')]) AS article,
        list_min([one.time FOR one IN seen IF one.time > article AND one.method = 'POST']) AS form
    FROM visits
)
SELECT visit_start::DATE AS log_date, stage, count(*) AS visits, count(moment) AS reached,
       avg(epoch_us(moment) - epoch_us(home)) / 1e6 AS mean_seconds
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage, unnest([home, section, article, form]) AS moment FROM timed)
GROUP BY log_date, stage
"""


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between pages viewed in the same session, for related-page links."""
    return ops.pages_viewed_together(read_archive(spark, data_dir))


PAGES_VIEWED_TOGETHER_SQL = f"""{VIEWS_AND_MOVES_SQL}, {VISITED_SQL},
total AS (
    SELECT count(DISTINCT (host, visit_start)) AS n FROM visited
), pages AS (
    SELECT page, list(DISTINCT visit) AS viewers, n
    FROM (SELECT *, dense_rank() OVER (ORDER BY host, visit_start) AS visit FROM visited), total
    GROUP BY page, n HAVING len(viewers) >= greatest(5, n / 500)
), sets(items, viewers) AS (
    SELECT [page], viewers FROM pages
    UNION ALL
    SELECT list_append(items, page), list_intersect(sets.viewers, pages.viewers) AS shared
    FROM sets JOIN pages ON page > items[-1] WHERE len(shared) >= greatest(5, n / 500)
), rules AS (
    SELECT [item FOR item IN items IF item <> page] AS items, page, len(viewers) AS visits
    FROM (SELECT *, unnest(items) AS page FROM sets WHERE len(items) > 1)
)
SELECT array_to_string(items, ' ') AS other_pages, page, visits, visits / len(sets.viewers) AS confidence,
       confidence * n / len(pages.viewers) AS lift
FROM rules JOIN sets USING (items) JOIN pages USING (page)
"""


def cache_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an LRU cache at five capacities and report the hits and bytes served at each."""
    return ops.cache_sizing(read_archive(spark, data_dir))


CACHE_SIZING_SQL = """
WITH placed AS (
    SELECT endpoint, content_size, row_number() OVER (ORDER BY time, endpoint, content_size) AS place
    FROM request_archive WHERE method = 'GET' AND status = 200 AND time IS NOT NULL AND endpoint <> ''
), linked AS MATERIALIZED (
    SELECT *, lag(place, 1, 0) OVER (PARTITION BY endpoint ORDER BY place) AS previous FROM placed
), distances AS (
    SELECT own.content_size, if(own.previous > 0, count(other.place), NULL) AS distance
    FROM linked AS own LEFT JOIN linked AS other
      ON other.place > own.previous AND other.place < own.place AND other.previous < own.previous
    GROUP BY own.place, own.previous, own.content_size
)
SELECT capacity, count(content_size) AS requests, coalesce(sum(content_size), 0)::BIGINT AS bytes,
       count(*) FILTER (distance < capacity) AS hits,
       coalesce(sum(content_size) FILTER (distance < capacity), 0)::BIGINT AS hit_bytes,
       hits / nullif(requests, 0) AS hit_share
FROM (SELECT unnest([10, 100, 1000, 10000, 100000]) AS capacity) LEFT JOIN distances ON true
GROUP BY capacity
"""
