"""Jobs that persist their results. Each writes to ``output`` or a scratch directory and returns the stored data."""

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs import CleanTable, DailySummary, HostRegistry, run_log_analysis
from logloom.plans.inputs import (
    PARSED_LINES_SQL,
    read_archive,
    read_clean_requests,
    ranking_sql,
    raw_lines,
)
from logloom.sources import scratch_folder

BOTH_SOURCES_SQL = f"""{PARSED_LINES_SQL},
both_sources AS (
    SELECT host, time, status, content_size, 'kept' AS alone FROM request_archive
    UNION ALL SELECT host, time, status, content_size, 'inserted' FROM log
)"""


def log_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw lines: audit, cleaning, all standard reports and a verified export."""
    return run_log_analysis(
        spark, raw_lines(spark, data_dir), output or scratch_folder(spark, "analysis")
    )


LOG_ANALYSIS_RUN_SQL = f"""{PARSED_LINES_SQL},
dated AS (
    SELECT *, coalesce(day(time)::VARCHAR, 'unknown') AS day, coalesce(hour(time)::VARCHAR, 'unknown') AS hour FROM log
)
SELECT 'size' AS report, unnest(['min', 'max', 'mean', 'stddev', 'count']) AS label,
       unnest([min(content_size), max(content_size), avg(content_size), stddev_samp(content_size), count(*)]) AS amount
FROM log
UNION ALL SELECT 'totals', unnest(['requests', 'statuses', 'not_found']),
                 unnest([count(*), count(DISTINCT status), count(*) FILTER (status = 404)]) FROM log
UNION ALL SELECT 'status', status::VARCHAR, count(*) FROM log GROUP BY status
UNION ALL SELECT 'top_hosts', host, count FROM ({ranking_sql("host", 10)})
UNION ALL SELECT 'top_endpoints', endpoint, count FROM ({ranking_sql("endpoint", 20)})
UNION ALL SELECT 'top_error_endpoints', endpoint, count FROM ({ranking_sql("endpoint", 20, "log WHERE status <> 200")})
UNION ALL SELECT 'top_not_found_endpoints', endpoint, count
          FROM ({ranking_sql("endpoint", 20, "log WHERE status = 404")})
UNION ALL SELECT 'daily_hosts', day, count(DISTINCT host) FROM dated GROUP BY day
UNION ALL SELECT 'not_found_by_day', day, count(*) FROM dated WHERE status = 404 GROUP BY day
UNION ALL SELECT 'not_found_by_hour', hour, count(*) FROM dated WHERE status = 404 GROUP BY hour
"""


def publish_clean_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently load the raw lines into a clean table, quarantining invalid ones, and return per-date statistics."""
    table = CleanTable(spark, output or scratch_folder(spark, "clean-log"))
    table.publish(raw_lines(spark, data_dir))
    return table.dates()


PUBLISH_CLEAN_LOG_SQL = f"""{PARSED_LINES_SQL}
SELECT time::DATE AS log_date, count(*) AS requests, sum(content_size)::BIGINT AS bytes,
       count(DISTINCT host) AS unique_hosts, min(time) AS first_time, max(time) AS last_time
FROM log GROUP BY log_date
"""


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily summary from the archive and merge the raw lines into it. The job is idempotent."""
    summary = DailySummary(spark, output or scratch_folder(spark, "daily-summary"))
    summary.merge(read_archive(spark, data_dir), delivery=f"{data_dir}/request_archive")
    summary.merge(
        read_clean_requests(spark, data_dir), delivery=f"{data_dir}/access_lines"
    )
    return summary.read()


DAILY_SUMMARY_UPSERT_SQL = f"""{BOTH_SOURCES_SQL}
SELECT time::DATE AS log_date, count(*) AS requests, sum(content_size)::BIGINT AS bytes,
       count(*) FILTER (status = 404) AS not_found, count(DISTINCT host) AS unique_hosts,
       CASE WHEN count(DISTINCT alone) = 2 THEN 'updated' ELSE min(alone) END AS outcome
FROM both_sources WHERE time IS NOT NULL GROUP BY log_date
"""


def host_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the host registry from the archive and merge the raw lines into it. The job is idempotent."""
    registry = HostRegistry(spark, output or scratch_folder(spark, "host-registry"))
    registry.merge(
        read_archive(spark, data_dir), delivery=f"{data_dir}/request_archive"
    )
    registry.merge(
        read_clean_requests(spark, data_dir), delivery=f"{data_dir}/access_lines"
    )
    return registry.read()


HOST_REGISTRY_MERGE_SQL = f"""{BOTH_SOURCES_SQL}
SELECT host, count(*) AS requests, sum(content_size)::BIGINT AS bytes, min(time) AS first_seen, max(time) AS last_seen,
       CASE WHEN count(DISTINCT alone) = 2 THEN 'updated' ELSE min(alone) END AS outcome
FROM both_sources WHERE host <> '' GROUP BY host
"""
