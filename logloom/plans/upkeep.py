"""Log maintenance jobs. Each writes to ``output`` or a scratch directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom import jobs
from logloom.jobs import history
from logloom.plans.exports import READ_BACK_CSV_SQL, READ_BACK_JSON_SQL
from logloom.plans.inputs import (
    CLOCKS_SQL,
    PARSED_FEED_SQL,
    PARSED_LINES_SQL,
    read_archive,
    parsing_ctes_sql,
    raw_lines,
)
from logloom.sources import read_table, scratch_folder
from logloom.sources.old_exports import CSV_HEADER

_FORMS = {
    "csv_export_lines": history.from_csv_export,
    "json_export_lines": history.from_json_export,
    "request_archive": history.from_requests,
    "parsed_requests": history.from_parsed,
    "access_lines": history.from_lines,
    "line_feed": history.from_feed,
}

# Two monthly runs. The second is repeated to simulate a scheduler retry after a lost acknowledgement.
_CUTOFFS = (date(2023, 12, 10), date(2024, 1, 10), date(2024, 1, 10))


def backfill_request_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently backfill the request history from all log sources and return a row reconciliation report."""
    request_history = jobs.RequestHistory(
        spark, output or scratch_folder(spark, "history")
    )
    for source_name, normalize in _FORMS.items():
        request_history.load(
            source_name, read_table(spark, data_dir, source_name), normalize
        )
    return request_history.report()


BACKFILL_REQUEST_HISTORY_SQL = f"""
WITH offered(source, status, content_size, host, time) AS (
    SELECT 'csv_export_lines', status, content_size, host, time FROM ({READ_BACK_CSV_SQL})
    UNION ALL SELECT 'json_export_lines', status, content_size, host, time FROM ({READ_BACK_JSON_SQL})
    UNION ALL SELECT 'request_archive', status, content_size, host, time FROM request_archive
    UNION ALL SELECT 'parsed_requests', status, content_size, coalesce(host, ''), time
              FROM (SELECT *, {CLOCKS_SQL} FROM parsed_requests)
    UNION ALL SELECT 'access_lines', status, content_size, host, time FROM ({PARSED_LINES_SQL} FROM parsed)
    UNION ALL SELECT 'line_feed', status, content_size, host, time FROM ({PARSED_FEED_SQL} FROM parsed)
), others(source, outcome, n_rows) AS (
    SELECT source, 'rejected', count(*) FROM offered WHERE status IS NULL GROUP BY source
    UNION ALL SELECT 'csv_export_lines', 'skipped', count(*) FROM csv_export_lines WHERE value = '{CSV_HEADER}'
    UNION ALL SELECT 'line_feed', 'skipped', count(*) - count(DISTINCT line_id) FROM line_feed
)
SELECT source, 'loaded' AS outcome, time::DATE AS log_date, count(*) AS n_rows,
       TRY_CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes, count(DISTINCT host) AS unique_hosts
FROM offered WHERE status IS NOT NULL GROUP BY source, log_date
UNION ALL SELECT source, outcome, NULL, n_rows, 0, 0 FROM others WHERE n_rows > 0
"""


def repair_damaged_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a repaired copy of the raw lines and return each changed line with its reparsed fields."""
    return jobs.repair_damaged_lines(
        raw_lines(spark, data_dir), output or scratch_folder(spark, "mended")
    )


MENDED_LINES_SQL = PARSED_LINES_SQL + r""",
usual AS (
    SELECT log_name, timestamp[1:11] AS date, timestamp[22:26] AS zone FROM parsed WHERE time_utc IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY log_name, date ORDER BY count(*) DESC, zone) = 1
), early AS (
    SELECT log_name, value AS original,
        regexp_replace(value, '^[[:space:]]+', '')
            || if(status IS NULL AND regexp_matches(value, '"[[:space:]]\d{3}$'), ' -', '') AS sized,
        regexp_extract(sized, '\[\d{2}/([A-Za-z]{3})/', 1) AS spelled,
        if(regexp_full_match(spelled, '(?i)jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec'),
           regexp_replace(sized, '(\[\d{2}/)[A-Za-z]{3}/', '\1' || upper(spelled[1]) || lower(spelled[2:]) || '/'),
           sized) AS recased,
        regexp_extract(recased, '\[(\d{2}/[A-Za-z]{3}/\d{4})(?::\d{2}){3}\]', 1) AS date
    FROM parsed
), late AS (
    SELECT log_name, original,
        coalesce(regexp_replace(recased, '(\[\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3})\]', '\1 ' || zone || ']'),
                 recased) AS zoned,
        regexp_extract(zoned, '(?s)^(.*?\][[:space:]]"[A-Z]+ )(/[^"]*[^"[:space:]])( HTTP/\d\.\d".*)',
                       ['head', 'uri', 'tail']) AS parts
    FROM early LEFT JOIN usual USING (log_name, date)
)
SELECT log_name, original,
       if(parts.uri = '', zoned, parts.head || replace(parts.uri, ' ', '%20') || parts.tail) AS value
FROM late WHERE value <> original
"""

REPAIR_DAMAGED_LINES_SQL = f"""{parsing_ctes_sql(f"({MENDED_LINES_SQL})")}
SELECT log_name, original AS value, parsed.value AS repaired, status, host, endpoint, time_utc FROM parsed
"""


def expire_old_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[date] = _CUTOFFS,
) -> DataFrame:
    """Load the archive, roll up requests before each cutoff by month, and report on the detail and rollup tables."""
    retained_log = jobs.RetainedLog(spark, output or scratch_folder(spark, "retained"))
    retained_log.add(read_archive(spark, data_dir), "request_archive")
    for cutoff in cutoffs:
        retained_log.expire(cutoff)
    return retained_log.report()


EXPIRE_OLD_REQUESTS_SQL = f"""
SELECT if(time < DATE '{max(_CUTOFFS)}', 'rollup', 'detail') AS tier, date_trunc('month', time)::DATE AS month_start,
       endpoint, status, count(*) AS requests, TRY_CAST(sum(content_size) AS BIGINT) AS bytes
FROM request_archive GROUP BY ALL
"""


def pseudonymise_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive with surrogate host IDs, minute-precision timestamps, and no query strings or rare paths."""
    return jobs.publish_pseudonymised(
        read_archive(spark, data_dir), output or scratch_folder(spark, "shared")
    )


PSEUDONYMISE_LOG_SQL = """
WITH requests AS (
    SELECT *, split_part(endpoint, '?', 1) AS whole_path FROM request_archive
), visitors AS (
    SELECT host, row_number() OVER (ORDER BY min(time) NULLS LAST, host) AS visitor
    FROM requests WHERE host <> '' GROUP BY host
)
SELECT visitor, date_trunc('minute', time) AS minute_start, method,
       if(count(DISTINCT visitor) OVER (PARTITION BY whole_path) >= 5, whole_path, NULL) AS path,
       protocol, status, content_size
FROM requests LEFT JOIN visitors USING (host)
"""
