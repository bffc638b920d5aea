"""Export and reload queries. Each export writes to ``output`` or a scratch directory and returns the reloaded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logloom import sources
from logloom.jobs import export_verified
from logloom.plans.inputs import read_archive, read_parsed_requests, raw_lines
from logloom.schemas import CLEAN_LOG, PARSED_LOG, RAW_LINES


def export_raw_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw line text as JSON Lines."""
    return _export_and_verify(
        raw_lines(spark, data_dir).drop("log_name"), RAW_LINES.names, "json", output
    )


EXPORT_RAW_JSON_SQL = "SELECT value FROM access_lines"


def export_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw line text as CSV."""
    return _export_and_verify(
        raw_lines(spark, data_dir).drop("log_name"), RAW_LINES.names, "csv", output
    )


EXPORT_RAW_CSV_SQL = EXPORT_RAW_JSON_SQL


def export_parsed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the parsed rows as JSON Lines, preserving nulls and empty strings."""
    return _export_and_verify(
        read_parsed_requests(spark, data_dir), PARSED_LOG.names, "json", output
    )


EXPORT_PARSED_JSON_SQL = "SELECT * FROM parsed_requests"


def export_parsed_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the parsed rows as CSV, preserving nulls and empty strings."""
    return _export_and_verify(
        read_parsed_requests(spark, data_dir), PARSED_LOG.names, "csv", output
    )


EXPORT_PARSED_CSV_SQL = EXPORT_PARSED_JSON_SQL


def export_clean_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the archive as both JSON Lines and CSV."""
    archive_df, output = read_archive(
        spark, data_dir
    ), output or sources.scratch_folder(spark, "export")
    json_df, csv_df = (
        export_verified(
            archive_df, f"{output}/{fmt}", fmt, overwrite, CLEAN_LOG.names
        ).select(lit(fmt).alias("file_format"), "*")
        for fmt in ("json", "csv")
    )
    return json_df.union(csv_df)


EXPORT_CLEAN_LOG_SQL = (
    "SELECT unnest(['json', 'csv']) AS file_format, * FROM request_archive"
)


def exported_json_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw line text as JSON and read it back as plain text, as a downstream tool would receive it."""
    output = output or sources.scratch_folder(spark, "export")
    sources.write_json(raw_lines(spark, data_dir).select("value"), output)
    return sources.read_back(spark, output)


EXPORTED_JSON_TEXT_SQL = """
SELECT CASE WHEN value IS NULL THEN '{}' ELSE json_object('value', value)::VARCHAR END AS value FROM access_lines
"""


def _export_and_verify(
    df: DataFrame, columns: list[str], fmt: str, output: str | None
) -> DataFrame:
    output = output or sources.scratch_folder(df.sparkSession, "export")
    return export_verified(df, output, fmt, expected_columns=columns)


# Shared query suffix. Expects a ``texts`` CTE with each field as a string, or null if missing or of the wrong type.
RECORDS_AND_BAD_LINES_SQL = r"""
typed AS (
    SELECT export_file, value, host, method, endpoint, protocol, untimed,
           TRY_CAST(regexp_extract(status, '^[+-]?\d+$') AS INT) AS status,
           TRY_CAST(regexp_extract(content_size, '^[+-]?\d+$') AS BIGINT) AS content_size,
           TRY_CAST(regexp_extract(time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?$')
                    AS TIMESTAMP) AS time
    FROM texts
), judged AS (
    SELECT export_file, value, struct_pack(status, content_size, host, method, endpoint, protocol, time) AS fields,
           status IS NOT NULL AND content_size IS NOT NULL AND host || method || endpoint || protocol IS NOT NULL
               AND (untimed OR year(time) > 0) IS TRUE AS is_valid
    FROM typed
)
SELECT export_file, is_valid, unnest(CASE WHEN is_valid THEN fields END),
       CASE WHEN NOT is_valid THEN value END AS bad_line
FROM judged
"""


def read_back_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an existing JSON export, flagging each line as valid or malformed."""
    return sources.recover_json_lines(
        sources.read_table(spark, data_dir, "json_export_lines")
    )


READ_BACK_JSON_SQL = f"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM json_export_lines
), texts AS (
    SELECT export_file, value, (doc -> 'status')::VARCHAR AS status, (doc -> 'content_size')::VARCHAR AS content_size,
           CASE WHEN json_type(doc, 'host') = 'VARCHAR' THEN doc ->> 'host' END AS host,
           CASE WHEN json_type(doc, 'method') = 'VARCHAR' THEN doc ->> 'method' END AS method,
           CASE WHEN json_type(doc, 'endpoint') = 'VARCHAR' THEN doc ->> 'endpoint' END AS endpoint,
           CASE WHEN json_type(doc, 'protocol') = 'VARCHAR' THEN doc ->> 'protocol' END AS protocol,
           doc ->> 'time' AS time, time IS NULL AS untimed
    FROM objects
), {RECORDS_AND_BAD_LINES_SQL}"""


def read_back_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an existing CSV export, flagging each line as valid or malformed."""
    return sources.recover_csv_lines(
        sources.read_table(spark, data_dir, "csv_export_lines")
    )


READ_BACK_CSV_SQL = f"""
WITH records AS (
    SELECT *, regexp_extract(value || ',', '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 7) || '$',
                             ['status', 'content_size', 'host', 'method', 'endpoint', 'protocol', 'time']) AS cells
    FROM csv_export_lines WHERE value IS DISTINCT FROM 'status,content_size,host,method,endpoint,protocol,time'
), unquoted AS (
    SELECT export_file, value,
           replace(regexp_replace(COLUMNS(* EXCLUDE (export_file, value)), '^"|"$', '', 'g'), '""', '"')
    FROM (SELECT export_file, value, unnest(cells) FROM records)
), texts AS (
    SELECT *, time = '' AS untimed FROM unquoted
), {RECORDS_AND_BAD_LINES_SQL}"""
