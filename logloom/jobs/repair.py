"""Repair raw log lines that cleaning would drop or parse without a host, timestamp or endpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    initcap,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    when,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.functions.fields import PATTERNS, extract_timestamp
from logloom.functions.requests import sum_columns
from logloom.functions.times import MONTHS, utc_clock
from logloom.operators.integrity import fingerprint, require_equal
from logloom.operators.parsing import parse_access_log
from logloom.operators.skew import join_lookup
from logloom.sources.files import Files
from logloom.sources.scratch import materialize

# Each pattern has three capture groups: the prefix, the text to replace, and the suffix.
_MONTH_PATTERN = r"(\[\d{2}/)([A-Za-z]{3})(/)"
_MISSING_OFFSET_PATTERN = r"(\[\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3})()(\])"
_URI_PATTERN = r'(\]\s"[A-Z]+ )(/[^"]*[^"\s])( HTTP/\d\.\d")'
_DATE_LENGTH = len("01/Jan/2000")


def repair_damaged_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write all lines, repaired where possible, to the new directory ``output`` and return the changed lines.

    Repairs run in this order, each on its first match only: strip leading whitespace; append the size '-' to a
    line truncated after its status; normalize the month's case; fill a missing UTC offset with the most common one
    for that log and date; encode spaces in the URI as %20. The written table has ``log_name``, ``value`` and
    ``original``, which is null for unchanged lines.
    """
    spark, value = lines.sparkSession, col("value")
    if Files(spark).exists(output):
        raise FileExistsError(output)
    repaired = lines.select("log_name", "value", value.alias("original"))
    for repair in (
        _strip_leading_whitespace,
        _fill_missing_size,
        _normalize_month_case,
    ):
        repaired = repaired.withColumn("value", prevent_filter_pushdown(repair(value)))
    repaired = repaired.withColumn(
        "date",
        regexp_extract(value, _MISSING_OFFSET_PATTERN, 1).substr(2, _DATE_LENGTH),
    )

    offset_counts = materialize(_count_offsets(repaired), "offsets")
    repaired = join_lookup(
        repaired,
        materialize(_most_common_offsets(offset_counts), "offsets"),
        "log_name",
        "date",
        how="left",
    )
    for repair in (_fill_missing_offset, _escape_uri_spaces):
        repaired = repaired.withColumn("value", prevent_filter_pushdown(repair(value)))
    repaired = repaired.select(
        "log_name", "value", nullif("original", value).alias("original")
    )
    repaired.write.parquet(output)

    stored = spark.read.schema(repaired.schema).parquet(output)
    line_counts = (
        offset_counts.groupBy("log_name").agg(*sum_columns("count")),
        stored.groupBy("log_name").count(),
    )
    require_equal("lines per log", *map(fingerprint, line_counts))
    changes = parse_access_log(
        stored.filter(col("original").isNotNull()), keep=stored.columns
    )
    text_cols = [col("original").alias("value"), value.alias("repaired")]
    return changes.select(
        "log_name",
        *text_cols,
        "status",
        "host",
        "endpoint",
        utc_clock("timestamp").alias("time_utc")
    )


def _count_offsets(lines: DataFrame) -> DataFrame:
    """Count each log's lines by timestamp date and UTC offset, and by ``date`` where the offset is missing."""
    timestamp = when(utc_clock("stamp").isNotNull(), col("stamp"))
    group_cols = [
        left(timestamp, lit(_DATE_LENGTH)).alias("stated_date"),
        right(timestamp, lit(5)).alias("offset"),
    ]
    with_timestamp = lines.withColumn(
        "stamp", prevent_filter_pushdown(extract_timestamp("original"))
    )
    return with_timestamp.groupBy("log_name", "date", *group_cols).count()


def _most_common_offsets(offset_counts: DataFrame) -> DataFrame:
    """Return the most common ``offset`` for each log and date with a missing offset. Ties go to the smallest."""
    return (
        offset_counts.filter(col("offset").isNotNull())
        .groupBy("log_name", col("stated_date").alias("date"), "offset")
        .agg(*sum_columns("count"))
        .groupBy("log_name", "date")
        .agg(F.min(struct(-col("count"), "offset"))["offset"].alias("offset"))
        .join(offset_counts, ["log_name", "date"], "semi")
    )


def _replace_first_match(
    line: Column, pattern: str, condition: Column, replacement: Column
) -> Column:
    prefix, suffix = (regexp_extract(line, pattern, group) for group in (1, 3))
    head, tail = (get(split(line, pattern, 2), part) for part in (0, 1))
    return when(condition, concat(head, prefix, replacement, suffix, tail)).otherwise(
        line
    )


def _strip_leading_whitespace(line: Column) -> Column:
    return regexp_replace(line, r"^\s+", "")


def _fill_missing_size(line: Column) -> Column:
    is_truncated = right(line, lit(5)).rlike(r'"\s\d{3}') & ~line.rlike(
        PATTERNS["status"]
    )
    return when(is_truncated, concat(line, lit(" -"))).otherwise(line)


def _normalize_month_case(line: Column) -> Column:
    month = regexp_extract(line, _MONTH_PATTERN, 2)
    return _replace_first_match(
        line,
        _MONTH_PATTERN,
        ~month.isin(*MONTHS) & initcap(month).isin(*MONTHS),
        initcap(month),
    )


def _fill_missing_offset(line: Column) -> Column:
    return _replace_first_match(
        line,
        _MISSING_OFFSET_PATTERN,
        col("offset").isNotNull(),
        concat(lit(" "), "offset"),
    )


def _escape_uri_spaces(line: Column) -> Column:
    uri = regexp_extract(line, _URI_PATTERN, 2)
    return _replace_first_match(
        line, _URI_PATTERN, uri.contains(" "), replace(uri, lit(" "), lit("%20"))
    )
