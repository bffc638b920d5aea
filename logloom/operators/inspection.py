"""Inspect the raw lines behind the audit counts: malformed lines, blank hosts, duplicates and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    rand,
    regexp_count,
    row_number,
    when,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.functions.fields import PATTERNS, extract_host
from logloom.functions.quoted_pieces import split_on_quotes, extract_response_text
from logloom.functions.requests import not_found_count, request_count
from logloom.operators.cleaning import clean_access_log
from logloom.operators.parsing import parse_access_log, with_both_clocks
from logloom.operators.skew import join_lookup


def null_lines(lines: DataFrame) -> DataFrame:
    """Return rows with a null ``value``. These can occur in tables but not in text files."""
    return lines.filter(col("value").isNull())


def lines_missing_status(lines: DataFrame) -> DataFrame:
    """Return non-null lines without a status, which are dropped during cleaning."""
    return _lines_missing_field(lines, "status")


def lines_missing_size(lines: DataFrame) -> DataFrame:
    """Return non-null lines whose size is '-' or lost to truncation."""
    return _lines_missing_field(lines, "content_size")


def inspect_rejects(lines: DataFrame) -> DataFrame:
    """Return lines without a status, along with the text fields that can still be parsed."""
    text_fields = ["host", "timestamp", "method", "endpoint", "protocol"]
    return parse_access_log(
        lines_missing_status(lines), text_fields, keep=lines.columns
    )


def line_defects(lines: DataFrame) -> DataFrame:
    """Summarize data quality defects by type, with counts of affected lines and logs and an ``example``.

    A rejected line reports only the defect that caused its rejection. A valid request can have several and
    still remain in the cleaned log, so this report exposes fields that are silently blank or misparsed.
    """
    value = col("value")
    timestamp = col("timestamp")
    has_status = col("status").isNotNull()
    is_empty = value.rlike(r"^\s*+\z")
    checks = {
        "null line": value.isNull(),
        "empty line": ~has_status & is_empty,
        "no status": ~has_status & ~is_empty,
        "lines run together": has_status
        & (regexp_count(value, lit(r" \[\d\d/[A-Za-z]{3}/")) > 1),
        "no host": has_status & (col("host") == ""),
        "no time": has_status & (timestamp == ""),
        "impossible time": has_status & (timestamp != "") & col("time").isNull(),
        "impossible offset": has_status
        & col("time").isNotNull()
        & col("offset_minutes").isNull(),
        "no request": has_status & (col("method") == ""),
        "no size": has_status & col("content_size").isNull(),
    }
    return (
        with_both_clocks(parse_access_log(lines, keep=["log_name", "value"]))
        .withColumn(
            "defect",
            explode(
                array(*[when(condition, name) for name, condition in checks.items()])
            ),
        )
        .filter(col("defect").isNotNull())
        .groupBy("defect", (~has_status).alias("is_dropped"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("log_name").alias("n_logs"),
            F.min(value).alias("example"),
        )
    )


def blank_host_breakdown(lines: DataFrame) -> DataFrame:
    """Count blank-host requests and 404s by the line's first token, whether or not it contains a dot."""
    blank_host_lines = lines.filter(extract_host("value") == "")
    requests = clean_access_log(blank_host_lines, host_rule="any")
    return requests.groupBy(col("host").alias("client")).agg(
        request_count(), not_found_count()
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate lines. Reports do not deduplicate them, so each copy counts as a separate request."""
    per_log = (
        lines.filter(col("value").isNotNull()).groupBy("value", "log_name").count()
    )
    line_counts = per_log.groupBy("value").agg(
        F.sum("count").alias("copies"),
        count("*").alias("n_logs"),
        F.min("log_name").alias("first_log"),
    )
    return line_counts.filter(col("copies") > 1)


def sample_lines_by_status(
    lines: DataFrame, per_status: int = 15, seed: int | None = None
) -> DataFrame:
    """Sample lines uniformly without replacement, stratified by status. Rejected lines have a null status.

    Each line gets a random sort key and the lowest keys are selected. A threshold based on group size leaves
    only a few hundred candidates per status to sort; the probability of keeping too few is below 10^-80.
    """
    parsed = parse_access_log(
        lines.filter(col("value").isNotNull()), ["status"], keep=["value"]
    )
    # Safe to broadcast: there is only one row per three-digit status code.
    status_counts = broadcast(
        parsed.groupBy("status").agg(count("*").alias("group_lines"))
    )
    return (
        join_lookup(parsed.withColumn("ticket", rand(seed)), status_counts, "status")
        .filter(col("ticket") * col("group_lines") < 10 * per_status + 200)
        .withColumn(
            "sample_no",
            row_number().over(Window.partitionBy("status").orderBy("ticket")),
        )
        .filter(col("sample_no") <= per_status)
        .select("status", "sample_no", "group_lines", "value")
    )


def _lines_missing_field(lines: DataFrame, response_field: str) -> DataFrame:
    split = lines.withColumn(
        "_pieces", prevent_filter_pushdown(split_on_quotes("value"))
    )
    return split.filter(
        ~extract_response_text("value", "_pieces").rlike(PATTERNS[response_field])
    ).drop("_pieces")
