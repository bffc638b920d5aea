"""Transform raw log lines into the clean request table used by every report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logloom.functions.times import parse_timestamp_in_zone
from logloom.operators.parsing import parse_access_log


def drop_missing_status(parsed: DataFrame) -> DataFrame:
    """Drop rows with a null status, which are not valid requests. This is the only cleaning step that removes rows."""
    return parsed.filter(col("status").isNotNull())


def fill_missing_size(parsed: DataFrame, value: int = 0) -> DataFrame:
    """Fill null ``content_size`` with ``value``.

    Servers log '-' when they send no body. Filled values are included in every size statistic.
    """
    return parsed.fillna({"content_size": value})


def repair_lines(
    lines: DataFrame,
    host_rule: str = "dotted",
    zone: str = "local",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse every line into the clean schema, preceded by the input columns in ``keep``. Rejects have a null status.

    Intended for jobs that route valid requests and rejects to separate outputs in a single pass.
    """
    filled = fill_missing_size(parse_access_log(lines, host_rule=host_rule, keep=keep))
    return filled.withColumn("time", parse_timestamp_in_zone("timestamp", zone)).drop(
        "timestamp"
    )


def clean_access_log(
    lines: DataFrame,
    host_rule: str = "dotted",
    zone: str = "local",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per request, including duplicates. Only ``time`` can be null. Requires no shuffle."""
    return drop_missing_status(repair_lines(lines, host_rule, zone, keep))


def lines_that_mention(lines: DataFrame, status: int) -> DataFrame:
    """Cheaply pre-filter for single-status reports, keeping every line with ``status`` and a few false positives."""
    return lines.filter(col("value").contains(f"{status:03d}"))
