"""Referrer and user agent reports for lines in the combined log format."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    posexplode,
    regexp_extract,
    struct,
    translate,
    when,
)

from logloom.functions.requests import not_found_count, request_count
from logloom.operators.cleaning import clean_access_log

# Match the quoted referrer and user agent that some servers log after the size, and the parts used as report labels.
REFERRER_AND_AGENT_PATTERN = r'"\s\d{3}\s\S+\s"([^"]*)"\s"([^"]*)"'
REFERRER_HOST_PATTERN = r"^[A-Za-z]+://([^/:?#\s]+)"
AGENT_NAME_PATTERN = r"^[^/\s]*"


def referrer_agent_report(lines: DataFrame) -> DataFrame:
    """Report requests, unique hosts, 404s and the top endpoint per referrer host and, separately, per user agent.

    The ``label`` is null for lines without these fields, and '-' for a referrer without a host.
    """
    referrer, user_agent = (
        regexp_extract("value", REFERRER_AND_AGENT_PATTERN, group) for group in (1, 2)
    )
    referrer_host = translate(
        regexp_extract(referrer, REFERRER_HOST_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    labels = {
        "referrer": when(referrer_host == "", "-").otherwise(referrer_host),
        "agent": regexp_extract(user_agent, AGENT_NAME_PATTERN, 0),
    }
    is_combined_format = col("value").rlike(REFERRER_AND_AGENT_PATTERN)
    is_host_row = col("facet") == 0

    def sum_host_rows(name: str) -> Column:
        return F.sum(when(is_host_row, col(name))).alias(name)

    return (
        clean_access_log(lines, keep=["value"])
        .withColumns(
            {kind: when(is_combined_format, label) for kind, label in labels.items()}
        )
        .unpivot(["host", "endpoint", "status"], list(labels), "kind", "label")
        # Count hosts and endpoints in the same aggregation so that the lines are parsed only once.
        .select(
            "kind",
            "label",
            "status",
            posexplode(array("host", "endpoint")).alias("facet", "key"),
        )
        .groupBy("kind", "label", "facet", "key")
        .agg(request_count(), not_found_count())
        .groupBy("kind", "label")
        .agg(
            sum_host_rows("requests"),
            count_if(is_host_row).alias("unique_hosts"),
            sum_host_rows("not_found"),
            F.min(when(~is_host_row, struct(-col("requests"), "key")))["key"].alias(
                "top_endpoint"
            ),
        )
    )
