"""Parse raw log lines into typed columns. No operator here adds, drops or shuffles rows."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from logloom.functions.columns import prevent_filter_pushdown, quoted_col
from logloom.functions.fields import (
    extract_content_size,
    extract_host,
    extract_status,
    extract_timestamp,
)
from logloom.functions.quoted_pieces import (
    split_on_quotes,
    extract_request_fields,
    extract_response_text,
)
from logloom.functions.times import (
    checked_stamp,
    parse_timestamp_in_zone,
    offset_minutes,
    utc_clock,
    wall_clock,
)


def parse_access_log(
    lines: DataFrame,
    fields: Sequence[str] | None = None,
    host_rule: str = "dotted",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into a row with the input columns in ``keep``, then ``fields`` (all seven by default).

    Malformed lines never raise an error. Fields that are unused downstream are not computed.
    """
    field_columns = _line_field_columns(host_rule)
    fields = list(field_columns) if fields is None else fields
    if unknown_fields := [name for name in fields if name not in field_columns]:
        raise ValueError(
            f"unknown fields {unknown_fields}; a line has {list(field_columns)}"
        )
    split_df = lines.withColumn(
        "_pieces", prevent_filter_pushdown(split_on_quotes("value"))
    )
    return split_df.select(*keep, *[field_columns[name].alias(name) for name in fields])


@cache
def _line_field_columns(host_rule: str) -> dict[str, Column]:
    """Build the field expressions. Cached because this takes hundreds of JVM calls and columns are immutable."""
    response = extract_response_text("value", "_pieces")
    method, endpoint, protocol = extract_request_fields("value", "_pieces")
    return {
        # Nearly every job filters on the status.
        "status": prevent_filter_pushdown(extract_status(response)),
        "content_size": extract_content_size(response),
        "host": extract_host("value", host_rule),
        "timestamp": extract_timestamp("value"),
        "method": method,
        "endpoint": endpoint,
        "protocol": protocol,
    }


def parse_log_time(parsed_df: DataFrame, zone: str = "local") -> DataFrame:
    """Replace the ``timestamp`` string with ``time``, in the server's local time (``'local'``) or ``'utc'``."""
    validated_df = parsed_df.withColumn("timestamp", checked_stamp("timestamp"))
    return validated_df.withColumn(
        "time", parse_timestamp_in_zone("timestamp", zone)
    ).drop("timestamp")


def with_both_clocks(parsed_df: DataFrame) -> DataFrame:
    """Add ``time``, ``offset_minutes`` and ``time_utc``, keeping the ``timestamp`` string."""
    time_columns = {
        "time": wall_clock("_stamp"),
        "offset_minutes": offset_minutes("_stamp"),
        "time_utc": utc_clock("_stamp"),
    }
    return (
        parsed_df.withColumn("_stamp", checked_stamp("timestamp"))
        .withColumns(time_columns)
        .drop("_stamp")
    )


def derive_column(
    df: DataFrame,
    fn: Callable[[str | None], str | None],
    source: str,
    target: str,
    dtype: DataType | str,
    drop_source: bool = True,
) -> DataFrame:
    """Apply ``fn`` to ``source`` as a UDF and store it in ``target``, cast to ``dtype`` (null if the cast fails).

    ``fn`` also receives nulls. Only ``source`` is serialized to Python, in Arrow batches; a built-in
    expression is still several times faster where one exists.
    """
    derive_udf = udf(fn, "string", useArrow=True)
    derived_df = df.withColumn(target, derive_udf(quoted_col(source)).try_cast(dtype))
    return derived_df.drop(source) if drop_source and source != target else derived_df
