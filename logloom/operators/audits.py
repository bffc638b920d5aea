"""Data completeness audits. Each audit scans its input once."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StringType

from logloom.functions.columns import quoted_col
from logloom.functions.fields import PATTERNS
from logloom.operators.parsing import parse_access_log


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the comma-separated ``column_names``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def log_shapes(lines: DataFrame) -> DataFrame:
    """Return the line count, empty line count, character count and maximum line length of each log."""
    length = col("length")
    return (
        lines.select("log_name", F.length("value").alias("length"))
        .groupBy("log_name")
        .agg(
            F.count("*").alias("n_lines"),
            count_if(length == 0).alias("n_empty"),
            F.sum(length).alias("n_chars"),
            F.max(length).alias("max_chars"),
        )
    )


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return rows with a null in any of ``cols`` (all columns by default). Empty strings do not count as null."""
    return df.filter(
        reduce(
            or_,
            [quoted_col(name).isNull() for name in _resolve_columns(df, cols)],
            lit(False),
        )
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return one row with each column's null count under the same column name."""
    return df.agg(
        *[_null_count(name).alias(name) for name in _resolve_columns(df, cols)]
    )


def blank_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count empty strings per column. A text field parses to an empty string when its pattern does not match."""
    cols = (
        [name for name in df.columns if _is_string_column(df, name)]
        if cols is None
        else cols
    )
    return df.agg(*[_blank_count(df, name).alias(name) for name in cols])


def null_and_blank_counts(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Count nulls and empty strings in a single pass, returning one row per column."""
    row_structs = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            _null_count(name).alias("n_null"),
            _blank_count(df, name).alias("n_blank"),
        )
        for name in _resolve_columns(df, cols)
    ]
    return _aggregate_into_rows(df, row_structs)


def pattern_coverage(
    lines: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Count matched and unmatched non-null lines for each named pattern (the field patterns by default)."""
    patterns = PATTERNS if patterns is None else patterns
    match_counts = [
        count_if(col("value").rlike(pattern)) for pattern in patterns.values()
    ]
    row_structs = [
        struct(
            lit(name).alias("pattern"),
            count.alias("matched"),
            (F.count("value") - count).alias("unmatched"),
        )
        for name, count in zip(patterns, match_counts, strict=True)
    ]
    return _aggregate_into_rows(lines, row_structs)


def missing_value_audit(parsed: DataFrame) -> DataFrame:
    """Count rows and nulls per column after parsing, after dropping rows without a status and after filling sizes.

    All three stages are counted in the same pass.
    """
    return _aggregate_into_rows(parsed, missing_value_aggregates(parsed.columns))


def missing_value_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the rows of ``missing_value_audit`` as structs of aggregates, for use as a job's observed metrics."""
    as_parsed = {name: quoted_col(name) for name in columns}
    filled = as_parsed | {"content_size": coalesce("content_size", lit(0))}
    has_status = col("status").isNotNull()
    stages = [
        ("parsed", lit(True), as_parsed),
        ("dropped", has_status, as_parsed),
        ("filled", has_status, filled),
    ]
    return [
        struct(
            lit(stage).alias("stage"),
            count_if(row_filter).alias("n_rows"),
            *[
                count_if(row_filter & expr.isNull()).alias(name)
                for name, expr in exprs.items()
            ],
        )
        for stage, row_filter, exprs in stages
    ]


def stage_counts(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Reconcile raw and clean row counts, in total and, if ``by`` is given, per value of that column.

    The total row has a null in ``by``. ``raw_rows`` always equals ``clean_rows`` plus ``missing_status``.
    """
    parsed = parse_access_log(lines, ["status", "content_size"], keep=lines.columns)
    count_exprs = [
        F.count("*").alias("raw_rows"),
        _null_count("value").alias("null_lines"),
        # Text fields are null only in a null line, which has no status either.
        count_if(col("status").isNull() | col("content_size").isNull()).alias(
            "rows_with_nulls"
        ),
        _null_count("status").alias("missing_status"),
        _null_count("content_size").alias("missing_size"),
        F.count("status").alias("clean_rows"),
    ]
    if by is None:
        return parsed.agg(*count_exprs)
    group_counts = parsed.groupBy(by).agg(*count_exprs)
    total = group_counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in group_counts.columns[1:]]
    )
    return group_counts.unionByName(total, allowMissingColumns=True)


def _resolve_columns(df: DataFrame, cols: Sequence[str] | None) -> Sequence[str]:
    return df.columns if cols is None else cols


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _null_count(name: str) -> Column:
    return count_if(quoted_col(name).isNull())


def _blank_count(df: DataFrame, name: str) -> Column:
    return (
        count_if(quoted_col(name) == "")
        if _is_string_column(df, name)
        else lit(0).cast("long")
    )


def _aggregate_into_rows(df: DataFrame, row_structs: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates, scanning ``df`` once."""
    return df.agg(array(*row_structs).alias("rows")).select(inline("rows"))
