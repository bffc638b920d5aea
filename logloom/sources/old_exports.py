"""Parse possibly corrupt exports of the clean log without dropping malformed lines.

Both readers take a DataFrame with one text line per row in ``value``. A valid line yields ``is_valid`` and
the seven clean fields. An invalid line yields seven nulls and its raw text in ``bad_line``, so filtering on
``is_valid`` separates valid records from those to quarantine. Other input columns are passed through.

Spark's built-in readers are too permissive for this: they accept trailing text after a JSON object, numbers
in string fields, unclosed CSV quotes and many timestamp formats.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.schemas import CLEAN_LOG

CSV_HEADER = ",".join(CLEAN_LOG.names)

_NUMERIC_COLUMNS = ("status", "content_size")
_STRING_COLUMNS = ("host", "method", "endpoint", "protocol")
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?\z"
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

_JSON_ENVELOPE = """
    ARRAY<STRUCT<status: INT, content_size: BIGINT, host: VARIANT, method: VARIANT,
                 endpoint: VARIANT, protocol: VARIANT, time: VARIANT, seal: STRING>>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def recover_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines. A valid line is exactly one JSON object whose field types match the clean schema."""
    # The parser stops after the first value, so wrap the line in an array followed by a sentinel. If the sentinel
    # is the second element, the line was a single value. The sentinel is the line's own hash, so it can't be forged.
    sentinel = xxhash64("value").cast("string")
    envelope = concat(lit("["), "value", lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_df = lines.withColumn(
        "_json",
        prevent_filter_pushdown(
            from_json(envelope, _JSON_ENVELOPE, _STRICT_JSON_OPTIONS)
        ),
    )

    record = get("_json", 0)
    is_single_value = get("_json", 1)["seal"] == sentinel
    fields = {name: record[name] for name in _NUMERIC_COLUMNS} | {
        name: _json_text(record[name]) for name in _STRING_COLUMNS
    }
    fields["time"] = _parse_timestamp(_json_text(record["time"]))
    is_time_missing = record["time"].isNull() | is_variant_null(record["time"])
    return _validate_records(
        parsed_df,
        lines.columns,
        fields,
        well_formed=is_single_value,
        untimed=is_time_missing,
    )


def recover_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, skipping headers. A valid line has exactly seven fields of the expected types."""
    terminated_line = concat("value", lit(","))
    split_df = lines.filter(~col("value").eqNullSafe(CSV_HEADER)).withColumn(
        "_cells",
        prevent_filter_pushdown(
            regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1)
        ),
    )
    is_full_match = octet_length(array_join("_cells", ",")) == octet_length("value")
    well_formed = (size("_cells") == len(CLEAN_LOG)) & is_full_match

    raw_fields = {
        name: _unquote(get("_cells", index))
        for index, name in enumerate(CLEAN_LOG.names)
    }
    numeric_fields = {
        name: when(
            raw_fields[name].rlike(r"^[+-]?\d++\z"),
            raw_fields[name].try_cast(CLEAN_LOG[name].dataType),
        )
        for name in _NUMERIC_COLUMNS
    }
    fields = (
        raw_fields | numeric_fields | {"time": _parse_timestamp(raw_fields["time"])}
    )
    return _validate_records(
        split_df, lines.columns, fields, well_formed, untimed=raw_fields["time"] == ""
    )


def _validate_records(
    lines: DataFrame,
    input_columns: list[str],
    fields: dict[str, Column],
    well_formed: Column,
    untimed: Column,
) -> DataFrame:
    typed_df = lines.withColumns(
        {**fields, "_well_formed": well_formed, "_untimed": untimed}
    )
    has_required_fields = reduce(
        and_, [col(name).isNotNull() for name in (*_NUMERIC_COLUMNS, *_STRING_COLUMNS)]
    )
    is_valid = (
        col("_well_formed")
        & has_required_fields
        & (col("time").isNotNull() | col("_untimed"))
    )
    return typed_df.withColumn("is_valid", coalesce(is_valid, lit(False))).select(
        *[name for name in input_columns if name != "value"],
        "is_valid",
        *[when(col("is_valid"), col(name)).alias(name) for name in CLEAN_LOG.names],
        when(~col("is_valid"), col("value")).alias("bad_line"),
    )


def _json_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
