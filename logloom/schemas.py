"""Explicit schemas for every table the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import StructType


def schema_of(**columns: str) -> StructType:
    """Build a schema from ``name="type"`` pairs. Unlike parsing a DDL string, this needs no active SparkSession."""
    schema = StructType()
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


RAW_LINES = schema_of(value="string")

NAMED_LINES = schema_of(log_name="string", value="string")

PARSED_LOG = schema_of(
    status="integer",
    content_size="long",
    host="string",
    timestamp="string",
    method="string",
    endpoint="string",
    protocol="string",
)

CLEAN_LOG = schema_of(
    status="integer",
    content_size="long",
    host="string",
    method="string",
    endpoint="string",
    protocol="string",
    time="timestamp_ntz",
)

LINE_FEED = schema_of(
    line_id="long", server="string", shipped_at="timestamp_ntz", value="string"
)

EXPORT_LINES = schema_of(export_file="string", value="string")

HOST_LABELS = schema_of(host="string", is_robot="boolean", held_out="boolean")
