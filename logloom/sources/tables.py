"""The standard Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logloom import schemas

TABLES = {
    "access_lines": schemas.NAMED_LINES,
    "parsed_requests": schemas.PARSED_LOG,
    "request_archive": schemas.CLEAN_LOG,
    "line_feed": schemas.LINE_FEED,
    "json_export_lines": schemas.EXPORT_LINES,
    "csv_export_lines": schemas.EXPORT_LINES,
    "host_labels": schemas.HOST_LABELS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .limit(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
    )
