"""JSON Lines and CSV exports that round-trip losslessly."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr, url_decode, url_encode, when
from pyspark.sql.types import StringType, StructType

from logloom.functions.columns import quoted_col
from logloom.sources.files import Files

_NULL_MARKER = r"\N"
_ENCODED_PREFIX = r"\N:"

# By default Spark writes timestamps with only millisecond precision. Its default reader accepts any precision.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
}

# Spark's default CSV options convert '' to null, trim whitespace and skip blank lines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
}

_OPTIONS = {"json": {}, "csv": _CSV_OPTIONS}


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of JSON Lines files, one object per row. See ``write_export`` for save modes."""
    write_export(df, path, "json", mode)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    r"""Write a directory of quoted CSV files with headers, using ``\N`` for null. See ``write_export`` for save modes.

    Strings that start with ``\N`` or contain a NUL character are URL-encoded and prefixed with ``\N:``.
    """
    write_export(df, path, "csv", mode)


def write_export(
    df: DataFrame, path: str, fmt: str, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as ``'json'`` or ``'csv'``.

    ``mode`` is a Spark save mode; the default fails if the path exists. ``'overwrite'`` is non-destructive:
    the new export is fully staged first, and the old one is kept as ``<path>.replaced-<id>``.
    """
    export_df = _map_string_columns(df, _encode_unsafe) if fmt == "csv" else df
    writer = export_df.write.format(fmt).options(**_options(fmt), **_TIME_FORMATS)
    if mode.lower() != "overwrite":
        writer.mode(mode).save(path)
        return
    files = Files(df.sparkSession)
    path = path.rstrip("/")
    attempt_id = uuid4().hex
    if not files.exists(path):
        writer.save(path)
        return
    writer.save(f"{path}.new-{attempt_id}")
    files.rename(path, f"{path}.replaced-{attempt_id}")
    files.rename(f"{path}.new-{attempt_id}", path)


def read_back(
    spark: SparkSession,
    path: str,
    fmt: str = "text",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an export as raw lines (``'text'``) or as typed rows with the given ``schema``."""
    if fmt == "text":
        return spark.read.text(path)
    options = _options(fmt)
    if schema is None:
        raise ValueError(
            f"reading {fmt} needs a schema; inferring one would cost a pass and lose the types"
        )
    df = (
        spark.read.format(fmt)
        .schema(schema)
        .options(mode="FAILFAST", **options)
        .load(path)
    )
    return _map_string_columns(df, _decode_unsafe) if fmt == "csv" else df


def _options(fmt: str) -> dict:
    if fmt not in _OPTIONS:
        raise ValueError(f"the format must be one of {sorted(_OPTIONS)}, not {fmt!r}")
    return _OPTIONS[fmt]


def _map_string_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns(
        {
            f.name: func(quoted_col(f.name))
            for f in df.schema
            if isinstance(f.dataType, StringType)
        }
    )


def _encode_unsafe(text: Column) -> Column:
    # Spark's CSV reader treats the null marker as null even when quoted, and drops NUL characters near quotes.
    is_unsafe = text.startswith(_NULL_MARKER) | text.contains("\0")
    return when(is_unsafe, concat(lit(_ENCODED_PREFIX), url_encode(text))).otherwise(
        text
    )


def _decode_unsafe(text: Column) -> Column:
    encoded = substr(text, lit(len(_ENCODED_PREFIX) + 1))
    return when(text.startswith(_ENCODED_PREFIX), url_decode(encoded)).otherwise(text)
