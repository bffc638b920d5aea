"""Readers for server logs stored as text files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substring_index,
    unix_millis,
    url_decode,
    when,
)

from logloom import schemas

_FILE_EXTENSION_PATTERN = r"(?:\.(?:log|txt|gz|bz2|deflate|lz4|snappy|zst))+\z"


def read_log_lines(
    spark: SparkSession, paths: str | Sequence[str], name_from: str | None = None
) -> DataFrame:
    """Read files, directories or globs into one ``value`` row per line, decompressing files as needed.

    Invalid UTF-8 bytes, which clients do send, are replaced with U+FFFD because no export format can represent them.

    ``name_from`` adds a ``log_name`` column identifying each line's source. Use ``'file'`` if a log is a single file
    (``web01-2024-03.log.gz``; common extensions are stripped), ``'path'`` if the parent directory is also needed
    to distinguish logs (``web01/access.log``), or ``'folder'`` if a log is a directory of part files
    (``web01-2024-03/``, or a Spark partition directory such as ``log_name=web01-2024-03/``).
    """
    lines_df = spark.read.schema(schemas.RAW_LINES).text(
        _as_list(paths), recursiveFileLookup=True
    )
    value = make_valid_utf8("value").alias("value")
    if name_from is None:
        return lines_df.select(value)
    return _with_log_name(lines_df, name_from).select("log_name", value)


def list_log_files(
    spark: SparkSession, paths: str | Sequence[str], name_from: str
) -> DataFrame:
    """Return ``log_name``, ``path``, ``size`` and ``modified`` for each file under ``paths`` without opening it."""
    files_df = spark.read.format("binaryFile").load(
        _as_list(paths), recursiveFileLookup=True
    )
    metadata_cols = [
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
    ]
    return _with_log_name(files_df, name_from).select(
        "log_name", "path", *metadata_cols
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _with_log_name(df: DataFrame, name_from: str) -> DataFrame:
    name = col("log_name")
    folder_and_file = substring_index("_metadata.file_path", "/", -2)
    if name_from in ("file", "path"):
        encoded_name = (
            col("_metadata.file_name") if name_from == "file" else folder_and_file
        )
        clean_name = regexp_replace(name, _FILE_EXTENSION_PATTERN, "")
    elif name_from == "folder":
        encoded_name = substring_index(folder_and_file, "/", 1)
        clean_name = when(
            name.startswith("log_name="),
            _percent_decode(substring_index(name, "=", -1)),
        ).otherwise(name)
    else:
        raise ValueError(
            f"name_from must be 'file', 'path' or 'folder', not {name_from!r}"
        )
    return df.withColumn("log_name", _percent_decode(encoded_name)).withColumn(
        "log_name", clean_name
    )


def _percent_decode(text: Column) -> Column:
    # Escape '+' so URL decoding does not turn it into a space. Most names contain no '%' and skip decoding.
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
