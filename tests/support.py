"""Helpers for building small test DataFrames and comparing results."""

import sys
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from logloom.schemas import CLEAN_LOG, NAMED_LINES
from logloom.sources.tables import TABLES

START = datetime(2024, 3, 9)


def timestamp_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_request(
    host="a.example", seconds=0, endpoint="/", status=200, size=10, method="GET"
):
    return (status, size, host, method, endpoint, "HTTP/1.1", timestamp_at(seconds))


def make_log_line(
    host="a.example", seconds=0, endpoint="/", status=200, size=10, offset="+0000"
):
    return f'{host} - - [{timestamp_at(seconds):%d/%b/%Y:%H:%M:%S} {offset}] "GET {endpoint} HTTP/1.1" {status:03d} {size}'


def arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_log_df(spark, requests):
    return table(spark, requests, CLEAN_LOG)


def make_lines_df(spark, values, log_name="web"):
    return table(spark, [(log_name, value) for value in values], NAMED_LINES)


def sort_rows(rows):
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows(df):
    return sort_rows(df.collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def connect_duckdb(data_dir, tables=TABLES):
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_reference_sql(query):
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df, sql, data_dir, tables=TABLES):
    """Assert that ``df`` has the same column names, types and multiset of rows as ``sql`` run in DuckDB."""
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    expected = connect_duckdb(data_dir, tables).sql(sql)
    expected_types = [
        duckdb_to_spark.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def measure_shuffle_bytes(spark, action):
    """Return the number of shuffle bytes written while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty(60_000)
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def get_explain_output(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_explain_output(df).split("\n+- == Initial Plan ==")[0]
