import json
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from logloom.jobs import export, export_verified
from logloom.operators import IntegrityError
from logloom.schemas import CLEAN_LOG, RAW_LINES
from logloom.sources import (
    read_back,
    recover_csv_lines,
    recover_json_lines,
    write_csv,
    write_export,
    write_json,
)
from logloom.sources.old_exports import CSV_HEADER
from tests.awkward import BAD_CSV, BAD_JSON, GOOD_CSV, GOOD_JSON, EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_log_df, rows, table

parametrize_formats = pytest.mark.parametrize("fmt", ["json", "csv"])


def texts(spark, values):
    return table(spark, [(value,) for value in values], RAW_LINES)


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


@parametrize_formats
def test_arbitrary_strings_round_trip(spark, tmp_path, fmt):
    rng = random.Random(5)
    random_strings = [
        "".join(
            rng.choices('"",,\\\\N \t\r\n#\x00\ufeff\uffffa🙂', k=rng.randint(1, 6))
        )
        for _ in range(20_000)
    ]
    values = EDGE_CASE_STRINGS + random_strings
    write_export(texts(spark, values), str(tmp_path / "out"), fmt)
    assert_same_rows(
        read_back(spark, str(tmp_path / "out"), fmt, RAW_LINES).collect(),
        [(value,) for value in values],
    )


@parametrize_formats
def test_typed_rows_round_trip(spark, tmp_path, fmt):
    times = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(1582, 10, 10),
        datetime.min,
        datetime.max,
    ]
    requests = [
        (0, 2**63 - 1, text, "", text, text, time)
        for text in EDGE_CASE_STRINGS
        for time in times
    ]
    assert_same_rows(
        export_verified(
            make_log_df(spark, requests), str(tmp_path / "out"), fmt
        ).collect(),
        requests,
    )


def test_exports_read_as_text_are_plain_json_and_csv(spark, tmp_path):
    df = texts(spark, ['say "hi"', "", None]).coalesce(1)
    write_json(df, str(tmp_path / "json"))
    write_csv(df, str(tmp_path / "csv"))
    json_rows, csv_rows = (
        read_back(spark, str(tmp_path / fmt)).collect() for fmt in ("json", "csv")
    )
    assert [json.loads(row.value) for row in json_rows] == [
        {"value": 'say "hi"'},
        {"value": ""},
        {},
    ]
    assert [row.value for row in csv_rows] == ['"value"', '"say ""hi"""', '""', r'"\N"']


@parametrize_formats
def test_existing_output_dir_is_rejected_and_left_unchanged(spark, tmp_path, fmt):
    output_dir = tmp_path / "out"
    export_verified(texts(spark, ["old"]), str(output_dir), fmt)
    before = read_folder_contents(output_dir)
    with pytest.raises(FileExistsError):
        export_verified(texts(spark, ["new"]), str(output_dir), fmt)
    with pytest.raises(AnalysisException, match="already exists"):
        write_export(texts(spark, ["new"]), str(output_dir), fmt)
    assert read_folder_contents(output_dir) == before


@parametrize_formats
def test_overwrite_backs_up_previous_export(spark, tmp_path, fmt):
    output_dir = tmp_path / "out"
    export_verified(texts(spark, ["old"]), str(output_dir), fmt, overwrite=True)
    before = read_folder_contents(output_dir)
    assert rows(
        export_verified(texts(spark, ["new"]), str(output_dir), fmt, overwrite=True)
    ) == [("new",)]
    assert [
        read_folder_contents(backup_dir)
        for backup_dir in tmp_path.glob("out.replaced-*")
    ] == [before]


@pytest.mark.parametrize(
    "expectation", [{"expected_columns": ["line"]}, {"expected_rows": 2}]
)
def test_writes_nothing_when_validation_fails(spark, tmp_path, expectation):
    with pytest.raises(IntegrityError):
        export_verified(
            texts(spark, ["a"]), str(tmp_path / "out"), "json", **expectation
        )
    assert not (tmp_path / "out").exists()


def test_verification_detects_corrupted_export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        export,
        "write_export",
        lambda df, *args: write_export(df.replace("a", "b"), *args),
    )
    with pytest.raises(IntegrityError, match="export at"):
        export_verified(texts(spark, ["a"]), str(tmp_path / "out"), "json")


def test_typed_read_requires_supported_format_and_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="schema"):
        read_back(spark, str(tmp_path), "json")
    with pytest.raises(ValueError, match="xml"):
        read_back(spark, str(tmp_path), "xml", CLEAN_LOG)


@pytest.mark.parametrize(
    ("recover", "good", "bad"),
    [(recover_json_lines, GOOD_JSON, BAD_JSON), (recover_csv_lines, GOOD_CSV, BAD_CSV)],
)
def test_recovery_distinguishes_valid_and_malformed_lines(spark, recover, good, bad):
    assert [
        (row.is_valid, row.bad_line) for row in recover(texts(spark, good)).collect()
    ] == [(True, None)] * len(good)
    assert_same_rows(
        recover(texts(spark, bad)).collect(),
        [(False, *[None] * 7, value) for value in bad],
    )


def test_legacy_csv_recovery_unquotes_fields_and_skips_headers(spark):
    record = (
        True,
        200,
        5,
        "",
        "",
        '/q?"a",b',
        "HTTP/1.1",
        datetime(2024, 3, 10, 2, 30, 0, 123_000),
        None,
    )
    assert rows(
        recover_csv_lines(texts(spark, [CSV_HEADER, GOOD_CSV[1], CSV_HEADER]))
    ) == [record]
