import gzip
import json
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark import StorageLevel

from logloom.operators import log_shapes
from logloom.schemas import schema_of
from logloom.sources import cached, materialize, read_log_lines, scratch_folder
from logloom.sources.files import Files
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.ledger import LedgerEntry, Ledger, table_path
from tests.support import rows, table

KEY_VALUE_SCHEMA = schema_of(key="string", n="long")


def test_logs_are_read_by_path_and_glob_and_named_after_their_files(spark, tmp_path):
    (tmp_path / "web 1+2%.log").write_bytes(' padded \r\n\n"é🙂"'.encode())
    (tmp_path / "web.3.log.gz").write_bytes(gzip.compress(b"same\nsame\n"))
    (tmp_path / "other.txt").write_text("x\n")
    (tmp_path / "ignored.txt").write_text("y\n")
    lines = read_log_lines(
        spark, [f"{tmp_path}/web*", f"{tmp_path}/other.txt"], name_from="file"
    )
    assert rows(log_shapes(lines)) == [
        ("other", 1, 0, 1, 1),
        ("web 1+2%", 3, 1, 12, 8),
        ("web.3", 2, 0, 8, 4),
    ]
    assert rows(read_log_lines(spark, f"{tmp_path}/other.txt")) == [("x",)]


def test_reads_log_from_directory_of_part_files(spark, tmp_path):
    for name in ("001/a", "001/b", "log_name=x%2Fy/a"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("line\n")
    assert rows(read_log_lines(spark, str(tmp_path), "folder")) == [
        ("001", "line"),
        ("001", "line"),
        ("x/y", "line"),
    ]


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert rows(materialized) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_local_scratch_directory_requires_local_master():
    def make_fake_session(master):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={"spark.master": master}, sparkContext=context)

    assert Path(
        scratch_folder(make_fake_session("local[2]"), "x").removeprefix("file://")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session("yarn"), "x")


def test_cached_unpersists_even_on_error_unless_already_cached(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), cached(df):
        with cached(df):
            assert df.count() == 17
        assert df.storageLevel != StorageLevel.NONE
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    with pytest.raises(InterruptedError), Ledger(spark, str(tmp_path)).writing(
        "first"
    ) as folder:
        table(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(
            table_path(folder, "pairs")
        )
        raise InterruptedError
    reopened = Ledger(spark, str(tmp_path))
    assert reopened.find("first") is None
    assert rows(reopened.read("pairs", KEY_VALUE_SCHEMA)) == []


def test_concurrent_writer_that_commits_second_fails(spark, tmp_path):
    slow_writer = Ledger(spark, str(tmp_path))
    fast_writer = Ledger(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow_writer.writing(
        "slow"
    ), fast_writer.writing("fast"):
        pass
    assert [entry.delivery for entry in slow_writer.history()] == ["fast"]


def test_opening_long_ledger_reads_only_latest_entries(spark, tmp_path):
    (tmp_path / "ledger").mkdir()
    for version in range(1003):
        entry = LedgerEntry("batch", str(version), replaces=version % 50 == 0)
        (tmp_path / "ledger" / f"{version:09d}.json").write_text(
            json.dumps(asdict(entry))
        )
    with patch.object(
        Files, "_locate", autospec=True, side_effect=Files._locate
    ) as locate_spy:
        assert Ledger(spark, str(tmp_path)).live_folders() == [
            f"{tmp_path}/{version}" for version in (1000, 1001, 1002)
        ]
    assert locate_spy.call_count < 50


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    expected = {}
    for batch_id, keys in enumerate(["ab", "b", "", "ca", "d", "b", "a"]):
        keyed_table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3
        )
        keyed_table.upsert(
            table(spark, [(key, -batch_id) for key in keys], KEY_VALUE_SCHEMA),
            f"change {batch_id}",
        )
        expected |= dict.fromkeys(keys, -batch_id)
        assert rows(keyed_table.read()) == sorted(expected.items())
        assert len(keyed_table.ledger.live_folders()) <= 3
