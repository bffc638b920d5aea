import gzip
import os
from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from logloom.jobs import (
    CleanTable,
    DailySummary,
    HostRegistry,
    clean_table,
    export_verified,
    run_log_analysis,
)
from logloom.operators import IntegrityError, clean_access_log, repair_lines
from logloom.plans import stores
from logloom.sources.ledger import Ledger
from tests.awkward import SECONDS_PER_DAY, EDGE_CASE_LINES
from tests.support import (
    timestamp_at,
    make_log_line,
    make_lines_df,
    make_log_df,
    make_request,
    rows,
)


@contextmanager
def stopped_before_the_commit():
    with patch.object(Ledger, "record", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def test_analysis_matches_for_file_and_dataframe_inputs_and_writes_all_outputs(
    spark, tmp_path
):
    (tmp_path / "july.log").write_text("\n".join(EDGE_CASE_LINES[:10]))
    (tmp_path / "august.log").write_text("\n".join(EDGE_CASE_LINES[10:]))
    output_dir = tmp_path / "from-files"
    reports = rows(run_log_analysis(spark, f"{tmp_path}/*.log", str(output_dir)))
    assert reports == rows(
        run_log_analysis(
            spark,
            make_lines_df(spark, EDGE_CASE_LINES).select("value"),
            f"{tmp_path}/other",
        )
    )
    assert {
        ("totals", "requests", 15.0),
        ("top_hosts", "", 2.0),
        ("daily_hosts", "unknown", 1.0),
    } <= set(reports)

    def read_output(name, *columns):
        return rows(spark.read.json(str(output_dir / name)).select(*columns))

    assert read_output("audit", "stage", "content_size") == [
        ("dropped", 5),
        ("filled", 0),
        ("parsed", 6),
    ]
    assert read_output("rejects", "log_name", "value") == [("july", "cut.example.c")]
    assert read_output("raw_lines", "value") == sorted(
        (value,) for value in EDGE_CASE_LINES
    )
    with pytest.raises(FileExistsError):
        run_log_analysis(spark, f"{tmp_path}/*.log", str(output_dir))


@pytest.mark.parametrize(
    "job",
    [stores.publish_clean_log, stores.daily_summary_upsert, stores.host_registry_merge],
)
def test_rerun_writes_nothing(spark, awkward_data, tmp_path, job):
    first_result = rows(job(spark, awkward_data, str(tmp_path)))
    files = sorted(tmp_path.rglob("*"))
    assert rows(job(spark, awkward_data, str(tmp_path))) == first_result
    assert sorted(tmp_path.rglob("*")) == files


def test_publish_partitions_by_date_quarantines_invalid_lines_and_replaces_old_data(
    spark, tmp_path
):
    table = CleanTable(spark, str(tmp_path))
    lines_df = make_lines_df(spark, [*EDGE_CASE_LINES, None, ""])
    assert table.publish(make_lines_df(spark, [make_log_line(), "older junk"]))
    assert table.publish(lines_df)
    assert not table.publish(lines_df.repartition(3))
    assert rows(table.requests().drop("log_name", "log_date")) == rows(
        clean_access_log(lines_df)
    )
    assert rows(table.quarantine()) == [
        ("web", None),
        ("web", ""),
        ("web", "cut.example.c"),
    ]
    assert any(
        "/log_date=1995-08-01/" in path for path in table.requests().inputFiles()
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lines_df = make_lines_df(spark, EDGE_CASE_LINES * 50)
    flaky_df = lines_df.coalesce(2).mapInArrow(fail_on_first_attempt, lines_df.schema)
    table = CleanTable(spark, f"{tmp_path}/table")
    table.publish(flaky_df)
    assert rows(table.requests().drop("log_name", "log_date")) == rows(
        clean_access_log(lines_df)
    )
    assert rows(export_verified(flaky_df, f"{tmp_path}/export", "csv")) == rows(
        lines_df
    )


def test_write_with_missing_rows_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        clean_table,
        "repair_lines",
        lambda lines, keep: repair_lines(lines, keep=keep).distinct(),
    )
    table = CleanTable(spark, str(tmp_path))
    with pytest.raises(IntegrityError):
        table.publish(make_lines_df(spark, [make_log_line(), make_log_line()]))
    assert rows(table.requests()) == rows(table.logs()) == []


def test_logs_are_loaded_exactly_once_across_reruns_and_interruptions(spark, tmp_path):
    initial_df = make_lines_df(spark, [make_log_line(), make_log_line(), None], "a")
    all_logs_df = initial_df.union(make_lines_df(spark, [make_log_line()], "b")).union(
        make_lines_df(spark, ["junk"], "c")
    )
    assert CleanTable(spark, str(tmp_path)).load_new_logs(initial_df) == 1
    with stopped_before_the_commit():
        CleanTable(spark, str(tmp_path)).load_new_logs(all_logs_df)

    table = CleanTable(spark, str(tmp_path))
    assert table.requests().count() == 2
    assert table.load_new_logs(all_logs_df, logs_per_write=1) == 2
    assert table.load_new_logs(all_logs_df) == 0
    assert (
        rows(table.logs())
        == rows(table.recount_logs())
        == [("a", 2, 1, 20), ("b", 1, 0, 10), ("c", 0, 1, 0)]
    )
    assert rows(table.requests().select("log_name")) == [("a",), ("a",), ("b",)]
    assert rows(table.quarantine()) == [("a", None), ("c", "junk")]


def test_load_raises_when_already_loaded_log_has_grown(spark, tmp_path):
    table = CleanTable(spark, str(tmp_path))
    table.load_new_logs(make_lines_df(spark, [make_log_line()]))
    with pytest.raises(IntegrityError, match="finished log web: expected 1, found 2"):
        table.load_new_logs(make_lines_df(spark, [make_log_line(), make_log_line()]))


def test_rerun_does_not_read_already_loaded_files(spark, tmp_path):
    loaded_file = tmp_path / "old [1].log.gz"
    table = CleanTable(spark, f"{tmp_path}/table")
    loaded_file.write_bytes(gzip.compress(make_log_line().encode()))
    (tmp_path / "empty.log.gz").write_bytes(gzip.compress(b""))
    assert table.load_new_files(f"{tmp_path}/*.gz", "file") == 2

    # Corrupt the file, preserving its size and mtime, so that any attempt to read it fails.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    for name in "ab":
        (tmp_path / f"{name}.log.gz").write_bytes(gzip.compress(b"junk"))
    assert table.load_new_files(f"{tmp_path}/*.gz", "file", logs_per_write=1) == 2
    assert rows(table.logs()) == [
        ("a", 0, 1, 0),
        ("b", 0, 1, 0),
        ("empty", 0, 0, 0),
        ("old [1]", 1, 0, 10),
    ]


def test_duplicate_filenames_load_when_keyed_by_path_and_fail_when_keyed_by_name(
    spark, tmp_path
):
    for file in ("web01/access.log", "web02/access.log", "web02/other.log"):
        (tmp_path / file).parent.mkdir(exist_ok=True)
        (tmp_path / file).write_text(make_log_line())
    by_path = CleanTable(spark, f"{tmp_path}/by-path")
    by_name = CleanTable(spark, f"{tmp_path}/by-name")
    assert [
        by_path.load_new_files(f"{tmp_path}/{server}") for server in ("web01", "web02")
    ] == [1, 2]
    assert rows(by_path.requests().select("log_name")) == [
        ("web01/access",),
        ("web02/access",),
        ("web02/other",),
    ]

    by_name.load_new_files(f"{tmp_path}/web01", "file")
    with pytest.raises(
        IntegrityError, match="finished log access has other or changed files"
    ):
        by_name.load_new_files(f"{tmp_path}/web02", "file")
    assert rows(by_name.requests().select("log_name")) == [("access",), ("other",)]


def test_load_prunes_partitions_of_already_loaded_logs(spark, tmp_path):
    table = CleanTable(spark, f"{tmp_path}/table")
    source_dir = tmp_path / "lines"
    all_logs_df = make_lines_df(spark, [make_log_line()], "a").union(
        make_lines_df(spark, [make_log_line()], "b")
    )
    all_logs_df.write.partitionBy("log_name").parquet(str(source_dir))
    lines_df = spark.read.parquet(str(source_dir))
    assert table.load_new_logs(lines_df.filter("log_name = 'a'")) == 1
    # Corrupt the already loaded partition so that any attempt to read it fails.
    for file in source_dir.glob("log_name=a/*.parquet"):
        file.write_bytes(b"x")
    assert table.load_new_logs(lines_df, recount=False) == 1


def test_publish_succeeds_when_only_per_log_byte_total_overflows(spark, tmp_path):
    table = CleanTable(spark, str(tmp_path))
    table.publish(
        make_lines_df(
            spark,
            [make_log_line(size=2**63 - 1), make_log_line(seconds=SECONDS_PER_DAY)],
        )
    )
    assert rows(table.dates().select("bytes")) == [(10,), (2**63 - 1,)]
    assert rows(table.logs()) == [("web", 2, 0, None)]


@pytest.mark.parametrize("table_type", [DailySummary, HostRegistry])
def test_merge_rejects_reused_delivery_name_with_different_content(
    spark, tmp_path, table_type
):
    table = table_type(spark, str(tmp_path))
    table.merge(make_log_df(spark, [make_request("a")]), "today")
    with pytest.raises(IntegrityError, match="content of the delivery today"):
        table.merge(make_log_df(spark, [make_request("b")]), "today")


def test_late_requests_update_daily_summary_without_double_counting_hosts(
    spark, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.merge(
        make_log_df(
            spark,
            [
                make_request("a", 0),
                make_request("a", SECONDS_PER_DAY),
                make_request("a", None),
            ],
        ),
        "archive",
    )
    before = rows(summary.read())
    late_df = make_log_df(
        spark,
        [
            make_request("a", 5, status=404),
            make_request("b", 6),
            make_request("a", 2 * SECONDS_PER_DAY),
        ],
    )
    with stopped_before_the_commit():
        summary.merge(late_df, "late")
    assert rows(summary.read()) == before
    assert summary.merge(late_df, "late")
    assert not summary.merge(late_df, "late")
    assert rows(summary.read()) == [
        (date(2024, 3, 9), 3, 30, 1, 2, "updated"),
        (date(2024, 3, 10), 1, 10, 0, 1, "kept"),
        (date(2024, 3, 11), 1, 10, 0, 1, "inserted"),
    ]


def test_interrupted_merge_leaves_registry_unchanged(spark, tmp_path):
    registry = HostRegistry(spark, str(tmp_path))
    registry.merge(
        make_log_df(
            spark,
            [make_request("old", 50), make_request("both", 50), make_request("", 50)],
        ),
        "archive",
    )
    before = rows(registry.read())
    late_df = make_log_df(spark, [make_request("both", 7), make_request("new", None)])
    with stopped_before_the_commit():
        registry.merge(late_df, "late")
    assert rows(HostRegistry(spark, str(tmp_path)).read()) == before
    assert registry.merge(late_df, "late")
    assert not registry.merge(late_df, "late")
    assert rows(registry.read()) == [
        ("both", 2, 20, timestamp_at(7), timestamp_at(50), "updated"),
        ("new", 1, 10, None, None, "inserted"),
        ("old", 1, 10, timestamp_at(50), timestamp_at(50), "kept"),
    ]
