from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logloom.cli import main
from logloom.plans import named_queries
from logloom.schemas import LINE_FEED
from tests.awkward import SECONDS_PER_DAY, EDGE_CASE_LINES
from tests.support import arrow_table, timestamp_at, make_log_line


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv):
        main([str(arg) for arg in argv], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def on_logs(tmp_path):
    (tmp_path / "july.log").write_text("\n".join(EDGE_CASE_LINES))
    return ["--input", tmp_path / "*.log", "--output", tmp_path / "out"]


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        named_queries()
    )


def test_analyze_handles_invalid_utf8_and_rejects_existing_output(
    run, on_logs, tmp_path
):
    # Synthetic input: a Latin-1 line followed by arbitrary non-UTF-8 bytes.
    (tmp_path / "latin.log").write_bytes(
        make_log_line(endpoint="/café", status=404).encode("latin-1")
        + b"\n\xff\xfe \xf0"
    )
    stdout = run("analyze", *on_logs)
    assert "/gone" in stdout and "/caf\ufffd" in stdout
    with pytest.raises(SystemExit, match="out already exists"):
        run("analyze", *on_logs)


@pytest.mark.parametrize(
    ("command", "first", "second"),
    [
        (["publish"], "published", "already published"),
        (["load"], "new logs loaded: 1", "new logs loaded: 0"),
        (["merge", "registry", "--delivery", "july"], "merged", "already merged"),
        (["retain", "--delivery", "july"], "stored", "already stored"),
    ],
)
def test_write_commands_are_idempotent(run, on_logs, command, first, second):
    assert [run(*command, *on_logs).strip() for _ in range(2)] == [first, second]


def test_expire_prints_partitions_to_delete_and_rejects_unknown_table(run, tmp_path):
    expire_args = ["expire", "--table", tmp_path / "out", "--before", "2024-03-10"]
    with pytest.raises(SystemExit, match="no retained log"):
        run(*expire_args)
    (tmp_path / "march.log").write_text(
        f"{make_log_line()}\n{make_log_line(seconds=SECONDS_PER_DAY)}"
    )
    run(
        "retain",
        "--delivery",
        "march",
        "--input",
        tmp_path / "march.log",
        "--output",
        tmp_path / "out",
    )
    (partition_dir,) = map(Path, run(*expire_args).splitlines())
    assert partition_dir.is_dir() and partition_dir.name == "log_date=2024-03-09"


def test_query_writes_full_result(run, spark, sample_data, tmp_path):
    run(
        "query",
        "top_hosts",
        "--data",
        sample_data,
        "--output",
        tmp_path / "out",
        "--format",
        "json",
    )
    assert spark.read.json(str(tmp_path / "out")).count() == 10


def test_stream_processes_available_data_and_prints_result(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = arrow_table(
        [(1, "web", timestamp_at(0), make_log_line(endpoint="/gone", status=404))],
        LINE_FEED,
    )
    pq.write_table(lines, tmp_path / "inbox" / "1.parquet")
    assert "/gone" in run(
        "stream",
        "leaderboard",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "out",
    )
