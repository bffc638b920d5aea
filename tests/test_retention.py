import shutil
from datetime import date
from pathlib import Path

import pytest

from logloom.jobs import RetainedLog, retention
from logloom.operators import IntegrityError
from logloom.sources.ledger import Ledger
from tests.awkward import SECONDS_PER_DAY
from tests.support import make_log_df, make_request, rows

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
CUTOFF = date(2024, 3, 10)
EXPECTED_AFTER_CUTOFF = [
    ("detail", None, "/", 200, 1, 10),
    ("detail", MARCH, "/", 200, 1, 10),
    ("rollup", FEBRUARY, "/", 200, 1, 10),
    ("rollup", MARCH, "/", 200, 3, 30),
]


@pytest.fixture
def stored(spark, tmp_path):
    """Return a log with requests on Feb 28, Mar 8, Mar 9 23:59:59 (twice), Mar 10 00:00:00, and one with null time."""
    table = RetainedLog(spark, str(tmp_path))
    table.add(
        make_log_df(
            spark,
            [
                make_request(seconds=s)
                for s in (
                    -10 * SECONDS_PER_DAY,
                    -SECONDS_PER_DAY,
                    SECONDS_PER_DAY - 1,
                    SECONDS_PER_DAY - 1,
                    SECONDS_PER_DAY,
                    None,
                )
            ],
        ),
        "first",
    )
    return table


def test_incremental_expiry_matches_single_run_and_writes_only_affected_months(
    stored, tmp_path
):
    def get_detail_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "detail").rglob("*")
        }

    mtimes_before = get_detail_mtimes()
    assert [
        stored.expire(cutoff) for cutoff in (date(2024, 3, 9), CUTOFF, CUTOFF, FEBRUARY)
    ] == [2, 2, 0, 0]
    assert rows(stored.report()) == EXPECTED_AFTER_CUTOFF
    assert get_detail_mtimes() == mtimes_before
    assert len(list(tmp_path.rglob(f"month_start={FEBRUARY}"))) == 1


def test_expired_partitions_are_not_read_and_can_be_deleted(stored):
    stored.expire(CUTOFF)
    folders = [Path(folder) for (folder,) in rows(stored.expired_folders())]
    assert [folder.name[-5:] for folder in folders] == ["02-28", "03-08", "03-09"]
    report_before_delete = stored.report()
    for folder in folders:
        shutil.rmtree(folder)
    assert rows(report_before_delete) == rows(stored.report()) == EXPECTED_AFTER_CUTOFF
    assert stored.expired_folders().isEmpty()


def test_late_arriving_requests_are_retained_until_an_expiry_run_covers_their_date(
    spark, stored
):
    stored.expire(CUTOFF)
    late_requests = make_log_df(
        spark, [make_request("late", -SECONDS_PER_DAY), make_request("later", 0)]
    )
    assert [stored.add(late_requests, "late") for _ in range(2)] == [True, False]
    with pytest.raises(IntegrityError, match="delivery late"):
        stored.add(late_requests.limit(1), "late")
    assert stored.expire(date(2024, 3, 9)) == 1
    assert rows(stored.requests().select("host")) == [
        ("a.example",),
        ("a.example",),
        ("later",),
    ]
    assert stored.expire(CUTOFF) == 1
    assert rows(stored.rollup()) == [
        (FEBRUARY, "/", 200, 1, 10),
        (MARCH, "/", 200, 5, 50),
    ]


def stop(*_):
    raise OSError("stopped")


@pytest.mark.parametrize(
    ("owner", "name", "fault", "error"),
    [
        (Ledger, "record", stop, OSError),
        (retention, "_added_up", lambda totals: totals.distinct(), IntegrityError),
    ],
)
def test_expiry_leaves_table_unchanged_on_crash_or_data_loss(
    stored, monkeypatch, owner, name, fault, error
):
    with monkeypatch.context() as patcher, pytest.raises(error):
        patcher.setattr(owner, name, fault)
        stored.expire(CUTOFF)
    assert (
        stored.requests().count(),
        stored.rollup().count(),
        stored.expired_folders().count(),
    ) == (6, 0, 0)
    assert stored.expire(CUTOFF) == 4
    assert rows(stored.report()) == EXPECTED_AFTER_CUTOFF


def test_rollup_keeps_exact_byte_totals_beyond_bigint_range(spark, tmp_path):
    table = RetainedLog(spark, str(tmp_path))
    table.add(make_log_df(spark, [make_request(size=2**63 - 1)] * 2), "huge")
    table.expire(CUTOFF)
    assert rows(table.rollup().select("bytes")) == [(2**64 - 2,)]
    assert rows(table.report().select("requests", "bytes")) == [(2, None)]
