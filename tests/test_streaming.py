from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logloom import streaming
from logloom.plans import streams
from logloom.schemas import LINE_FEED
from logloom.sources.ledger import Ledger
from tests.support import (
    arrow_table,
    assert_matches_sql,
    timestamp_at,
    get_explain_output,
    make_log_line,
    rows,
    table,
)

EXPECTED_SQL_BY_JOB = {
    streaming.CleanIngest: streams.STREAM_CLEAN_INGEST_SQL,
    streaming.StatusFrequency: streams.STREAM_STATUS_FREQUENCY_SQL,
    streaming.HourlyNotFound: streams.STREAM_HOURLY_NOT_FOUND_SQL,
    streaming.DailyUniqueHosts: streams.STREAM_DAILY_UNIQUE_HOSTS_SQL,
    streaming.TopNotFoundEndpoints: streams.STREAM_TOP_NOT_FOUND_ENDPOINTS_SQL,
    streaming.HostSessions: streams.STREAM_HOST_SESSIONS_SQL,
    streaming.NotFoundBursts: streams.STREAM_NOT_FOUND_BURSTS_SQL,
}


class StreamingJobHarness:
    """Writes Parquet files to an input directory and runs a new job instance on them."""

    def __init__(self, spark, folder, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def job(self):
        return self.job_type(self.spark, str(self.folder), state_partitions=2)

    def feed(self):
        return streaming.read_feed(self.spark, str(self.inbox), files_per_batch=1)

    def drop(self, lines):
        pq.write_table(lines, self.folder / "draft")
        (self.folder / "draft").rename(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )

    def ship(self, lines_by_id):
        self.drop(
            arrow_table(
                [
                    (line_id, "web", timestamp_at(0), value)
                    for line_id, value in lines_by_id.items()
                ],
                LINE_FEED,
            )
        )

    def run(self):
        self.job().catch_up(self.feed())
        return self.job().read()


@pytest.mark.parametrize("job_type", EXPECTED_SQL_BY_JOB)
def test_result_matches_sql_after_reordering_duplicates_and_batch_replay(
    spark, awkward_data, tmp_path, job_type
):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    feed = pq.read_table(f"{awkward_data}/line_feed.parquet").sort_by(
        [("shipped_at", "descending")]
    )
    harness.drop(feed[:300])
    harness.drop(feed[200:600])
    harness.run()

    # Simulate a crash after the last batch is written but before it is committed to the checkpoint.
    for filename in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / filename).unlink()
    harness.drop(feed)
    assert_matches_sql(harness.run(), EXPECTED_SQL_BY_JOB[job_type], awkward_data)


def test_batch_with_failed_write_is_counted_once_after_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.StatusFrequency)
    harness.ship({1: make_log_line(size=1)})
    rows_before_failure = rows(harness.run())
    harness.ship({1: make_log_line(size=1), 2: make_log_line(size=3)})
    with patch.object(
        Ledger, "record", side_effect=OSError("disk full")
    ), pytest.raises(StreamingQueryException):
        harness.run()
    assert rows(harness.job().read()) == rows_before_failure
    assert rows(harness.run()) == [(200, 2, 1, 3, 2.0)]


def test_compaction_preserves_unchanged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming.StatusFrequency, "compact_after", 2)
    harness = StreamingJobHarness(spark, tmp_path, streaming.StatusFrequency)
    for line_id, status in enumerate([200, 404, 500, 200]):
        harness.ship({line_id: make_log_line(status=status)})
    assert rows(harness.run().select("status", "count")) == [
        (200, 2),
        (404, 1),
        (500, 1),
    ]
    assert len(harness.job().table.ledger.live_folders()) == 2


def test_most_duplicates_are_dropped_before_the_state_store(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.CleanIngest)
    harness.drop(
        arrow_table([(1, "web", timestamp_at(0), make_log_line())] * 50_000, LINE_FEED)
    )
    query = harness.job().start(harness.feed(), every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 50
    )
    assert harness.job().read().count() == 1


def test_invalid_lines_are_quarantined_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.CleanIngest)
    harness.ship({1: "junk", 2: None})
    assert rows(harness.run()) == []
    harness.ship({1: "junk", 3: "junk", 4: make_log_line(), 5: make_log_line()})
    assert rows(harness.run().select("line_id")) == [(4,), (5,)]
    assert rows(harness.job().quarantine().select("line_id", "value")) == [
        (1, "junk"),
        (2, None),
        (3, "junk"),
    ]


def test_late_event_merges_two_sessions_in_running_query(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.HostSessions)
    query = harness.job().start(harness.feed(), every="0 seconds")
    try:
        harness.ship({1: make_log_line(seconds=0), 2: make_log_line(seconds=3600)})
        query.processAllAvailable()
        assert harness.job().read().count() == 2
        harness.ship({3: make_log_line(seconds=1800 + 7200, offset="+0200")})
        query.processAllAvailable()
        assert rows(harness.job().read()) == [
            ("a.example", timestamp_at(0), timestamp_at(3600), 3, 30)
        ]
    finally:
        query.stop()


def test_endpoint_entering_top_n_includes_its_earlier_404s(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.TopNotFoundEndpoints)
    endpoints = [f"/{n:02d}" for n in range(20)] * 2 + ["/z"] * 2
    harness.ship(
        {
            line_id: make_log_line(endpoint=endpoint, status=404)
            for line_id, endpoint in enumerate(endpoints)
        }
    )
    assert "/z" not in [row.endpoint for row in harness.run().collect()]
    harness.ship({99: make_log_line(endpoint="/z", status=404)})
    assert rows(harness.run()) == [(1, "/z", 3)] + [
        (n + 2, f"/{n:02d}", 2) for n in range(19)
    ]


def test_job_runs_in_callers_spark_session_with_isolated_state_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    harness = StreamingJobHarness(spark, tmp_path, streaming.CleanIngest)
    query = harness.job().start(harness.feed(), every="0 seconds")
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.conf.getAll == original_conf
        harness.ship({1: make_log_line()})
        query.processAllAvailable()
    finally:
        query.stop()
    state_operator = next(
        progress for progress in query.recentProgress if progress.numInputRows
    ).stateOperators[0]
    assert state_operator.numShufflePartitions == 2
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))


def test_late_event_replaces_only_the_stored_sessions_it_merges(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.HostSessions)
    harness.ship(
        {
            1: make_log_line(seconds=0),
            2: make_log_line(seconds=3600),
            3: make_log_line(seconds=9000),
            4: make_log_line("b.example"),
        }
    )
    assert harness.run().count() == 4
    harness.ship({5: make_log_line(seconds=1800), 6: make_log_line(seconds=-1800)})
    sessions_df = harness.run()
    merged_session = ("a.example", timestamp_at(-1800), timestamp_at(3600), 4, 40)
    assert rows(sessions_df) == [
        merged_session,
        ("a.example", timestamp_at(9000), timestamp_at(9000), 1, 10),
        ("b.example", timestamp_at(0), timestamp_at(0), 1, 10),
    ]
    assert "Window" not in get_explain_output(sessions_df)
    last_write_df = spark.read.parquet(
        harness.job().table.ledger.live_folders()[-1]
    ).select(sessions_df.columns)
    assert rows(last_write_df) == [
        merged_session,
        *[("a.example", timestamp_at(start), None, None, None) for start in (0, 3600)],
    ]


@pytest.mark.parametrize(
    "n_lines, asked, expected", [(3, None, 8), (60_000, None, 8), (3, 3, 3)]
)
def test_state_partition_count_matches_config_and_rejects_changes(
    spark, tmp_path, n_lines, asked, expected
):
    feed_df = table(
        spark,
        [(line_id, "web", timestamp_at(0), "junk") for line_id in range(n_lines)],
        LINE_FEED,
    )
    job = streaming.replay(
        feed_df,
        streaming.CleanIngest,
        str(tmp_path),
        deliveries=1,
        state_partitions=asked,
    )
    assert (
        spark.read.format("state-metadata")
        .load(job.checkpoint_path)
        .first()
        .numPartitions
        == expected
    )
    with pytest.raises(ValueError, match=f"has {expected} state partitions, not 64"):
        streaming.CleanIngest(spark, str(tmp_path), 64).catch_up(
            streaming.read_feed(spark, f"{tmp_path}/inbox")
        )
