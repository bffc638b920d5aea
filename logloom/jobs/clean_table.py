"""Clean log table: requests partitioned by date, a quarantine for rejected lines, and a manifest of loaded logs."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from logloom.functions.requests import (
    byte_total,
    log_date,
    request_count,
    unique_host_count,
)
from logloom.operators.cleaning import repair_lines
from logloom.operators.integrity import IntegrityError, fingerprint, require_equal
from logloom.schemas import CLEAN_LOG, NAMED_LINES, schema_of
from logloom.sources.ledger import Ledger, table_path
from logloom.sources.log_files import list_log_files, escape_glob, read_log_lines
from logloom.sources.scratch import materialize

_LINES = StructType(
    [*NAMED_LINES, *CLEAN_LOG, *schema_of(kind="string", log_date="date")]
)
_LOGS = schema_of(log_name="string", n_loaded="long", n_rejected="long", bytes="long")
# ``source`` is a hash of the paths, sizes and modification times of a log's source files.
_RECORDS = StructType([*_LOGS, *schema_of(source="long")])


class CleanTable:
    """A clean log table stored under ``root``, loaded from DataFrames of ``log_name`` and ``value``.

    Requests and rejects are written in one pass, reconciled with the input row count and then committed
    atomically. A job that fails at any point is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)

    def publish(self, lines: DataFrame) -> bool:
        """Overwrite the table with ``lines``. Returns False without writing if the content is unchanged."""
        input_fingerprint = fingerprint(lines.select(*NAMED_LINES.names))
        latest_entry = next(self.ledger.history(), None)
        if latest_entry and latest_entry.delivery == str(input_fingerprint):
            return False
        self._store(
            lines,
            input_fingerprint.rows,
            delivery=str(input_fingerprint),
            replaces=True,
        )
        return True

    def load_new_files(
        self,
        paths: str | Sequence[str],
        name_from: str = "path",
        logs_per_write: int = 500,
    ) -> int:
        """Incrementally load new logs from the given paths or globs and return how many were loaded.

        Files of previously loaded logs are never opened. If their paths, sizes or modification times have changed,
        skipping them could lose lines, so ``IntegrityError`` is raised after all new logs are loaded.
        Logs are committed in batches of ``logs_per_write``, so a restart reprocesses at most one batch.
        """
        spark = self.ledger.spark
        input_logs = list_log_files(spark, paths, name_from).groupBy("log_name")
        files_hash = bit_xor(xxhash64("path", "size", "modified")).alias("files")
        input_logs = materialize(
            input_logs.agg(collect_list("path").alias("paths"), files_hash),
            "offered-logs",
        )
        manifest = self.ledger.read("logs", _RECORDS)

        new_logs = (
            input_logs.join(manifest, "log_name", "anti")
            .orderBy("log_name")
            .toLocalIterator()
        )
        n_loaded = 0
        while batch := list(islice(new_logs, logs_per_write)):
            lines = read_log_lines(
                spark,
                [escape_glob(path) for log in batch for path in log.paths],
                name_from,
            )
            sources = input_logs.select("log_name", col("files").alias("source"))
            sources = sources.filter(
                col("log_name").isin([log.log_name for log in batch])
            )
            self._store(
                lines,
                lines.count(),
                f"logs {batch[0].log_name} to {batch[-1].log_name}",
                sources=sources,
            )
            n_loaded += len(batch)
        if (
            changed := input_logs.join(manifest, "log_name")
            .filter(col("files") != col("source"))
            .first()
        ):
            raise IntegrityError(
                f"the finished log {changed.log_name} has other or changed files: {changed.paths[0]}"
            )
        return n_loaded

    def load_new_logs(
        self, lines: DataFrame, logs_per_write: int | None = None, recount: bool = True
    ) -> int:
        """Incrementally load new logs from the ``lines`` DataFrame and return how many were loaded.

        A log is all rows sharing a ``log_name`` and must be complete. New logs are written in one pass unless
        ``logs_per_write`` sets a commit batch size. Previously loaded logs are filtered out at the scan.
        With ``recount``, only their ``log_name`` column is read. If a log's row count has changed, skipping
        it would lose lines, so ``IntegrityError`` is raised after all new logs are loaded.
        """
        loaded_counts = dict(
            self.logs()
            .select("log_name", col("n_loaded") + col("n_rejected"))
            .collect()
        )
        name_col = col("log_name")
        lines_to_count = (
            lines if recount else lines.filter(~name_col.isin(list(loaded_counts)))
        )
        input_counts = dict(lines_to_count.groupBy(name_col).count().collect())

        new_logs = iter(sorted(input_counts.keys() - loaded_counts.keys()))
        while batch := list(islice(new_logs, logs_per_write)):
            self._store(
                lines.filter(name_col.isin(batch)),
                sum(map(input_counts.get, batch)),
                f"logs {batch[0]} to {batch[-1]}",
            )
        for log_name in sorted(input_counts.keys() & loaded_counts.keys()):
            require_equal(
                f"rows of the finished log {log_name}",
                loaded_counts[log_name],
                input_counts[log_name],
            )
        return len(input_counts.keys() - loaded_counts.keys())

    def requests(self) -> DataFrame:
        """Return clean requests with ``log_name`` and ``log_date``. Filtering on the date prunes partitions."""
        return self._lines("requests").select("log_name", *CLEAN_LOG.names, "log_date")

    def quarantine(self) -> DataFrame:
        """Return ``log_name`` and ``value`` for every row without a status, including null lines."""
        return self._lines("quarantine").select(*NAMED_LINES.names)

    def logs(self) -> DataFrame:
        """Return the manifest of loaded logs, with the request, reject and byte totals recorded at load time.

        ``bytes`` is null on bigint overflow.
        """
        return self.ledger.read("logs", _LOGS)

    def recount_logs(self) -> DataFrame:
        """Recompute the metrics returned by ``logs`` from the stored rows."""
        return _aggregate_by_log(self.ledger.read("lines", _LINES))

    def dates(self) -> DataFrame:
        """Aggregate stored requests by date. Requests without a timestamp are grouped under a null date."""
        return (
            self.requests()
            .groupBy("log_date")
            .agg(
                request_count(),
                byte_total(),
                unique_host_count(),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
        )

    def _lines(self, kind: str) -> DataFrame:
        return self.ledger.read("lines", _LINES).filter(col("kind") == kind)

    def _store(
        self,
        lines: DataFrame,
        n_lines: int,
        delivery: str,
        replaces: bool = False,
        sources: DataFrame | None = None,
    ) -> None:
        is_request = col("status").isNotNull()
        classified = repair_lines(lines, keep=NAMED_LINES.names).withColumns(
            {
                "value": when(~is_request, col("value")),
                "kind": when(is_request, "requests").otherwise("quarantine"),
                "log_date": when(is_request, log_date()),
            }
        )
        with self.ledger.writing(delivery, replaces) as folder:
            # Rebalance so that small date partitions get one file and large ones are split across tasks.
            partition_columns = ["kind", "log_date"]
            classified.hint("rebalance", *partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(table_path(folder, "lines"))

            manifest = _aggregate_by_log(self.ledger.read("lines", _LINES, [folder]))
            manifest = (
                manifest
                if sources is None
                else manifest.join(sources, "log_name", "full").withColumns(
                    _empty_log_totals()
                )
            )
            manifest.write.parquet(table_path(folder, "logs"))
            stored_total = self.ledger.read("logs", _LOGS, [folder]).agg(
                F.sum(col("n_loaded") + col("n_rejected"))
            )
            require_equal(
                "stored plus quarantined rows", n_lines, stored_total.first()[0] or 0
            )


def _aggregate_by_log(stored_lines: DataFrame) -> DataFrame:
    aggregates = [
        count("status"),
        count_if(col("status").isNull()),
        try_sum("content_size"),
    ]
    return stored_lines.groupBy("log_name").agg(*aggregates).toDF(*_LOGS.names)


def _empty_log_totals() -> dict[str, Column]:
    """Default the totals of empty logs to zero so that they are still recorded in the manifest."""
    return {
        name: when(col("n_loaded").isNull(), 0).otherwise(col(name))
        for name in _LOGS.names[1:]
    }
