"""Retention policy for clean requests: expired requests are kept only as a monthly rollup without hosts.

A single ledger record both adds a run's requests to the rollup and removes their dates from the detail table, so an
interrupted or retried run never loses or double-counts requests. The files for those dates are then obsolete, but
they still contain hosts until the storage owner deletes the ``expired_folders``.
"""

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, substring_index, trunc
from pyspark.sql.types import DecimalType, StructType

from logloom.functions.requests import log_date, sum_columns
from logloom.jobs.deliveries import is_already_processed
from logloom.operators.integrity import observe_fingerprint, require_equal
from logloom.schemas import CLEAN_LOG, schema_of
from logloom.sources.ledger import Ledger, table_path

_KEY = ("month_start", "endpoint", "status")
_TOTALS = ("requests", "bytes")
_BYTES = DecimalType(38, 0)
_DETAIL = StructType([*CLEAN_LOG, *schema_of(write="string", log_date="date")])
_ROLLUP = StructType(
    [
        CLEAN_LOG["endpoint"],
        CLEAN_LOG["status"],
        *schema_of(requests="long", write="string", month_start="date"),
    ]
).add("bytes", _BYTES)


class _RetentionRun(NamedTuple):
    """A run that expired the dates before ``cutoff`` in the first ``n_deliveries`` and rewrote ``months``."""

    cutoff: str
    n_deliveries: int
    months: list[str]


class RetainedLog:
    """Stores recent requests, partitioned by date, and a rollup of all expired requests under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = Ledger(spark, f"{root.rstrip('/')}/detail")
        self.runs = Ledger(spark, f"{root.rstrip('/')}/rollup")

    def add(self, log: DataFrame, delivery: str) -> bool:
        """Append clean requests. Late-arriving requests for expired dates are left for the next retention run.

        Returns False if the delivery was already ingested. Raises ``IntegrityError`` if its name is reused for
        different requests.
        """
        with_date = log.select(*CLEAN_LOG.names, log_date())
        if is_already_processed(self.deliveries, delivery, with_date):
            return False
        with_date, get_fingerprint = observe_fingerprint(
            with_date.hint("rebalance", "log_date")
        )
        with self.deliveries.writing(delivery, content=get_fingerprint) as folder:
            with_date.write.partitionBy("log_date").parquet(
                table_path(folder, "requests")
            )
        return True

    def expire(self, cutoff: date) -> int:
        """Move requests before ``cutoff`` into the rollup and return their count. Those with a null time are kept.

        Only the expiring dates are read, and only their months are rewritten. The run commits only if the written
        request and byte totals exactly match the input.
        """
        n_deliveries = self.deliveries.version()
        expiring = _to_rollup_rows(
            self._detail().filter(
                _is_before(cutoff.isoformat(), n_deliveries) & ~self._is_expired()
            )
        )
        expiring_totals = _collect_monthly_totals(expiring)
        if not expiring_totals:
            return 0
        run = _RetentionRun(cutoff.isoformat(), n_deliveries, sorted(expiring_totals))
        combined = expiring.unionByName(
            self.rollup().filter(col("month_start").cast("string").isin(run.months))
        )
        with self.runs.writing(
            f"before {cutoff}", content=lambda: json.dumps(run._asdict())
        ) as folder:
            _added_up(combined).write.partitionBy("month_start").parquet(
                table_path(folder, "months")
            )
            stored = self.runs.read("months", _ROLLUP, [folder])
            require_equal(
                "requests and bytes of the roll-up",
                _collect_monthly_totals(combined),
                _collect_monthly_totals(stored),
            )
        return sum(requests for requests, _ in expiring_totals.values())

    def requests(self) -> DataFrame:
        """Return the unexpired requests with their ``log_date``. Filtering on that column prunes partitions."""
        return self._detail().filter(~self._is_expired()).drop("write")

    def rollup(self) -> DataFrame:
        """Return total expired ``requests`` and ``bytes`` per ``month_start``, ``endpoint`` and ``status``."""
        latest_folders = {
            month: folder
            for folder, run in reversed(self._history())
            for month in run.months
        }
        stored = self.runs.read("months", _ROLLUP, sorted(set(latest_folders.values())))
        active_paths = [
            f"{table_path(folder, 'months')}/month_start={month}"
            for month, folder in latest_folders.items()
        ]
        return stored.filter(
            _partition_path(self.runs, "months", "month_start").isin(active_paths)
        ).select(*_KEY, *_TOTALS)

    def report(self) -> DataFrame:
        """Return the rollup metrics for each ``tier``, 'detail' and 'rollup'. ``bytes`` is null on bigint overflow."""
        detail = _added_up(_to_rollup_rows(self.requests())).withColumn(
            "tier", lit("detail")
        )
        combined = detail.unionByName(self.rollup().withColumn("tier", lit("rollup")))
        return combined.select("tier", *_KEY, "requests", col("bytes").try_cast("long"))

    def expired_folders(self) -> DataFrame:
        """List each expired partition ``folder`` still in storage. Deleting one affects no other result."""
        expired = (
            self._detail()
            .filter(self._is_expired())
            .select("write", "log_date")
            .distinct()
        )
        return expired.select(
            _partition_path(self.deliveries, "requests", "log_date").alias("folder")
        )

    def _detail(self) -> DataFrame:
        return self.deliveries.read("requests", _DETAIL)

    def _history(self) -> list[tuple[str, _RetentionRun]]:
        """Return the committed runs with their folders, newest first."""
        return [
            (f"{self.runs.root}/{run.folder}", _RetentionRun(**json.loads(run.content)))
            for run in self.runs.history()
        ]

    def _is_expired(self) -> Column:
        """Build the expiry predicate from partition columns only, skipping runs whose cutoff a later run covers."""
        is_expired, max_cutoff = lit(False), ""
        for _, run in self._history():
            if run.cutoff > max_cutoff:
                is_expired = is_expired | _is_before(run.cutoff, run.n_deliveries)
                max_cutoff = run.cutoff
        return is_expired


def _is_before(cutoff: str, n_deliveries: int) -> Column:
    delivery_number = substring_index("write", "-", 1).cast("long")
    return (delivery_number < n_deliveries) & (
        col("log_date") < lit(cutoff).cast("date")
    ).eqNullSafe(True)


def _partition_path(ledger: Ledger, table: str, partition_col: str) -> Column:
    """Return the path of the partition directory that contains each row."""
    template = f"{table_path('%s/data/write=%s', table)}/{partition_col}=%s"
    return format_string(
        template, lit(ledger.root), "write", col(partition_col).cast("string")
    )


def _to_rollup_rows(requests: DataFrame) -> DataFrame:
    return requests.select(
        trunc("log_date", "month").alias("month_start"),
        "endpoint",
        "status",
        lit(1).cast("long").alias("requests"),
        col("content_size").cast(_BYTES).alias("bytes"),
    )


def _added_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEY).agg(*sum_columns(*_TOTALS))


def _collect_monthly_totals(totals: DataFrame) -> dict[str, tuple]:
    monthly_totals = totals.groupBy(col("month_start").cast("string")).agg(
        *sum_columns(*_TOTALS)
    )
    return {
        month: (n_requests, n_bytes)
        for month, n_requests, n_bytes in monthly_totals.collect()
    }
