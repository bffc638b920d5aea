"""Incrementally updated daily traffic summary that supports late-arriving requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.functions.requests import (
    byte_total,
    has_time,
    log_date,
    not_found_count,
    request_count,
    sum_columns,
    unique_host_count,
)
from logloom.jobs.deliveries import is_already_processed
from logloom.operators.integrity import observe_fingerprint
from logloom.schemas import schema_of
from logloom.sources.ledger import Ledger, table_path

_METRIC_TYPES = {"requests": "long", "bytes": "long", "not_found": "long"}
_HOST_DATES_SCHEMA = schema_of(log_date="date", host="string", **_METRIC_TYPES)
_SUMMARY_SCHEMA = schema_of(
    log_date="date", **_METRIC_TYPES, unique_hosts="long", outcome="string"
)


class DailySummary:
    """Requests, bytes, 404s and exact distinct host counts per date, stored under ``root``.

    Distinct counts are not additive, so each delivery's aggregates by date and host are stored alongside
    the summary. A merge recomputes only the affected dates and never rereads historical requests.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)

    def read(self) -> DataFrame:
        """Return the summary. ``outcome`` shows whether the last merge 'inserted', 'updated' or 'kept' a date."""
        return self.ledger.read(
            "summary", _SUMMARY_SCHEMA, self.ledger.live_folders()[-1:]
        )

    def merge(self, log: DataFrame, delivery: str) -> bool:
        """Merge a clean log's timestamped requests. Returns False if the delivery was already processed.

        Raises ``IntegrityError`` if a delivery name is reused with different content.
        """
        host_dates = (
            log.withColumn("time", prevent_filter_pushdown("time"))
            .filter(has_time())
            .groupBy(log_date(), "host")
            .agg(request_count(), byte_total(), not_found_count())
        )
        if is_already_processed(self.ledger, delivery, host_dates):
            return False
        # Sort by date so that later merges can use data skipping for unaffected dates.
        host_dates, get_fingerprint = observe_fingerprint(
            host_dates.sortWithinPartitions("log_date")
        )
        with self.ledger.writing(delivery, content=get_fingerprint) as folder:
            host_dates.write.parquet(table_path(folder, "host_dates"))
            self._summary_with(folder).write.parquet(table_path(folder, "summary"))
        return True

    def _summary_with(self, folder: str) -> DataFrame:
        affected_dates = (
            self.ledger.read("host_dates", _HOST_DATES_SCHEMA, [folder])
            .select("log_date")
            .distinct()
        )
        date_bounds = affected_dates.agg(
            unix_date(F.min("log_date")), unix_date(F.max("log_date"))
        ).first()
        min_date, max_date = (date_from_unix_date(lit(day)) for day in date_bounds)
        recomputed = (
            self.ledger.read(
                "host_dates", _HOST_DATES_SCHEMA, [*self.ledger.live_folders(), folder]
            )
            .filter(col("log_date").between(min_date, max_date))
            # Safe to broadcast: at most one row per calendar date.
            .join(broadcast(affected_dates), "log_date", "semi")
            .groupBy("log_date")
            .agg(*sum_columns(*_METRIC_TYPES), unique_host_count())
        )
        outcome = (
            when(col("new.requests").isNull(), "kept")
            .when(col("old.requests").isNull(), "inserted")
            .otherwise("updated")
        )
        metrics = [
            coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in (*_METRIC_TYPES, "unique_hosts")
        ]
        joined = recomputed.alias("new").join(
            self.read().alias("old"), "log_date", "full"
        )
        return joined.select("log_date", *metrics, outcome.alias("outcome"))
