"""Persistent registry of every host seen in the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when, zeroifnull

from logloom.functions.requests import byte_total, has_host, request_count
from logloom.jobs.deliveries import is_already_processed
from logloom.operators.integrity import observe_fingerprint
from logloom.schemas import schema_of
from logloom.sources.ledger import Ledger, table_path

_REGISTRY_SCHEMA = schema_of(
    host="string",
    requests="long",
    bytes="long",
    first_seen="timestamp_ntz",
    last_seen="timestamp_ntz",
    outcome="string",
)


class HostRegistry:
    """Per-host totals with first-seen and last-seen timestamps, stored under ``root``.

    Each merge writes a new snapshot. The previous snapshot stays readable until the new one is committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)

    def read(self) -> DataFrame:
        """Return the registry. ``outcome`` shows whether the last merge 'inserted', 'updated' or 'kept' a host."""
        return self.ledger.read("hosts", _REGISTRY_SCHEMA)

    def merge(self, log: DataFrame, delivery: str) -> bool:
        """Upsert per-host aggregates from a clean log. Returns False if the delivery was already processed.

        Raises ``IntegrityError`` if a delivery name is reused with different content.
        """
        time_bounds = [
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        ]
        updates = (
            log.filter(has_host())
            .groupBy("host")
            .agg(request_count(), byte_total(), *time_bounds)
        )
        if is_already_processed(self.ledger, delivery, updates):
            return False
        existing = self.read().select("host", struct(updates.columns[1:]).alias("old"))
        old = col("old")
        has_update = col("requests").isNotNull()
        joined, get_fingerprint = observe_fingerprint(
            updates.join(existing, "host", "full"), updates.columns, where=has_update
        )
        merged = joined.select(
            "host",
            *[
                (zeroifnull(name) + zeroifnull(old[name])).alias(name)
                for name in ("requests", "bytes")
            ],
            least("first_seen", old.first_seen).alias("first_seen"),
            greatest("last_seen", old.last_seen).alias("last_seen"),
            when(old.isNull(), "inserted")
            .when(has_update, "updated")
            .otherwise("kept")
            .alias("outcome"),
        )
        with self.ledger.writing(
            delivery, replaces=True, content=get_fingerprint
        ) as folder:
            merged.write.parquet(table_path(folder, "hosts"))
        return True
