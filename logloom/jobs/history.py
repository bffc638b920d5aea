"""Consolidated history of clean requests, loaded from all current and legacy log formats.

Each ``from_`` function converts one format and accounts for every input row. It returns the clean fields, an
``outcome`` ('loaded', 'rejected' or 'skipped'), the number of input rows each row represents, and the input as text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    to_json,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logloom.functions.requests import log_date, sum_columns, unique_host_count
from logloom.operators.cleaning import fill_missing_size, repair_lines
from logloom.operators.integrity import fingerprint, require_equal
from logloom.operators.parsing import parse_log_time
from logloom.schemas import CLEAN_LOG, schema_of
from logloom.sources.ledger import Ledger, table_path
from logloom.sources.old_exports import (
    CSV_HEADER,
    recover_csv_lines,
    recover_json_lines,
)

_PARTITION_COLUMNS = {"outcome": "string", "log_date": "date"}
_STORAGE_SCHEMA = StructType(
    [
        *CLEAN_LOG,
        *schema_of(
            source="string", n_rows="long", value="string", **_PARTITION_COLUMNS
        ),
    ]
)


def from_requests(log: DataFrame) -> DataFrame:
    """Add audit columns to clean requests, leaving their fields unchanged."""
    return _add_audit_columns(log, to_json(struct("*")))


def from_parsed(parsed: DataFrame) -> DataFrame:
    """Convert parsed rows, filling null sizes with 0 and null strings with ''. Rows with a status are loaded."""
    df = parse_log_time(parsed.withColumn("value", to_json(struct("*"))))
    return _add_audit_columns(fill_missing_size(df).fillna(""), col("value"))


def from_lines(lines: DataFrame) -> DataFrame:
    """Parse raw log lines. Lines with a status are loaded."""
    return _add_audit_columns(repair_lines(lines, keep=["value"]), col("value"))


def from_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate feed lines by ``line_id`` and ``value``, then parse them. Duplicates are counted as skipped."""
    lines = repair_lines(
        feed.groupBy("line_id", "value").count(), keep=["value", "count"]
    )
    duplicates = struct(
        lit("skipped").alias("outcome"), (col("count") - 1).alias("n_rows")
    )
    outcome_counts = inline(array(struct("outcome", "n_rows"), duplicates))
    return (
        _add_audit_columns(lines, col("value"))
        .select(*CLEAN_LOG.names, "value", outcome_counts)
        .filter(col("n_rows") > 0)
    )


def from_json_export(lines: DataFrame) -> DataFrame:
    """Parse the lines of a JSON export. Valid records are loaded."""
    return _add_audit_columns(
        recover_json_lines(lines.select("value")), col("bad_line")
    )


def from_csv_export(lines: DataFrame) -> DataFrame:
    """Parse the lines of a CSV export. Valid records are loaded and header rows are skipped."""
    skipped_audit_columns = [lit("skipped").alias("outcome"), lit(1).alias("n_rows")]
    headers = lines.filter(col("value") == CSV_HEADER).select(skipped_audit_columns)
    records = _add_audit_columns(
        recover_csv_lines(lines.select("value")), col("bad_line")
    )
    return records.unionByName(headers, allowMissingColumns=True)


def _add_audit_columns(df: DataFrame, raw_text: Column) -> DataFrame:
    outcome = when(col("status").isNull(), "rejected").otherwise("loaded")
    return df.withColumns(
        {"outcome": outcome, "n_rows": lit(1).cast("long"), "value": raw_text}
    )


class RequestHistory:
    """Date-partitioned requests and a quarantine, stored under ``root``. Each row is tagged with its ``source``."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)

    def load(
        self, source: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Replace all rows from ``source`` with ``transform(df)``, leaving other sources unchanged.

        The write is committed only if the row counts reconcile with the input. Returns False without
        writing if the input matches the latest load from that source.
        """
        input_fingerprint = fingerprint(df)
        latest_entry = self.ledger.find(source)
        if latest_entry and latest_entry.content == str(input_fingerprint):
            return False
        is_loaded = col("outcome") == "loaded"
        is_rejected = col("outcome") == "rejected"
        records = transform(df).select(
            *[when(is_loaded, col(name)).alias(name) for name in CLEAN_LOG.names],
            lit(source).alias("source"),
            "n_rows",
            when(is_rejected, col("value")).alias("value"),
            "outcome",
            when(is_loaded, log_date()).alias("log_date"),
        )
        with self.ledger.writing(source, content=lambda: input_fingerprint) as folder:
            records.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
                *_PARTITION_COLUMNS
            ).parquet(table_path(folder, "rows"))
            n_stored = (
                self.ledger.read("rows", _STORAGE_SCHEMA, [folder])
                .agg(zeroifnull(F.sum("n_rows")))
                .first()[0]
            )
            require_equal(
                f"loaded, skipped and rejected rows of {source}",
                input_fingerprint.rows,
                n_stored,
            )
        return True

    def requests(self) -> DataFrame:
        """Return clean requests with ``source`` and ``log_date``. Filtering on the date prunes partitions."""
        return (
            self._rows()
            .filter(col("outcome") == "loaded")
            .select("source", *CLEAN_LOG.names, "log_date")
        )

    def quarantine(self) -> DataFrame:
        """Return ``source`` and ``value`` (the raw line, or the input row as JSON) for every rejected row."""
        return (
            self._rows().filter(col("outcome") == "rejected").select("source", "value")
        )

    def report(self) -> DataFrame:
        """Aggregate rows by source, outcome and, for loaded rows, date. ``bytes`` is null on bigint overflow."""
        total_bytes = try_sum(zeroifnull("content_size")).alias("bytes")
        return (
            self._rows()
            .groupBy("source", *_PARTITION_COLUMNS)
            .agg(*sum_columns("n_rows"), total_bytes, unique_host_count())
        )

    def live_folders(self) -> list[str]:
        """Return the folder of the latest load for each source."""
        latest_folders = {
            entry.delivery: entry.folder
            for entry in reversed(list(self.ledger.history()))
        }
        return [f"{self.ledger.root}/{folder}" for folder in latest_folders.values()]

    def _rows(self) -> DataFrame:
        return self.ledger.read("rows", _STORAGE_SCHEMA, self.live_folders())
