"""Data integrity checks. Unlike other operators, these run eagerly and raise on failure."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, xxhash64, zeroifnull

from logloom.functions.columns import quoted_col
from logloom.functions.fields import PATTERNS
from logloom.functions.quoted_pieces import split_on_quotes, extract_response_text
from logloom.operators.cleaning import clean_access_log


class IntegrityError(RuntimeError):
    """Raised when rows are lost, duplicated or modified."""


class Fingerprint(NamedTuple):
    rows: int
    checksum: int

    def __str__(self) -> str:
        return f"{self.rows} rows with checksum {self.checksum}"


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a row count and order-independent checksum, including duplicates, in one pass without a shuffle."""
    return Fingerprint(*map(int, df.agg(*_fingerprint_aggregates(df.columns)).first()))


def observe_fingerprint(
    df: DataFrame, columns: Sequence[str] | None = None, where: Column | None = None
) -> tuple[DataFrame, Callable[[], Fingerprint]]:
    """Return the observed DataFrame and a callable that fetches its fingerprint after the write.

    ``columns`` and ``where`` restrict what is fingerprinted. There must be no shuffle between the observation
    and the write, because task metrics are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *_fingerprint_aggregates(columns or df.columns, where)
    )
    return observed_df, lambda: Fingerprint(
        observation.get["rows"], int(observation.get["checksum"])
    )


def require_equal(description: str, expected: object, actual: object) -> None:
    if expected != actual:
        raise IntegrityError(f"{description}: expected {expected}, found {actual}")


def verify_cleaning(
    lines: DataFrame, clean_fn: Callable[[DataFrame], DataFrame] = clean_access_log
) -> None:
    """Check in one scan that ``clean`` leaves no null status or size, and one row for each line that isn't a reject."""
    is_rejected = col("value").isNull() | ~extract_response_text(
        "value", split_on_quotes("value")
    ).rlike(PATTERNS["status"])
    is_incomplete = col("status").isNull() | col("content_size").isNull()
    input_obs = Observation()
    output_obs = Observation()

    def observe_counts(
        df: DataFrame, observation: Observation, flag: Column
    ) -> DataFrame:
        counts = [count("*").alias("all"), count_if("flag").alias("flagged")]
        return df.withColumn("flag", flag).observe(observation, *counts)

    log = clean_fn(
        observe_counts(lines.select("value"), input_obs, is_rejected).drop("flag")
    )
    observe_counts(
        log.select("status", "content_size"), output_obs, is_incomplete
    ).write.format("noop").mode("append").save()
    require_equal("clean rows with a null status or size", 0, output_obs.get["flagged"])
    require_equal(
        "clean plus dropped rows",
        input_obs.get["all"],
        output_obs.get["all"] + input_obs.get["flagged"],
    )


def _fingerprint_aggregates(
    col_names: Sequence[str], where: Column | None = None
) -> list[Column]:
    columns = [quoted_col(name) for name in col_names]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*columns, *[column.isNull() for column in columns])
    row_hash = row_hash if where is None else when(where, row_hash)
    return [
        count(row_hash).alias("rows"),
        zeroifnull(F.sum(row_hash.cast("decimal(28, 0)"))).alias("checksum"),
    ]
