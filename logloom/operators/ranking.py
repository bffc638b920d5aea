"""Frequency tables, previews and top-k lists. Ties are broken by ascending key, so results are deterministic."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from logloom.functions.columns import ColumnOrName
from logloom.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
_POSITION_BITS = 33


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` per combination of ``keys``, sorted by those keys."""
    return df.groupBy(*keys).count().orderBy(*keys)


def preview(
    df: DataFrame,
    n: int = 10,
    cols: Sequence[str] | None = None,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return ``n`` rows of the selected columns. The rows are arbitrary unless ``order_by`` determines them."""
    limited_df = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    return limited_df if cols is None else limited_df.select(*cols)


def first_rows(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], number_as: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task keeps only its local top ``k``, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(number_as)
    return preview(df, k, order_by=order_by).select(row_number, "*")


def numbered(
    df: DataFrame, order_by: Sequence[ColumnOrName], number_as: str
) -> DataFrame:
    """Add a global row number from 1. Range partitions are numbered locally, then offset by cumulative row counts."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(number_as, monotonically_increasing_id()), "numbered"
    )
    indexed_df = indexed_df.withColumn("_range", shiftright(number_as, _POSITION_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        indexed_df.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_number = col("_before") + col(number_as) % (1 << _POSITION_BITS) + 1
    # Safe to broadcast: one row per partition.
    return (
        indexed_df.join(broadcast(partition_offsets), "_range")
        .withColumn(number_as, row_number)
        .drop("_range", "_before")
    )


def top_counts(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of a frequency table by ``count``, with their ``rank``."""
    return first_rows(counts, k, [desc("count"), key])


def most_frequent(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``rank``, ``key`` and ``count`` for the ``k`` most frequent values of ``key``."""
    return top_counts(df.groupBy(key).count(), key, k)


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union small named reports into a table of ``report``, ``label`` and ``amount``, using their last two columns.

    A null label, such as the day of requests without a timestamp, becomes 'unknown'.
    """
    normalized_reports = [
        report.select(
            lit(name).alias("report"),
            coalesce(col(report.columns[-2]).cast("string"), lit("unknown")).alias(
                "label"
            ),
            col(report.columns[-1]).cast("double").alias("amount"),
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.union, normalized_reports)
