"""Joins, aggregates and windows that stay parallel on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, zeroifnull

from logloom.functions.columns import ColumnOrName, integer_divide


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality on ``keys``.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    a hot key across tasks. It skips this skew optimization when an aggregate before or after the join
    shares the join's partitioning, which is the usual case for a lookup. A null-safe join is partitioned
    on its own derived expressions, so it can always be split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def sums_and_distinct_counts(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    sum_exprs: Mapping[str, Column],
    distinct_exprs: Mapping[str, Column],
) -> DataFrame:
    """Sum each of ``sum_exprs`` and count the distinct non-null values of each of ``distinct_exprs``, per group.

    Spark would expand every row once per distinct count and once more for the sums. Here the sums reuse the first copy.
    """
    key_names = df.select(*keys).columns
    copy_index = col("_facet")
    distinct_columns = [
        when(copy_index == index, value).alias(name)
        for index, (name, value) in enumerate(distinct_exprs.items())
    ]
    return (
        df.withColumn("_facet", explode(lit(list(range(len(distinct_exprs))))))
        .groupBy(*keys, *distinct_columns)
        .agg(
            *[
                F.sum(when(copy_index == 0, value)).alias(name)
                for name, value in sum_exprs.items()
            ]
        )
        .groupBy(*key_names)
        .agg(
            *[F.sum(name).alias(name) for name in sum_exprs],
            *[count(name).alias(name) for name in distinct_exprs],
        )
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    window_size: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key over the last ``window_size`` positions, including the current one.

    ``position`` is a non-negative integer column. Each key is split into blocks of ``20 * window_size``
    positions that are summed independently, with each block's trailing rows replicated into the next. A rolling
    sum is the difference of two cumulative sums, so its cost is independent of the number of rows in the window.
    """
    block_length = 20 * window_size
    current_block = integer_divide(col(position), block_length)
    last_block = integer_divide(col(position) + (window_size - 1), block_length)
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)

    def cumulative_sum(value: Column, frame_end: int) -> Column:
        return zeroifnull(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )

    return (
        df.withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns(
            {
                name: cumulative_sum(value, 0) - cumulative_sum(value, -window_size)
                for name, value in sum_exprs.items()
            }
        )
        .filter(col("_block") == current_block)
        .drop("_block")
    )
