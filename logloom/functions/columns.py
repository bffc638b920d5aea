"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def integer_divide(dividend: Column, divisor: object) -> Column:
    """Perform exact integer division on integers or intervals; ``/`` would convert to a double."""
    return call_function("div", dividend, lit(divisor))


def prevent_filter_pushdown(column: ColumnOrName) -> Column:
    """Block filter pushdown without changing the value. Use only as a top-level output column.

    Catalyst inlines a column's expression into every filter on that column, so a regex would run
    once per predicate and again for the projection. A filter cannot be pushed below a generator, and
    exploding a single-element array leaves the rows unchanged.
    """
    return explode(array(column))
