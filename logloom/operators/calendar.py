"""Derive calendar columns from the request timestamp. A null timestamp yields null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, hour, to_date

_DAY_GRAINS = {"day_of_month": dayofmonth, "date": to_date}


def with_day(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Add ``day``. ``'day_of_month'`` merges the same day of different months; ``'date'`` keeps them distinct."""
    if grain not in _DAY_GRAINS:
        raise ValueError(f"grain must be one of {sorted(_DAY_GRAINS)}, not {grain!r}")
    return log.withColumn("day", _DAY_GRAINS[grain]("time"))


def with_hour(log: DataFrame) -> DataFrame:
    """Add ``hour``, from 0 to 23."""
    return log.withColumn("hour", hour("time"))
