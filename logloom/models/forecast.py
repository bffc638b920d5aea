"""Hourly traffic forecasting, backtested on the last week of the log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    median,
    sequence,
    zeroifnull,
)

from logloom.functions.columns import integer_divide
from logloom.functions.requests import has_time
from logloom.functions.times import HOUR, period_number, period_start
from logloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Hourly forecasts, with their mean absolute error and that of a constant historical-mean baseline."""

    hours: DataFrame
    error: float | None
    constant_error: float | None


def forecast_hourly_traffic(log: DataFrame, test_days: int = 7) -> Backtest:
    """Forecast hourly traffic for the log's last ``test_days`` dates using only earlier dates.

    Each forecast is the weekday's historical median volume times the hour's mean share of daily traffic.
    Days are weighted equally in both, so a spike does not distort the seasonality. A date without requests
    counts as zero, but a whole week without requests is treated as an outage and excluded from the medians.
    A weekday with no history falls back to the mean daily volume.
    """
    hourly = (
        log.filter(has_time())
        .groupBy(period_number("time", HOUR).alias("id"))
        .agg(count("*").alias("actual"))
    )
    hourly = materialize(_add_calendar_columns(hourly), "hourly")
    first_day, last_day = hourly.agg(F.min("day"), F.max("day")).first()
    test_range = (
        range(0) if last_day is None else range(last_day + 1 - test_days, last_day + 1)
    )
    train_range = range(first_day or 0, test_range.start)

    history = hourly.filter(col("day") < test_range.start)
    total_requests, active_days = history.agg(
        zeroifnull(F.sum("actual")), count_distinct("day")
    ).first()
    mean_volume = total_requests / max(len(train_range), 1)
    daily = history.groupBy("day").agg(F.sum("actual").alias("volume"))
    forecasts = (
        _add_calendar_columns(
            log.sparkSession.range(
                test_range.start * 24, test_range.stop * 24, numPartitions=1
            )
        )
        .join(hourly.select("id", "actual"), "id", "left")
        .join(_weekday_volumes(daily, train_range), "weekday", "left")
        .join(_hour_shares(history.join(daily, "day"), active_days), "hour", "left")
        .select(
            period_start("id", HOUR).alias("hour_start"),
            zeroifnull("actual").alias("actual"),
            (coalesce("volume", lit(mean_volume)) * zeroifnull("share")).alias(
                "forecast"
            ),
        )
    )
    forecasts = materialize(forecasts, "forecast")
    mae, baseline_mae = forecasts.agg(
        *[
            avg(F.abs(col("actual") - prediction))
            for prediction in (col("forecast"), mean_volume / 24)
        ]
    ).first()
    logger.info(
        "hourly forecast: mean absolute error %s, against %s for a constant",
        mae,
        baseline_mae,
    )
    return Backtest(forecasts, mae, baseline_mae)


def _weekday_volumes(daily: DataFrame, day_range: range) -> DataFrame:
    day = col("day")
    week_starts = daily.select((day - day % 7).alias("day")).distinct()
    return (
        week_starts.select(explode(sequence(day, day + 6)).alias("day"))
        .filter(day.between(day_range.start, day_range.stop - 1))
        .join(daily, "day", "left")
        .groupBy((day % 7).alias("weekday"))
        .agg(median(zeroifnull("volume")).alias("volume"))
    )


def _hour_shares(history: DataFrame, active_days: int) -> DataFrame:
    share = F.sum(col("actual") / col("volume")) / max(active_days, 1)
    return history.groupBy("hour").agg(share.alias("share"))


def _add_calendar_columns(hourly: DataFrame) -> DataFrame:
    day = integer_divide(col("id"), 24)
    return hourly.withColumns({"day": day, "weekday": day % 7, "hour": col("id") % 24})
