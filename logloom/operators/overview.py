"""The ten standard reports at once. Reports that group alike share an aggregate, so the log is read three times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    dayofmonth,
    desc,
    hour,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zeroifnull,
)

from logloom.functions.requests import (
    NOT_FOUND,
    is_not_found,
    non_200_count,
    not_found_count,
    request_count,
)

# The places in each ranking. All days of a month and the unknown one have a place.
_REPORT_ROW_LIMITS = {
    "top_hosts": 10,
    "top_endpoints": 20,
    "top_error_endpoints": 20,
    "top_not_found_endpoints": 20,
    "daily_hosts": 32,
}


def standard_reports(log: DataFrame) -> DataFrame:
    """The traffic and error reports of a clean log as one table of ``report``, ``label`` and ``amount``.

    The day or hour of requests without a time is labelled 'unknown'.
    """
    place = row_number().over(
        Window.partitionBy("report").orderBy(desc("amount"), "label")
    )
    places = map_from_arrays(
        lit(list(_REPORT_ROW_LIMITS)), lit(list(_REPORT_ROW_LIMITS.values()))
    )[col("report")]
    return (
        _endpoint_metrics(log)
        .union(_host_metrics(log))
        .withColumn("place", place)
        # A constant limit lets every task cut its own rows down before they are brought together.
        .filter(
            (col("place") <= max(_REPORT_ROW_LIMITS.values()))
            & (col("place") <= places)
        )
        .drop("place")
        .union(_status_metrics(log))
    )


def _metric_struct(report: str, label: Column | str, amount: Column) -> Column:
    text = coalesce(lit(label).cast("string"), lit("unknown"))
    return struct(
        lit(report).alias("report"),
        text.alias("label"),
        amount.cast("double").alias("amount"),
    )


def _sum_metrics(table: DataFrame, figures: Column) -> DataFrame:
    return (
        table.select(inline(figures))
        .groupBy("report", "label")
        .agg(F.sum("amount").alias("amount"))
    )


def _endpoint_metrics(log: DataFrame) -> DataFrame:
    counts = {
        "top_endpoints": "requests",
        "top_error_endpoints": "non_200",
        "top_not_found_endpoints": "not_found",
    }
    figures = [
        _metric_struct(report, col("endpoint"), col(count))
        for report, count in counts.items()
    ]
    endpoints = log.groupBy("endpoint").agg(
        request_count(), non_200_count(), not_found_count()
    )
    return endpoints.select(inline(array(*figures))).filter(col("amount") > 0)


def _host_metrics(log: DataFrame) -> DataFrame:
    host_days = log.groupBy("host", dayofmonth("time").alias("day")).agg(
        request_count()
    )
    figures = [
        _metric_struct("top_hosts", col("host"), col("requests")),
        _metric_struct("daily_hosts", col("day"), lit(1)),
    ]
    return _sum_metrics(host_days, array(*figures))


def _status_metrics(log: DataFrame) -> DataFrame:
    """There is a cell per status, and for 404s per day and hour: under two thousand, so one row holds them all."""
    size = col("content_size")
    miss_time = when(is_not_found(), col("time"))
    requests = col("requests")
    cells = log.groupBy(
        "status", dayofmonth(miss_time).alias("day"), hour(miss_time).alias("hour")
    ).agg(
        request_count(),
        *[
            summary(size).alias(summary.__name__)
            for summary in (F.min, F.max, avg, var_pop)
        ]
    )
    whole = cells.agg(
        collect_list(struct("*")).alias("cells"),
        zeroifnull(F.sum(requests)).alias("requests"),
        zeroifnull(F.sum(when(is_not_found(), requests))).alias("not_found"),
        (F.sum(requests * col("avg")) / F.sum(requests)).alias("mean"),
    )

    def add_squares(total: Column, cell: Column) -> Column:
        return total + cell.requests * (cell.var_pop + (cell.avg - col("mean")) ** 2)

    variance = when(
        requests > 1, aggregate("cells", lit(0.0), add_squares) / (requests - 1)
    )
    misses = F.filter("cells", lambda cell: cell.status == NOT_FOUND)
    overall = array(
        _metric_struct("totals", "requests", requests),
        _metric_struct("totals", "statuses", F.size(array_distinct("cells.status"))),
        _metric_struct("totals", "not_found", col("not_found")),
        _metric_struct("size", "count", requests),
        _metric_struct("size", "mean", col("mean")),
        _metric_struct("size", "stddev", sqrt(variance)),
        _metric_struct("size", "min", array_min("cells.min")),
        _metric_struct("size", "max", array_max("cells.max")),
    )
    per_cell = [
        transform(
            "cells", lambda cell: _metric_struct("status", cell.status, cell.requests)
        ),
        transform(
            misses,
            lambda cell: _metric_struct("not_found_by_day", cell.day, cell.requests),
        ),
        transform(
            misses,
            lambda cell: _metric_struct("not_found_by_hour", cell.hour, cell.requests),
        ),
    ]
    return _sum_metrics(whole, concat(overall, *per_cell))
