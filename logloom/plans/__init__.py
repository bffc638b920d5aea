"""Named queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

Each query with an exact result has a ``<NAME>_SQL`` constant next to it, holding a DuckDB SQL reference
implementation that is not optimized for scale. The tests compare the results of the two.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import (
    audits,
    errors,
    estimates,
    exports,
    hosts,
    learning,
    navigation,
    parsing,
    sizes,
    stores,
    streams,
    traffic,
    upkeep,
    visits,
)

_REPORT_MODULES = (
    parsing,
    audits,
    sizes,
    traffic,
    hosts,
    errors,
    navigation,
    visits,
    estimates,
    learning,
)
_MODULES = (*_REPORT_MODULES, exports, stores, upkeep, streams)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
