"""Parsing and arithmetic for ``timestamp_ntz`` log times, independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` all convert through the session time zone, which
shifts timestamps that fall in a DST gap. This module uses intervals from a fixed origin instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array_position, concat, lit, when

from logloom.functions.columns import ColumnOrName, as_column, integer_divide

# Month abbreviations used by the Common Log Format.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_TIMESTAMP_PATTERN = r"^\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
_MAX_OFFSET_MINUTES = 18 * 60


def checked_stamp(text: ColumnOrName) -> Column:
    """Return the text if it fully matches ``dd/Mon/yyyy:HH:mm:ss +zzzz``, otherwise null.

    The timestamp parsers expect this format, '' or null. Output from ``extract_timestamp`` needs no validation.
    """
    return when(as_column(text).rlike(_TIMESTAMP_PATTERN), as_column(text))


def wall_clock(stamp: ColumnOrName) -> Column:
    """The clock reading of a checked stamp, offset ignored; null for an unknown month or an impossible time."""
    stamp = as_column(stamp)
    year = stamp.substr(8, 4)
    month = array_position(lit(list(MONTHS)), stamp.substr(4, 3)).cast("string")
    iso = concat(
        year,
        lit("-"),
        month,
        lit("-"),
        stamp.substr(1, 2),
        lit(" "),
        stamp.substr(13, 8),
    )
    return when(year > "0000", iso.try_cast("timestamp_ntz"))


def offset_minutes(stamp: ColumnOrName) -> Column:
    """Return the signed UTC offset in minutes, or null if the timestamp is invalid or the offset is out of range."""
    return when(wall_clock(stamp).isNotNull(), _parse_utc_offset(as_column(stamp)))


def utc_clock(stamp: ColumnOrName) -> Column:
    """Convert local time to UTC so that logs from different time zones are comparable."""
    return wall_clock(stamp) - lit(MINUTE) * _parse_utc_offset(as_column(stamp))


def parse_timestamp_in_zone(stamp: ColumnOrName, zone: str) -> Column:
    """Parse a format-validated timestamp string as ``'local'`` or ``'utc'`` time."""
    parsers = {"local": wall_clock, "utc": utc_clock}
    if zone not in parsers:
        raise ValueError(f"zone must be one of {sorted(parsers)}, not {zone!r}")
    return parsers[zone](stamp)


def period_number(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the number of whole periods between a fixed origin (midnight on a Monday) and ``time``."""
    return integer_divide(as_column(time) - _period_origin(), duration)


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period whose ``period_number`` is ``index``."""
    return _period_origin() + lit(duration) * as_column(index)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating both to whole seconds."""
    return period_number(end, SECOND) - period_number(start, SECOND)


def _period_origin() -> Column:
    # A Monday before any valid log timestamp, so period numbers are never negative.
    return lit("0000-01-03").cast("timestamp_ntz")


def _parse_utc_offset(stamp: Column) -> Column:
    hours = stamp.substr(23, 2).try_cast("int")
    minutes = stamp.substr(25, 2).try_cast("int")
    total_minutes = hours * 60 + minutes
    sign = when(stamp.substr(22, 1) == "-", -1).otherwise(1)
    return when(
        (minutes < 60) & (total_minutes <= _MAX_OFFSET_MINUTES), sign * total_minutes
    )
