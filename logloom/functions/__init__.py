"""Native column expressions that run in the JVM and never raise on malformed text."""

from logloom.functions.fields import (
    PATTERNS,
    extract_content_size,
    extract_host,
    extract_request,
    extract_status,
    extract_timestamp,
)
from logloom.functions.times import checked_stamp, offset_minutes, utc_clock, wall_clock

__all__ = [
    "PATTERNS",
    "checked_stamp",
    "extract_content_size",
    "extract_host",
    "extract_request",
    "extract_status",
    "extract_timestamp",
    "offset_minutes",
    "utc_clock",
    "wall_clock",
]
