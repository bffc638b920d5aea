"""Structured Streaming jobs over the feed of shipped log lines."""

from logloom.streaming.feed import read_feed
from logloom.streaming.ingest import CleanIngest
from logloom.streaming.job import FeedJob, RunningTotals
from logloom.streaming.monitors import (
    DailyUniqueHosts,
    HourlyNotFound,
    NotFoundBursts,
    StatusFrequency,
    TopNotFoundEndpoints,
)
from logloom.streaming.replay import replay
from logloom.streaming.sessions import HostSessions

__all__ = [
    "CleanIngest",
    "DailyUniqueHosts",
    "FeedJob",
    "HostSessions",
    "HourlyNotFound",
    "NotFoundBursts",
    "RunningTotals",
    "StatusFrequency",
    "TopNotFoundEndpoints",
    "read_feed",
    "replay",
]
