"""Batch jobs that write persistent output."""

from logloom.jobs.analysis import run_log_analysis
from logloom.jobs.clean_table import CleanTable
from logloom.jobs.daily_summary import DailySummary
from logloom.jobs.export import export_verified
from logloom.jobs.history import RequestHistory
from logloom.jobs.host_registry import HostRegistry
from logloom.jobs.repair import repair_damaged_lines
from logloom.jobs.retention import RetainedLog
from logloom.jobs.sharing import publish_pseudonymised

__all__ = [
    "CleanTable",
    "DailySummary",
    "HostRegistry",
    "RequestHistory",
    "RetainedLog",
    "export_verified",
    "publish_pseudonymised",
    "repair_damaged_lines",
    "run_log_analysis",
]
