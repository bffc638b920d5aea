"""Readers and writers for log files, tables, exports and intermediate results."""

from logloom.sources.exports import read_back, write_csv, write_export, write_json
from logloom.sources.log_files import list_log_files, read_log_lines
from logloom.sources.old_exports import recover_csv_lines, recover_json_lines
from logloom.sources.scratch import cached, materialize, scratch_folder
from logloom.sources.tables import read_table

__all__ = [
    "cached",
    "list_log_files",
    "materialize",
    "read_back",
    "read_log_lines",
    "read_table",
    "recover_csv_lines",
    "recover_json_lines",
    "scratch_folder",
    "write_csv",
    "write_export",
    "write_json",
]
