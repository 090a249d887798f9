"""Readers and writers of the landed data: stored tables, capture replies and
the tab-separated city list."""

from skywave.sources.tables import read_table, read_time_series
from skywave.sources.captures import capture_lines, scan_capture_lines

__all__ = ["read_table", "read_time_series", "capture_lines", "scan_capture_lines"]
