"""Streaming jobs that process new files as they arrive in a table's directory.

Each job checkpoints to its `output_dir`, so rerunning it with the same directory resumes where it
stopped. A call processes the new files, `files_per_batch` at a time, and returns the stored result;
with an `interval` it keeps running instead. Jobs that depend on arrival order process all new files
as one batch by default, because backlog files may be out of order.
"""

from tallyard.streaming.environments import stream_plugin_install, stream_version_drift
from tallyard.streaming.heartbeats import stream_silent_jobs
from tallyard.streaming.logs import stream_failure_alerts, stream_log_ingest
from tallyard.streaming.orders import (
    stream_daily_totals,
    stream_order_ledger,
    stream_order_reports,
    stream_order_table_totals,
)

__all__ = [
    "stream_daily_totals",
    "stream_failure_alerts",
    "stream_log_ingest",
    "stream_order_ledger",
    "stream_order_reports",
    "stream_order_table_totals",
    "stream_plugin_install",
    "stream_silent_jobs",
    "stream_version_drift",
]
