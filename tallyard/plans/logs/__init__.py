"""Jobs that process raw task log lines."""

from tallyard.plans.logs.anomalies import log_anomaly_scores
from tallyard.plans.logs.delivery import log_delivery_audit, log_search_export
from tallyard.plans.logs.errors import (
    approx_frequent_messages,
    error_signatures,
    failure_causes,
)
from tallyard.plans.logs.records import (
    console_log_lines,
    multiline_log_records,
    parsed_log_lines,
)
from tallyard.plans.logs.storage import (
    dataset_copy,
    log_archive_export,
    log_password_redaction,
    log_rotation,
    read_attempt_log,
    task_log_filing,
)
from tallyard.plans.logs.templates import log_template_mining

__all__ = [
    "approx_frequent_messages",
    "console_log_lines",
    "dataset_copy",
    "error_signatures",
    "failure_causes",
    "log_anomaly_scores",
    "log_archive_export",
    "log_delivery_audit",
    "log_password_redaction",
    "log_rotation",
    "log_search_export",
    "log_template_mining",
    "multiline_log_records",
    "parsed_log_lines",
    "read_attempt_log",
    "task_log_filing",
]
