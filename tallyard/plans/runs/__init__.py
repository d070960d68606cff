"""Jobs that process workflow run history, task graphs and heartbeats."""

from tallyard.plans.runs.dependencies import (
    blocked_task_root_causes,
    run_critical_path,
    task_graph_check,
)
from tallyard.plans.runs.history import (
    approx_task_durations,
    concurrency_peaks,
    owner_reliability,
    workflow_concurrency_limits,
    workflow_run_summary,
)
from tallyard.plans.runs.liveness import (
    orphaned_attempts,
    scheduler_health,
    scheduler_uptime,
    stale_task_jobs,
    zombie_task_update,
)
from tallyard.plans.runs.models import (
    predict_attempts,
    task_duration_model,
    task_failure_model,
)
from tallyard.plans.runs.purge import run_history_purge
from tallyard.plans.runs.schedule import (
    missing_runs,
    run_deadline_misses,
    task_deadline_misses,
)

__all__ = [
    "approx_task_durations",
    "blocked_task_root_causes",
    "concurrency_peaks",
    "missing_runs",
    "orphaned_attempts",
    "owner_reliability",
    "predict_attempts",
    "run_critical_path",
    "run_deadline_misses",
    "run_history_purge",
    "scheduler_health",
    "scheduler_uptime",
    "stale_task_jobs",
    "task_deadline_misses",
    "task_duration_model",
    "task_failure_model",
    "task_graph_check",
    "workflow_concurrency_limits",
    "workflow_run_summary",
    "zombie_task_update",
]
