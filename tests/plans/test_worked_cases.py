"""Edge cases for each job, with hand-computed expected results. All credentials are fake."""

import json
from datetime import date, timedelta
from decimal import Decimal

from tallyard.period import AS_OF
from tallyard.plans import deploy, environments, logs, orders, runs
from tests.support import (
    make_attempt,
    append_to_tables,
    feb,
    make_log_line,
    make_payload_row,
    format_log_record,
    collect_rows,
)


def make_scheduler_heartbeat(env_id, seconds_ago):
    return (
        1,
        env_id,
        "scheduler",
        "running",
        AS_OF - timedelta(seconds=seconds_ago),
        AS_OF,
    )


def make_requirements_file(env_id, text):
    return (
        env_id,
        "remote",
        "requirements/requirements.txt",
        None,
        None,
        text.encode(),
    )


def make_environments(*image_tags):
    return [
        {"env_id": n, "image_tag": tag, "python_version": "3.10"}
        for n, tag in enumerate(image_tags, start=1)
    ]


def make_settings(*assignments):
    return [(index, *assignment) for index, assignment in enumerate(assignments)]


def test_heartbeat_exactly_thirty_seconds_old_is_healthy(spark, tables):
    heartbeats = [
        make_scheduler_heartbeat(1, 30),
        make_scheduler_heartbeat(2, 30.000001),
        make_scheduler_heartbeat(3, -1),
        make_scheduler_heartbeat(9, 0),
    ]
    append_to_tables(
        tables, heartbeats=heartbeats, environments=make_environments("a", "a", "a")
    )
    health = collect_rows(runs.scheduler_health(spark, tables), "env_id", "status")
    assert health == [(1, "healthy"), (2, "unhealthy"), (3, "never_seen")]


def test_attempts_are_orphaned_when_scheduler_heartbeat_is_stale_or_missing(
    spark, tables
):
    queued_attempts = [
        make_attempt(env_id, run_state="queued", env_id=env_id) for env_id in (1, 2, 3)
    ]
    heartbeats = [make_scheduler_heartbeat(1, 30), make_scheduler_heartbeat(2, 31)]
    append_to_tables(
        tables,
        heartbeats=heartbeats,
        task_runs=[*queued_attempts, make_attempt(4, env_id=3)],
    )
    orphans = collect_rows(
        runs.orphaned_attempts(spark, tables), "job_id", "scheduler_last_seen"
    )
    assert orphans == [(2, AS_OF - timedelta(seconds=31)), (3, None)]


def test_unstarted_run_misses_deadline(spark, tables):
    schedule = {"start_date": date(2025, 2, 1), "catchup": True}
    append_to_tables(
        tables,
        workflows=[
            {"workflow_id": 1, "is_paused": False, **schedule},
            {"workflow_id": 2, "is_paused": True, **schedule},
        ],
        workflow_limits=[{"workflow_id": 2, "deadline_seconds": 60}],
        task_runs=[
            make_attempt(1, ended_at=feb(2, 1)),
            make_attempt(2, workflow_id=2, ended_at=feb(2, 1)),
        ],
    )
    assert collect_rows(runs.run_deadline_misses(spark, tables, as_of=feb(4, 1))) == [
        (1, feb(2), "not_started", feb(3, 1), 86_400),
        (2, feb(1), "success", feb(2, 0, 1), 3540),
    ]


def test_task_deadline_overrides_workflow_deadline(spark, tables):
    end_times = {
        "quick": feb(2, second=11),
        "slow": feb(2, second=900),
        "plain": feb(2, second=60),
    }
    attempts = [
        make_attempt(n, name, ended_at=end)
        for n, (name, end) in enumerate(end_times.items())
    ]
    append_to_tables(
        tables,
        workflow_limits=[
            (1, 60, None, None, [("quick", 99), ("slow", 900), ("quick", 10)])
        ],
        task_runs=[
            *attempts,
            make_attempt(7, "broken", "failed", ended_at=feb(2)),
            make_attempt(8, "x", "failed", workflow_id=2),
        ],
    )
    misses_df = runs.task_deadline_misses(spark, tables, as_of=feb(2, 1))
    assert collect_rows(misses_df, "task_name", "seconds_late") == [
        ("broken", 3540),
        ("quick", 1),
    ]


def test_concurrency_uses_per_workflow_limit(spark, tables):
    intervals = [(0, 10), (5, 20), (20, 30)]
    attempts = [
        make_attempt(n, started_at=feb(2, second=start), ended_at=feb(2, second=end))
        for n, (start, end) in enumerate(intervals)
    ]
    append_to_tables(
        tables,
        task_runs=attempts,
        workflow_limits=[{"workflow_id": 1, "max_active_tasks": 1}],
    )
    assert collect_rows(runs.workflow_concurrency_limits(spark, tables)) == [
        (1, "runs", 16, 1, feb(2), 30, 0),
        (1, "tasks", 1, 2, feb(2, second=5), 30, 5),
    ]


def test_owner_comes_from_last_task_entry_and_defaults_when_empty(spark, tables):
    tasks = [("load", [], "old"), ("load", [], "ann"), ("ping", [], "")]
    append_to_tables(
        tables,
        workflows=[{"workflow_id": 1, "default_owner": "team", "tasks": tasks}],
        task_runs=[
            make_attempt(
                1, run_state="failed", started_at=feb(2), ended_at=feb(2, second=1.5)
            ),
            make_attempt(2, attempt=2, started_at=feb(3), ended_at=feb(2)),
            make_attempt(3, "ping"),
            make_attempt(4, workflow_id=9),
        ],
    )
    assert collect_rows(runs.owner_reliability(spark, tables).drop("run_date")) == [
        ("ann", 2, 1, 1, 1.5),
        ("team", 1, 0, 0, 0),
        ("unassigned", 1, 0, 0, 0),
    ]


def test_run_status_uses_latest_attempts_and_prioritizes_unfinished_over_failed(
    spark, tables
):
    states = [
        (1, "a", "failed"),
        (1, "a", "success"),
        (2, "a", "failed"),
        (2, "b", None),
        (3, "a", "upstream_failed"),
    ]
    append_to_tables(
        tables,
        task_runs=[
            make_attempt(n, task, state, run_ts=feb(day))
            for n, (day, task, state) in enumerate(states)
        ],
    )
    summary = collect_rows(
        runs.workflow_run_summary(spark, tables).drop(
            "workflow_id", "first_start", "last_end"
        )
    )
    assert [row[1:] for row in summary] == [
        (1, 2, 0, "success"),
        (2, 2, 1, "unfinished"),
        (1, 1, 1, "failed"),
    ]


def test_settings_drift_requires_strict_majority(spark, tables):
    values_by_name = {"HALF": "xxyz", "MOST": "xxxy", "MY_CONN": "xxxy"}
    explicit_settings = [
        (env_id, "explicit", name, value)
        for name, values in values_by_name.items()
        for env_id, value in enumerate(values, start=1)
    ]
    append_to_tables(
        tables,
        environments=make_environments(*"aaaa"),
        env_settings=make_settings(
            *explicit_settings, (1, "default", "MOST", "weaker")
        ),
    )
    assert collect_rows(environments.settings_drift(spark, tables)) == [
        (4, "MOST", "a", "y", "x", 3, 4)
    ]


def test_default_port_is_not_applied_to_uri(spark, tables):
    executors = [
        (env_id, "default", "CORE__EXECUTOR", "LocalExecutor") for env_id in (1, 2, 3)
    ]
    uris = [
        (1, "alias", "CORE__SQL_CONN", "db://me:a@b@host/x"),
        (2, "explicit", "CORE__SQL_CONN", ""),
    ]
    append_to_tables(
        tables,
        env_settings=make_settings(
            *executors, *uris, (3, "explicit", "CORE__EXECUTOR", "SequentialExecutor")
        ),
    )
    endpoints = collect_rows(environments.database_endpoints(spark, tables))
    assert endpoints == [(1, "uri", "host", None), (2, "settings", "postgres", 5432)]


def test_pin_conflicts_compare_versions_as_strings_for_exact_requirements_only(
    spark, tables
):
    text = "# a==9\nA_b [x] == 1.0 ; marker\r\na>=2\na==1\nc==3"
    pins = [
        ("image", "a", "1", False),
        ("image", "a-b", "1", False),
        ("other", "c", "4", False),
    ]
    append_to_tables(
        tables,
        environments=make_environments("image"),
        stored_files=[make_requirements_file(1, text)],
        version_pins=pins,
    )
    assert collect_rows(deploy.requirement_pin_conflicts(spark, tables)) == [
        (1, 2, "a-b", "1.0", "1", "conflict"),
        (1, 4, "a", "1", "1", "ok"),
        (1, 5, "c", "3", None, "unpinned"),
    ]


def test_installed_version_is_parsed_only_from_version_header(spark, tables):
    package_metadata = {
        "a": "Layout-Version: 2.1\r\nVersion: 1 \r\n",
        "b": "Layout-Version: 1",
        "C": "Version: 2",
    }
    append_to_tables(
        tables,
        environments=make_environments("image"),
        stored_files=[make_requirements_file(1, "a==1\nb==1\nc==1")],
        version_pins=[],
        package_reports=[
            (n, 1, name, feb(1), text)
            for n, (name, text) in enumerate(package_metadata.items())
        ],
    )
    plan = collect_rows(
        environments.requirements_install_plan(spark, tables),
        "package_name",
        "installed",
        "action",
    )
    assert plan == [("a", "1", "keep"), ("b", None, "install"), ("c", "2", "replace")]


def test_environment_without_image_pins_is_unverified(spark, tables):
    append_to_tables(
        tables,
        environments=make_environments("image", "image", "unknown", None),
        stored_files=[],
        version_pins=[("image", "a", "1", True)],
        package_reports=[(1, 1, "a", feb(1), "Version: 1")],
    )
    verdicts = collect_rows(
        environments.environment_readiness(spark, tables), "env_id", "verdict"
    )
    assert verdicts == [
        (1, "ready"),
        (2, "broken"),
        (3, "unverified"),
        (4, "unverified"),
    ]


def test_trends_use_rolling_seven_day_and_month_to_date_windows(spark, tables):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, '{"a": 1.005}', feb(22)),
            make_payload_row(2, '{"a": 2}', feb(29)),
        ]
        * 2,
    )
    trends = collect_rows(
        orders.order_total_trends(spark, tables),
        "run_date",
        "day_total",
        "week_total",
        "month_total",
    )
    first_total = Decimal("1.01")
    assert [row[1:] for row in trends] == [
        (first_total, first_total, first_total),
        *[(0, first_total, first_total)] * 6,
        (2, 2, 2),
    ]


def test_error_signatures_mask_ascii_numbers_in_text_and_json_logs(spark, tables):
    fields = {
        "asctime": "2025-02-03 00:00:00,000",
        "filename": "a",
        "lineno": 1,
        "levelname": "ERROR",
    }
    json_line = json.dumps(fields | {"message": "try 3"})
    lines = [
        format_log_record("try 12", "ERROR"),
        json_line,
        format_log_record("try ٣", "ERROR"),
        format_log_record("try 4"),
    ]
    append_to_tables(
        tables,
        task_logs=[make_log_line(job_id, 1, text) for job_id, text in enumerate(lines)]
        * 2,
    )
    assert collect_rows(logs.error_signatures(spark, tables)) == [
        ("ERROR", "try #", 2, 2, 1, feb(1), feb(3)),
        ("ERROR", "try ٣", 1, 1, 1, feb(1), feb(1)),
    ]
