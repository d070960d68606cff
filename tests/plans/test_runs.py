import json
import math
import random
import statistics
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyard.plans import runs
from tallyard.plans.runs import sql
from tallyard.plans.runs.purge import read_archived_history
from tallyard.sources.folders import Folder
from tallyard.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    assert_near_quantile,
    make_attempt,
    append_to_tables,
    feb,
    make_log_line,
    make_df,
    collect_rows,
    read_source_rows,
    read_parquet_rows,
)


def make_task(name, *upstream):
    return {"task_name": name, "upstream": list(upstream)}


@pytest.fixture(scope="module")
def history(sample_tables):
    return read_source_rows(sample_tables, "task_runs")


def test_graph_jobs_match_recursive_sql_on_random_workflows(spark, tables):
    rng = random.Random(8)
    names = [*"abcdeZé", "\U0001f4e6", "Ａ"]
    workflows = [{"workflow_id": 0, "tasks": None}, {"workflow_id": 1, "tasks": [None]}]
    attempts = []
    for workflow_id in range(2, 120):
        tasks = [{"task_name": "a"}, make_task(None, "a")]
        for name in rng.choices(names, k=10):
            allowed_upstream = names if workflow_id % 2 else names[: names.index(name)]
            tasks.append(
                make_task(
                    name,
                    *rng.choices(
                        [*allowed_upstream, None, "unknown"], k=rng.randrange(4)
                    ),
                )
            )
        workflows.append({"workflow_id": workflow_id, "tasks": tasks})
    for job_id in range(3500):
        state = rng.choice(
            [
                "failed",
                "upstream_failed",
                "upstream_failed",
                "upstream_failed",
                "success",
                None,
            ]
        )
        times = {
            "started_at": feb(3),
            "ended_at": rng.choice(
                [None, *(feb(3, second=s) for s in (-1, 1, 2.000001))]
            ),
        }
        run_key = {"workflow_id": rng.randrange(121), "run_ts": feb(rng.choice([1, 2]))}
        attempts.append(
            make_attempt(
                job_id, rng.choice([*names, "unknown"]), state, **run_key, **times
            )
        )
    append_to_tables(tables, workflows=workflows, task_runs=attempts)
    assert_matches_sql(
        runs.task_graph_check(spark, tables), sql.TASK_GRAPH_CHECK_SQL, tables
    )
    assert_matches_sql(
        runs.blocked_task_root_causes(spark, tables),
        sql.BLOCKED_TASK_ROOT_CAUSES_SQL,
        tables,
    )
    assert_matches_sql(
        runs.run_critical_path(spark, tables), sql.RUN_CRITICAL_PATH_SQL, tables
    )


def test_graph_jobs_handle_long_dependency_chains(spark, tables):
    length = 3000
    times = {"started_at": feb(2), "ended_at": feb(2, second=1)}
    append_to_tables(
        tables,
        workflows=[
            {
                "workflow_id": 1,
                "tasks": [
                    make_task(f"t{n}", f"t{n - 1}") for n in reversed(range(length))
                ],
            }
        ],
        task_runs=[
            make_attempt(n, f"t{n}", "upstream_failed" if n else "failed", **times)
            for n in range(length)
        ],
    )
    stages = collect_rows(runs.task_graph_check(spark, tables), "stage", "n_downstream")
    assert stages == [(n, length - 1 - n) for n in range(length)]
    causes = collect_rows(
        runs.blocked_task_root_causes(spark, tables),
        "distance",
        "n_causes",
        "nearest_cause",
    )
    assert causes == [(n, 1, "t0") for n in range(1, length)]
    assert collect_rows(runs.run_critical_path(spark, tables)) == [
        (1, feb(1), length, length, f"t{length - 1}")
    ]


def test_zombie_task_update_is_idempotent(spark, tables, out):
    running_fields = {"run_state": "running", "started_at": feb(1)}
    heartbeats = [
        (1, "task", feb(1, 3)),
        (1, "scheduler", feb(1, 1)),
        (2, "task", feb(1, 0, 55)),
    ]
    append_to_tables(
        tables,
        task_runs=[
            make_attempt(1, **running_fields),
            make_attempt(2, **running_fields),
            make_attempt(3, run_state="running"),
            make_attempt(4, run_state=None),
        ],
        heartbeats=[
            (job_id, 1, job_type, None, ts, ts) for job_id, job_type, ts in heartbeats
        ],
    )
    first_result = collect_rows(
        runs.zombie_task_update(spark, tables, out, as_of=feb(1, 1))
    )
    assert first_result[0] == (1, "failed", feb(1, 1), True, 2)
    assert [row[1:] for row in first_result[1:]] == [
        (state, None, False, None) for state in ("running", "running", None)
    ]
    assert (
        collect_rows(runs.zombie_task_update(spark, tables, out, as_of=feb(1, 1)))
        == first_result
    )

    later_result = collect_rows(
        runs.zombie_task_update(spark, tables, out, as_of=feb(1, 2))
    )
    assert later_result == [
        first_result[0],
        (2, "failed", feb(1, 2), True, 2),
        *first_result[2:],
    ]
    assert read_parquet_rows(spark, f"{out}/retries", "failed_job_id", "attempt") == [
        (1, 2),
        (2, 2),
    ]


def test_purge_archives_whole_runs_idempotently_and_atomically(
    spark, tables, out, monkeypatch
):
    ended_late = [
        make_attempt(2, run_ts=feb(2)),
        make_attempt(3, run_ts=feb(2), ended_at=feb(5)),
    ]
    attempts = [make_attempt(1), *ended_late, make_attempt(4, run_ts=feb(3))]
    lines = [make_log_line(1, 1, "recent", feb(9))] * 2 + [
        make_log_line(2, 1, "old"),
        make_log_line(8, 1, "stray", feb(5)),
    ]
    append_to_tables(
        tables,
        task_runs=attempts,
        task_logs=lines,
        heartbeats=[(9, 1, "scheduler", None, None, feb(4))],
    )
    expected_counts = [
        ("heartbeats", 1, 0, 1, 1),
        ("task_logs", 1, 2, 2, 1),
        ("task_runs", 1, 3, 1, 1),
    ]
    assert (
        collect_rows(runs.run_history_purge(spark, tables, out, cutoff=feb(5)))
        == expected_counts
    )

    def fail_before_commit(folder, mark_complete=Folder.mark_complete):
        if "/kept/" in folder.uri():
            raise RuntimeError("power cut")
        mark_complete(folder)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "mark_complete", fail_before_commit)
        runs.run_history_purge(spark, tables, out, cutoff=feb(20))
    assert collect_rows(read_archived_history(spark, out, "task_runs"), "job_id") == [
        (1,)
    ]
    assert (
        collect_rows(runs.run_history_purge(spark, tables, out, cutoff=feb(5)))
        == expected_counts
    )


def test_gap_equal_to_threshold_is_not_an_outage(spark, tables):
    timestamps = [feb(1, second=second) for second in (0, 0, 29, 59, 89.000001)]
    append_to_tables(
        tables,
        heartbeats=[
            (job_id, 1, "scheduler", None, ts, ts)
            for job_id, ts in enumerate(timestamps)
        ],
    )
    assert collect_rows(runs.scheduler_uptime(spark, tables)) == [
        (1, timestamps[0], timestamps[3], 3, 30.000001),
        (1, timestamps[4], timestamps[4], 1, None),
    ]


def test_duration_quantiles_are_within_rank_tolerance(spark, sample_tables, history):
    groups = defaultdict(list)
    for row in history:
        if row["run_state"] == "success" and row["started_at"] and row["ended_at"]:
            duration_ms = (row["ended_at"] - row["started_at"]) // timedelta(
                milliseconds=1
            )
            if duration_ms >= 0:
                groups[
                    row["task_name"].split("_")[0], row["queue_name"] or "default"
                ].append(duration_ms)
    result = collect_rows(runs.approx_task_durations(spark, sample_tables))
    assert [row[:2] for row in result] == sorted(groups)
    for task_type, queue, count, *estimates, max_duration in result:
        durations = sorted(groups[task_type, queue])
        assert (count, max_duration) == (len(durations), durations[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_near_quantile(estimate, durations, q)


def test_failure_model_meets_auc_threshold_on_holdout(
    spark, sample_tables, history, out
):
    scores = collect_rows(runs.task_failure_model(spark, sample_tables, out))
    holdout = [
        row
        for row in history
        if row["run_ts"] >= feb(22) and row["run_state"] in ("success", "failed")
    ]
    assert [row[:2] for row in scores] == sorted(
        (row["job_id"], row["run_state"] == "failed") for row in holdout
    )
    failure_scores, success_scores = (
        sorted(p for _, failed, p in scores if failed == label)
        for label in (True, False)
    )
    auc = statistics.mean(
        bisect_left(success_scores, p) / len(success_scores) for p in failure_scores
    )
    assert auc >= 0.7
    assert read_parquet_rows(spark, f"{out}/quality", "roc_auc") == [
        (pytest.approx(auc, abs=0.01),)
    ]


def test_duration_model_beats_median_baseline_and_predicts_after_reload(
    spark, sample_tables, out
):
    scores = collect_rows(runs.task_duration_model(spark, sample_tables, out))
    [(_, model_error, baseline_error)] = read_parquet_rows(spark, f"{out}/quality")
    assert model_error == pytest.approx(
        statistics.mean(
            abs(math.log(predicted / actual)) for _, actual, predicted in scores
        )
    )
    assert model_error <= 0.7 * baseline_error

    input_columns = [
        "job_id",
        "workflow_id",
        "task_name",
        "attempt",
        "queue_name",
        "input_bytes",
    ]
    unseen_attempts = [
        make_attempt(-n, "", workflow_id=-1, input_bytes=size)
        for n, size in enumerate([None, -5, 0, 2**63 - 1])
    ]
    inference_df = read_table(spark, sample_tables, "task_runs").union(
        make_df(spark, SCHEMAS["task_runs"], unseen_attempts)
    )
    inference_df.select(input_columns).write.parquet(f"{out}/waiting")
    reloaded_scores = dict(
        collect_rows(
            runs.predict_attempts(spark, f"{out}/model", f"{out}/waiting"),
            "job_id",
            "predicted_seconds",
        )
    )
    assert [reloaded_scores[job_id] for job_id, _, _ in scores] == pytest.approx(
        [predicted for _, _, predicted in scores]
    )
    assert all(0 < seconds < math.inf for seconds in reloaded_scores.values())


def test_failure_model_handles_training_data_without_failures(spark, tables):
    append_to_tables(
        tables,
        task_runs=[make_attempt(job_id) for job_id in range(5)]
        + [make_attempt(9, run_ts=feb(25))],
    )
    [(_, _, probability)] = collect_rows(runs.task_failure_model(spark, tables))
    assert 0 <= probability < 0.01


def test_models_warn_and_predict_without_training_data(spark, tables, caplog):
    append_to_tables(
        tables,
        task_runs=[
            make_attempt(1, run_ts=feb(25), started_at=feb(26), ended_at=feb(26, 1))
        ],
    )
    assert collect_rows(runs.task_failure_model(spark, tables)) == [
        (1, False, pytest.approx(0.5))
    ]
    [(_, _, seconds)] = collect_rows(runs.task_duration_model(spark, tables))
    assert 0 < seconds < math.inf
    assert caplog.text.count("no earlier attempts to learn from") == 2
