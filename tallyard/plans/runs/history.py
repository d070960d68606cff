"""Run history summaries by run, owner, environment and task type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from tallyard.functions.times import to_utc_date
from tallyard.operators.intervals import peak_overlap
from tallyard.operators.recency import newest
from tallyard.plans.runs.attempts import (
    RUN_KEY,
    TASK_KEY,
    WORK_KIND,
    busy_micros,
    duration_micros,
    get_final_attempts,
)
from tallyard.sources.tables import read_table

# Default concurrency limits.
MAX_TASKS_PER_ENVIRONMENT = 32
MAX_TASKS_PER_WORKFLOW = 16
MAX_RUNS_PER_WORKFLOW = 16

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return one row per run with its counts, time span and a status derived from each task's last attempt."""
    tasks = get_final_attempts(
        attempts,
        count("*").alias("n_attempts"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
        is_failed=expr("(run_state IN ('failed', 'upstream_failed')) IS TRUE"),
        is_done=expr(
            "(run_state IN ('success', 'skipped', 'failed', 'upstream_failed')) IS TRUE"
        ),
    )
    status_expr = "CASE WHEN NOT every(is_done) THEN 'unfinished' WHEN any(is_failed) THEN 'failed' ELSE 'success' END"
    return tasks.groupBy(*RUN_KEY).agg(
        count("*").alias("n_tasks"),
        F.sum("n_attempts").alias("n_attempts"),
        count_if("is_failed").alias("n_failed"),
        expr(status_expr).alias("run_status"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )


def workflow_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate task attempts into one status and time span for each scheduled or manual run."""
    return summarize_runs(read_table(spark, tables_dir, "task_runs"))


def owner_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate attempts, failures, retries and busy time per owner and day.

    The task owner overrides the workflow's default owner; if neither is set, the owner is 'unassigned'. Attempts
    are pre-aggregated per task and day so that high-volume workflows do not skew the owner joins.
    """
    workflows = read_table(spark, tables_dir, "workflows")
    tasks = workflows.selectExpr("workflow_id", "posexplode(tasks) AS (pos, task)")
    task_owners = newest(
        tasks.select("workflow_id", "pos", "task.task_name", "task.task_owner"),
        TASK_KEY,
        ["pos"],
    )
    owner_expr = "coalesce(nullif(task_owner, ''), nullif(default_owner, ''), 'unassigned') AS owner_name"
    return (
        read_table(spark, tables_dir, "task_runs")
        .groupBy(*TASK_KEY, to_utc_date("run_ts").alias("run_date"))
        .agg(
            expr("count(*) AS n_attempts"),
            expr("count_if(run_state = 'failed') AS n_failed"),
            expr("count_if(attempt > 1) AS n_retries"),
            F.sum(busy_micros().cast("decimal(18,0)")).alias("micros"),
        )
        .join(task_owners, TASK_KEY, "left")
        .join(workflows.select("workflow_id", "default_owner"), "workflow_id", "left")
        .groupBy(expr(owner_expr), "run_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_attempts", "n_failed", "n_retries")
            ],
            (F.sum("micros") / 1e6).alias("busy_seconds"),
        )
    )


def concurrency_peaks(
    spark: SparkSession, tables_dir: str, *, limit: int = MAX_TASKS_PER_ENVIRONMENT
) -> DataFrame:
    """Compute each environment's peak task concurrency, busy time and time spent over `limit`."""
    peaks = peak_overlap(
        read_table(spark, tables_dir, "task_runs"),
        ["env_id"],
        "started_at",
        "ended_at",
        limit,
    )
    return peaks.withColumnRenamed("peak", "peak_tasks")


def workflow_concurrency_limits(
    spark: SparkSession,
    tables_dir: str,
    *,
    max_tasks: int = MAX_TASKS_PER_WORKFLOW,
    max_runs: int = MAX_RUNS_PER_WORKFLOW,
) -> DataFrame:
    """Compare each workflow's peak concurrent 'tasks' and 'runs' with its limits.

    A run is active from its first task start to its last task end. A workflow that exceeds its limits, typically
    during a backfill, uses up the slots of its whole environment. `max_tasks` and `max_runs` are the defaults
    for workflows with no configured limit.
    """
    attempts = read_table(spark, tables_dir, "task_runs")
    tasks = attempts.selectExpr(
        "workflow_id", "'tasks' AS counted", "started_at", "ended_at"
    )
    runs = summarize_runs(attempts).selectExpr(
        "workflow_id", "'runs'", "first_start", "last_end"
    )
    limit_expr = f"IF(counted = 'tasks', coalesce(max_active_tasks, {max_tasks:d}), coalesce(max_active_runs, {max_runs:d}))"
    limits = read_table(spark, tables_dir, "workflow_limits")
    intervals = (
        tasks.union(runs)
        .join(limits, "workflow_id", "left")
        .withColumn("max_active", expr(limit_expr))
    )
    return peak_overlap(
        intervals,
        ["workflow_id", "counted", "max_active"],
        "started_at",
        "ended_at",
        col("max_active"),
    )


def approx_task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate duration percentiles of successful attempts per task type and queue, for tuning timeouts."""
    group_cols = ["work_kind", "queue_name"]
    quantiles = percentile_approx("ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        read_table(spark, tables_dir, "task_runs")
        .filter("run_state = 'success' AND ended_at >= started_at")
        .withColumn("micros", duration_micros())
        .selectExpr(
            WORK_KIND,
            "coalesce(queue_name, 'default') AS queue_name",
            "micros DIV 1000 AS ms",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_attempts"),
            quantiles.alias("q"),
            F.max("ms").alias("max_ms"),
        )
        .selectExpr(
            *group_cols,
            "n_attempts",
            "q[0] AS p50_ms",
            "q[1] AS p95_ms",
            "q[2] AS p99_ms",
            "max_ms",
        )
    )
