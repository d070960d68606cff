"""Detect missing runs and missed deadlines for daily workflows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyard import period
from tallyard.functions.times import (
    to_utc_date,
    timestamp_literal,
    is_midnight,
    last_complete_day,
    seconds_between,
)
from tallyard.operators.days import find_missing_days
from tallyard.operators.recency import newest
from tallyard.operators.skew import lookup
from tallyard.plans.runs.attempts import RUN_KEY, TASK_KEY, get_final_attempts
from tallyard.plans.runs.history import summarize_runs
from tallyard.sources.tables import read_table


def missing_runs(
    spark: SparkSession, tables_dir: str, *, as_of: datetime = period.AS_OF
) -> DataFrame:
    """Return the complete days on which a workflow had no scheduled run, ignoring manual runs.

    `is_due` is true if the run would still be scheduled: the workflow is not paused, and either catchup is
    enabled or this is the last complete day. By default, a workflow is paused with catchup disabled.
    """
    last_day = last_complete_day(as_of)
    scheduled_attempts = read_table(spark, tables_dir, "task_runs").filter(
        is_midnight("run_ts")
    )
    dated_attempts = scheduled_attempts.withColumn("run_date", to_utc_date("run_ts"))
    missing_days = find_missing_days(
        read_table(spark, tables_dir, "workflows"),
        dated_attempts,
        "start_date",
        last_day,
        ["workflow_id"],
    )
    is_due = expr("is_paused IS FALSE") & (
        expr("catchup IS TRUE") | (col("run_date") == last_day)
    )
    return missing_days.select("workflow_id", "run_date", is_due.alias("is_due"))


def run_deadline_misses(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: datetime = period.AS_OF,
    allowed_minutes: int = 60,
) -> DataFrame:
    """Return scheduled runs that did not finish by their deadline, including due runs that never started.

    The deadline is the end of the run's day plus the workflow's `deadline_seconds`, falling back to
    `allowed_minutes`. `seconds_late` is measured from the deadline to the run's latest end time, or to
    `as_of` if the run is 'unfinished' or 'not_started'.
    """
    started_runs = summarize_runs(
        read_table(spark, tables_dir, "task_runs").filter(is_midnight("run_ts"))
    )
    due_runs = missing_runs(spark, tables_dir, as_of=as_of).filter("is_due")
    unstarted_runs = due_runs.selectExpr(
        "workflow_id",
        "CAST(run_date AS TIMESTAMP_NTZ) AS run_ts",
        "'not_started' AS run_status",
    )
    allowed_seconds_sql = f"coalesce(deadline_seconds, {allowed_minutes * 60:d})"
    effective_end = when(
        col("run_status").isin("unfinished", "not_started"), timestamp_literal(as_of)
    ).otherwise(col("last_end"))
    return (
        started_runs.unionByName(unstarted_runs, allowMissingColumns=True)
        .join(read_table(spark, tables_dir, "workflow_limits"), "workflow_id", "left")
        .withColumn(
            "deadline",
            expr(
                f"run_ts + INTERVAL 1 DAY + INTERVAL 1 SECOND * {allowed_seconds_sql}"
            ),
        )
        .withColumn("seconds_late", seconds_between(col("deadline"), effective_end))
        .filter(
            (col("seconds_late") > 0) & (col("deadline") < timestamp_literal(as_of))
        )
        .select("workflow_id", "run_ts", "run_status", "deadline", "seconds_late")
    )


def task_deadline_misses(
    spark: SparkSession, tables_dir: str, *, as_of: datetime = period.AS_OF
) -> DataFrame:
    """Return tasks in scheduled runs that had not succeeded or been skipped by their deadline.

    A task-level allowance overrides the workflow's; for duplicate entries, the last is used. Tasks with
    neither have no deadline. `seconds_late` is measured to the task's end time if it succeeded or was
    skipped, and to `as_of` otherwise.
    """
    limits = read_table(spark, tables_dir, "workflow_limits")
    deadline_entries = limits.selectExpr(
        "workflow_id", "posexplode(task_deadlines) AS (pos, entry)"
    )
    allowances = newest(
        deadline_entries.select("workflow_id", "pos", "entry.*"), TASK_KEY, ["pos"]
    )
    scheduled_attempts = read_table(spark, tables_dir, "task_runs").filter(
        is_midnight("run_ts")
    )
    tasks = get_final_attempts(
        scheduled_attempts, run_state=col("run_state"), ended_at=col("ended_at")
    )
    deadline_sql = "run_ts + INTERVAL 1 DAY + INTERVAL 1 SECOND * coalesce(allowance_seconds, deadline_seconds)"
    effective_end = when(
        col("run_state").isin("success", "skipped"), col("ended_at")
    ).otherwise(timestamp_literal(as_of))
    return (
        lookup(tasks, allowances, TASK_KEY)
        .join(limits.select("workflow_id", "deadline_seconds"), "workflow_id")
        .withColumn("deadline", expr(deadline_sql))
        .withColumn("seconds_late", seconds_between(col("deadline"), effective_end))
        .filter(
            (col("seconds_late") > 0) & (col("deadline") < timestamp_literal(as_of))
        )
        .select(*RUN_KEY, "task_name", "run_state", "deadline", "seconds_late")
    )
