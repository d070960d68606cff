"""Shared keys, expressions and aggregations for `task_runs`, which has one row per task attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, max_by

from tallyard.functions.times import micros_between

RUN_KEY = ["workflow_id", "run_ts"]
TASK_KEY = ["workflow_id", "task_name"]
WORK_KIND = "substring_index(task_name, '_', 1) AS work_kind"


def duration_micros() -> Column:
    """Return the attempt duration in microseconds: null if a timestamp is missing, negative if the clock moved back."""
    return micros_between(col("started_at"), col("ended_at"))


def busy_micros() -> Column:
    """Return the attempt duration in microseconds, treating null and negative durations as 0."""
    return greatest(duration_micros(), lit(0))


def get_final_attempts(
    attempts: DataFrame, *aggs: Column, **final_cols: Column
) -> DataFrame:
    """Return one row per run and task, with `final_cols` from its last attempt and `aggs` over all its attempts."""
    final_aggs = [
        max_by(column, "job_id").alias(name) for name, column in final_cols.items()
    ]
    return attempts.groupBy(*RUN_KEY, "task_name").agg(*final_aggs, *aggs)
