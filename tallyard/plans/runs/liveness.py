"""What heartbeats say about tasks and schedulers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    when,
)

from tallyard import period
from tallyard.functions.times import epoch_micros, timestamp_literal, seconds_between
from tallyard.operators.recency import last_seen, find_stale_keys
from tallyard.operators.skew import lookup
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table

# How long a task and a scheduler may go without a beat.
TASK_HEARTBEAT_TIMEOUT_S = 300
SCHEDULER_HEARTBEAT_TIMEOUT_S = 30
HAS_TERMINAL_HEARTBEAT = "bool_or((job_state IN ('success', 'failed')) IS TRUE)"


def _read_heartbeats(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "heartbeats").filter(col("job_kind") == kind)


def stale_task_jobs(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: datetime = period.AS_OF,
    threshold_s: int = TASK_HEARTBEAT_TIMEOUT_S,
) -> DataFrame:
    """List the task jobs that never sent a closing beat and have been silent for longer than the threshold."""
    beats = _read_heartbeats(spark, tables_dir, "task")
    silent = find_stale_keys(
        beats,
        "job_id",
        "beat_at",
        as_of,
        threshold_s,
        is_finished=expr(HAS_TERMINAL_HEARTBEAT),
    )
    return silent.filter("NOT is_finished").drop("is_finished")


def scheduler_health(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: datetime = period.AS_OF,
    threshold_s: int = SCHEDULER_HEARTBEAT_TIMEOUT_S,
) -> DataFrame:
    """Say of each environment whether one of its schedulers has sent a beat within the threshold."""
    seen = last_seen(
        _read_heartbeats(spark, tables_dir, "scheduler"), "env_id", "beat_at", as_of
    )
    silence = seconds_between(col("last_seen"), timestamp_literal(as_of))
    status = (
        when(silence > threshold_s, "unhealthy")
        .when(silence.isNotNull(), "healthy")
        .otherwise("never_seen")
    )
    environments = read_table(spark, tables_dir, "environments").select("env_id")
    return environments.join(seen, "env_id", "left").withColumn("status", status)


def orphaned_attempts(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: datetime = period.AS_OF,
    threshold_s: int = SCHEDULER_HEARTBEAT_TIMEOUT_S,
) -> DataFrame:
    """List the queued and running attempts whose environment's schedulers have all gone silent.

    Nothing will start these attempts or record their end until a new scheduler adopts them. Where no
    scheduler was ever seen, `scheduler_last_seen` is null.
    """
    seen = last_seen(
        _read_heartbeats(spark, tables_dir, "scheduler"), "env_id", "beat_at", as_of
    )
    active = read_table(spark, tables_dir, "task_runs").filter(
        "run_state IN ('queued', 'running')"
    )
    is_silent = isnull("last_seen") | (
        seconds_between(col("last_seen"), timestamp_literal(as_of)) > threshold_s
    )
    return (
        lookup(active, seen, "env_id")
        .filter(is_silent)
        .selectExpr(
            "job_id",
            "env_id",
            "workflow_id",
            "task_name",
            "run_state",
            "last_seen AS scheduler_last_seen",
        )
    )


def scheduler_uptime(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold_s: int = SCHEDULER_HEARTBEAT_TIMEOUT_S,
) -> DataFrame:
    """Cut each environment's scheduler beats into healthy stretches, each with the outage that followed it.

    No outage fits inside a slot as long as the threshold, so beats are first summed up per slot. The
    windows then see a number of rows that the calendar bounds, however many beats an environment sends.
    """
    slots = (
        _read_heartbeats(spark, tables_dir, "scheduler")
        .filter("beat_at IS NOT NULL")
        .withColumn("micros", epoch_micros(col("beat_at")))
        .groupBy("env_id", expr(f"micros - pmod(micros, {threshold_s * 1_000_000:d})"))
        .agg(
            F.min("beat_at").alias("up_from"),
            F.max("beat_at").alias("up_to"),
            count_distinct("beat_at").alias("n"),
        )
    )
    in_time = Window.partitionBy("env_id").orderBy("up_from")
    return (
        slots.withColumn(
            "gap", seconds_between(lag("up_to").over(in_time), col("up_from"))
        )
        .withColumn("stretch", count_if(col("gap") > threshold_s).over(in_time))
        .groupBy("env_id", "stretch")
        .agg(
            F.min("up_from").alias("up_from"),
            F.max("up_to").alias("up_to"),
            F.sum("n").alias("n_beats"),
        )
        .withColumn(
            "outage_seconds",
            seconds_between(col("up_to"), lead("up_from").over(in_time)),
        )
        .drop("stretch")
    )


def fail_zombies(
    history: DataFrame, beats: DataFrame, as_of: datetime, threshold_s: int
) -> DataFrame:
    """The history with silent running attempts failed. All other rows pass through without a shuffle."""
    is_running = col("run_state").eqNullSafe("running")
    running = history.filter(is_running).join(
        last_seen(beats, "job_id", "beat_at", as_of), "job_id", "left"
    )
    is_zombie = (
        seconds_between(greatest("started_at", "last_seen"), timestamp_literal(as_of))
        > threshold_s
    )
    verdict = {
        "run_state": "failed",
        "ended_at": timestamp_literal(as_of),
        "was_zombie": True,
        "retry_attempt": col("attempt") + 1,
    }
    changes = {
        name: when(is_zombie, value).otherwise(col(name))
        for name, value in verdict.items()
    }
    return history.filter(~is_running).unionByName(
        running.withColumns(changes).drop("last_seen")
    )


def zombie_task_update(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = period.AS_OF,
    threshold_s: int = TASK_HEARTBEAT_TIMEOUT_S,
) -> DataFrame:
    """Mark as failed the attempts that claim to be running but have shown no sign of life for too long.

    The changes are merged into a new `history` snapshot of the run history. An attempt failed by an
    earlier update keeps its verdict while its source row still says running. `retries` lists the
    attempts to start in their place.
    """
    out = output_folder(spark, output_dir)
    snapshots = Snapshots(spark, f"{out}/history")
    history = read_table(spark, tables_dir, "task_runs").selectExpr(
        "*", "false AS was_zombie", "CAST(NULL AS INT) AS retry_attempt"
    )
    if snapshots.versions():
        running = history.filter("run_state = 'running'")
        verdicts = (
            snapshots.read().filter("was_zombie").join(running, "job_id", "left_semi")
        )
        undecided = running.join(verdicts, "job_id", "left_anti")
        history = (
            history.filter("run_state IS DISTINCT FROM 'running'")
            .unionByName(verdicts)
            .unionByName(undecided)
        )

    stored = snapshots.write(
        fail_zombies(
            history, _read_heartbeats(spark, tables_dir, "task"), as_of, threshold_s
        )
    )
    retries = stored.filter("was_zombie").selectExpr(
        "job_id AS failed_job_id",
        "workflow_id",
        "env_id",
        "task_name",
        "run_ts",
        "retry_attempt AS attempt",
    )
    write_table(retries, f"{out}/retries")
    return stored.select(
        "job_id", "run_state", "ended_at", "was_zombie", "retry_attempt"
    )
