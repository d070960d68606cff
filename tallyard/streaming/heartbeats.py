"""Streaming detection of heartbeat timeouts for task jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyard import period
from tallyard.functions.times import timestamp_literal
from tallyard.operators.skew import get_column_bounds
from tallyard.plans.runs.liveness import (
    HAS_TERMINAL_HEARTBEAT,
    TASK_HEARTBEAT_TIMEOUT_S,
)
from tallyard.sources.files import write_table
from tallyard.sources.folders import Folder, output_folder, stage
from tallyard.sources.tables import stream_table
from tallyard.streaming.ordering import ROWS_PER_STEP, run_in_time_order
from tallyard.streaming.runner import checkpoint_folder, with_cached_batch
from tallyard.streaming.tables import UpsertTable
from tallyard.streaming.windows import read_open_sessions, stream_stale_keys


def heartbeat_alerts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of alerts that `stream_silent_jobs` emits while the stream is running."""
    schema = "job_id BIGINT, last_seen TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ"
    return UpsertTable(spark, f"{output_dir}/alerts", schema, lambda df: df.distinct())


def _get_earliest_completions(finishes: DataFrame) -> DataFrame:
    return (
        finishes.groupBy("job_id")
        .agg(F.min("finished_at").alias("finished_at"))
        .sortWithinPartitions("job_id")
    )


def _get_completions(sessions: DataFrame) -> DataFrame:
    return sessions.filter("is_finished").selectExpr(
        "job_id", "last_seen AS finished_at"
    )


def _build_alerts(
    sessions: DataFrame, finishes: DataFrame, threshold_s: int
) -> DataFrame:
    """Build an alert for each heartbeat session whose job had not completed by the end of the session."""
    unfinished = sessions.filter("NOT is_finished").select("job_id", "last_seen")
    # Completions are stored sorted by job ID, so the range filter lets the scan skip old jobs.
    candidates = finishes.filter(
        col("job_id").between(*get_column_bounds(unfinished, "job_id"))
    )
    suppressed = candidates.join(unfinished, "job_id").filter(
        "finished_at <= last_seen"
    )
    alert_at = expr(f"last_seen + INTERVAL {threshold_s:d} SECONDS")
    return unfinished.join(suppressed, ["job_id", "last_seen"], "left_anti").withColumn(
        "alert_at", alert_at
    )


def stream_silent_jobs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    end: datetime | None = period.FEED_END,
    threshold_s: int = TASK_HEARTBEAT_TIMEOUT_S,
    lateness_s: int = 600,
    rows_per_step: int = ROWS_PER_STEP,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert each time an unfinished task job sends no heartbeat for longer than `threshold_s`.

    Heartbeats are processed in the order received, `rows_per_step` at a time, and may be up to `lateness_s`
    late. An alert is written to `alerts` once no late heartbeat can invalidate it. `finished` tracks completed
    jobs, so a heartbeat sent long after completion does not trigger an alert.

    If `end` is set, sessions still open in the state store are evaluated as of that time and their alerts
    are written to `final_alerts`. Returns the union of `alerts` and `final_alerts`.
    """
    out = output_folder(spark, output_dir)
    alerts = heartbeat_alerts_table(spark, out)
    completions = UpsertTable(
        spark,
        f"{out}/finished",
        "job_id BIGINT, finished_at TIMESTAMP_NTZ",
        _get_earliest_completions,
    )

    def write_batch(sessions: DataFrame, batch_id: int) -> None:
        completions.apply(_get_completions(sessions), batch_id)
        alerts.apply(_build_alerts(sessions, completions.read(), threshold_s), batch_id)

    def get_closed_sessions(ordered_heartbeats: DataFrame) -> DataFrame:
        session_aggs = {"is_finished": expr(HAS_TERMINAL_HEARTBEAT)}
        return stream_stale_keys(
            ordered_heartbeats,
            "job_id",
            "beat_at",
            "received_at",
            threshold_s,
            lateness_s,
            **session_aggs,
        )

    heartbeats = (
        stream_table(spark, tables_dir, "heartbeats")
        .filter("job_kind = 'task'")
        .drop("env_id", "job_kind")
    )
    if end is not None:
        heartbeats = heartbeats.filter(col("beat_at") <= timestamp_literal(end))
    run_in_time_order(
        heartbeats,
        "received_at",
        get_closed_sessions,
        out,
        with_cached_batch(write_batch),
        rows_per_step,
        interval,
    )
    if end is None or not Folder(spark, checkpoint_folder(out)).find("state/*"):
        return alerts.read()

    open_sessions = stage(
        read_open_sessions(
            spark, checkpoint_folder(out), "job_id", threshold_s, "is_finished"
        )
    )
    pending_alerts = _build_alerts(
        open_sessions,
        completions.read().unionByName(_get_completions(open_sessions)),
        threshold_s,
    )
    final_alerts = write_table(
        pending_alerts.filter(col("alert_at") < timestamp_literal(end)),
        f"{out}/final_alerts",
    )
    return alerts.read().unionByName(final_alerts)
