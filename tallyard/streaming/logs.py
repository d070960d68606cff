"""Streaming log jobs: parsed line ingestion, hourly counts and alerts for failed attempts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, min_by

from tallyard.functions.times import to_utc_date, truncate_to_hour
from tallyard.operators.logs import parse_logs
from tallyard.plans.logs.records import LINE_KEY, parse_records_with_levels
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import SCHEMAS, stream_table
from tallyard.streaming.ordering import ROWS_PER_STEP, run_in_time_order
from tallyard.streaming.runner import FILES_PER_BATCH, with_cached_batch, run_stream
from tallyard.streaming.tables import AppendOnlyTable, UpsertTable
from tallyard.streaming.windows import with_event_time

_HOUR_KEY = ["env_id", "hour_start", "log_level"]
_ATTEMPT_COLUMNS = ["job_id", "workflow_id", "task_name", "ended_at"]
# Adaptive execution cannot handle skew in a stream-stream join, so each job's errors are salted into buckets.
_SALT_BUCKETS = 8


def ingested_lines_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table of parsed lines written by `stream_log_ingest`, partitioned by the day they were shipped."""
    parsed_schema = "layout STRING, logged_at TIMESTAMP_NTZ, filename STRING, lineno INT, log_level STRING, message STRING"
    return AppendOnlyTable(
        spark,
        f"{output_dir}/lines",
        f"{SCHEMAS['task_logs']}, {parsed_schema}",
        LINE_KEY,
        "shipped_at",
    )


def hourly_counts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of hourly line counts maintained by `stream_log_ingest`."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_HOUR_KEY).agg(F.sum("n_lines").alias("n_lines"))

    schema = "env_id BIGINT, hour_start TIMESTAMP_NTZ, log_level STRING, n_lines BIGINT"
    return UpsertTable(spark, f"{output_dir}/hourly_counts", schema, merge_counts)


def failure_alerts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of alerts maintained by `stream_failure_alerts`."""

    def merge_alert_updates(updates: DataFrame) -> DataFrame:
        return updates.groupBy(*_ATTEMPT_COLUMNS).agg(
            F.sum("n_errors").alias("n_errors"),
            min_by("first_error", "first_line_no").alias("first_error"),
            F.min("first_line_no").alias("first_line_no"),
        )

    schema = (
        "job_id BIGINT, workflow_id BIGINT, task_name STRING, ended_at TIMESTAMP_NTZ, "
        "n_errors BIGINT, first_error STRING, first_line_no INT"
    )
    return UpsertTable(spark, f"{output_dir}/alerts", schema, merge_alert_updates)


def stream_log_ingest(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate, parse and append log lines to `lines`, and update `hourly_counts` per environment and level.

    Parsed records are counted by the hour of `logged_at`. Unparsed lines keep their text and are counted as
    'raw' by the hour of `shipped_at`. Late lines are never dropped.
    """
    out = output_folder(spark, output_dir)
    lines = ingested_lines_table(spark, out)
    counts = hourly_counts_table(spark, out)
    count_cols = {
        "hour_start": truncate_to_hour(coalesce("logged_at", "shipped_at")),
        "log_level": coalesce("log_level", lit("raw")),
        "n_lines": lit(1),
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_lines = lines.append(
            batch, batch_id, prepare=lambda df: parse_logs(df, "line_text")
        )
        counts.apply(new_lines.withColumns(count_cols), batch_id)

    task_logs = stream_table(spark, tables_dir, "task_logs", files_per_batch)
    run_stream(
        task_logs.withColumn("day", to_utc_date("shipped_at")),
        out,
        write_batch,
        interval,
    )
    return counts.read()


def _build_alert_updates(events: DataFrame, window_s: int, disorder: str) -> DataFrame:
    """Return one row per failed attempt, plus one per error shipped within `window_s` of the attempt's end."""
    failures = events.filter("ended_at IS NOT NULL").select(*_ATTEMPT_COLUMNS)
    salted_failures = with_event_time(
        failures, "ended_at", disorder, "ended"
    ).selectExpr("*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt")
    errors = events.filter("shipped_at IS NOT NULL").selectExpr(
        "job_id AS log_of", "line_no", "message", "shipped_at"
    )
    errors = with_event_time(errors, "shipped_at", disorder, "shipped").dropDuplicates(
        ["log_of", "line_no", "shipped"]
    )
    window_interval = f"INTERVAL {window_s:d} SECONDS"
    same_job = expr(f"job_id = log_of AND salt = pmod(line_no, {_SALT_BUCKETS})")
    in_window = expr(
        f"shipped >= ended - {window_interval} AND shipped <= ended + {window_interval}"
    )
    matched_errors = salted_failures.join(errors, same_job & in_window).selectExpr(
        *_ATTEMPT_COLUMNS,
        "1 AS n_errors",
        "message AS first_error",
        "line_no AS first_line_no",
    )
    return matched_errors.unionByName(
        failures.withColumn("n_errors", lit(0)), allowMissingColumns=True
    )


def stream_failure_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    window_s: int = 600,
    disorder: str = "1 hour",
    rows_per_step: int = ROWS_PER_STEP,
    interval: str | None = None,
) -> DataFrame:
    """Write one alert to `alerts` per failed attempt, with the errors shipped within `window_s` of its end.

    An alert is created as soon as the failure arrives and is updated as matching errors arrive, so either
    stream may run ahead. Available rows are processed in event-time order, `rows_per_step` at a time, and
    the join evicts state that can no longer match. `disorder` is the watermark delay allowed for late data.
    """
    out = output_folder(spark, output_dir)
    failures = (
        stream_table(spark, tables_dir, "task_runs")
        .filter("run_state = 'failed'")
        .select(*_ATTEMPT_COLUMNS)
    )
    errors = parse_records_with_levels(
        stream_table(spark, tables_dir, "task_logs"), ["ERROR", "CRITICAL"]
    )
    events = failures.unionByName(
        errors.select(*LINE_KEY, "message", "shipped_at"), allowMissingColumns=True
    )
    events = events.withColumn("happened_at", coalesce("ended_at", "shipped_at"))
    alerts = failure_alerts_table(spark, out)
    build_updates = partial(_build_alert_updates, window_s=window_s, disorder=disorder)
    run_in_time_order(
        events,
        "happened_at",
        build_updates,
        out,
        with_cached_batch(alerts.apply),
        rows_per_step,
        interval,
    )
    return alerts.read().drop("first_line_no")
