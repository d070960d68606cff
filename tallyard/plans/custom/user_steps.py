"""Four jobs built from user-defined functions, one for each kind of step in `tallyard.operators.steps`."""

import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.functions.times import to_utc_date, epoch_micros, seconds_between
from tallyard.operators.rows import Record
from tallyard.operators.steps import chain, step
from tallyard.sources.tables import read_table

# Weight of the previous value in each update of the exponential moving average.
_DECAY_FACTOR = 0.75


def portable_path(path: str) -> str:
    """Normalize a path for file systems that ignore case and Unicode composition."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", path).casefold())


def custom_scalar_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a normalized path to every stored file for comparison across file systems."""
    files = read_table(spark, tables_dir, "stored_files").select(
        "env_id", "side", "file_path"
    )
    return files.transform(
        step(
            portable_path, "scalar", "string", column="file_path", into="portable_path"
        )
    )


def report_fields(report: Record) -> Iterator[Record]:
    """Yield a record for each `name: value` line of a package report."""
    for line_no, line in enumerate((report["report_text"] or "").split("\n"), start=1):
        name, colon, value = line.partition(":")
        if colon:
            yield {
                "report_id": report["report_id"],
                "line_no": line_no,
                "field_name": name.strip(" \t\r"),
                "field_value": value.strip(" \t\r"),
            }


def custom_rows_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every package report into its fields."""
    reports = read_table(spark, tables_dir, "package_reports").select(
        "report_id", "report_text"
    )
    schema = "report_id BIGINT, line_no INT, field_name STRING, field_value STRING"
    return reports.transform(step(report_fields, "rows", schema))


def smooth_durations(attempts: Iterator[Record]) -> Record:
    """Compute the exponential moving average of consecutive attempt durations, seeded with the first."""
    first_seconds = smoothed = next(attempts)["seconds"]
    count = 1
    for attempt in attempts:
        smoothed = _DECAY_FACTOR * smoothed + (1 - _DECAY_FACTOR) * attempt["seconds"]
        count += 1
    return {
        "n_attempts": count,
        "smoothed_seconds": smoothed,
        "first_seconds": first_seconds,
    }


def join_smoothed(pieces: Iterator[Record]) -> Record:
    """Merge consecutive partial results into the overall exponential moving average.

    Each partial result was seeded with its own first duration instead of the preceding average. That
    error decays by `_DECAY_FACTOR` per attempt, and the residual is corrected here.
    """
    merged = next(pieces)
    for piece in pieces:
        seed_error = merged["smoothed_seconds"] - piece["first_seconds"]
        merged["smoothed_seconds"] = (
            piece["smoothed_seconds"]
            + seed_error * _DECAY_FACTOR ** piece["n_attempts"]
        )
        merged["n_attempts"] += piece["n_attempts"]
    return merged


def custom_grouped_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exponential moving average of successful attempt durations for each task."""
    started_at = col("started_at")
    ended_at = col("ended_at")
    attempts = read_table(spark, tables_dir, "task_runs").filter(
        "run_state = 'success' AND ended_at >= started_at"
    )
    durations = attempts.select(
        "workflow_id",
        "task_name",
        "job_id",
        epoch_micros(started_at).alias("start"),
        seconds_between(started_at, ended_at).alias("seconds"),
    )
    smoothing_step = step(
        smooth_durations,
        "grouped",
        "n_attempts BIGINT, smoothed_seconds DOUBLE, first_seconds DOUBLE",
        keys=["workflow_id", "task_name"],
        order_by=["start", "job_id"],
        merge=join_smoothed,
    )
    return durations.transform(smoothing_step).drop("first_seconds")


def drop_repeats(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads, keeping only the ID and timestamp columns."""
    return payloads.select("payload_id", "event_ts", "received_at").distinct()


def add_day(df: DataFrame, time_column: str, into: str) -> DataFrame:
    """Add the UTC date of `time_column`."""
    return df.withColumn(into, to_utc_date(time_column))


def count_by_days(df: DataFrame, time_column: str) -> DataFrame:
    """Return the payload count and latest `time_column` by event day and arrival day."""
    return df.groupBy("event_day", "arrival_day").agg(
        F.count("*").alias("n_payloads"), F.max(time_column).alias("latest_ts")
    )


ARRIVAL_COUNTS = chain(
    drop_repeats,
    step(add_day, into="event_day"),
    step(add_day, into="arrival_day", time_column="received_at"),
    count_by_days,
    time_column="event_ts",
)


def step_chain_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count payloads by event day and arrival day. The chain also supports streaming input."""
    return read_table(spark, tables_dir, "order_payloads").transform(ARRIVAL_COUNTS)
