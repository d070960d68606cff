"""Archive expired runs together with their logs and heartbeats."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
)

from tallyard import period
from tallyard.functions.times import timestamp_literal
from tallyard.operators.skew import lookup
from tallyard.sources.files import write_table
from tallyard.sources.folders import cached, output_folder, stage
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import SCHEMAS, read_table, table_path

# Maps each history table to the timestamp column that determines expiry for rows with no matching attempt.
_HISTORY_TIME_COLUMNS = {
    "task_runs": "run_ts",
    "task_logs": "shipped_at",
    "heartbeats": "received_at",
}


def get_retained_history_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the tables directory written by the last completed purge, or None if there is none."""
    retained = Snapshots(spark, f"{output_dir}/kept")
    return next(map(retained.folder, reversed(retained.versions())), None)


def read_archived_history(
    spark: SparkSession, output_dir: str, table: str
) -> DataFrame:
    """Read the rows of `table` archived by all completed purges."""
    archive = Snapshots(spark, f"{output_dir}/archive")
    latest_version = Snapshots(spark, f"{output_dir}/kept").versions()[-1]
    paths = [
        table_path(archive.folder(version), table)
        for version in archive.versions()
        if version <= latest_version
    ]
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def _flag_expired_jobs(attempts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each job ID with an `is_expired` flag for its run."""
    last_activity = F.max(greatest("run_ts", "started_at", "ended_at")).alias("latest")
    runs = attempts.groupBy("workflow_id", "run_ts").agg(last_activity)
    latest_runs = attempts.groupBy("workflow_id").agg(
        F.max("run_ts").alias("newest_run")
    )
    is_expired = (col("latest") < timestamp_literal(cutoff)) & (
        col("run_ts") < col("newest_run")
    )
    flagged_runs = lookup(runs, latest_runs, "workflow_id").withColumn(
        "is_expired", is_expired
    )
    return attempts.join(flagged_runs, ["workflow_id", "run_ts"]).select(
        "job_id", "is_expired"
    )


def _count_retained_and_archived(
    spark: SparkSession, output_dir: str, table: str
) -> DataFrame:
    retained_df = read_table(
        spark, get_retained_history_dir(spark, output_dir), table
    ).selectExpr("env_id", "NULL AS archived_job")
    combined_df = retained_df.union(
        read_archived_history(spark, output_dir, table).select("env_id", "job_id")
    )
    return combined_df.groupBy(lit(table).alias("table_name"), "env_id").agg(
        count_if(isnull("archived_job")).alias("n_kept"),
        count("archived_job").alias("n_archived"),
        count_distinct("archived_job").alias("n_jobs_archived"),
    )


def run_history_purge(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = period.RETENTION_START,
) -> DataFrame:
    """Archive runs entirely before `cutoff`, with their logs and heartbeats, and return retained and archived counts.

    A workflow's latest run is always retained. Log lines and heartbeats with no matching job expire by their
    own timestamp. Retained rows become a new snapshot in `kept`, which is the next purge's input directory.
    Expired rows are written to the same version in `archive`. Marking the `kept` snapshot complete commits
    all six tables atomically; if a purge is interrupted, the next one rewrites the same version.
    """
    output_root = output_folder(spark, output_dir)
    retained = Snapshots(spark, f"{output_root}/kept")
    archive = Snapshots(spark, f"{output_root}/archive")
    source_dir = get_retained_history_dir(spark, output_root) or tables_dir
    version = max(retained.versions(), default=0) + 1
    jobs = stage(_flag_expired_jobs(read_table(spark, source_dir, "task_runs"), cutoff))
    with retained.draft(version) as retained_dir, archive.draft(version) as archive_dir:
        for table, time_col in _HISTORY_TIME_COLUMNS.items():
            df = read_table(spark, source_dir, table)
            should_archive = coalesce(
                "is_expired", col(time_col) < timestamp_literal(cutoff), lit(False)
            )
            with cached(df.join(jobs, "job_id", "left")) as flagged_df:
                write_table(
                    flagged_df.filter(should_archive).select(*df.columns),
                    table_path(archive_dir, table),
                )
                write_table(
                    flagged_df.filter(~should_archive).select(*df.columns),
                    table_path(retained_dir, table),
                )
    return reduce(
        DataFrame.union,
        [
            _count_retained_and_archived(spark, output_root, table)
            for table in _HISTORY_TIME_COLUMNS
        ],
    )
