"""Schemas and readers for the input tables.

Each table is a Parquet file or directory named `NAME.parquet` in a tables directory. Timestamps are UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.folders import Folder

SCHEMAS = {
    "order_payloads": (
        "payload_id BIGINT, workflow_id BIGINT, event_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, payload STRING"
    ),
    "orders": "o_orderkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ",
    "workflows": (
        "workflow_id BIGINT, env_id BIGINT, workflow_name STRING, start_date DATE, catchup BOOLEAN, "
        "is_paused BOOLEAN, default_owner STRING, "
        "tasks ARRAY<STRUCT<task_name: STRING, upstream: ARRAY<STRING>, task_owner: STRING>>"
    ),
    "task_runs": (
        "job_id BIGINT, workflow_id BIGINT, env_id BIGINT, task_name STRING, run_ts TIMESTAMP_NTZ, attempt INT, "
        "run_state STRING, queue_name STRING, input_bytes BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, rendered_fields STRING, "
        "outputs STRUCT<n_rows: BIGINT, score: DOUBLE, target_path: STRING, notes: ARRAY<STRING>>"
    ),
    "task_logs": (
        "job_id BIGINT, env_id BIGINT, log_path STRING, line_no INT, line_text STRING, shipped_at TIMESTAMP_NTZ"
    ),
    "heartbeats": (
        "job_id BIGINT, env_id BIGINT, job_kind STRING, job_state STRING, beat_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ"
    ),
    "environments": (
        "env_id BIGINT, env_name STRING, image_tag STRING, python_version STRING, startup_exit INT, "
        "startup_seconds DOUBLE, startup_dump STRING"
    ),
    "env_settings": "setting_id BIGINT, env_id BIGINT, layer STRING, setting_name STRING, setting_value STRING",
    "saved_connections": (
        "connection_id BIGINT, env_id BIGINT, conn_name STRING, conn_uri STRING, conn_password STRING, "
        "extra_json STRING"
    ),
    "stored_files": (
        "env_id BIGINT, side STRING, file_path STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, "
        "file_bytes BINARY"
    ),
    "plugin_archives": "archive_id BIGINT, env_id BIGINT, uploaded_at TIMESTAMP_NTZ, archive_bytes BINARY",
    "package_reports": (
        "report_id BIGINT, env_id BIGINT, package_name STRING, reported_at TIMESTAMP_NTZ, report_text STRING"
    ),
    "version_pins": "image_tag STRING, package_name STRING, pinned_version STRING, is_required BOOLEAN",
    "workflow_limits": (
        "workflow_id BIGINT, deadline_seconds INT, max_active_tasks INT, max_active_runs INT, "
        "task_deadlines ARRAY<STRUCT<task_name: STRING, allowance_seconds: INT>>"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing existing and newly arriving files oldest first."""
    if not Folder(spark, tables_dir).find(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table at {table_path(tables_dir, name)}.")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or glob pattern. Using a glob also supports single-file tables.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))
