"""Log storage jobs: copying, partitioning, redaction, rotation and archiving."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    shiftright,
    zeroifnull,
)

from tallyard import period
from tallyard.functions.text import join_lines
from tallyard.functions.times import to_utc_date, timestamp_literal, truncate_to_minute
from tallyard.operators.days import filter_date_range
from tallyard.operators.logs import parse_log_paths
from tallyard.operators.masking import redact_secrets
from tallyard.operators.recency import newest
from tallyard.operators.skew import get_column_bounds, estimate_partition_count
from tallyard.plans.logs.records import (
    BLOCK_ID_EXPR,
    LINE_KEY,
    deduplicate_lines,
    group_lines_into_blocks,
)
from tallyard.sources.files import (
    copy_dataset,
    read_with_schema_of,
    write_daily_partitions,
    write_table,
)
from tallyard.sources.folders import Folder, output_folder, stage
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table, table_path
from tallyard.sources.zips import digest_members, pack_archives

_LOG_KEY = ["env_id", "job_id"]
# Marker that records which day an export covers (or "all"), since an exported day may have no zips.
_COVERAGE_MARKER = "_covers"
_ARCHIVE_NAME_EXPR = "concat(CAST(closed_at AS DATE), '/', env_id, '.zip') AS archive"
_JOBS_PER_RUN_BITS = 14
# An archive whose block count does not exceed the jobs per run fits in a single task anyway.
_SMALL_ARCHIVE_BLOCKS = 1 << _JOBS_PER_RUN_BITS
_ATTEMPT_KEY = ["workflow_name", "task_name", "run_ts", "attempt"]
_STORED_LINES_SCHEMA = (
    "workflow_name STRING, task_name STRING, run_ts TIMESTAMP_NTZ, attempt INT, env_id BIGINT, "
    "job_id BIGINT, line_no INT, line_text STRING, shipped_at TIMESTAMP_NTZ, run_day DATE"
)


def dataset_copy(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "task_logs",
) -> DataFrame:
    """Copy a table (`task_logs` by default) to another tables directory, overwriting any existing copy."""
    destination = table_path(output_folder(spark, output_dir), table)
    return copy_dataset(spark, table_path(tables_dir, table), destination, "parquet")


def write_partitioned_logs(
    logs: DataFrame, output_dir: str, run_day: date | None = None
) -> None:
    """Write the log lines of all runs, or of one `run_day`, to `lines`, overwriting the matching partitions.

    Partitioning by attempt would create billions of small files. Instead, `lines` is partitioned by run day
    and sorted by attempt, so reads of a single attempt can skip data using Parquet statistics. The number of
    sort tasks scales with the input size to keep the data per task bounded.
    """
    if run_day is not None:
        logs = logs.filter(col("log_path").contains(f"/{run_day.isoformat()}T"))
    parsed = parse_log_paths(logs, "log_path").filter("run_ts IS NOT NULL")
    lines = parsed.drop("log_path").withColumn("run_day", to_utc_date("run_ts"))
    sort_cols = [*_ATTEMPT_KEY, *LINE_KEY]
    n_tasks = estimate_partition_count(logs)
    write_daily_partitions(
        lines,
        f"{output_dir}/lines",
        "run_day",
        run_day,
        sort_by=sort_cols,
        distinct=True,
        n_tasks=n_tasks,
    )


def read_stored_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all lines written by `write_partitioned_logs`."""
    return spark.read.schema(_STORED_LINES_SCHEMA).parquet(f"{output_dir}/lines")


def read_attempt_log(
    spark: SparkSession,
    output_dir: str,
    *,
    workflow_name: str,
    task_name: str,
    run_ts: datetime,
    attempt: int,
) -> DataFrame:
    """Read one attempt's stored log lines in order, scanning only its `run_day` partition."""
    filters = dict(
        zip(
            _ATTEMPT_KEY, (workflow_name, task_name, timestamp_literal(run_ts), attempt)
        )
    )
    lines = read_stored_lines(spark, output_dir).filter(
        col("run_day") == timestamp_literal(run_ts).cast("date")
    )
    for col_name, value in filters.items():
        lines = lines.filter(col(col_name) == value)
    return lines.orderBy(*LINE_KEY)


def _find_malformed_lines(logs: DataFrame) -> DataFrame:
    return (
        parse_log_paths(logs, "log_path")
        .filter("run_ts IS NULL")
        .select(*logs.columns)
        .distinct()
    )


def _append_to_quarantine(logs: DataFrame, path: str, run_day: date) -> None:
    """Append new malformed lines shipped since the earlier of `run_day` and the latest quarantined `shipped_at`."""
    existing = read_with_schema_of(logs, path)
    _, high_watermark = get_column_bounds(existing, "shipped_at")
    is_recent = col("shipped_at") >= least(
        timestamp_literal(high_watermark or run_day), timestamp_literal(run_day)
    )
    new_lines = _find_malformed_lines(logs.filter(is_recent)).join(
        existing.filter(is_recent), LINE_KEY, "left_anti"
    )
    new_lines.write.mode("append").parquet(path)


def task_log_filing(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    run_day: date = period.LAST_SETTLED_DAY,
) -> DataFrame:
    """Store task logs by workflow, task, run time and attempt, rewriting `run_day` to include late-arriving lines.

    Runs a full load first unless a previous run completed one. Lines with malformed paths go to
    `quarantine`. Returns line, job and byte counts for each stored attempt. Reruns share a path, so one
    attempt may have several jobs.
    """
    output_root = output_folder(spark, output_dir)
    logs = read_table(spark, tables_dir, "task_logs")
    if Folder(spark, f"{output_root}/lines").is_complete():
        _append_to_quarantine(logs, f"{output_root}/quarantine", run_day)
    else:
        write_table(_find_malformed_lines(logs), f"{output_root}/quarantine")
        write_partitioned_logs(logs, output_root)
    write_partitioned_logs(logs, output_root, run_day)
    return (
        read_stored_lines(spark, output_root)
        .groupBy("env_id", *_ATTEMPT_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("job_id").alias("n_jobs"),
            zeroifnull(F.sum(octet_length("line_text"))).alias("n_bytes"),
        )
    )


def log_password_redaction(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs to `redacted` with each environment's own connection passwords masked."""
    logs = read_table(spark, tables_dir, "task_logs")
    lines = deduplicate_lines(logs, "env_id")
    secrets = read_table(spark, tables_dir, "saved_connections").selectExpr(
        "env_id", "conn_password AS secret"
    )
    # Estimate size from the raw logs to avoid shuffling the text. Counting duplicates only makes the slices smaller.
    redacted = redact_secrets(
        lines, secrets, "line_text", LINE_KEY, "env_id", sized_by=logs
    )
    result = redacted.selectExpr(*LINE_KEY, "line_text AS redacted_text", "n_hidden")
    return write_table(result, f"{output_folder(spark, output_dir)}/redacted")


def _filter_to_latest_files(
    df: DataFrame, offset_expr: str, limits: Sequence[int], n_files: int
) -> DataFrame:
    """For each size limit, keep rows whose `offset_expr` falls in their environment's latest `n_files` files."""
    newest_first = Window.partitionBy("env_id", "limit_bytes").orderBy(desc("file_no"))
    return (
        df.withColumn(
            "limit_bytes", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .withColumn("file_no", expr(f"({offset_expr}) DIV limit_bytes"))
        .withColumn("age", dense_rank().over(newest_first))
        .filter(col("age") <= n_files)
        .drop("age")
    )


def get_rotated_lines(
    logs: DataFrame, limits: Sequence[int], keep_files: int
) -> DataFrame:
    """Return the lines in each environment's latest files, with `limit_bytes`, `file_no`, `size` and `end` offset.

    Sizes are pre-aggregated per minute, so the row count is bounded by the time range. This gives a lower bound
    on where the retained files start. Only the lines from that point on, a few files' worth, are shuffled and sorted.
    The number of tasks scales with the input size to keep the data per task bounded.
    """
    sort_cols = ["shipped_at", *LINE_KEY]
    lines = logs.selectExpr(
        "env_id",
        *sort_cols,
        "line_text",
        "coalesce(octet_length(line_text), 0) + 1L AS size",
    )
    n_tasks = estimate_partition_count(lines)
    minute_offsets = (
        lines.drop("line_text")
        .withColumn("block", expr(BLOCK_ID_EXPR))
        .repartition(n_tasks, "job_id", "block")
        .distinct()
        .groupBy("env_id", truncate_to_minute(col("shipped_at")).alias("minute"))
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "end", F.sum("size").over(Window.partitionBy("env_id").orderBy("minute"))
        )
    )
    # Each end offset starts a line, except the last, which may point to a nonexistent file. Allow one extra file.
    cutoffs = _filter_to_latest_files(
        minute_offsets, "end", limits, keep_files + 1
    ).groupBy("env_id")
    cutoffs = cutoffs.agg(
        F.min("minute").alias("since"), expr("min(end - size) AS skipped")
    )
    # Only environments that drop lines need the join. Materialize their cutoffs so Spark can tell whether to broadcast.
    recent_lines = (
        lines.join(stage(cutoffs.filter("skipped > 0")), "env_id", "left")
        .filter("env_id IS NOT NULL AND shipped_at >= coalesce(since, shipped_at)")
        .repartition(n_tasks, "env_id")
        .distinct()
    )
    end_offset = zeroifnull("skipped") + F.sum("size").over(
        Window.partitionBy("env_id").orderBy(*sort_cols)
    )
    return _filter_to_latest_files(
        recent_lines.select(*lines.columns, end_offset.alias("end")),
        "end - size",
        limits,
        keep_files,
    )


def log_rotation(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    limits: Sequence[int] = (10_000_000, 10_000),
    keep_files: int = 3,
) -> DataFrame:
    """Rotate each environment's logs by size, in `shipped_at` order, and retain the latest `keep_files` files.

    Each size limit in `limits` is applied independently. A line belongs to the file containing its first byte, so
    lines are never split. Writes the retained lines and their file numbers to `kept` and returns a per-file summary.
    """
    if not limits or min(limits) < 1:
        raise ValueError("Give at least one limit, and only positive ones.")
    retained_lines = get_rotated_lines(
        read_table(spark, tables_dir, "task_logs"), limits, keep_files
    )
    return (
        write_table(retained_lines, f"{output_folder(spark, output_dir)}/kept")
        .groupBy("limit_bytes", "env_id", "file_no")
        .agg(
            count("*").alias("n_lines"),
            F.sum("size").alias("n_bytes"),
            min_by("job_id", "end").alias("first_job_id"),
            min_by("line_no", "end").alias("first_line_no"),
        )
    )


def _get_closed_log_blocks(
    logs: DataFrame, day: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of the logs closed on `day` (all logs if None) and the archives above the size threshold.

    Each block's `closed_at` is the latest `shipped_at` of its log.
    """
    if day is not None:
        # Filter by job ID range: a log may have started days earlier, but one day's job IDs are clustered.
        logs = logs.filter(
            col("job_id").between(
                *get_column_bounds(
                    filter_date_range(logs, "shipped_at", day, day), "job_id"
                )
            )
        )
    n_blocks = expr(f"max({BLOCK_ID_EXPR}) - min({BLOCK_ID_EXPR}) + 1 AS n_blocks")
    log_stats = stage(
        logs.groupBy(*_LOG_KEY).agg(F.max("shipped_at").alias("closed_at"), n_blocks)
    )
    archive_sizes = log_stats.groupBy(expr(_ARCHIVE_NAME_EXPR)).agg(
        F.sum("n_blocks").alias("n_blocks")
    )
    large_archives = archive_sizes.filter(col("n_blocks") > _SMALL_ARCHIVE_BLOCKS)
    # Most logs have a single block, which gives `closed_at` directly. Only the few multi-block logs need a join.
    multi_block_logs = stage(log_stats.filter("n_blocks > 1").drop("n_blocks"))
    blocks = group_lines_into_blocks(logs, _LOG_KEY, ["line_text", "shipped_at"]).join(
        multi_block_logs, _LOG_KEY, "left"
    )
    closed_blocks = blocks.withColumn(
        "closed_at", coalesce("closed_at", array_max("lines.shipped_at"))
    )
    return (
        closed_blocks
        if day is None
        else filter_date_range(closed_blocks, "closed_at", day, day)
    ), large_archives


def get_current_archive_dir(spark: SparkSession, output_dir: str, day: date) -> str:
    """Return the zip directory from the latest `log_archive_export` covering `day`. The day may have no zips."""
    exports = Snapshots(spark, f"{output_dir}/zips")
    for version in reversed(exports.versions()):
        export = Folder(spark, exports.folder(version))
        if export.find(f"{_COVERAGE_MARKER}/{{all,{day}}}"):
            return f"{exports.folder(version)}/{day}"
    raise FileNotFoundError(f"{day} has not been exported to {output_dir}.")


def log_archive_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Rebuild log files from their lines and pack them into one zip per day and environment for cold storage.

    A log belongs to the day its last line was shipped. Each export writes a new version under
    `zips/VERSION/DAY/ENV_ID.zip`; `get_current_archive_dir` resolves the latest one for a day. `catalog`,
    partitioned by day, lists the zip members with the sizes and checksums obtained by reading them back.
    If `day` is given, only that day is replaced. A log that received more lines after being exported
    is returned once, under its latest day.
    """
    output_root = output_folder(spark, output_dir)
    blocks, large_archives = _get_closed_log_blocks(
        read_table(spark, tables_dir, "task_logs"), day
    )
    chunks = blocks.select(
        expr(_ARCHIVE_NAME_EXPR),
        expr("concat(job_id, '.log') AS name"),
        "job_id",
        "block",
        join_lines(col("lines.line_text")).alias("text"),
    )
    with Snapshots(spark, f"{output_root}/zips").draft() as export_dir:
        run_id = shiftright("job_id", _JOBS_PER_RUN_BITS)
        members = pack_archives(
            chunks,
            export_dir,
            "archive",
            "name",
            "text",
            ["job_id", "block"],
            run_id,
            large_archives,
        )
        catalog = digest_members(members, export_dir).selectExpr(
            "CAST(regexp_extract(archive, '/(.*)[.]zip') AS BIGINT) AS env_id",
            "CAST(substring_index(member_name, '.', 1) AS BIGINT) AS job_id",
            "CAST(substring_index(archive, '/', 1) AS DATE) AS archive_day",
            f"'{export_dir.rpartition('/')[2]}' AS version",
            "*",
        )
        # Members are read back range-partitioned by archive name, which starts with the day.
        write_daily_partitions(
            catalog, f"{output_root}/catalog", "archive_day", day, in_ranges=True
        )
        Folder(spark, f"{export_dir}/{_COVERAGE_MARKER}/{day or 'all'}").mark_complete()
    output_cols = [*_LOG_KEY, "archive_day", "member_no", "n_bytes", "content_sha256"]
    return newest(
        read_with_schema_of(catalog, f"{output_root}/catalog").select(*output_cols),
        _LOG_KEY,
        ["archive_day"],
    )
