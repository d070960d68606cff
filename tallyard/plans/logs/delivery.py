"""Audit log delivery against the run history and export logs for search indexing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    when,
)

from tallyard.functions.times import seconds_between
from tallyard.plans.logs.records import BLOCK_ID_EXPR, LINE_KEY
from tallyard.sources.files import write_table
from tallyard.sources.folders import cached, output_folder, stage
from tallyard.sources.tables import read_table

END_OF_LOG_MARKER = "end_of_log"

_DOCUMENT_SCHEMA = (
    "job_id BIGINT, offset BIGINT, log_id STRING, message STRING, is_end BOOLEAN"
)
_RUN_TIME = "concat(replace(left(CAST(run_ts AS STRING), 19), ' ', 'T'), '+00:00')"


def _summarize_log_delivery(logs: DataFrame) -> DataFrame:
    """Return each job's line count, line number gaps and latest `shipped_at`. Long logs are processed in blocks."""
    blocks = logs.groupBy("job_id", expr(BLOCK_ID_EXPR).alias("block")).agg(
        sort_array(collect_set("line_no")).alias("numbers"),
        F.max("shipped_at").alias("shipped_at"),
    )
    expected = "greatest(numbers[at - 1], 0) + 1"
    gaps = f"array_compact(transform(numbers, (number, at) -> IF(at > 0 AND number > {expected}, {expected}, NULL)))"
    return (
        blocks.selectExpr(
            "job_id",
            "shipped_at",
            "numbers[0] AS first",
            "array_max(numbers) AS last",
            "size(numbers) AS n_lines",
            "size(filter(numbers, number -> number > 0)) AS n_numbered",
            f"{gaps} AS inner_gaps",
        )
        .selectExpr(
            "* EXCEPT (inner_gaps)",
            "size(inner_gaps) AS n_gaps",
            "array_min(inner_gaps) AS first_gap",
        )
        .withColumn(
            "next",
            greatest(
                lag("last").over(Window.partitionBy("job_id").orderBy("first")), lit(0)
            )
            + 1,
        )
        .withColumn("gap_before", expr("IF(first > next, next, NULL)"))
        .groupBy("job_id")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("greatest(max(last), 0) - sum(n_numbered) AS n_missing"),
            expr("sum(n_gaps) + count(gap_before) AS n_gaps"),
            expr("min(least(gap_before, first_gap)) AS first_missing"),
            expr("max(shipped_at) AS shipped_at"),
        )
    )


def log_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify attempts with missing, incomplete or late logs, and orphaned logs with no matching attempt.

    `status` is 'no_log', 'no_attempt', 'gaps' or 'ok'. Gaps are missing line numbers before the last received line,
    so missing trailing lines are not detected. `delay_seconds` is the time from `ended_at` to the latest `shipped_at`.
    """
    attempts = read_table(spark, tables_dir, "task_runs").withColumn(
        "began", isnotnull("started_at")
    )
    status_expr = """CASE
        WHEN n_lines = 0 THEN 'no_log' WHEN began IS NULL THEN 'no_attempt' WHEN n_missing > 0 THEN 'gaps' ELSE 'ok'
    END AS status"""
    count_columns = ["n_lines", "n_missing", "n_gaps"]
    return (
        _summarize_log_delivery(read_table(spark, tables_dir, "task_logs"))
        .join(attempts, "job_id", "full_outer")
        .filter("began OR n_lines > 0")
        .fillna(0, count_columns)
        .withColumn(
            "delay_seconds", seconds_between(col("ended_at"), col("shipped_at"))
        )
        .selectExpr(
            "job_id", *count_columns, "first_missing", "delay_seconds", status_expr
        )
    )


def _build_end_of_log_documents(
    known_attempts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build an end-of-log document for each finished attempt, at the offset after its last line (1 if it has none)."""
    return (
        known_attempts.filter("run_state IN ('success', 'failed')")
        .join(
            lines.groupBy("job_id").agg(F.max("line_no").alias("last")),
            "job_id",
            "left",
        )
        .withColumn("offset", expr("coalesce(last, 0) + 1L"))
        .selectExpr(
            "job_id",
            "offset",
            "log_id",
            f"'{END_OF_LOG_MARKER}' AS message",
            "true AS is_end",
        )
    )


def log_search_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each log line to `documents` as JSON for search indexing, with its log ID and offset.

    Each finished attempt gets an end-of-log document so that consumers stop waiting for more lines. Lines
    from unknown attempts or workflows are written to `quarantine`. Returns the documents read back from the output.
    """
    output_path = output_folder(spark, output_dir)
    logs, attempts = (
        read_table(spark, tables_dir, name) for name in ("task_logs", "task_runs")
    )
    workflow_names = read_table(spark, tables_dir, "workflows").select(
        "workflow_id", "workflow_name"
    )
    log_id_expr = (
        f"concat_ws('-', workflow_name, task_name, {_RUN_TIME}, attempt) AS log_id"
    )
    known_attempts = stage(
        attempts.join(workflow_names, "workflow_id").selectExpr(
            "job_id", "run_state", log_id_expr
        )
    )
    # Scan the logs once for all outputs. Keep source metadata only for the lines that will be quarantined.
    metadata = {
        name: when(isnull("log_id"), col(name))
        for name in logs.drop(*LINE_KEY, "line_text").columns
    }
    enriched_logs = logs.join(
        known_attempts.drop("run_state"), "job_id", "left"
    ).withColumns(metadata)
    with cached(enriched_logs.dropDuplicates(LINE_KEY)) as lines:
        write_table(
            lines.filter("log_id IS NULL").select(*logs.columns),
            f"{output_path}/quarantine",
        )
        documents = lines.selectExpr(
            *LINE_KEY, "log_id", "coalesce(line_text, '')", "false"
        )
        end_docs = _build_end_of_log_documents(known_attempts, lines)
        end_docs.union(documents.filter("log_id IS NOT NULL")).write.mode(
            "overwrite"
        ).json(f"{output_path}/documents")
    reader = spark.read.schema(_DOCUMENT_SCHEMA).options(
        mode="FAILFAST", maxStringLen=(1 << 31) - 1
    )
    return reader.json(f"{output_path}/documents").withColumnRenamed(
        "offset", "log_offset"
    )
