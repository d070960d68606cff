"""Extract failure causes, error signatures and frequent messages from task logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    regexp_replace,
    spark_partition_id,
    when,
)

from tallyard.operators.logs import parse_logs
from tallyard.plans.logs.records import (
    LINE_KEY,
    deduplicate_lines,
    parse_records_with_levels,
)
from tallyard.sources.tables import read_table

_EXCEPTION_LINE = r"\A[A-Za-z0-9_.]++(?<=Error|Exception)(?:: |\z)"
_SKETCH_GROUPS = 64


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each failed attempt with the last exception in its log, if any."""
    text = col("line_text")
    last_exception = expr("max_by(raised, line_no) FILTER (WHERE raised IS NOT NULL)")
    failed_attempts = read_table(spark, tables_dir, "task_runs").filter(
        "run_state = 'failed'"
    )
    log_summaries = (
        read_table(spark, tables_dir, "task_logs")
        .select(*LINE_KEY, when(text.rlike(_EXCEPTION_LINE), text).alias("raised"))
        .join(failed_attempts.select("job_id"), "job_id")
        .distinct()
        .groupBy("job_id")
        .agg(count("*").alias("n_lines"), last_exception.alias("raised"))
    )
    return failed_attempts.join(log_summaries, "job_id", "left").selectExpr(
        "job_id",
        "workflow_id",
        "task_name",
        "coalesce(n_lines, 0) AS n_lines",
        "substring_index(raised, ':', 1) AS exception_name",
        "CASE WHEN contains(raised, ':') THEN substr(raised, instr(raised, ':') + 2) END AS detail",
    )


def error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and first/last seen times for warnings and errors, by level and message with numbers masked."""
    logs = read_table(spark, tables_dir, "task_logs")
    records = parse_records_with_levels(logs, ["WARNING", "ERROR", "CRITICAL"])
    signature = regexp_replace("message", "[0-9]+", "#").alias("signature")
    return (
        records.select(*LINE_KEY, "env_id", "logged_at", "log_level", signature)
        .distinct()
        .groupBy("log_level", "signature")
        .agg(
            count("*").alias("n_records"),
            count_distinct("job_id").alias("n_jobs"),
            count_distinct("env_id").alias("n_envs"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def approx_frequent_messages(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find all messages that account for at least `min_share` of records, using approximate counts.

    The count error is at most `tolerance` times the total record count, and no message with a share below
    `min_share - tolerance` is returned. Tasks build fixed-size frequent-item sketches that are merged in two stages.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must be positive and smaller than min_share.")
    # A sketch of n items overcounts by at most 3.5 / n of all records. Size it to cap this at half the tolerance.
    sketch_size = math.ceil(7 / tolerance)
    share_threshold = min_share - tolerance / 2
    records = parse_logs(
        deduplicate_lines(read_table(spark, tables_dir, "task_logs")), "line_text"
    )
    return (
        records.filter("logged_at IS NOT NULL")
        .groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(message, {sketch_size}) AS sketch"),
        )
        # Combining zero sketches raises an error. Group by a constant so that empty input produces no groups.
        .groupBy(lit("all"))
        .agg(
            F.sum("n").alias("n_records"),
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))}))",
            "n_records",
        )
        .filter(col("count") >= col("n_records") * share_threshold)
        .selectExpr("item AS message", "count AS approx_count", "n_records")
    )
