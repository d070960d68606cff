"""Rank attempts by how anomalous their logs are for their work kind.

For each work kind, the model estimates the probability that a template appears in a log and the probability
that it repeats. An attempt's anomaly score (`surprise`) is the negative log-likelihood of its log under
this model. Rare lines, missing common lines and excessive repetition all increase the score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr

from tallyard.operators.skew import lookup, ordered_scan
from tallyard.plans.logs.templates import (
    mine_templates,
    load_templates,
    normalize_lines,
)
from tallyard.plans.runs.attempts import WORK_KIND
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

_FEATURE_KEY = ["work_kind", "template_id"]


def fit_profiles(counts: DataFrame) -> DataFrame:
    """Estimate smoothed presence and repeat probabilities for each work kind and template."""
    log_counts = counts.groupBy("work_kind").agg(
        count_distinct("job_id").alias("n_logs")
    )
    template_stats = counts.groupBy(*_FEATURE_KEY).agg(
        count("*").alias("n_holding"), F.sum("n").alias("n_lines")
    )
    return lookup(template_stats, log_counts, "work_kind").selectExpr(
        *_FEATURE_KEY,
        "(n_holding + 0.5D) / (n_logs + 1) AS p_present",
        "(n_lines - n_holding + 0.5D) / (n_lines + 1) AS p_repeat",
    )


def score_logs(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each attempt's `surprise` score in nats and the ID of the top contributing template in its log.

    Each score starts from an empty-log baseline and is adjusted for the templates present, which avoids
    generating rows for absent templates.
    """
    baselines = profiles.groupBy("work_kind").agg(
        expr("-sum(ln(1 - p_present)) AS if_empty")
    )
    cost_expr = "-ln(p_present) - (n - 1) * ln(p_repeat) - ln(1 - p_repeat)"
    attempts = (
        counts.join(profiles, _FEATURE_KEY)
        .withColumn("cost", expr(cost_expr))
        .groupBy("job_id", "work_kind")
        .agg(
            F.sum("n").alias("n_lines"),
            expr("sum(cost + ln(1 - p_present)) AS correction"),
            expr("max(struct(cost, template_id)).template_id AS template_id"),
        )
    )
    return lookup(attempts, baselines, "work_kind").selectExpr(
        "job_id",
        "work_kind",
        "n_lines",
        "round(if_empty + correction, 6) AS surprise",
        "template_id",
    )


def log_anomaly_scores(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    templates_dir: str | None = None,
) -> DataFrame:
    """Compute an anomaly score for every attempt that has a log, relative to its work kind.

    `anomaly_rank` is 1 for the most anomalous attempt of each kind. Writes `scores` and the fitted `profiles`.
    Templates are mined first unless `templates_dir` points to the output of `log_template_mining`. A line
    that matches no known template is treated as its own template, with null template text.
    """
    output_path = output_folder(spark, output_dir)
    lines = normalize_lines(read_table(spark, tables_dir, "task_logs"))
    if templates_dir:
        templates = load_templates(spark, templates_dir)
    else:
        lines = stage(lines)
        templates = stage(mine_templates(lines))
    counts = stage(
        lines.join(templates.select("shape", "template_id"), "shape", "left")
        .groupBy("job_id", coalesce("template_id", "shape").alias("template_id"))
        .agg(count("*").alias("n"))
        .join(
            read_table(spark, tables_dir, "task_runs").selectExpr("job_id", WORK_KIND),
            "job_id",
        )
    )
    template_texts = templates.select("template_id", "template").distinct()
    profiles = write_table(
        fit_profiles(counts).join(template_texts, "template_id", "left"),
        f"{output_path}/profiles",
    )

    scores = stage(score_logs(counts, profiles.drop("template"))).selectExpr(
        "*", "-surprise AS usualness", "1 AS one"
    )
    ranked = ordered_scan(
        scores, ["work_kind"], ["usualness", "job_id"], running={"anomaly_rank": "one"}
    )
    result = lookup(ranked, template_texts, "template_id").selectExpr(
        "job_id",
        "work_kind",
        "n_lines",
        "surprise",
        "template AS oddest_template",
        "anomaly_rank",
    )
    return write_table(result, f"{output_path}/scores")
