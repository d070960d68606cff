"""Jobs for installed packages: version audits, version history and transitive dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from tallyard.functions.packages import (
    canonical_name,
    extract_reported_version,
    extract_dependency_names,
)
from tallyard.operators.graphs import shortest_paths
from tallyard.operators.recency import newest
from tallyard.operators.reconcile import audit_versions
from tallyard.operators.skew import ordered_scan
from tallyard.sources.files import write_report, write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

PACKAGE_KEY = ["env_id", "package_name"]
REPORT_ORDER = ["reported_at", "report_id"]


def with_version(reports: DataFrame) -> DataFrame:
    """Replace `report_text` with an `actual` column containing the extracted version."""
    return reports.withColumn(
        "actual", extract_reported_version(col("report_text"))
    ).drop("report_text")


def audit_required_versions(
    environments: DataFrame, pins: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compare the pinned and latest reported versions of each environment's required packages."""
    required = environments.join(pins.filter("is_required"), "image_tag")
    observed = newest(with_version(reports), PACKAGE_KEY, REPORT_ORDER).drop(
        *REPORT_ORDER
    )
    return audit_versions(
        required.selectExpr(*PACKAGE_KEY, "pinned_version AS expected"),
        observed,
        PACKAGE_KEY,
    )


def version_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify that every environment has exactly the pinned version of each package its image requires.

    Writes `findings`, plus one line to `errors` for each finding that is not 'ok'. Findings never fail the job.
    """
    out = output_folder(spark, output_dir)
    tables = (
        read_table(spark, tables_dir, name)
        for name in ("environments", "version_pins", "package_reports")
    )
    findings = write_table(audit_required_versions(*tables), f"{out}/findings")
    error = format_string(
        "Validation error in environment %d: %s should be version %s (%s).",
        *PACKAGE_KEY,
        "expected",
        "status",
    )
    write_report(
        findings.filter("status != 'ok'").withColumn("error", error),
        "error",
        f"{out}/errors",
    )
    return findings


def package_version_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `history`, an SCD Type 2 table of reported versions per environment and package.

    Each validity interval ends when the next one starts; `valid_to` is null for the current interval.
    """
    reports = with_version(read_table(spark, tables_dir, "package_reports"))
    # Wrap the version in a struct to distinguish a null version from a missing previous or next report.
    deduplicated = newest(
        reports, [*PACKAGE_KEY, "reported_at"], ["report_id"]
    ).selectExpr(*PACKAGE_KEY, "reported_at", "struct(actual) AS version", "1 AS one")
    numbered = ordered_scan(
        deduplicated,
        PACKAGE_KEY,
        ["reported_at"],
        previous={"version_before": "version"},
        following={"version_after": "version", "next_report_at": "reported_at"},
        running={"position": "one"},
    )
    interval_boundaries = numbered.selectExpr(
        *PACKAGE_KEY,
        "position",
        "next_report_at",
        "version.actual",
        "CASE WHEN NOT version <=> version_before THEN struct(reported_at, position) END AS opening",
        "NOT version <=> version_after AS closes",
    ).filter("opening IS NOT NULL OR closes")
    history = (
        ordered_scan(
            interval_boundaries,
            PACKAGE_KEY,
            ["position"],
            previous={"opened": "opening"},
        )
        .filter("closes")
        .selectExpr(
            *PACKAGE_KEY,
            "coalesce(opening, opened).reported_at AS valid_from",
            "next_report_at AS valid_to",
            "actual AS installed_version",
            "position - coalesce(opening, opened).position + 1 AS n_reports",
        )
    )
    return write_table(history, f"{output_folder(spark, output_dir)}/history")


def package_dependency_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each installed package's direct and transitive dependencies, which an offline bundle must include.

    `is_reported` is false when the environment has no report for the dependency.
    """
    reports = read_table(spark, tables_dir, "package_reports").select(
        "env_id",
        canonical_name(col("package_name")).alias("source"),
        *REPORT_ORDER,
        extract_dependency_names(col("report_text")).alias("needs"),
    )
    packages = stage(
        newest(reports, ["env_id", "source"], REPORT_ORDER).drop(*REPORT_ORDER)
    )
    paths = shortest_paths(
        packages.selectExpr("env_id", "source", "explode(needs) AS target"), ["env_id"]
    )
    reported = packages.selectExpr("env_id", "source AS target", "true AS is_reported")
    return paths.join(reported, ["env_id", "target"], "left").selectExpr(
        "env_id",
        "source AS package_name",
        "target AS dependency",
        "depth",
        "is_reported IS TRUE AS is_reported",
    )
