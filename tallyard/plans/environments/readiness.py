"""Jobs that combine an environment's startup checks into an install plan and a readiness verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyard.functions.packages import canonical_name, extract_installed_version
from tallyard.operators.recency import newest
from tallyard.operators.skew import lookup
from tallyard.plans.deploy.requirements import (
    check_constraints,
    requirement_pin_conflicts,
)
from tallyard.plans.environments.packages import (
    PACKAGE_KEY,
    REPORT_ORDER,
    audit_required_versions,
)
from tallyard.plans.environments.startup import evaluate_startup_outcomes
from tallyard.sources.tables import read_table


def requirements_install_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the planned action for each `name==version` requirement without running an installer.

    The `action` is 'refuse' if the image pins a different version, 'keep' if the latest report already shows
    the requested version, 'replace' if it shows a different one, and 'install' otherwise.
    """
    reports = read_table(spark, tables_dir, "package_reports").select(
        "env_id",
        canonical_name(col("package_name")).alias("package_name"),
        *REPORT_ORDER,
        extract_installed_version(col("report_text")).alias("installed"),
    )
    action = """CASE
        WHEN status = 'conflict' THEN 'refuse'
        WHEN installed = requested THEN 'keep'
        WHEN installed IS NOT NULL THEN 'replace'
        ELSE 'install'
    END AS action"""
    latest_reports = newest(reports, PACKAGE_KEY, REPORT_ORDER)
    requirements = lookup(
        requirement_pin_conflicts(spark, tables_dir), latest_reports, PACKAGE_KEY
    )
    return requirements.selectExpr(
        "env_id", "line_no", "package_name", "requested", "installed", action
    )


def environment_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine all startup checks into one verdict per environment, for gating rollouts.

    The verdict is 'broken' if the startup script timed out, the Python version is wrong, a required package
    is not at its pinned version or a requirement conflicts with a pin. Otherwise it is 'unverified' if the
    image has no pins, 'warning' if the requirements reference no constraints file, or else 'ready'.
    """
    environments, pins, reports, files = (
        read_table(spark, tables_dir, name)
        for name in ("environments", "version_pins", "package_reports", "stored_files")
    )
    packages = audit_required_versions(environments, pins, reports).groupBy("env_id")
    requirements = requirement_pin_conflicts(spark, tables_dir).groupBy("env_id")
    envs_with_pins = environments.join(pins, "image_tag", "left_semi").selectExpr(
        "env_id", "true AS has_pins"
    )
    verdict = """CASE
        WHEN startup = 'timed_out' OR NOT python_ok OR n_wrong_packages + n_pin_conflicts > 0 THEN 'broken'
        WHEN NOT has_pins THEN 'unverified'
        WHEN constraints = 'warning' THEN 'warning'
        ELSE 'ready'
    END"""
    return (
        evaluate_startup_outcomes(environments)
        .selectExpr("env_id", "outcome AS startup", "python_ok")
        .join(
            check_constraints(environments, files).selectExpr(
                "env_id", "status AS constraints"
            ),
            "env_id",
        )
        .join(
            packages.agg(expr("count_if(status != 'ok') AS n_wrong_packages")),
            "env_id",
            "left",
        )
        .join(
            requirements.agg(expr("count_if(status = 'conflict') AS n_pin_conflicts")),
            "env_id",
            "left",
        )
        .join(envs_with_pins, "env_id", "left")
        .fillna({"n_wrong_packages": 0, "n_pin_conflicts": 0, "has_pins": False})
        .withColumn("verdict", expr(verdict))
    )
