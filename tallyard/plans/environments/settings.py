"""Jobs for layered settings: precedence resolution, drift detection and masked export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, max_by, when

from tallyard.functions import uris
from tallyard.functions.secrets import MASK, mask_uri_password, is_sensitive
from tallyard.operators.reconcile import resolve_layers
from tallyard.operators.skew import lookup
from tallyard.operators.text import parse_endpoints
from tallyard.plans.environments.startup import extract_startup_settings
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import read_table

# Layers, highest precedence first. The database is selected before the startup and fixed layers are applied.
LAYERS_BEFORE_STARTUP = ("explicit", "alias", "default")
STORED_LAYERS = ("fixed", *LAYERS_BEFORE_STARTUP)
ALL_LAYERS = ("fixed", "startup", *LAYERS_BEFORE_STARTUP)

# The only executor that needs no database server, and the default host and port for all other executors.
SERVERLESS_EXECUTOR = "SequentialExecutor"
DEFAULT_DATABASE_HOST = "postgres"
DEFAULT_DATABASE_PORT = "5432"


def _resolve_settings(
    settings: DataFrame, layers: Sequence[str], empty_is_unset: bool = True
) -> DataFrame:
    key_cols = ["env_id", "setting_name"]
    resolved = resolve_layers(
        settings, key_cols, "setting_value", layers, ["setting_id"], empty_is_unset
    )
    return resolved.select(*key_cols, "setting_value", "layer")


def effective_settings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each environment's settings and write the effective values and their source layers to `settings`.

    Empty stored values are treated as unset, but a startup script can explicitly assign an empty value.
    """
    stored = read_table(spark, tables_dir, "env_settings")
    candidates = stored.filter(col("layer").isin(*STORED_LAYERS)).filter(
        "setting_value != ''"
    )
    candidates = candidates.unionByName(
        extract_startup_settings(read_table(spark, tables_dir, "environments"))
    )
    resolved = _resolve_settings(candidates, ALL_LAYERS, empty_is_unset=False)
    return write_table(resolved, f"{output_folder(spark, output_dir)}/settings")


def database_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the database host and port that each environment waits for at startup.

    Uses the connection URI if set, falling back to the separate host and port settings or their defaults.
    """
    names = ["CORE__EXECUTOR", "CORE__SQL_CONN", "POSTGRES_HOST", "POSTGRES_PORT"]
    settings = read_table(spark, tables_dir, "env_settings").filter(
        col("setting_name").isin(names)
    )
    pivoted = (
        _resolve_settings(settings, LAYERS_BEFORE_STARTUP)
        .groupBy("env_id")
        .pivot("setting_name", names)
    )
    environments = pivoted.agg(F.max("setting_value")).filter(
        col("CORE__EXECUTOR") != SERVERLESS_EXECUTOR
    )
    has_uri = isnotnull("CORE__SQL_CONN")
    fallback_port = uris.parse_port(
        coalesce("POSTGRES_PORT", lit(DEFAULT_DATABASE_PORT))
    )
    return parse_endpoints(environments, "CORE__SQL_CONN").select(
        "env_id",
        when(has_uri, "uri").otherwise("settings").alias("origin"),
        coalesce("host", "POSTGRES_HOST", lit(DEFAULT_DATABASE_HOST)).alias("host"),
        when(has_uri, col("port")).otherwise(fallback_port).alias("port"),
    )


def masked_settings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    keywords: Sequence[str] = (),
) -> DataFrame:
    """Write all settings to `export` for sharing, masking sensitive values and passwords in URIs.

    `keywords` marks additional setting names as sensitive.
    """
    is_secret = is_sensitive(col("setting_name"), keywords)
    masked_value = when(is_secret, MASK).otherwise(
        mask_uri_password(col("setting_value"))
    )
    export = (
        read_table(spark, tables_dir, "env_settings")
        .withColumn("shown_value", masked_value)
        .drop("setting_value")
    )
    return write_table(export, f"{output_folder(spark, output_dir)}/export")


def settings_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find settings that differ from the majority value among environments with the same image.

    Secrets and connection strings are excluded because they are expected to differ.
    """
    settings = read_table(spark, tables_dir, "env_settings").filter(
        ~is_sensitive(col("setting_name"), ["conn"])
    )
    images = (
        read_table(spark, tables_dir, "environments")
        .filter("image_tag IS NOT NULL")
        .select("env_id", "image_tag")
    )
    resolved = _resolve_settings(settings, STORED_LAYERS).join(images, "env_id")
    group_cols = ["image_tag", "setting_name"]
    majority_values = (
        resolved.groupBy(*group_cols, "setting_value")
        .agg(count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(
            max_by("setting_value", "n").alias("usual_value"),
            F.max("n").alias("n_usual"),
            F.sum("n").alias("n_envs"),
        )
        .filter("2 * n_usual > n_envs")
    )
    return (
        lookup(resolved, majority_values, group_cols, "inner")
        .filter("setting_value != usual_value")
        .select(
            "env_id",
            "setting_name",
            "image_tag",
            "setting_value",
            "usual_value",
            "n_usual",
            "n_envs",
        )
    )
