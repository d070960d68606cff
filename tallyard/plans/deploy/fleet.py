"""Sync every environment's files, as each environment does on startup."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tallyard.functions.text import sha256
from tallyard.operators.archives import unpack_archives
from tallyard.operators.recency import newest
from tallyard.operators.reconcile import upsert
from tallyard.plans.deploy.files import (
    FILE_KEY,
    WORKFLOW_FOLDER,
    filter_by_side,
    remote_requirements,
)
from tallyard.plans.deploy.plugins import (
    INSTALLED_PATH,
    UPLOAD_ORDER,
    content_summary,
    get_installable_members,
    get_unpack_errors,
)
from tallyard.plans.deploy.workflows import compute_sync_changes
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.objects import list_files, read_files
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table


def _get_latest_uploads(archives: DataFrame) -> DataFrame:
    """Return each environment's latest upload. Uses only IDs and timestamps to avoid sorting the zip bytes."""
    latest = newest(archives.select("env_id", *UPLOAD_ORDER), ["env_id"], UPLOAD_ORDER)
    return archives.join(latest, "archive_id", "left_semi")


def _extract_plugin_files(archives: DataFrame, quarantine_dir: str) -> DataFrame:
    unpacked = stage(unpack_archives(archives, "archive_bytes"))
    write_table(get_unpack_errors(unpacked), quarantine_dir)
    return get_installable_members(unpacked).selectExpr(
        "env_id",
        INSTALLED_PATH,
        "uploaded_at AS modified_at",
        "CAST(octet_length(content) AS BIGINT) AS size_bytes",
        "content AS file_bytes",
        "'archive' AS origin",
    )


def _plan_deployment(
    listing: DataFrame,
    plugin_files: DataFrame | None,
    workflows: bool,
    requirements: bool,
) -> DataFrame:
    """Return every file that exists locally before or after deployment, with its `action` and content `origin`."""
    listing = listing.withColumn("origin", col("side"))
    local = filter_by_side(listing, "local")
    is_mirrored = col("file_path").startswith(WORKFLOW_FOLDER) & workflows
    incoming = remote_requirements(listing).filter(lit(requirements))
    if plugin_files is not None:
        incoming = incoming.unionByName(plugin_files)
    sync_changes = compute_sync_changes(
        filter_by_side(listing, "remote").filter(is_mirrored), local.filter(is_mirrored)
    )
    return upsert(local.filter(~is_mirrored), incoming, FILE_KEY).unionByName(
        sync_changes
    )


def environment_deploy(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    plugins: bool = True,
    workflows: bool = True,
    requirements: bool = True,
) -> DataFrame:
    """Unpack the latest plugins, mirror the workflow folder and fetch the requirements file for every environment.

    Each step can be disabled. The resulting files are written to a new `files` snapshot, each with the
    `origin` of its content: 'local', 'remote' or 'archive'. If the latest upload is unreadable, there is
    no fallback to an older one.
    """
    output_path = output_folder(spark, output_dir)
    plugin_files = None
    if plugins:
        archives = _get_latest_uploads(read_table(spark, tables_dir, "plugin_archives"))
        plugin_files = _extract_plugin_files(archives, f"{output_path}/quarantine")
    deployment = _plan_deployment(
        read_table(spark, tables_dir, "stored_files"),
        plugin_files,
        workflows,
        requirements,
    )
    snapshot = Snapshots(spark, f"{output_path}/files").write(
        deployment.filter("action != 'delete'").drop("action")
    )
    return snapshot.select(
        *FILE_KEY, "origin", sha256("file_bytes").alias("content_sha256")
    )


def _read_environment_files(
    spark: SparkSession, folder: str, suffix_pattern: str
) -> DataFrame:
    """Read files whose name is an `env_id` followed by `suffix_pattern`, which captures the `file_path`."""
    pattern = rf"(?s)\A(-?[0-9]++){suffix_pattern}\z"
    files = read_files(
        list_files(spark, folder).filter(col("name").rlike(pattern)), folder
    )
    env_id, file_path = (regexp_extract("name", pattern, group) for group in (1, 2))
    return files.withColumns(
        {"env_id": env_id.cast("long"), "file_path": file_path}
    ).drop("name")


def deploy_folders(
    spark: SparkSession,
    remote_dir: str,
    local_dir: str,
    zips_dir: str,
    output_dir: str | None = None,
    *,
    unescape: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Deploy from the file system: the folders `remote_dir/ENV_ID` and `local_dir/ENV_ID`, and `zips_dir/ENV_ID.zip`.

    Applies the same changes as `environment_deploy`, using file modification times and sizes. The three
    sources are not modified; the resulting files are written to a new `files` snapshot. Returns `changes`:
    each file's action and its content length and digest after deployment. If paths are escaped on disk,
    pass `unescape` to decode them.
    """
    output_path = output_folder(spark, output_dir)
    remote, local = (
        _read_environment_files(spark, folder, "/(.+)").withColumn("side", lit(side))
        for side, folder in (("remote", remote_dir), ("local", local_dir))
    )
    listing = remote.unionByName(local)
    listing = stage(
        listing.withColumn("file_path", unescape(col("file_path")))
        if unescape
        else listing
    )
    archives = _read_environment_files(spark, zips_dir, r"(\.zip)").selectExpr(
        "CAST(NULL AS BIGINT) AS archive_id",
        "env_id",
        "modified_at AS uploaded_at",
        "file_bytes AS archive_bytes",
    )
    plugin_files = _extract_plugin_files(archives, f"{output_path}/quarantine")
    deployment = stage(
        _plan_deployment(listing, plugin_files, workflows=True, requirements=True)
    )
    changes = write_table(
        deployment.select(*FILE_KEY, "action", *content_summary("file_bytes")),
        f"{output_path}/changes",
    )
    Snapshots(spark, f"{output_path}/files").write(
        deployment.filter("action != 'delete'").drop("action")
    )
    return changes
