"""Jobs that extract, diff and install uploaded plugin archives."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tallyard.functions.text import sha256
from tallyard.operators.archives import unpack_archives
from tallyard.operators.recency import newest
from tallyard.operators.reconcile import compute_mirror_changes, upsert
from tallyard.operators.skew import lookup, ordered_scan
from tallyard.plans.deploy.files import FILE_KEY, PLUGIN_FOLDER, filter_by_side
from tallyard.sources.files import write_table
from tallyard.sources.folders import cached, output_folder, stage
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table

UPLOAD_ORDER = ["uploaded_at", "archive_id"]
INSTALLED_PATH = f"concat('{PLUGIN_FOLDER}', member_name) AS file_path"


def get_installable_members(unpacked: DataFrame) -> DataFrame:
    """Return the archive members that can be installed."""
    return unpacked.filter("status = 'file'").drop("status")


def get_unpack_errors(unpacked: DataFrame) -> DataFrame:
    """Return the rows to quarantine: unreadable archives and members with unsafe names (path traversal)."""
    errors = unpacked.filter("status IN ('unreadable', 'unsafe_name')")
    return errors.selectExpr("archive_id", "env_id", "member_name", "status AS reason")


def content_summary(col: str) -> list[Column]:
    """Return the byte length and SHA-256 columns that replace raw file content in job results."""
    return [
        octet_length(col).cast("bigint").alias("n_bytes"),
        sha256(col).alias("content_sha256"),
    ]


def _unpack_uploads(
    spark: SparkSession, tables_dir: str, max_bytes: float = math.inf
) -> DataFrame:
    return unpack_archives(
        read_table(spark, tables_dir, "plugin_archives"), "archive_bytes", max_bytes
    )


def archive_members(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    max_bytes: int = 1 << 30,
) -> DataFrame:
    """Extract every uploaded zip to `members`, one row per file, and write errors to `quarantine`.

    An archive that would expand beyond `max_bytes` is treated as a zip bomb and quarantined as unreadable.
    """
    out = output_folder(spark, output_dir)
    with cached(_unpack_uploads(spark, tables_dir, max_bytes)) as unpacked:
        write_table(get_unpack_errors(unpacked), f"{out}/quarantine")
        members = write_table(get_installable_members(unpacked), f"{out}/members")
    return members.select(
        "archive_id", "member_name", "env_id", *content_summary("content")
    )


def plugin_install(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the files from each environment's uploads into its plugin folder. Nothing is deleted.

    Later uploads overwrite files of the same name, so archives are extracted in parallel and deduplicated
    to the latest member per path. Writes a new `plugins` snapshot; `archive_id` is null for files that no
    upload has written.
    """
    out = output_folder(spark, output_dir)
    snapshots = Snapshots(spark, f"{out}/plugins")
    local = filter_by_side(
        read_table(spark, tables_dir, "stored_files"), "local", PLUGIN_FOLDER
    )
    existing = snapshots.read(
        default=local.selectExpr(
            *FILE_KEY, "CAST(NULL AS BIGINT) AS archive_id", "file_bytes"
        )
    )
    with cached(_unpack_uploads(spark, tables_dir)) as unpacked:
        write_table(get_unpack_errors(unpacked), f"{out}/quarantine")
        members = get_installable_members(unpacked).selectExpr(
            "env_id", INSTALLED_PATH, *UPLOAD_ORDER, "content AS file_bytes"
        )
        merged = snapshots.write(
            upsert(existing, newest(members, FILE_KEY, UPLOAD_ORDER), FILE_KEY).drop(
                "action"
            )
        )
    return merged.select(*FILE_KEY, "archive_id", *content_summary("file_bytes"))


def plugin_upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files each readable upload added, changed or removed relative to its environment's previous one."""
    unpacked = _unpack_uploads(spark, tables_dir)
    digests = stage(
        unpacked.filter("status != 'unreadable'").withColumn(
            "content", sha256("content")
        )
    )
    uploads = ordered_scan(
        digests.select("env_id", *UPLOAD_ORDER).distinct(),
        ["env_id"],
        UPLOAD_ORDER,
        previous={"previous_archive_id": "archive_id"},
    )
    uploads = stage(uploads.drop("uploaded_at"))
    current = get_installable_members(digests).select(
        "archive_id", "member_name", "content"
    )
    previous = current.withColumnRenamed("archive_id", "previous_archive_id").join(
        uploads, "previous_archive_id"
    )
    changes = compute_mirror_changes(
        current,
        previous.select(*current.columns),
        ["archive_id", "member_name"],
        ["content"],
    )
    return lookup(changes.filter("action != 'keep'"), uploads, "archive_id").select(
        "archive_id", "member_name", "env_id", "previous_archive_id", "action"
    )
