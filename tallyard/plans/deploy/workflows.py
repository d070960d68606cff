"""Jobs that sync each environment's workflow folder and discover workflow files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions.text import sha256
from tallyard.operators.reconcile import compute_mirror_changes
from tallyard.operators.text import check_markers
from tallyard.plans.deploy.files import FILE_KEY, WORKFLOW_FOLDER, filter_by_side
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table

# Substrings that every workflow definition file must contain.
WORKFLOW_MARKERS = ("DAG", "flowkit")


def compute_sync_changes(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Diff files by modification time and size only. On a mismatch, use the remote file even if it is older."""
    return compute_mirror_changes(
        remote, local, FILE_KEY, ["modified_at", "size_bytes"]
    )


def workflow_folder_sync(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror remote storage to every local workflow folder and record the changes.

    Local state comes from the `folders` snapshot, falling back to the file listing if no snapshot exists.
    Returns `changes`, with each file's action and post-sync state. A listing with null or conflicting keys
    is rejected before anything is written.
    """
    out = output_folder(spark, output_dir)
    files = read_table(spark, tables_dir, "stored_files")
    if not files.filter(
        "env_id IS NULL OR side IS NULL OR file_path IS NULL"
    ).isEmpty():
        raise ValueError(
            "The listing has files without an environment, a side or a path."
        )
    snapshots = Snapshots(spark, f"{out}/folders")
    local = snapshots.read(default=filter_by_side(files, "local", WORKFLOW_FOLDER))
    synced = stage(
        compute_sync_changes(filter_by_side(files, "remote", WORKFLOW_FOLDER), local)
    )
    # Write the change log first: if the job is interrupted, it cannot be recomputed from the new snapshot.
    digest = sha256("file_bytes").alias("content_sha256")
    changes = write_table(
        synced.select(*FILE_KEY, "action", "modified_at", "size_bytes", digest),
        f"{out}/changes",
    )
    snapshots.write(synced.filter("action != 'delete'").drop("action"))
    return changes


def workflow_file_discovery(
    spark: SparkSession, tables_dir: str, *, markers: Sequence[str] = WORKFLOW_MARKERS
) -> DataFrame:
    """Flag local Python files that contain all `markers` as candidate workflow definitions."""
    files = filter_by_side(
        read_table(spark, tables_dir, "stored_files"), "local", WORKFLOW_FOLDER
    )
    flagged = check_markers(
        files.filter(col("file_path").endswith(".py")), "file_bytes", markers, "all"
    )
    return flagged.selectExpr(*FILE_KEY, "has_marker IS TRUE AS has_marker").distinct()
