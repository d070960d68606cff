"""Streaming jobs that track each environment's plugins and packages from uploads and package reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions.packages import version_status
from tallyard.operators.archives import unpack_archives
from tallyard.operators.recency import newest
from tallyard.plans.deploy.plugins import (
    UPLOAD_ORDER,
    content_summary,
    get_installable_members,
    get_unpack_errors,
)
from tallyard.plans.environments.packages import PACKAGE_KEY, REPORT_ORDER, with_version
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import read_table, stream_table
from tallyard.streaming.runner import FILES_PER_BATCH, with_cached_batch, run_stream
from tallyard.streaming.tables import UpsertTable


def installed_plugins_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of installed files and their content, maintained by `stream_plugin_install`."""
    schema = "env_id BIGINT, member_name STRING, uploaded_at TIMESTAMP_NTZ, archive_id BIGINT, content BINARY"
    get_latest_uploads = partial(
        newest, keys=["env_id", "member_name"], order_by=UPLOAD_ORDER
    )
    return UpsertTable(spark, f"{output_dir}/plugins", schema, get_latest_uploads)


def archive_quarantine_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of unreadable archives and unsafe members quarantined by `stream_plugin_install`."""
    schema = "archive_id BIGINT, env_id BIGINT, member_name STRING, reason STRING"
    return UpsertTable(
        spark, f"{output_dir}/quarantine", schema, lambda df: df.distinct()
    )


def version_drift_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of each pinned package's latest version status, maintained by `stream_version_drift`."""
    schema = (
        "env_id BIGINT, package_name STRING, reported_at TIMESTAMP_NTZ, report_id BIGINT, "
        "expected STRING, actual STRING, status STRING"
    )
    get_latest_reports = partial(newest, keys=PACKAGE_KEY, order_by=REPORT_ORDER)
    return UpsertTable(spark, f"{output_dir}/verdicts", schema, get_latest_reports)


def stream_plugin_install(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Unpack uploaded archives and upsert their files into `plugins`. A late upload never overwrites a newer one."""
    out = output_folder(spark, output_dir)
    installed = installed_plugins_table(spark, out)
    quarantine = archive_quarantine_table(spark, out)

    def write_batch(unpacked: DataFrame, batch_id: int) -> None:
        quarantine.apply(get_unpack_errors(unpacked), batch_id)
        installed.apply(get_installable_members(unpacked), batch_id)

    archives = stream_table(spark, tables_dir, "plugin_archives", files_per_batch)
    run_stream(
        unpack_archives(archives, "archive_bytes"),
        out,
        with_cached_batch(write_batch),
        interval,
    )
    return installed.read().select(
        "env_id", "member_name", "archive_id", *content_summary("content")
    )


def stream_version_drift(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track packages whose latest reported version differs from the version pinned by their image.

    A matching report clears the drift by upserting 'ok' into `verdicts`. Deleting the row instead would let
    an older, late-arriving report reinsert the stale status.
    """
    out = output_folder(spark, output_dir)
    images = read_table(spark, tables_dir, "environments").select("env_id", "image_tag")
    pins = read_table(spark, tables_dir, "version_pins").withColumnRenamed(
        "pinned_version", "expected"
    )
    reports_with_status = (
        with_version(
            stream_table(spark, tables_dir, "package_reports", files_per_batch)
        )
        .join(images, "env_id")
        .join(pins, ["image_tag", "package_name"])
        .withColumn("status", version_status(col("expected"), col("actual")))
    )
    drift_table = version_drift_table(spark, out)
    run_stream(reports_with_status, out, drift_table.apply, interval)
    return drift_table.read().filter("status != 'ok'").drop("reported_at")
