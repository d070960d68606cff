"""Jobs that validate requirements files, compare them with version pins and bundle them for offline installs."""

import hashlib
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    spark_partition_id,
    split,
)

from tallyard.functions.packages import canonical_name
from tallyard.functions.text import decode_utf8
from tallyard.operators.reconcile import upsert, resolve_layers
from tallyard.operators.rows import Record, map_rows
from tallyard.operators.skew import lookup, get_shuffle_partitions
from tallyard.operators.text import check_markers
from tallyard.plans.deploy.files import (
    FILE_KEY,
    PLUGIN_FOLDER,
    REQUIREMENTS_PATH,
    filter_by_side,
    remote_requirements,
)
from tallyard.sources.files import write_report, write_table
from tallyard.sources.folders import Folder, output_folder
from tallyard.sources.objects import ObjectFolder, write_files
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table
from tallyard.sources.zips import pack_archives

# Short and long forms of the pip option that specifies a constraints file.
CONSTRAINT_MARKERS = ("-c ", "--constraint ")

_EXACT_REQUIREMENT = (
    r"(?s)\A([A-Za-z0-9][A-Za-z0-9._-]*+)(?:\[.*\])?==([A-Za-z0-9.]++)\z"
)


def get_effective_requirements(files: DataFrame) -> DataFrame:
    """Return each environment's readable requirements file and its `origin`, preferring remote over local."""
    candidates = files.filter(f"file_path = '{REQUIREMENTS_PATH}'").selectExpr(
        "env_id", "side AS layer", "file_bytes"
    )
    resolved = resolve_layers(
        candidates, ["env_id"], "file_bytes", ["remote", "local"], empty_is_unset=False
    )
    return resolved.withColumnRenamed("layer", "origin")


def check_constraints(environments: DataFrame, files: DataFrame) -> DataFrame:
    """Mark each environment 'ok' if its requirements reference a constraints file, 'warning' if not, or 'no_file'."""
    flagged = check_markers(
        get_effective_requirements(files), "file_bytes", CONSTRAINT_MARKERS
    ).drop("file_bytes")
    status = "CASE has_marker WHEN true THEN 'ok' WHEN false THEN 'warning' ELSE 'no_file' END AS status"
    return (
        environments.select("env_id")
        .join(flagged, "env_id", "left")
        .selectExpr("*", status)
    )


def requirements_check(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each environment's requirements file and warn if it does not reference a constraints file.

    Without constraints, an install may change package versions that the image depends on. Remote
    requirements files are upserted into the local listing and written as a new `files` snapshot; all other
    local rows are copied unchanged. Also writes `findings`, and one line per warning to `warnings`.
    """
    out = output_folder(spark, output_dir)
    files = read_table(spark, tables_dir, "stored_files")
    local = filter_by_side(files, "local")
    is_requirements = col("file_path") == REQUIREMENTS_PATH
    merged = upsert(
        local.filter(is_requirements), remote_requirements(files), FILE_KEY
    ).drop("action")
    Snapshots(spark, f"{out}/files").write(
        merged.unionByName(local.filter(~is_requirements))
    )

    findings = write_table(
        check_constraints(read_table(spark, tables_dir, "environments"), files),
        f"{out}/findings",
    )
    warning = format_string(
        "Environment %d: the %s requirements file names no constraints.",
        "env_id",
        "origin",
    )
    write_report(
        findings.filter("status = 'warning'").withColumn("warning", warning),
        "warning",
        f"{out}/warnings",
    )
    return findings


def _inspect_bundles(archives: DataFrame, folder: str) -> DataFrame:
    """Read back each `archive` and return its member count, member names and content SHA-256."""
    uri = Folder(archives.sparkSession, folder).uri()

    def summarize_archives(rows: Iterator[Record]) -> Iterator[Record]:
        source = ObjectFolder(uri)
        for row in rows:
            with source.open(row["archive"]) as stream, zipfile.ZipFile(
                stream
            ) as bundle:
                names, digest = bundle.namelist(), hashlib.sha256()
                for name in names:
                    with bundle.open(name) as member:
                        while chunk := member.read(1 << 20):
                            digest.update(chunk)
            yield row | {
                "n_members": len(names),
                "member_names": "/".join(names),
                "content_sha256": digest.hexdigest(),
            }

    return map_rows(
        archives,
        summarize_archives,
        "archive STRING, n_members BIGINT, member_names STRING, content_sha256 STRING",
    )


def requirements_bundle(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    plugins_home: str = "/opt/app/plugins",
) -> DataFrame:
    """Build an offline install bundle for every environment that has a requirements file.

    Each run writes a new `bundles` snapshot with one folder per environment. The folder contains
    `plugins.zip`, with the plugin folder's non-hidden top-level files (omitted if there are none), and
    `requirements.txt`, which restricts pip to `plugins_home`. The snapshot's `catalog` table records the
    contents of each zip as read back after writing.
    """
    files = read_table(spark, tables_dir, "stored_files")
    offline_text = concat(
        lit(f"--find-links {plugins_home}\n--no-index\n"),
        decode_utf8(col("file_bytes")),
    )
    bundles = get_effective_requirements(files).select(
        "env_id",
        format_string("%d/plugins.zip", "env_id").alias("archive"),
        format_string("%d/requirements.txt", "env_id").alias("text_file"),
        concat(rtrim(offline_text, lit("\n")), lit("\n")).alias("packaged_text"),
    )
    members = (
        filter_by_side(files, "local", PLUGIN_FOLDER)
        .selectExpr(
            "env_id",
            f"substr(file_path, {len(PLUGIN_FOLDER) + 1}) AS name",
            "file_bytes",
        )
        .filter(isnotnull("file_bytes") & col("name").rlike(r"\A[^./][^/]*\z"))
        .distinct()
        .transform(lookup, bundles.select("env_id", "archive"), "env_id", "inner")
        .repartitionByRange(get_shuffle_partitions(files), "archive", "name")
    )
    with Snapshots(
        spark, f"{output_folder(spark, output_dir)}/bundles"
    ).draft() as folder:
        # Use one run per range partition so large bundles are packed in parallel, even with skewed member names.
        packed = pack_archives(
            members, folder, "archive", "name", "file_bytes", run=spark_partition_id()
        )
        write_files(bundles, folder, "text_file", "packaged_text")
        summaries = _inspect_bundles(
            packed.filter("member_no = 1").select("archive"), folder
        )
        catalog = bundles.join(summaries, "archive", "left").selectExpr(
            "env_id",
            "coalesce(n_members, 0) AS n_members",
            "member_names",
            "content_sha256",
            "packaged_text",
        )
        return write_table(catalog, f"{folder}/catalog")


def requirement_pin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each `name==version` requirement with the version pinned by the environment's image."""
    files = get_effective_requirements(read_table(spark, tables_dir, "stored_files"))
    images = read_table(spark, tables_dir, "environments").select("env_id", "image_tag")
    pins = read_table(spark, tables_dir, "version_pins").withColumnRenamed(
        "pinned_version", "pinned"
    )
    status = "CASE WHEN pinned IS NULL THEN 'unpinned' WHEN pinned = requested THEN 'ok' ELSE 'conflict' END AS status"
    return (
        files.select(
            "env_id",
            posexplode(split(decode_utf8(col("file_bytes")), "\n")).alias(
                "pos", "line"
            ),
        )
        .withColumn("line", regexp_replace("line", r"(?s)[#;].*|[ \t\r]++", ""))
        .filter(col("line").rlike(_EXACT_REQUIREMENT))
        .withColumns(
            {
                "package_name": canonical_name(
                    regexp_extract("line", _EXACT_REQUIREMENT, 1)
                ),
                "requested": regexp_extract("line", _EXACT_REQUIREMENT, 2),
            }
        )
        .join(images, "env_id", "left")
        .join(pins, ["image_tag", "package_name"], "left")
        .selectExpr(
            "env_id",
            "pos + 1 AS line_no",
            "package_name",
            "requested",
            "pinned",
            status,
        )
    )
