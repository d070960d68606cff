from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.plans.orders import scan_landing_folders
from tallyard.sources.files import (
    copy_dataset,
    write_daily_partitions,
    overwrite_partitions,
)
from tallyard.sources.folders import Folder, StagedSteps, shared_folder, stage
from tallyard.sources.objects import write_files
from tallyard.sources.snapshots import Snapshots
from tests.support import make_df, collect_rows, read_parquet_rows

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
DAYS_SCHEMA = "n INT, day DATE"


def test_landing_folders_are_read_by_line_or_by_file(spark, tmp_path):
    for name, content in {
        "lines/a.json": b" {}\n\n {}\n",
        "files/b.json": b"{\r\n}\n",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    rows = collect_rows(
        scan_landing_folders(spark, str(tmp_path / "lines"), str(tmp_path / "files"))
    )
    assert [(layout, Path(source).name, text) for layout, source, text in rows] == [
        ("file", "b.json", "{\r\n}\n"),
        ("line", "a.json", ""),
        ("line", "a.json", " {}"),
        ("line", "a.json", " {}"),
    ]


def test_rerun_overwrites_only_affected_partitions(spark, out):
    overwrite_partitions(
        make_df(spark, DAYS_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), out, ["day"]
    )
    overwrite_partitions(make_df(spark, DAYS_SCHEMA, [(3, TUESDAY)]), out, ["day"])
    assert read_parquet_rows(spark, out) == [(1, MONDAY), (3, TUESDAY)]


def test_rerun_clears_daily_partition_with_no_rows(spark, out):
    write_daily_partitions(
        make_df(spark, DAYS_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), out, "day"
    )
    write_daily_partitions(
        make_df(spark, DAYS_SCHEMA, [(9, MONDAY)]), out, "day", TUESDAY
    )
    assert read_parquet_rows(spark, out) == [(1, MONDAY)]


def test_sorted_partition_files_have_non_overlapping_ranges(spark, out, many_tasks):
    write_daily_partitions(
        spark.range(900).repartition(3).withColumn("day", lit(MONDAY)),
        out,
        "day",
        sort_by=["id"],
    )
    file_ranges_df = (
        spark.read.parquet(out)
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .drop("file_path")
    )
    bounds = [bound for id_range in collect_rows(file_ranges_df) for bound in id_range]
    assert len(bounds) == 18 and bounds == sorted(bounds)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_copy_overwrites_destination(spark, tmp_path, out, fmt):
    schema = "n INT, text STRING"
    data = [(1, None), (1, ""), (2, " é\0\r"), (2, " é\0\r")]
    make_df(spark, schema, data).write.save(str(tmp_path / "out-source"), fmt)
    make_df(spark, schema, [(9, "earlier")]).write.save(out, fmt)
    assert (
        collect_rows(
            copy_dataset(spark, str(tmp_path / "out-source"), out, fmt, schema)
        )
        == data
    )


@pytest.mark.parametrize(
    "destination",
    ["{}/data", "file://{}/data/", "{}/data/inner", "{}", "{}/x/../data", "{}/link"],
)
def test_copy_rejects_destination_overlapping_source(spark, tmp_path, destination):
    (tmp_path / "data").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "data")
    with pytest.raises(ValueError, match="overlaps"):
        copy_dataset(spark, str(tmp_path / "data"), destination.format(tmp_path))


def test_uncommitted_snapshot_is_ignored(spark, out):
    snapshots = Snapshots(spark, out)
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.write(spark.range(2))
    spark.range(99).write.parquet(snapshots.folder(2))
    assert collect_rows(snapshots.read()) == [(0,), (1,)]
    snapshots.write(snapshots.read().select(col("id") + 10))
    assert collect_rows(snapshots.read()) == [(10,), (11,)]


def test_write_files_preserves_content_and_rejects_path_traversal(spark, tmp_path):
    folder = tmp_path / "a b%20é"
    for text in ("earlier", "é\r\n"):
        write_files(
            make_df(spark, "name STRING, text STRING", [("x/y.gz", text)]),
            str(folder),
            "name",
            "text",
        )
    assert {file.name: file.read_bytes() for file in (folder / "x").iterdir()} == {
        "y.gz": "é\r\n".encode()
    }
    with pytest.raises(PySparkException, match="leaves its folder"):
        write_files(
            make_df(spark, "name STRING, text STRING", [("../y", "")]),
            str(folder),
            "name",
            "text",
        )


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_path = Folder(spark, shared_folder(spark)).uri().removeprefix("file:")
    assert all(shared_path in path for path in stage(spark.range(1)).inputFiles())


def is_stored(table):
    return all(
        Path(path.removeprefix("file://")).exists() for path in table.inputFiles()
    )


def test_staging_cleanup_removes_only_earlier_steps_in_its_scope(spark):
    existing_df = stage(spark.range(1))
    with StagedSteps() as outer:
        first_df = stage(existing_df)
        with StagedSteps() as inner:
            second_df = stage(first_df)
            third_df = stage(second_df)
            inner.keep_newest()
        assert list(map(is_stored, [existing_df, first_df, second_df, third_df])) == [
            True,
            True,
            False,
            True,
        ]
        last_df = stage(third_df)
        outer.keep_newest()
    assert list(map(is_stored, [existing_df, first_df, third_df])) == [
        True,
        False,
        False,
    ]
    assert collect_rows(last_df) == [(0,)]


def test_staging_cleanup_preserves_data_staged_by_other_threads(spark):
    with StagedSteps() as steps, ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(stage, spark.range(1)).result()
        stage(spark.range(1))
        steps.keep_newest()
    assert collect_rows(other_thread_df) == [(0,)]


def test_failed_step_does_not_replace_last_successful_step(spark):
    with StagedSteps() as steps:
        staged_df = stage(spark.range(1))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            stage(staged_df.selectExpr("1 DIV id AS id"))
        steps.keep_newest()
    assert collect_rows(staged_df) == [(0,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
