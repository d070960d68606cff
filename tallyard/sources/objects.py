"""List, read and write raw files on the executors, preserving exact names and contents.

Spark's writers control file names and formats, and its readers skip files that are empty or whose name
starts with a dot or an underscore, such as `__init__.py`. This module uses Arrow's file systems instead,
which support local and mounted directories, HDFS and object stores.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.rows import Record, extend_schema, map_rows
from tallyard.operators.skew import get_shuffle_partitions
from tallyard.sources.folders import Folder

_LISTING_SCHEMA = (
    "name STRING, is_folder BOOLEAN, modified_at TIMESTAMP_NTZ, size_bytes BIGINT"
)


class ObjectFolder:
    """Executor-side access to a directory, given its URI from `Folder.uri`."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def _locate(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"The file name {name!r} leaves its folder.")
        return posixpath.join(self._root, name)

    def children(self, name: str) -> list[FileInfo]:
        """List the direct children of subdirectory `name`, or of this directory if `name` is empty."""
        return self._files.get_file_info(FileSelector(self._locate(name)))

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._files.open_input_file(self._locate(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is moved to `name` on success.

        Each attempt writes to a unique hidden file, so failed or concurrent task attempts never leave
        a partially written file at the destination.
        """
        path = self._locate(name)
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f".draft-{uuid.uuid4().hex}")
        self._files.create_dir(parent)
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self._files.move(temp_path, path)


def _list_entries(
    source: ObjectFolder, folder: str, recursive: bool
) -> Iterator[Record]:
    for child in source.children(folder):
        name = posixpath.join(folder, child.base_name)
        if child.is_file:
            yield {
                "name": name,
                "modified_at": child.mtime_ns // 1000,
                "size_bytes": child.size,
            }
        elif child.type == FileType.Directory:
            yield from (
                _list_entries(source, name, recursive)
                if recursive
                else [{"name": name, "is_folder": True}]
            )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in `folder` with their relative `name`, `modified_at` and `size_bytes`.

    A single task lists the top level, then the subdirectories are listed in parallel.
    """
    uri = Folder(spark, folder).uri()

    def expand_directories(rows: Iterator[Record]) -> Iterator[Record]:
        source = ObjectFolder(uri)
        for row in rows:
            yield from (
                _list_entries(source, row["name"], recursive=True)
                if row["is_folder"]
                else [row]
            )

    top_level_df = map_rows(
        spark.range(1, numPartitions=1),
        lambda _: _list_entries(ObjectFolder(uri), "", False),
        _LISTING_SCHEMA,
    )
    return map_rows(
        top_level_df.repartition(get_shuffle_partitions(top_level_df), "name"),
        expand_directories,
        _LISTING_SCHEMA,
    ).drop("is_folder")


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add `file_bytes` to the output of `list_files`, repartitioning to avoid skew from large subdirectories."""
    uri = Folder(listing.sparkSession, folder).uri()

    def read_partition(rows: Iterator[Record]) -> Iterator[Record]:
        source = ObjectFolder(uri)
        for row in rows:
            with source.open(row["name"]) as stream:
                yield row | {"file_bytes": stream.read()}

    repartitioned_df = listing.repartition(get_shuffle_partitions(listing), "name")
    return map_rows(
        repartitioned_df, read_partition, extend_schema(listing, "file_bytes BINARY")
    )


def write_files(df: DataFrame, folder: str, name_col: str, content_col: str) -> None:
    """Write each row's binary or text content to a separate file at its relative path under `folder`."""
    uri = Folder(df.sparkSession, folder).uri()

    def write_partition(rows: Iterator[Record]) -> list[Record]:
        target = ObjectFolder(uri)
        for row in rows:
            with target.create(row["name"]) as stream:
                stream.write(row["content"])
        return []

    files_df = df.select(
        df[name_col].alias("name"), df[content_col].cast("binary").alias("content")
    )
    # Creating a file has a fixed cost, so keep parallelism high even for small data volumes.
    files_df = files_df.repartition(get_shuffle_partitions(df), "name")
    map_rows(files_df, write_partition, "name STRING").write.format("noop").mode(
        "append"
    ).save()
