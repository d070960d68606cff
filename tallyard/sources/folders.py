"""Directory utilities for Hadoop-compatible file systems, and shared staging for intermediate results."""

import string
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import is_local

COMPLETE_MARKER = "_COMPLETE"

_staged_in_block: ContextVar[list["_Scratch"]] = ContextVar("staged_in_block")


class Folder:
    """A Hadoop path wrapper for file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including its scheme."""
        return quote(self._path.toUri().toString(), safe=string.punctuation)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def mark_complete(self) -> None:
        """Create the marker file indicating that this directory is fully written."""
        self._files.create(self._new_path(self._path, COMPLETE_MARKER)).close()

    def is_complete(self) -> bool:
        """Return whether the completion marker exists."""
        return self._files.exists(self._new_path(self._path, COMPLETE_MARKER))


class _Scratch(Folder):
    """A randomly named temporary subdirectory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tallyard-stage-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self.path = self._path.toString()

    def remove(self) -> None:
        if self._files.delete(self._path, True):
            self._files.cancelDeleteOnExit(self._path)


class StagedSteps:
    """A context manager that tracks tables staged by this thread so multi-step jobs can delete them early.

    On exit, any remaining tables are passed to the enclosing context, if there is one.
    """

    def __enter__(self) -> "StagedSteps":
        self._made: list[_Scratch] = []
        self._token = _staged_in_block.set(self._made)
        return self

    def __exit__(self, *exc_info) -> None:
        _staged_in_block.reset(self._token)
        _staged_in_block.get([]).extend(self._made)

    def keep_newest(self) -> None:
        """Delete all but the latest table staged in this context. Deleted tables must not be read afterwards."""
        while len(self._made) > 1:
            self._made.pop(0).remove()

    def remove_all(self) -> None:
        """Delete all tables staged in this context. They must not be read afterwards."""
        while self._made:
            self._made.pop().remove()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{shared_folder(spark)}/tallyard-output-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, freezes nondeterministic values,
    and gives the optimizer accurate size statistics. The files remain until the application exits,
    unless `StagedSteps` deletes them earlier.
    """
    spark = df.sparkSession
    staging_dir = _Scratch(spark, shared_folder(spark))
    df.write.mode("append").parquet(staging_dir.path)
    _staged_in_block.get([]).append(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across multiple writes and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
