"""Versioned table snapshots with atomic commits, so readers never see a partial write."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import write_table
from tallyard.sources.folders import COMPLETE_MARKER, Folder


class Snapshots:
    """A table stored as versioned directories under one path. The latest committed version is current.

    A new version is written alongside the current one, then committed with a completion marker. A job can
    therefore read the version it replaces, and an interrupted job leaves that version current. Older
    versions remain until the storage retention policy expires them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, version: int) -> str:
        """Return the directory path for `version`."""
        return f"{self.path}/v{version:010d}"

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = Folder(self.spark, self.path).find(f"v[0-9]*/{COMPLETE_MARKER}")
        return sorted(int(marker.partition("/")[0][1:]) for marker in markers)

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the current version, falling back to `default` if none has been committed."""
        versions = self.versions()
        if versions:
            return self.spark.read.parquet(self.folder(versions[-1]))
        if default is None:
            raise FileNotFoundError(f"{self.path} holds no complete snapshot.")
        return default

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[str]:
        """Yield the directory for `version` (the next version by default) and commit it if the block succeeds."""
        if version is None:
            existing_dirs = Folder(self.spark, self.path).find("v[0-9]*")
            version = max((int(name[1:]) for name in existing_dirs), default=0) + 1
        yield self.folder(version)
        Folder(self.spark, self.folder(version)).mark_complete()

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version` (the next version by default) and read it back."""
        with self.draft(version) as version_dir:
            return write_table(df, version_dir)
