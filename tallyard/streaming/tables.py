"""Parquet sink tables for streaming queries. Writes are idempotent: replaying a micro-batch changes nothing."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyard.functions.times import to_utc_date, timestamp_literal
from tallyard.sources.files import empty_dataframe, overwrite_partitions
from tallyard.sources.folders import Folder
from tallyard.sources.snapshots import Snapshots

Transform = Callable[[DataFrame], DataFrame]


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: str
) -> DataFrame:
    return (
        spark.read.schema(schema).options(**options).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


class _TableSegments(NamedTuple):
    """The folders of an upsert table with their sizes: the latest snapshot, if any, and subsequent change batches."""

    merged: dict[str, int]
    changes: dict[str, int]
    last_batch: int


class UpsertTable:
    """A table that each micro-batch is upserted or aggregated into.

    `merge` reduces rows to one per key, and must give the same result however its input is batched.
    A small table is rewritten on every batch (copy-on-write). That is too costly for a large table, so batches
    are stored as `changes` (merge-on-read) and compacted once they reach half the size of the `merged` snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        small_bytes: int = 8 << 20,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._small_bytes = small_bytes
        self._merged = Snapshots(spark, f"{path}/merged")
        self._changes = Snapshots(spark, f"{path}/changes")
        self._written: _TableSegments | None = None

    def _current(self) -> _TableSegments:
        """Return the current segments. The table's single writer caches them to avoid listing every past batch."""
        if self._written:
            return self._written
        merged = self._merged.versions()[-1:]
        changes = [
            batch_id
            for batch_id in self._changes.versions()
            if batch_id > max(merged, default=-1)
        ]
        last_batch = max(merged + changes, default=-1)
        return _TableSegments(
            self._sizes(self._merged, merged),
            self._sizes(self._changes, changes),
            last_batch,
        )

    def _sizes(self, snapshots: Snapshots, batch_ids: Sequence[int]) -> dict[str, int]:
        return {
            folder: Folder(self._spark, folder).size()
            for folder in map(snapshots.folder, batch_ids)
        }

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._merge(df).to(self._schema)

    def read(self) -> DataFrame:
        """Return the table as of the last written batch."""
        merged, changes, _ = self._current()
        df = _read_folders(self._spark, self._schema, [*merged, *changes])
        return self._reduce(df) if changes else df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table, skipping it if it was already applied."""
        merged, changes, last_batch = self._current()
        if batch_id <= last_batch:
            return
        batch_df = batch_df.to(self._schema)
        if sum(merged.values()) > max(self._small_bytes, 2 * sum(changes.values())):
            self._changes.write(self._reduce(batch_df), batch_id)
            self._written = _TableSegments(
                merged, changes | self._sizes(self._changes, [batch_id]), batch_id
            )
        else:
            existing_df = _read_folders(
                batch_df.sparkSession, self._schema, [*merged, *changes]
            )
            self._merged.write(
                self._reduce(batch_df.unionByName(existing_df)), batch_id
            )
            self._written = _TableSegments(
                self._sizes(self._merged, [batch_id]), {}, batch_id
            )


class AppendOnlyTable:
    """An insert-only table, deduplicated by key and partitioned by the `day` of a time column and by `batch`.

    Batches are deduplicated against the table itself, so duplicates are dropped however late they arrive,
    without unbounded streaming state. Duplicates share a timestamp, so a batch scans only its own day
    partitions, and within those only the files whose time range overlaps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_col: str,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, day DATE, batch BIGINT")
        self._keys = list(keys)
        self._time = time_col

    def _find(self, pattern: str) -> list[str]:
        return Folder(self._spark, self._path).find(pattern)

    def _read_parts(self, partitions: Sequence[str]) -> DataFrame:
        return _read_folders(
            self._spark,
            self._schema,
            [f"{self._path}/{partition}" for partition in partitions],
            basePath=self._path,
        )

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        existing_days = set(self._find("day=*"))
        time_ranges_df = batch_df.groupBy(to_utc_date(self._time)).agg(
            F.min(self._time), F.max(self._time)
        )
        time_filters = {
            f"day={day}": col(self._time).between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
            for day, min_ts, max_ts in (
                time_ranges_df.collect() if existing_days else ()
            )
            if f"day={day}" in existing_days
        }
        if not time_filters:
            return batch_df.distinct()
        existing_df = self._read_parts(list(time_filters)).filter(
            (col("batch") < batch_id) & reduce(or_, time_filters.values())
        )
        return batch_df.distinct().join(existing_df, self._keys, "left_anti")

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._read_parts(self._find("day=*"))

    def append(
        self, batch_df: DataFrame, batch_id: int, prepare: Transform
    ) -> DataFrame:
        """Write the distinct rows whose keys are in no earlier batch, overwriting any previous attempt at this batch.

        `prepare` derives the table's columns after deduplication. Returns the rows that were written.
        """
        partition_cols = {"day": to_utc_date(self._time), "batch": lit(batch_id)}
        new_df = prepare(self._unseen(batch_df, batch_id)).withColumns(partition_cols)
        overwrite_partitions(new_df.to(self._schema), self._path, list(partition_cols))
        return self._read_parts(self._find(f"day=*/batch={batch_id}"))
