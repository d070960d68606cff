"""Read and write text and Parquet datasets. All writers are idempotent: a rerun overwrites the previous output."""

import os
from collections.abc import Mapping, Sequence
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyard.operators.rows import to_struct_type
from tallyard.session import default_settings
from tallyard.sources.folders import Folder


def read_payloads(
    spark: SparkSession, path: str, whole_file: bool = False
) -> DataFrame:
    """Read a landing directory as `(source_file, payload)` rows, one per line, or one per file if `whole_file`."""
    text_df = spark.read.schema("value STRING").text(path, wholetext=whole_file)
    return text_df.selectExpr("_metadata.file_path AS source_file", "value AS payload")


def write_report(df: DataFrame, col: str, path: str) -> None:
    """Write one column as text files, one line per row."""
    df.select(col).write.mode("overwrite").text(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame, avoiding the Python worker startup caused by creating one from an empty list."""
    return spark.range(0).select(
        *[
            lit(None).cast(field.dataType).alias(field.name)
            for field in to_struct_type(schema)
        ]
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet dataset at `path` using the schema and column order of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _repartition_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    distinct: bool = False,
    n_tasks: int | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Repartition so that small output partitions get one file each and large ones are split across tasks.

    With `sort_by`, files cover non-overlapping ranges, which enables data skipping on read. Duplicate rows
    fall in the same range, so `distinct` removes them without another shuffle.
    """
    if in_ranges:
        partitioned_df = df
    elif not sort_by:
        partitioned_df = df.hint("rebalance", *partition_by)
    elif n_tasks:
        partitioned_df = df.repartitionByRange(n_tasks, *partition_by, *sort_by)
    else:
        partitioned_df = df.repartitionByRange(*partition_by, *sort_by)
    return (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*partition_by, *sort_by)


def _write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = df.write.option("partitionOverwriteMode", overwrite_mode)
    # Opening a file has a fixed cost regardless of row count, so use all cores even for a tiny table.
    with default_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        writer.parquet(path, "overwrite", list(partition_by))


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Write a partitioned table, overwriting only the partitions present in `df`."""
    _write_partitions(
        _repartition_for_write(df, partition_by, sort_by), path, partition_by, "dynamic"
    )


def write_daily_partitions(
    df: DataFrame,
    path: str,
    day_col: str,
    day: date | None = None,
    sort_by: Sequence[str] = (),
    distinct: bool = False,
    n_tasks: int | None = None,
    in_ranges: bool = False,
) -> None:
    """Overwrite a date-partitioned table, or only the partition for `day`, which may be left empty.

    A full write marks the table complete, so later runs can skip a full rebuild. `n_tasks` sets the number
    of tasks that sort by `sort_by`; if omitted, Spark chooses. For a full write, set `in_ranges` if `df` is
    already range-partitioned by day: it produces few files as is, so repartitioning is skipped.
    """
    if day is None:
        _write_partitions(
            _repartition_for_write(
                df, [day_col], sort_by, distinct, n_tasks, in_ranges
            ),
            path,
            [day_col],
            "static",
        )
        Folder(df.sparkSession, path).mark_complete()
        return
    day_df = df.filter(df[day_col] == day).drop(day_col)
    if sort_by:
        day_df = _repartition_for_write(day_df, [], sort_by, distinct, n_tasks)
    elif distinct:
        day_df = day_df.distinct()
    day_df.write.mode("overwrite").parquet(f"{path}/{day_col}={day.isoformat()}")


def _resolve_path(spark: SparkSession, path: str) -> str:
    parsed_uri = urlsplit(Folder(spark, path).uri())
    resolved_path = unquote(parsed_uri.path)
    if parsed_uri.scheme == "file":
        resolved_path = os.path.realpath(resolved_path)
    return (
        f"{parsed_uri.scheme}://{parsed_uri.hostname or ''}{resolved_path.rstrip('/')}/"
    )


def copy_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    fmt: str = "parquet",
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite `dst` with the rows at `src`, processing files in parallel, and return the copy.

    Formats without an embedded schema, such as CSV and JSON, need `schema`. A destination that equals,
    contains or is inside the source is rejected, as writing there would destroy the source.
    """
    if set(str(src)) & set("*?[{"):
        raise ValueError(
            f"The source must be one file or folder, not the pattern {src}."
        )
    src_uri = _resolve_path(spark, src)
    dst_uri = _resolve_path(spark, dst)
    if src_uri.startswith(dst_uri) or dst_uri.startswith(src_uri):
        raise ValueError(f"The destination {dst} overlaps the source {src}.")
    options = options or {}
    df = spark.read.load(str(src), fmt, schema, **options)
    df.write.save(str(dst), fmt, "overwrite", **options)
    return spark.read.load(str(dst), fmt, df.schema, **options)
