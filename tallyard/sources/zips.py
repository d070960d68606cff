"""Write DataFrames to ZIP archives and read their members back."""

import hashlib
import io
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyard.operators.rows import Record, extend_schema, map_rows
from tallyard.operators.skew import get_shuffle_partitions
from tallyard.sources.folders import Folder, stage
from tallyard.sources.objects import ObjectFolder
from tallyard.sources.zip_format import (
    Block,
    Member,
    CompressedChunk,
    compress,
    build_end_records,
    decompress_member,
    build_blocks,
    rebase_directory_entries,
    read_directory,
)

CATALOG_SCHEMA = "archive STRING, member_no BIGINT, member_name STRING, offset BIGINT, packed_bytes BIGINT, crc BIGINT"
_BLOCK_SCHEMA = "archive STRING, is_large BOOLEAN, is_directory BOOLEAN, run BIGINT, block INT, data BINARY, entry_ends ARRAY<INT>"


def _write_small_archive(
    target: ObjectFolder, archive: str, blocks: Iterator[Block]
) -> None:
    """Stream blocks to an archive as they are built, buffering only the central directory in memory."""
    with target.create(archive) as stream:
        directory, n_members = [], 0
        for block in blocks:
            directory.append(
                rebase_directory_entries(block.entries, block.entry_ends, stream.tell())
            )
            n_members += len(block.entry_ends)
            stream.write(block.body)
        directory_start = stream.tell()
        stream.writelines(directory)
        stream.write(build_end_records(n_members, directory_start, stream.tell()))


def _copy_blocks(target: ObjectFolder, archive: str, blocks: Iterator[Record]) -> None:
    """Write an archive from prebuilt blocks. All bodies must precede all directory entries in `blocks`."""
    with target.create(archive) as stream:
        block_offsets, n_members = {}, 0
        for block in blocks:
            block_key = block["run"], block["block"]
            if block["is_directory"]:
                stream.write(
                    rebase_directory_entries(
                        block["data"], block["entry_ends"], block_offsets[block_key]
                    )
                )
                n_members += len(block["entry_ends"])
            else:
                block_offsets[block_key] = stream.tell()
                stream.write(block["data"])
                directory_start = stream.tell()
        stream.write(build_end_records(n_members, directory_start, stream.tell()))


def _flag_large_archives(
    pieces: DataFrame, large_archives: DataFrame | None, by: str
) -> DataFrame:
    """Add an `is_large` flag for each chunk's archive, and collapse each small archive into a single run."""
    if large_archives is None:
        return pieces.withColumn("is_large", lit(True))
    # Materialize the names so Spark can tell whether they are small enough to broadcast.
    large_names = stage(
        large_archives.select(
            large_archives[by].alias("archive"), lit(True).alias("is_large")
        ).distinct()
    )
    flagged = pieces.join(large_names, "archive", "left").fillna({"is_large": False})
    return flagged.withColumn("run", expr("IF(is_large, run, 0)"))


def pack_archives(
    df: DataFrame,
    folder: str,
    by: str,
    name_col: str,
    content_col: str,
    order_by: Sequence[str] = (),
    run: Column | None = None,
    large_archives: DataFrame | None = None,
) -> DataFrame:
    """Write one ZIP archive to `folder` per relative file name in column `by`, and return the member catalog.

    Members are sorted by `order_by`, or by name by default. Adjacent rows with the same name are consecutive
    chunks of one member, so a member need not fit in a row. Identical input produces byte-identical files.

    Chunks are compressed before any shuffle. `run` lets multiple tasks serialize one archive's members into
    blocks; it must be a number that increases with the sort order and never splits a member. The task that
    writes the archive only copies those blocks, then atomically replaces any existing file of the same name.

    `large_archives` optionally lists, in its `by` column, the archives to build in parallel (default: all).
    Every other archive is serialized and written by a single task, which saves one shuffle of its content.
    """
    uri = Folder(df.sparkSession, folder).uri()
    n_partitions = get_shuffle_partitions(df)

    def compress_chunks(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            chunk = compress(row.pop("content"))
            yield row | chunk._asdict()

    def serialize_runs(rows: Iterator[Record]) -> Iterator[Record]:
        target = ObjectFolder(uri)
        get_chunk_fields = itemgetter(*CompressedChunk._fields)
        for (archive, is_large, run_no), run_rows in groupby(
            rows, itemgetter("archive", "is_large", "run")
        ):
            rows_by_name = groupby(run_rows, itemgetter("name"))
            members = (
                (name, (CompressedChunk(*get_chunk_fields(row)) for row in member_rows))
                for name, member_rows in rows_by_name
            )
            if not is_large:
                _write_small_archive(target, archive, build_blocks(members))
                yield {"archive": archive, "is_large": False}
                continue
            for block_no, block in enumerate(build_blocks(members)):
                block_metadata = {
                    "archive": archive,
                    "is_large": True,
                    "run": run_no,
                    "block": block_no,
                }
                yield block_metadata | {"is_directory": False, "data": block.body}
                yield block_metadata | {
                    "is_directory": True,
                    "data": block.entries,
                    "entry_ends": block.entry_ends,
                }

    def write_and_catalog(rows: Iterator[Record]) -> Iterator[Record]:
        target = ObjectFolder(uri)
        for (archive, is_large), blocks in groupby(
            rows, itemgetter("archive", "is_large")
        ):
            if is_large:
                _copy_blocks(target, archive, blocks)
            with io.BufferedReader(target.open(archive), 1 << 20) as stream:
                for member_no, member in enumerate(read_directory(stream), start=1):
                    yield {
                        "archive": archive,
                        "member_no": member_no,
                        **member._asdict(),
                    }

    sort_cols = {f"order_{i}": name for i, name in enumerate(order_by or [name_col])}
    chunks = df.select(
        *[
            df[source].alias(name)
            for name, source in {"archive": by, "name": name_col, **sort_cols}.items()
        ],
        (lit(0) if run is None else run).cast("bigint").alias("run"),
        df[content_col].cast("binary").alias("content"),
    )
    schema = extend_schema(
        chunks.drop("content"), "packed BINARY, n_bytes BIGINT, crc BIGINT"
    )
    runs = _flag_large_archives(
        map_rows(chunks, compress_chunks, schema), large_archives, by
    ).repartition(n_partitions, "archive", "run")
    blocks = map_rows(
        runs.sortWithinPartitions("archive", "run", *sort_cols),
        serialize_runs,
        _BLOCK_SCHEMA,
    )
    sorted_blocks = blocks.repartition(n_partitions, "archive").sortWithinPartitions(
        "archive", "is_directory", "run", "block"
    )
    return stage(map_rows(sorted_blocks, write_and_catalog, CATALOG_SCHEMA))


def digest_members(catalog: DataFrame, folder: str) -> DataFrame:
    """Read each member in `catalog` from its archive and add its `n_bytes` and `content_sha256`.

    Members are read by offset, so multiple tasks can read one large archive. A corrupt member fails the job.
    The catalog is range-partitioned by archive and offset, and adjacent rows of an archive share one file handle.
    """
    uri = Folder(catalog.sparkSession, folder).uri()

    def hash_members(rows: Iterator[Record]) -> Iterator[Record]:
        source = ObjectFolder(uri)
        get_member_fields = itemgetter(*Member._fields)
        for archive, archive_rows in groupby(rows, itemgetter("archive")):
            with source.open(archive) as stream:
                for row in archive_rows:
                    sha256, n_bytes = hashlib.sha256(), 0
                    for content in decompress_member(
                        stream, Member(*get_member_fields(row))
                    ):
                        sha256.update(content)
                        n_bytes += len(content)
                    yield row | {
                        "n_bytes": n_bytes,
                        "content_sha256": sha256.hexdigest(),
                    }

    # Catalog rows are small but expensive to process, so their partitions must not be coalesced.
    n_partitions = get_shuffle_partitions(catalog)
    partitioned = catalog.repartitionByRange(n_partitions, "archive", "offset")
    return map_rows(
        partitioned,
        hash_members,
        extend_schema(catalog, "n_bytes BIGINT, content_sha256 STRING"),
    )
