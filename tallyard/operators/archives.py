"""Extract zip archives stored in a binary column."""

import io
import lzma
import math
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyard.operators.rows import Record, extend_schema, map_rows

# The maximum value size in a Spark or Arrow row, minus headroom for the other columns.
_MAX_MEMBER_BYTES = (1 << 31) - (1 << 26)
_READ_BYTES = 1 << 20
# Exceptions the standard library raises for truncated, corrupt, encrypted or non-zip input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_if_valid(content: bytes | None, max_bytes: float) -> zipfile.ZipFile | None:
    """Open the archive and verify every entry's checksum. Return None if it is invalid or too large."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""), metadata_encoding="utf-8")
        entries = archive.infolist()
        # If truncation removed the central directory, zipfile may find that of a nested zip instead.
        start = min(
            (entry.header_offset for entry in entries), default=archive.start_dir
        )
        if (start and content.startswith(b"PK")) or sum(
            entry.file_size for entry in entries
        ) > max_bytes:
            return None
        for entry in entries:
            with archive.open(entry) as member:
                while member.read(_READ_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive


def _read_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bytes:
    """Read a member and check its actual size, since no checksum covers the declared size."""
    with archive.open(entry) as member:
        content = member.read(_MAX_MEMBER_BYTES + 1)
    if len(content) > _MAX_MEMBER_BYTES:
        raise ValueError(
            f"The archive member {entry.orig_filename} has too many bytes for one row."
        )
    return content


def _extract_entries(content: bytes | None, max_bytes: float) -> Iterator[Record]:
    archive = _open_if_valid(content, max_bytes)
    if archive is None:
        yield {"status": "unreadable"}
        return
    files = {
        entry.orig_filename: entry
        for entry in archive.infolist()
        if not entry.orig_filename.endswith("/")
    }
    if not files:
        yield {"status": "empty"}
    for name, entry in files.items():
        if name.startswith("/") or ".." in name.split("/"):
            yield {"status": "unsafe_name", "member_name": name}
        else:
            yield {
                "status": "file",
                "member_name": name,
                "content": _read_member(archive, entry),
            }


def unpack_archives(
    df: DataFrame, content_col: str, max_bytes: float = math.inf
) -> DataFrame:
    """Explode the zip archive in `content_col` into rows of `status`, `member_name` and `content`.

    Each member produces a 'file' row, or an 'unsafe_name' row without content if its name allows path
    traversal. Duplicate names keep the last entry, and directories are skipped. An archive with no files
    produces one 'empty' row. An archive with any corruption, or an uncompressed size over `max_bytes`,
    produces only one 'unreadable' row. A task holds one member in memory at a time. A valid member that
    exceeds the row size limit (about 2 GB) fails the job.
    """

    def unpack(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            for entry in _extract_entries(row.pop(content_col), max_bytes):
                yield row | entry

    schema = extend_schema(
        df.drop(content_col), "status STRING, member_name STRING, content BINARY"
    )
    return map_rows(df, unpack, schema)
