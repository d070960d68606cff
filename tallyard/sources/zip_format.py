"""Low-level ZIP records for assembling an archive from chunks compressed by other tasks.

The standard library's writer only accepts uncompressed data, which would force a single task to
compress the whole archive. Record layouts follow the public ZIP specification, with ZIP64 extensions.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

_LOCAL_HEADER = "<4s5H3L2H"
_DIRECTORY_ENTRY = "<4s6H3L5H2L"
_ZIP64_EXTRA_FIELD = "<2H2Qq"
# The ZIP64 end of central directory (EOCD) record, its locator and the standard EOCD record.
_END_RECORDS = "<4sQ2H2L4Q 4sLQL 4s4H2LH"

# Header fields shared by all members: data descriptor and UTF-8 flags, deflate, and 1980-01-01 00:00.
_FLAGS_METHOD_TIME_DATE = (0x0808, 8, 0, 0x21)
_VERSION = 20
_WIDE_VERSION = 45
_MADE_ON_UNIX = 3 << 8
_REGULAR_FILE_ATTRS = 0o100644 << 16
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_RAW_DEFLATE = -15
_MAX_16, _MAX_32 = 0xFFFF, 0xFFFFFFFF
_READ_BYTES = 1 << 16


class CompressedChunk(NamedTuple):
    """A chunk of a member's content, compressed so that chunks can be concatenated."""

    packed: bytes
    n_bytes: int
    crc: int


class Block(NamedTuple):
    """A contiguous section of an archive, with the directory entries of the members that end in it.

    Each entry ends with its member's offset, which is relative to the block's start until rebased.
    """

    body: bytes
    entries: bytes
    entry_ends: list[int]


class Member(NamedTuple):
    """The location and checksum of an archive member."""

    member_name: str
    offset: int
    packed_bytes: int
    crc: int


def compress(content: bytes) -> CompressedChunk:
    """Compress one chunk of a member independently of the other chunks."""
    compressor = zlib.compressobj(wbits=_RAW_DEFLATE)
    return CompressedChunk(
        compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH),
        len(content),
        zlib.crc32(content),
    )


def _extend_crc(crc: int, chunk: CompressedChunk) -> int:
    """Return the CRC after appending `chunk`. A CRC is linear, so zeros can substitute for the content."""
    zeros = bytes(chunk.n_bytes if crc else 0)
    return zlib.crc32(zeros, crc ^ _MAX_32) ^ _MAX_32 ^ chunk.crc


def build_blocks(
    members: Iterable[tuple[str, Iterable[CompressedChunk]]], block_bytes: int = 4 << 20
) -> Iterator[Block]:
    """Serialize consecutive members into blocks that can be written at any offset in the archive."""
    body = bytearray()
    entries = bytearray()
    entry_ends = []
    for name, chunks in members:
        name = name.encode()
        offset = len(body)
        compressed_size = len(_LAST_DEFLATE_BLOCK)
        n_bytes = 0
        crc = 0
        body += (
            struct.pack(
                _LOCAL_HEADER,
                b"PK\3\4",
                _VERSION,
                *_FLAGS_METHOD_TIME_DATE,
                0,
                0,
                0,
                len(name),
                0,
            )
            + name
        )
        for chunk in chunks:
            body += chunk.packed
            compressed_size = compressed_size + len(chunk.packed)
            n_bytes = n_bytes + chunk.n_bytes
            crc = _extend_crc(crc, chunk)
            if len(body) >= block_bytes:
                yield Block(bytes(body), bytes(entries), entry_ends)
                offset = offset - len(body)
                body = bytearray()
                entries = bytearray()
                entry_ends = []
        descriptor_format = (
            "<4sL2Q" if max(compressed_size, n_bytes) >= _MAX_32 else "<4s3L"
        )
        body += _LAST_DEFLATE_BLOCK + struct.pack(
            descriptor_format, b"PK\7\x08", crc, compressed_size, n_bytes
        )
        leading_fields = (
            _MADE_ON_UNIX | _WIDE_VERSION,
            _WIDE_VERSION,
            *_FLAGS_METHOD_TIME_DATE,
            crc,
            _MAX_32,
            _MAX_32,
        )
        trailing_fields = (
            len(name),
            struct.calcsize(_ZIP64_EXTRA_FIELD),
            0,
            0,
            0,
            _REGULAR_FILE_ATTRS,
            _MAX_32,
        )
        entries += (
            struct.pack(_DIRECTORY_ENTRY, b"PK\1\2", *leading_fields, *trailing_fields)
            + name
        )
        entries += struct.pack(
            _ZIP64_EXTRA_FIELD,
            1,
            struct.calcsize(_ZIP64_EXTRA_FIELD) - 4,
            n_bytes,
            compressed_size,
            offset,
        )
        entry_ends.append(len(entries))
    yield Block(bytes(body), bytes(entries), entry_ends)


def rebase_directory_entries(
    entries: bytes, entry_ends: list[int], block_start: int
) -> bytes:
    """Convert the block-relative offsets in a block's directory entries to absolute archive offsets."""
    data = np.frombuffer(entries, np.uint8).copy()
    offset_indices = np.array(entry_ends, np.intp)[:, None] + np.arange(-8, 0)
    data[offset_indices] = (data[offset_indices].view("<i8") + block_start).view(
        np.uint8
    )
    return data.tobytes()


def build_end_records(n_members: int, start: int, end: int) -> bytes:
    """Build the EOCD records for a central directory that spans offsets `start` to `end`."""
    zip64_fields = (
        b"PK\6\6",
        44,
        _WIDE_VERSION,
        _WIDE_VERSION,
        0,
        0,
        n_members,
        n_members,
        end - start,
        start,
    )
    return struct.pack(
        _END_RECORDS,
        *zip64_fields,
        b"PK\6\7",
        0,
        end,
        1,
        b"PK\5\6",
        0,
        0,
        _MAX_16,
        _MAX_16,
        _MAX_32,
        _MAX_32,
        0,
    )


def _read_struct(archive: BinaryIO, fmt: str) -> tuple:
    return struct.unpack(fmt, archive.read(struct.calcsize(fmt)))


def read_directory(archive: BinaryIO) -> Iterator[Member]:
    """Yield the members listed in the central directory of an archive written by this module."""
    end = archive.seek(-struct.calcsize(_END_RECORDS), 2)
    fields = _read_struct(archive, _END_RECORDS)
    n_members, start = fields[7], fields[9]
    if struct.pack(_END_RECORDS, *fields) != build_end_records(
        n_members, min(start, end), end
    ):
        raise ValueError("The archive's directory is damaged.")
    archive.seek(start)
    for _ in range(n_members):
        entry = _read_struct(archive, _DIRECTORY_ENTRY)
        signature = entry[0]
        crc = entry[7]
        name_length = entry[10]
        if signature != b"PK\1\2":
            raise ValueError("The archive's directory is damaged.")
        name = archive.read(name_length).decode()
        *_, compressed_size, offset = _read_struct(archive, _ZIP64_EXTRA_FIELD)
        yield Member(name, offset, compressed_size, crc)


def decompress_member(archive: BinaryIO, member: Member) -> Iterator[bytes]:
    """Seek to a member's offset, yield its decompressed content in chunks, then verify its name and CRC."""
    archive.seek(member.offset)
    *_, name_length, extra_length = _read_struct(archive, _LOCAL_HEADER)
    stored_name = archive.read(name_length + extra_length)[:name_length]
    decompressor = zlib.decompressobj(_RAW_DEFLATE)
    crc = 0
    for bytes_read in range(0, member.packed_bytes, _READ_BYTES):
        content = decompressor.decompress(
            archive.read(min(_READ_BYTES, member.packed_bytes - bytes_read))
        )
        crc = zlib.crc32(content, crc)
        yield content
    if stored_name != member.member_name.encode() or crc != member.crc:
        raise ValueError(
            f"The archive member {member.member_name} is not what its catalog says."
        )
