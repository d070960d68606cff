import io
import random
import shutil
import subprocess
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from tallyard.sources.zip_format import (
    compress,
    build_end_records,
    build_blocks,
    rebase_directory_entries,
    read_directory,
)
from tallyard.sources.zips import digest_members, pack_archives
from tests.support import make_df, collect_rows, sha256

CHUNKS_SCHEMA = "zip STRING, name STRING, n INT, content BINARY"
RANDOM_BYTES = random.Random(1).randbytes(200_000)
DATA = [
    ("a.zip", "é", 1, b"first "),
    ("a.zip", "é", 2, RANDOM_BYTES),
    ("a.zip", "empty", 3, b""),
    ("x/b.zip", "b", 1, b"b"),
]


def pack(spark, data, folder, partitions=1, run=None, large_archives_df=None):
    chunks_df = make_df(spark, CHUNKS_SCHEMA, data).repartition(partitions)
    return pack_archives(
        chunks_df, folder, "zip", "name", "content", ["n"], run, large_archives_df
    )


def test_chunks_are_packed_into_members_readable_by_zipfile(spark, out):
    catalog_df = pack(spark, DATA, out)
    with zipfile.ZipFile(f"{out}/a.zip") as archive:
        members = [(name, archive.read(name)) for name in archive.namelist()]
    assert members == [("é", b"first " + RANDOM_BYTES), ("empty", b"")]
    assert collect_rows(
        digest_members(catalog_df, out),
        "archive",
        "member_no",
        "n_bytes",
        "content_sha256",
    ) == [
        ("a.zip", 1, 200_006, sha256(b"first " + RANDOM_BYTES)),
        ("a.zip", 2, 0, sha256(b"")),
        ("x/b.zip", 1, 1, sha256(b"b")),
    ]


@pytest.mark.skipif(not shutil.which("unzip"), reason="needs the unzip tool")
def test_archive_passes_unzip_integrity_check(spark, out):
    pack(spark, DATA, out)
    subprocess.run(["unzip", "-tq", f"{out}/a.zip"], check=True)


def test_archive_bytes_are_deterministic(spark, out):
    pack(spark, DATA, f"{out}/1")
    pack(spark, DATA[::-1], f"{out}/2", partitions=3, run=expr("n DIV 3"))
    assert Path(out, "1/a.zip").read_bytes() == Path(out, "2/a.zip").read_bytes()


@pytest.mark.parametrize("large", [[], ["a.zip", "a.zip", "absent.zip", None]])
def test_single_task_and_distributed_packing_produce_identical_archives(
    spark, out, large
):
    data = [
        *DATA,
        *[("a.zip", f"member {n // 4}", n, RANDOM_BYTES) for n in range(4, 30)],
    ]
    run = expr("n DIV 4")
    large_archives_df = make_df(spark, "zip STRING", [(name,) for name in large])
    assert collect_rows(pack(spark, data, f"{out}/1", 3, run)) == collect_rows(
        pack(spark, data, f"{out}/2", 3, run, large_archives_df)
    )
    for archive in ("a.zip", "x/b.zip"):
        assert (
            Path(out, "1", archive).read_bytes() == Path(out, "2", archive).read_bytes()
        )


def test_digest_members_detects_corruption(spark, out):
    catalog_df = pack(spark, DATA, out)
    archive = Path(out, "a.zip")
    archive.write_bytes(
        archive.read_bytes().replace(RANDOM_BYTES[100_000:100_008], bytes(8))
    )
    with pytest.raises(PythonException, match="not what its catalog says"):
        digest_members(catalog_df, out).collect()


def test_read_directory_detects_corruption(spark, out):
    pack(spark, DATA, out)
    valid_bytes = Path(out, "a.zip").read_bytes()
    assert [
        member.member_name for member in read_directory(io.BytesIO(valid_bytes))
    ] == ["é", "empty"]
    for corrupt_bytes in (valid_bytes[:-1], valid_bytes.replace(b"PK\1\2", b"PK\0\0")):
        with pytest.raises(ValueError, match="directory is damaged"):
            list(read_directory(io.BytesIO(corrupt_bytes)))


def test_supports_zip64_member_counts_and_offsets(tmp_path):
    chunk, entries = compress(b"x"), []
    with open(tmp_path / "wide.zip", "wb") as stream:
        # Use a sparse file to simulate 4 GiB of members.
        for offset, members in (
            (0, [(str(n), [chunk]) for n in range(70_000)]),
            (1 << 32, [("far", [chunk, chunk])]),
        ):
            stream.seek(offset)
            for block in build_blocks(members, block_bytes=1 if offset else 10_000):
                entries.append(
                    rebase_directory_entries(
                        block.entries, block.entry_ends, stream.tell()
                    )
                )
                stream.write(block.body)
        directory_start = stream.tell()
        stream.writelines(entries)
        stream.write(build_end_records(70_001, directory_start, stream.tell()))
    with zipfile.ZipFile(tmp_path / "wide.zip") as archive:
        assert (
            len(archive.namelist()),
            archive.read("69999"),
            archive.read("far"),
        ) == (70_001, b"x", b"xx")
    (tmp_path / "wide.zip").unlink()
