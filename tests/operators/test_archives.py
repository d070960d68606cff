"""Tests for archive extraction. The corrupt and malicious archives are synthetic."""

import zipfile

from tallyard.operators.archives import unpack_archives
from tests.support import make_df, make_zip, collect_rows


def unpack(spark, archives, **options):
    return collect_rows(
        unpack_archives(
            make_df(spark, "n INT, zip BINARY", list(enumerate(archives))),
            "zip",
            **options
        )
    )


def test_preserves_member_names_and_drops_content_for_unsafe_paths(spark):
    nested_zip = make_zip(("deep", b"x"))
    members = [
        ("a", b"old"),
        ("dir/", b""),
        ("É..txt", b""),
        ("/root", b"x"),
        ("b/../../c", b"x"),
        ("in.zip", nested_zip),
    ]
    assert unpack(
        spark, [make_zip(*members, ("a", b"new")), make_zip(), make_zip(("dir/", b""))]
    ) == [
        (0, "file", "a", b"new"),
        (0, "file", "in.zip", nested_zip),
        (0, "file", "É..txt", b""),
        (0, "unsafe_name", "/root", None),
        (0, "unsafe_name", "b/../../c", None),
        (1, "empty", None, None),
        (2, "empty", None, None),
    ]


def test_corrupt_or_truncated_archive_is_rejected_entirely(spark):
    valid_zip = make_zip(
        ("a", b"overridden"), ("a", b"fine"), ("in.zip", make_zip(("deep", b"x")))
    )
    truncated = [valid_zip[:length] for length in range(len(valid_zip))]
    archives = [
        None,
        b"not a zip",
        valid_zip.replace(b"overridden", b"OVERRIDDEN"),
        *truncated,
    ]
    assert unpack(spark, archives) == [
        (n, "unreadable", None, None) for n in range(len(archives))
    ]


def test_single_byte_corruption_never_fails_job_or_yields_wrong_content(spark):
    content = b"some content " * 9
    valid_zip = make_zip(("a", content), method=zipfile.ZIP_DEFLATED)
    archives = [
        valid_zip[:pos] + bytes([value]) + valid_zip[pos + 1 :]
        for pos in range(len(valid_zip))
        for value in (1, 12, 14, 255)
    ]
    assert {row[3] for row in unpack(spark, archives)} == {None, content}


def test_archive_exceeding_uncompressed_size_limit_is_unreadable(spark):
    archives = [
        make_zip(("a", bytes(500)), ("b", bytes(size)), method=zipfile.ZIP_DEFLATED)
        for size in (500, 501)
    ]
    assert [row[:2] for row in unpack(spark, archives, max_bytes=1000)] == [
        (0, "file"),
        (0, "file"),
        (1, "unreadable"),
    ]
