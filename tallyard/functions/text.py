"""String expressions for line handling, regex escaping, and decoding and hashing file content."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    make_valid_utf8,
    regexp_replace,
    sha2,
    split,
    translate,
    when,
)


def split_lines(text: Column) -> Column:
    """Split text into lines on LF only. A trailing LF adds no extra line, and '' returns an empty array."""
    lines = split(regexp_replace(text, r"\n\z", ""), "\n")
    return when(text == "", array()).otherwise(lines)


def join_lines(lines: Column) -> Column:
    """Join `lines`, terminating each with LF. Null lines are treated as empty."""
    return array_join(array_append(lines, ""), "\n", "")


def escape_regex(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def sha256(content: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of a binary or string column, or null for null input."""
    return sha2(content, 256)
