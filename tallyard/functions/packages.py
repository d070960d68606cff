"""Expressions for normalizing package names and parsing installer reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from tallyard.functions.text import ascii_lower


def canonical_name(name: Column) -> Column:
    """Normalize a package name: trim, lowercase and collapse each run of `-_.` to a single hyphen."""
    return regexp_replace(ascii_lower(btrim(name, lit(" \t\r"))), r"[-_.]+", "-")


def extract_reported_version(report: Column) -> Column:
    """Extract the text from the first digit onward on each report line that contains "Version".

    Matches are left untrimmed and joined with newlines, so a malformed report is never mistaken for a
    valid version. Returns null if no line matches.
    """
    versions = regexp_extract_all(
        report, lit(r"(?md)^(?=.*Version)[^0-9\n]*+([0-9].*)")
    )
    return nullif(array_join(versions, "\n"), lit(""))


def extract_installed_version(report: Column) -> Column:
    """Extract the version from the first report line that starts with `Version:`, or null if there is none."""
    return nullif(regexp_extract(report, r"(?md)^Version:[ \t]*+(\S*+)", 1), lit(""))


def extract_dependency_names(report: Column) -> Column:
    """Extract the distinct canonical package names from a report's first `Requires:` line."""
    raw_names = split(regexp_extract(report, r"(?md)^Requires:(.*)", 1), ",")
    return array_distinct(array_remove(transform(raw_names, canonical_name), ""))


def version_status(expected: Column, actual: Column) -> Column:
    """Return 'ok', 'mismatch' or 'missing'. Versions are compared as strings, so 1.2 does not match 1.2.0."""
    return (
        when(actual.isNull(), "missing")
        .when(actual == expected, "ok")
        .otherwise("mismatch")
    )
