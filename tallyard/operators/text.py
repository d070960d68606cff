"""Filter, flag and split text columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, expr, lit, substring_index
from pyspark.sql.types import BinaryType

from tallyard.functions import uris
from tallyard.functions.text import join_lines, split_lines


def drop_lines(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Remove the lines that match a regular expression from the text in `col`, like `grep -v`.

    Remaining lines keep their order and end in LF. Adds `n_kept` and `n_dropped`; null text produces nulls.
    """
    return (
        df.withColumn("_lines", split_lines(F.col(col)))
        .withColumn("_kept", F.filter("_lines", lambda line: ~line.rlike(pattern)))
        .withColumns(
            {
                col: join_lines(F.col("_kept")),
                "n_kept": expr("CAST(array_size(_kept) AS BIGINT)"),
                "n_dropped": expr(
                    "CAST(array_size(_lines) - array_size(_kept) AS BIGINT)"
                ),
            }
        )
        .drop("_lines", "_kept")
    )


def check_markers(
    df: DataFrame, col: str, markers: Sequence[str], mode: str = "any"
) -> DataFrame:
    """Add `has_marker`: whether the string or binary `col` contains 'any' or 'all' of the literal `markers`."""
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}.")
    is_binary = isinstance(df.schema[col].dataType, BinaryType)
    conditions = [
        contains(col, lit(marker.encode() if is_binary else marker))
        for marker in markers
    ]
    return df.withColumn(
        "has_marker",
        reduce(operator.or_ if mode == "any" else operator.and_, conditions),
    )


def parse_endpoints(df: DataFrame, uri_col: str) -> DataFrame:
    """Add the `endpoint`, `host` and `port` of each URI. A missing or invalid port is null."""
    return df.withColumn("endpoint", uris.extract_endpoint(F.col(uri_col))).withColumns(
        {
            "host": substring_index("endpoint", ":", 1),
            "port": uris.parse_port(expr("split_part(endpoint, ':', 2)")),
        }
    )
