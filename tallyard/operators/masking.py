"""Mask secrets by field name, or redact them from free text."""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    expr,
    octet_length,
    pmod,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.functions.secrets import MASK, is_sensitive
from tallyard.operators.rows import extend_schema
from tallyard.operators.skew import lookup, get_shuffle_partitions
from tallyard.sources.folders import stage

# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 100


def mask_fields(df: DataFrame, map_col: str, keywords: Sequence[str] = ()) -> DataFrame:
    """Mask the values of sensitive keys in a string map column, including null and empty values."""
    masked = transform_values(
        map_col,
        lambda key, value: when(is_sensitive(key, keywords), MASK).otherwise(value),
    )
    return df.withColumn(map_col, masked)


def _redact_text(
    text: str | None, matcher: ahocorasick.Automaton
) -> tuple[str | None, int]:
    # Matches are ordered by end position, so the last match for each start is the longest.
    ends = (
        {last + 1 - length: last + 1 for last, length in matcher.iter(text)}
        if text and len(matcher)
        else {}
    )
    segments, cursor = [], 0
    for start in sorted(ends):
        if start >= cursor:
            segments.append(text[cursor:start])
            cursor = ends[start]
    return (MASK.join([*segments, text[cursor:]]) if segments else text), len(segments)


def redact_secrets(
    df: DataFrame,
    secrets_df: DataFrame,
    col: str,
    keys: Sequence[str],
    scope: str,
    slice_bytes: int = 32 << 20,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Redact from `col` every `secret` in the row's `scope`, and add the redaction count as `n_hidden`.

    Matching is literal and leftmost-longest. Secrets are only handled as data and never appear in a query
    plan, log or staged file.

    Each scope's rows are salted by a hash of `keys` into slices of about `slice_bytes`. Each slice builds one
    Aho-Corasick automaton from the scope's secrets, so a text is scanned once regardless of their number.

    Scope sizes are computed in a separate pass. If `df` is expensive to compute, that pass can read `sized_by`
    instead. It may have extra rows, such as duplicates, but must include every scope: missing scopes are not masked.
    """

    def redact_slice(table: pa.Table, secrets_table: pa.Table) -> pa.Table:
        matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for secret in secrets_table["secret"].to_pylist():
            matcher.add_word(secret)
        matcher.make_automaton()
        results = [
            _redact_text(text, matcher)
            for text in table[col].to_numpy(zero_copy_only=False)
        ]
        redacted = pa.array([text for text, _ in results], table[col].type)
        table = table.set_column(
            table.column_names.index(col), col, redacted
        ).drop_columns("_slice")
        return table.append_column(
            "n_hidden", pa.array([count for _, count in results], pa.int32())
        )

    total_bytes = F.sum(zeroifnull(octet_length(col)) + _ROW_BYTES)
    sizing_df = df if sized_by is None else sized_by
    counts_df = stage(
        sizing_df.groupBy(scope).agg(ceil(total_bytes / slice_bytes).alias("_n_slices"))
    )
    # Join texts only to multi-slice scopes, of which there is at most one per `slice_bytes` of input.
    # Staging those lets Spark see that they are small enough to broadcast before it shuffles any text.
    large_scopes_df = stage(counts_df.filter("_n_slices > 1"))
    slice_id = zeroifnull(pmod(xxhash64(*keys), "_n_slices"))
    all_slice_ids = expr("explode(sequence(0L, _n_slices - 1))")
    salted_df = lookup(df, large_scopes_df, scope).select(
        *df.columns, slice_id.alias("_slice")
    )
    secrets_df = secrets_df.filter("secret != ''").select(scope, "secret").distinct()
    fanout_df = lookup(secrets_df, counts_df, scope, "inner").select(
        scope, "secret", all_slice_ids.alias("_slice")
    )
    n_tasks = get_shuffle_partitions(df)
    left, right = (
        side.repartition(n_tasks, scope, "_slice").groupBy(scope, "_slice")
        for side in (salted_df, fanout_df)
    )
    return left.cogroup(right).applyInArrow(
        redact_slice, extend_schema(df, "n_hidden INT").toNullable()
    )
