"""Reconcile keyed datasets: mirroring, upserts, version audits and layered overrides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    assert_true,
    col,
    concat,
    expr,
    first,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.packages import version_status
from tallyard.operators.recency import newest


def _deduplicate_and_validate_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], side: str
) -> DataFrame:
    """Deduplicate by key and pack the values into a `_{side}` struct. Null or conflicting keys fail the job."""
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(lit(0), *value_cols, *map(isnull, value_cols))
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    error_message = concat(
        lit(f"Null or conflicting key in the {side}: "), struct(*keys).cast("string")
    )
    return (
        df.groupBy(*keys)
        .agg(
            first(struct(*value_cols)).alias(f"_{side}"),
            (F.min(row_hash) == F.max(row_hash)).alias("_agree"),
        )
        .filter(assert_true(col("_agree") & ~has_null_key, error_message).isNull())
        .drop("_agree")
    )


def _reconcile(
    source: DataFrame, target: DataFrame, keys: Sequence[str], action: Column
) -> DataFrame:
    """Return every key with its `action` and its values after that action is applied."""
    value_cols = [name for name in target.columns if name not in keys]
    joined = _deduplicate_and_validate_keys(source, keys, value_cols, "source").join(
        _deduplicate_and_validate_keys(target, keys, value_cols, "target"),
        list(keys),
        "full_outer",
    )
    result_row = expr("CASE WHEN action = 'keep' THEN _target ELSE _source END")
    return (
        joined.withColumn("action", action)
        .withColumn("_row", result_row)
        .select(*keys, "_row.*", "action")
    )


def compute_mirror_changes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compute the changes that sync `target` to `source`: an `action` and the resulting values for each key.

    The action is 'insert', 'delete', 'update' if any column in `compare_cols` differs in either direction,
    or else 'keep'. Filtering out the deletes gives the new target. Null or conflicting keys fail the job.
    """
    target_values, source_values = (
        struct(*[col(side)[name] for name in compare_cols])
        for side in ("_target", "_source")
    )
    action = (
        when(isnull("_target"), "insert")
        .when(isnull("_source"), "delete")
        .when(target_values.eqNullSafe(source_values), "keep")
        .otherwise("update")
    )
    return _reconcile(source, target, keys, action)


def upsert(base: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `incoming` into `base`, replacing rows with matching keys. No rows are deleted.

    `action` is 'insert', 'update' or 'keep'. Null or conflicting keys fail the job.
    """
    action = (
        when(isnull("_target"), "insert")
        .when(isnull("_source"), "keep")
        .otherwise("update")
    )
    return _reconcile(incoming, base, keys, action)


def audit_versions(
    expected: DataFrame, observed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare each row's `expected` version with the observed `actual` one and add a `status`. Never fails."""
    joined = expected.join(observed, list(keys), "left")
    return joined.withColumn("status", version_status(col("expected"), col("actual")))


def resolve_layers(
    assignments: DataFrame,
    keys: Sequence[str],
    value_col: str,
    layers: Sequence[str],
    order_by: Sequence[str] = (),
    empty_is_unset: bool = True,
) -> DataFrame:
    """Return the effective assignment for each key. `layers` lists `layer` values, highest precedence first.

    Ties within a layer go to the greatest `order_by`. Null values and unlisted layers are ignored.
    """
    precedence = array_position(lit(list(reversed(layers))), col("layer"))
    is_set = (
        col(value_col).cast("string") != ""
        if empty_is_unset
        else col(value_col).isNotNull()
    )
    candidates = assignments.filter(is_set & col("layer").isin(*layers)).withColumn(
        "_strength", precedence
    )
    return newest(candidates, keys, ["_strength", *order_by]).drop("_strength")
