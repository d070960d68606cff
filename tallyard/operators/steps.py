"""Wrap user-defined functions as steps and chain them with shared default arguments.

A chain only builds a single lazy plan, so it runs wherever Spark can run that plan, in batch or
streaming. Spark may retry a task, so step code must be idempotent. An error in a step fails the job.
"""

import inspect
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyard.operators.rows import Record, extend_schema, map_rows

Reducer = Callable[[Iterator[Record]], Record]


def apply_scalar(
    df: DataFrame,
    fn: Callable[[Any], Any],
    schema: DataType | str,
    column: str,
    into: str,
) -> DataFrame:
    """Apply `fn` to each value in `column` and store the result in the column `into`."""
    result_type = to_arrow_type(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array([fn(value) for value in values.to_pylist()], result_type)

    return df.withColumn(into, arrow_udf(apply_to_batch, schema)(column))


def apply_rows(
    df: DataFrame, fn: Callable[[Record], Iterable[Record]], schema: StructType | str
) -> DataFrame:
    """Flat-map `fn` over the rows, replacing each with zero or more output rows."""
    return map_rows(
        df, lambda rows: (output_row for row in rows for output_row in fn(row)), schema
    )


def _reduce_consecutive_rows(
    df: DataFrame, fn: Reducer, schema: StructType | str, keys: Sequence[str]
) -> DataFrame:
    """Reduce each group of consecutive rows with equal `keys` to one row."""

    def get_key(row: Record) -> Record:
        return {name: row[name] for name in keys}

    def reduce_groups(rows: Iterator[Record]) -> Iterator[Record]:
        for key, group in groupby(rows, get_key):
            yield fn(group) | key

    return map_rows(df, reduce_groups, extend_schema(df.select(*keys), schema))


def apply_grouped(
    df: DataFrame,
    fn: Reducer,
    schema: StructType | str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    merge: Reducer | None = None,
) -> DataFrame:
    """Return one row per group: its `keys` and the result of `fn` on an iterator of its rows sorted by `order_by`.

    Pass `merge` if groups can be large. Groups are then split into consecutive ranges processed in
    parallel: `fn` aggregates each range, and `merge` combines the partial results in order.
    Without it, each group streams through one task, in constant memory but without parallelism.
    """
    if merge is None:
        return _reduce_consecutive_rows(
            df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
            fn,
            schema,
            keys,
        )
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partial_results = _reduce_consecutive_rows(
        sorted_df.withColumn("_piece", spark_partition_id()),
        fn,
        schema,
        [*keys, "_piece"],
    )
    return apply_grouped(partial_results, merge, schema, keys, ["_piece"])


_APPLY_BY_KIND = {"scalar": apply_scalar, "rows": apply_rows, "grouped": apply_grouped}


@dataclass(frozen=True)
class Step:
    """A DataFrame transformation with step-specific argument overrides."""

    transform: Callable[..., DataFrame]
    overrides: Mapping[str, Any]

    def __call__(self, df: DataFrame, **defaults: Any) -> DataFrame:
        _, *parameters = inspect.signature(self.transform).parameters.values()
        if not any(parameter.kind is parameter.VAR_KEYWORD for parameter in parameters):
            defaults = {
                parameter.name: defaults[parameter.name]
                for parameter in parameters
                if parameter.name in defaults
            }
        return df.transform(self.transform, **{**defaults, **self.overrides})


def step(
    fn: Callable,
    kind: str = "frame",
    schema: DataType | str | None = None,
    **overrides: Any,
) -> Step:
    """Wrap a function as a step, with `overrides` taking precedence over a chain's defaults.

    A 'frame' function maps a DataFrame to a DataFrame. The kinds 'scalar', 'rows' and 'grouped' run
    plain Python on the executors and require an output `schema`. For their additional arguments,
    see `apply_scalar`, `apply_rows` and `apply_grouped`.
    """
    if kind == "frame":
        return Step(
            fn, {**(fn.keywords if isinstance(fn, partial) else {}), **overrides}
        )
    if kind not in _APPLY_BY_KIND:
        raise ValueError(
            f"kind must be one of {['frame', *_APPLY_BY_KIND]}, not {kind!r}."
        )
    if schema is None:
        raise ValueError(f"A {kind} step needs the schema of its result.")
    return Step(_APPLY_BY_KIND[kind], {"fn": fn, "schema": schema, **overrides})


def chain(*steps: Step | Callable[..., DataFrame], **defaults: Any) -> Step:
    """Compose `steps` in order into one step, passing each the `defaults` it accepts and does not override."""
    pipeline_steps = [
        transform if isinstance(transform, Step) else step(transform)
        for transform in steps
    ]

    def run_steps(df: DataFrame, **kwargs: Any) -> DataFrame:
        for pipeline_step in pipeline_steps:
            df = pipeline_step(df, **kwargs)
        return df

    return Step(run_steps, defaults)
