"""Run a Python generator over each partition's rows, using Arrow batches for input and output."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20
_PRIMITIVE_TYPES = (pa.int32(), pa.int64(), pa.float64(), pa.string(), pa.binary())


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def extend_schema(df: DataFrame, extra_fields: StructType | str) -> StructType:
    """Return the schema of `df` with `extra_fields` appended."""
    return StructType([*df.schema, *to_struct_type(extra_fields)])


def _to_python_values(column: pa.Array) -> list:
    # NumPy converts to Python values much faster than Arrow, but is only lossless for non-null primitives.
    if column.type in _PRIMITIVE_TYPES and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_to_python_values, batch.columns)):
            yield dict(zip(names, values))


def map_rows(
    df: DataFrame,
    fn: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition's rows to `fn` as dicts, in order, and build a DataFrame from the dicts it yields.

    Missing fields are null and extra ones are ignored. A task holds one batch at a time, and output
    batches are capped by both size and row count, so rows that expand significantly do not exhaust memory.
    """
    schema = to_struct_type(schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in fn(_iter_records(batches)):
            buffer.append(record)
            n_bytes += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (bytes, str))
            )
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
