"""DataFrame helpers shared by the operators: document keys, computed columns and checkpointing."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyard.llm.arrays import from_binary, from_lists, slices_by_size
from tallyard.session import default_settings
from tallyard.sources.folders import stage

# The text hash distinguishes different texts that share an id.
DOC_KEY = ["doc_id", "text_hash"]
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def _doc_key(id_col: str, text_col: str) -> list[Column]:
    return [
        column(id_col).cast("long").alias("doc_id"),
        F.hash(text_or_empty(text_col)).alias("text_hash"),
    ]


def _unique_column_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select the `DOC_KEY` columns, `text` and any `extra_cols`."""
    return docs.select(
        *_doc_key(id_col, text_col), text_or_empty(text_col).alias("text"), *extra_cols
    )


def join_by_doc_key(
    docs: DataFrame, annotations: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left join `annotations` on `DOC_KEY` as a nullable struct column. Return the result and that column's name.

    `annotations` must have at most one row per key. The join key is computed before the join, so
    the text is shuffled only if a downstream step reads it.
    """
    struct_col = _unique_column_name(docs, "facts")
    key_col = _unique_column_name(docs, "key")
    annotation = col(struct_col)
    key = col(key_col)
    keyed_docs = docs.withColumn(key_col, struct(*_doc_key(id_col, text_col)))
    join_condition = key["doc_id"].eqNullSafe(annotation["doc_id"]) & (
        key["text_hash"] == annotation["text_hash"]
    )
    return (
        keyed_docs.join(
            annotations.select(struct("*").alias(struct_col)), join_condition, "left"
        ).drop(key_col),
        struct_col,
    )


def add_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Compute the columns in `schema` with an Arrow UDF, replacing existing columns of the same name.

    `compute` takes the `inputs` as Arrow arrays and returns an array or list for each new column. It is
    called on chunks of rows sized so that the first input, a string or list column, is about `CHUNK_BYTES`.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def cast_to_field(values, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def compute_in_chunks(*arrays: pa.Array) -> pa.Array:
        _, offsets = (from_lists if pa.types.is_list(arrays[0].type) else from_binary)(
            arrays[0]
        )
        results = (
            compute(*[array[row_slice] for array in arrays])
            for row_slice in slices_by_size(offsets, CHUNK_BYTES)
        )
        chunks = [
            pa.StructArray.from_arrays(
                list(map(cast_to_field, result, fields)), fields=fields
            )
            for result in results
        ]
        return pa.concat_arrays(chunks)

    # Spark cannot push an expression through a generator, so a downstream filter does not re-evaluate the UDF.
    return df.select(
        *columns_except(df, output_schema.names),
        inline(F.array(arrow_udf(compute_in_chunks, output_schema)(*inputs))),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage(df)
