"""Select, serialize and deserialize the named outputs passed between tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    map_contains_key,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType


def select_outputs(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Replace a struct or map of outputs with one column for each of `names`.

    A missing name raises an error: immediately for a struct, and at the first affected row for a map.
    A null struct or map produces nulls.
    """
    outputs = F.col(col)
    data_type = df.schema[col].dataType

    def get_output(name: str) -> Column:
        message = f"{col} has no output named {name!r}."
        if not isinstance(data_type, StructType):
            return when(
                ~map_contains_key(outputs, name), raise_error(message)
            ).otherwise(outputs[name])
        if name not in data_type.names:
            raise ValueError(message)
        return outputs[name]

    return df.select(
        *[other for other in df.columns if other != col],
        *[get_output(name).alias(name) for name in names],
    )


def encode_outputs(
    df: DataFrame, cols: Sequence[str], into: str = "outputs_json"
) -> DataFrame:
    """Replace `cols` with a single-line JSON string. Nulls are preserved; non-finite numbers become strings."""
    return df.withColumn(
        into, to_json(struct(*cols), {"ignoreNullFields": "false"})
    ).drop(*cols)


def decode_outputs(df: DataFrame, col: str, schema: StructType | str) -> DataFrame:
    """Restore the columns that `encode_outputs` serialized to `col`. Malformed or mismatched JSON fails the job."""
    decoded = df.withColumn("_outputs", from_json(col, schema, {"mode": "FAILFAST"}))
    return decoded.select(*df.columns, "_outputs.*")
