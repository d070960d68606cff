"""Helpers for reusing an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), body)[0]


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream operators from re-evaluating its expression.

    Predicate pushdown inlines a projected expression into every filter that references it, repeating work such as
    parsing. Spark cannot inline through a generator, so the value is passed through a single-element `explode`.
    """
    return df.withColumn(name, value).withColumn(
        name, expr(f"explode(array(`{name}`))")
    )
