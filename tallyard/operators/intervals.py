"""Concurrency metrics for overlapping intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyard.functions.times import micros_between
from tallyard.operators.skew import ordered_scan


def peak_overlap(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    limit: Column | int,
) -> DataFrame:
    """Return the `peak` number of concurrent intervals per key, and `peak_at`, the time it was first reached.

    `busy_seconds` is the time with any interval open, and `seconds_over_limit` the time with more than `limit`.
    Intervals are half-open, [start, end); empty, reversed and open-ended ones are ignored.
    Uses a sweep line over start and end events to avoid a self-join.
    """
    deltas_df = (
        df.filter(col(end_col) > col(start_col))
        .selectExpr(
            *keys, f"stack(2, {start_col}, 1, {end_col}, -1) AS (moment, change)"
        )
        .groupBy(*keys, "moment")
        .agg(F.sum("change").alias("change"))
    )
    timeline_df = ordered_scan(
        deltas_df,
        keys,
        ["moment"],
        running={"n_open": "change"},
        following={"until": "moment"},
    )
    return (
        timeline_df.withColumn("micros", micros_between(col("moment"), col("until")))
        .withColumn("is_over", col("n_open") > limit)
        .groupBy(*keys)
        .agg(
            expr("max(n_open) AS peak"),
            expr("min_by(moment, struct(-n_open, moment)) AS peak_at"),
            expr("sum(IF(n_open > 0, micros, 0)) / 1e6 AS busy_seconds"),
            expr("sum(IF(is_over, micros, 0)) / 1e6 AS seconds_over_limit"),
        )
    )
