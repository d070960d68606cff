"""The newest rows of each key, and the keys that have gone quiet."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, struct, xxhash64

from tallyard.functions.times import timestamp_literal, seconds_between

_N_SALT_BUCKETS = 256


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row of each key that is greatest in `order_by`. Each task passes on one row per key."""
    others = [name for name in df.columns if name not in keys and name not in order_by]
    winners = df.groupBy(*keys).agg(F.max(struct(*order_by, *others)).alias("_row"))
    return winners.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 30
) -> DataFrame:
    """The `n` rows of each key that are greatest in `order_by`, numbered from 1 as `recency`.

    `order_by` must be unique within a key. Spark trims every key to `n` rows before the shuffle, up
    to a limit on `n`; beyond it, each key is first trimmed in salted slices.
    """

    def top(rows: DataFrame, *groups: Column | str) -> DataFrame:
        newest_first = Window.partitionBy(*groups).orderBy(*map(desc, order_by))
        return rows.withColumn("recency", row_number().over(newest_first)).filter(
            col("recency") <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = top(df, *keys, pmod(xxhash64(*order_by), lit(_N_SALT_BUCKETS)))
    return top(df, *keys)


def last_seen(
    df: DataFrame, key: str, ts: str, as_of: datetime, **measures: Column
) -> DataFrame:
    """Each key's greatest `ts` at or before `as_of`, as `last_seen`, with any further aggregates."""
    named = [measure.alias(name) for name, measure in measures.items()]
    return (
        df.filter(col(ts) <= timestamp_literal(as_of))
        .groupBy(key)
        .agg(F.max(ts).alias("last_seen"), *named)
    )


def find_stale_keys(
    df: DataFrame,
    key: str,
    ts: str,
    as_of: datetime,
    threshold_s: float = 300,
    **measures: Column,
) -> DataFrame:
    """The keys last seen strictly more than `threshold_s` before `as_of`, with their `silent_seconds`."""
    silence = seconds_between(col("last_seen"), timestamp_literal(as_of))
    seen = last_seen(df, key, ts, as_of, **measures).withColumn(
        "silent_seconds", silence
    )
    return seen.filter(col("silent_seconds") > threshold_s)
