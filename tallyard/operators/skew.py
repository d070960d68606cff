"""Joins and window computations that stay parallel on skewed keys."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyard.sources.folders import stage

_TASK_BYTES = 64 << 20
# Approximate size of a field in a sort or hash table, excluding variable-length data.
_FIELD_BYTES = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count that gives each task about `_TASK_BYTES` of data. Scans `df` once.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count, so highly
    compressible text leaves each task far more data to sort. The result is at least the default parallelism.
    """
    byte_lengths = [
        zeroifnull(octet_length(df[name]))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    n_bytes = (
        df.agg(
            F.sum(sum(byte_lengths, lit(_FIELD_BYTES * len(df.columns)).cast("long")))
        ).first()[0]
        or 0
    )
    return max(
        n_bytes // _TASK_BYTES + 1, df.sparkSession.sparkContext.defaultParallelism
    )


def get_column_bounds(df: DataFrame, col: str) -> tuple[Any, Any]:
    """Return a column's min and max. Used as filter literals, they enable file skipping on another table."""
    return tuple(df.agg(F.min(col), F.max(col)).first())


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a dimension that was aggregated by the join keys.

    AQE splits a hot key across tasks only if both sides of the join come directly from a shuffle,
    which an aggregate on the join keys does not. Rebalancing the dimension restores skew handling and
    is cheap relative to the facts. Spark still broadcasts the dimension if it is small at runtime.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `lag`, `lead` and running sums per key without forcing a key into a single task.

    Each mapping is from output column to source column: `previous` for lags, `following` for leads,
    and `running` for cumulative sums through the current row. `order_by` must be unique within
    a key.

    Rows are range-partitioned by (keys, order) into evenly sized blocks, so a hot key spans many blocks.
    Windows run within each block, and the state of boundary keys is propagated across blocks.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    # Range boundaries are sampled, so materialize the blocks to keep them stable across reads.
    blocks = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    key = struct(*keys)
    sort_key = struct(*order_by)
    # Wrap values in a struct to distinguish a null in the adjacent row from a missing row.
    lag_values = struct(*previous.values())
    lead_values = struct(*following.values())

    # Both broadcasts below hold at most two rows per shuffle partition, regardless of table size.
    boundary_keys = blocks.groupBy("_block").agg(
        explode(array(F.min(key), F.max(key))).alias("_key")
    )
    cross_block_window = Window.partitionBy("_key").orderBy("_block")
    prior_blocks_window = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_state = (
        blocks.withColumn("_key", key)
        .join(broadcast(boundary_keys), ["_block", "_key"], "left_semi")
        .groupBy("_block", "_key")
        .agg(
            lag(max_by(lag_values, sort_key))
            .over(cross_block_window)
            .alias("_before_block"),
            lead(min_by(lead_values, sort_key))
            .over(cross_block_window)
            .alias("_after_block"),
            *[
                F.sum(F.sum(source)).over(prior_blocks_window).alias(f"_{name}")
                for name, source in running.items()
            ],
        )
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_results = blocks.repartitionById(get_shuffle_partitions(df), "_block").select(
        "*",
        lag(lag_values).over(block_window).alias("_before"),
        lead(lead_values).over(block_window).alias("_after"),
        *[
            F.sum(source).over(running_window).alias(name)
            for name, source in running.items()
        ],
    )
    previous_row = coalesce("_before", "_before_block")
    next_row = coalesce("_after", "_after_block")
    return (
        block_results.withColumn("_key", key)
        .join(broadcast(boundary_state), ["_block", "_key"], "left")
        .select(
            *df.columns,
            *[previous_row[source].alias(name) for name, source in previous.items()],
            *[next_row[source].alias(name) for name, source in following.items()],
            *[
                (zeroifnull(name) + zeroifnull(f"_{name}")).alias(name)
                for name in running
            ],
        )
    )
