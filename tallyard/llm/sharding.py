"""Split a corpus into contiguous shards of nearly equal size, using prefix sums of document sizes in bytes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyard.llm.frames import column, columns_except, checkpoint, text_or_empty
from tallyard.operators.skew import get_shuffle_partitions


def _block_number(sizes: DataFrame) -> Column:
    """Return an expression mapping `key` to its block, with one contiguous key range per shuffle partition."""
    n_blocks = get_shuffle_partitions(sizes)
    partitioned = (
        sizes.select("key")
        .repartitionByRange(n_blocks, "key")
        .withColumn("part", spark_partition_id())
    )
    min_keys = partitioned.groupBy("part").agg(F.min("key").alias("key"))
    # Range bounds are sampled, so embed them as a literal to keep them stable across scans and retries.
    bounds_json = min_keys.agg(to_json(sort_array(collect_list("key")))).first()[0]
    bounds = from_json(lit(bounds_json), ArrayType(sizes.schema["key"].dataType))

    def binary_search_step(block: Column, step: Column) -> Column:
        return when(get(bounds, block + step) <= col("key"), block + step).otherwise(
            block
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(n_blocks.bit_length()))]),
        lit(0),
        binary_search_step,
    )


def _block_offsets(sizes: DataFrame) -> DataFrame:
    totals = sizes.groupBy("block").agg(
        F.sum("size").alias("n_bytes"), count("*").alias("n_rows")
    )
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return totals.select(
        "block",
        zeroifnull(F.sum("n_bytes").over(preceding_window)).alias("bytes_before"),
        zeroifnull(F.sum("n_rows").over(preceding_window)).alias("rows_before"),
        F.sum("n_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )


def _assign_positions_and_shards(
    rows: DataFrame, offsets: DataFrame, n_shards: int
) -> DataFrame:
    """Add each row's global `position` and the `shard` that contains its middle byte."""
    running_window = (
        Window.partitionBy("block")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    twice_midpoint = 2 * (
        col("bytes_before") + F.sum("size").over(running_window)
    ) - col("size")
    shard = call_function(
        "div", twice_midpoint.cast("decimal(20)") * n_shards, 2 * col("all_bytes")
    )
    position = col("rows_before") + count("*").over(running_window) - 1
    blocks = rows.repartitionById(get_shuffle_partitions(rows), "block").join(
        broadcast(offsets), "block"
    )
    return blocks.withColumns({"shard": shard.cast("int"), "position": position})


def assign_shards(
    docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one for a separator), `shard` (0-based) and `slot` (0-based row number per shard).

    Shards are contiguous in id order, and each differs from the mean shard size by less than the largest
    document, so a very long text may leave a shard empty. Null ids sort first, and ties are broken by
    text hash. No rows are dropped: duplicate rows get consecutive slots.

    Texts are shuffled once, into balanced blocks. The two broadcast tables have one row per block and one per shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    size = (octet_length(text_or_empty(text_col)).cast("long") + 1).alias("size")
    sort_key = struct(
        column(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
        size,
    )
    rows = docs.select(
        sort_key.alias("key"),
        size,
        struct(*columns_except(docs, ["size", "shard", "slot"])).alias("row"),
    )
    sizes = checkpoint(rows.drop("row"))
    block = _block_number(sizes)
    rows = rows.withColumn("block", block)
    sizes = sizes.withColumn("block", block)
    offsets = checkpoint(_block_offsets(sizes))
    shard_starts = (
        _assign_positions_and_shards(sizes, offsets, n_shards)
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    sharded = _assign_positions_and_shards(rows, offsets, n_shards).join(
        broadcast(shard_starts), "shard"
    )
    return sharded.select(
        "row.*", "size", "shard", (col("position") - col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet to a new directory, partitioned by shard (`shard=N`).

    The rows are already ordered, so no shuffle is needed: reading a shard's files by part number gives slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
