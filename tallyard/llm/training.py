"""Collect size-bounded data for model training."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyard.llm.frames import checkpoint

_SAMPLE_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int | None = None, by: str | None = None
) -> DataFrame:
    """Return a deterministic sample of distinct rows, capped at `max_rows` rows and `max_bytes` of total `text`.

    The sample is stratified on `by`, with both limits split equally across its values. Rows are downsampled
    before the shuffle, so only about the requested number are shuffled.
    """
    size, max_bytes = (
        (octet_length("text"), max_bytes) if max_bytes else (lit(1), max_rows)
    )
    hashed_df = df.select(
        struct("*").alias("example"),
        (col(by) if by else lit(0)).alias("class"),
        size.alias("size"),
        (pmod(xxhash64("*"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE).alias(
            "lot"
        ),
    ).filter(col("size") <= max_bytes)
    strata_df = hashed_df.groupBy("class").agg(
        count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
    )
    strata_df = checkpoint(strata_df.orderBy(desc("n_rows"), "class").limit(max_rows))
    downsample_factor = (
        greatest(col("n_rows") / max_rows, col("n_bytes") / max_bytes)
        * strata_df.count()
    )
    sampled_df = (
        hashed_df.join(broadcast(strata_df), "class")
        .select("example", "size", (col("lot") * downsample_factor).alias("lot"))
        .filter(col("lot") < 1)
        .dropDuplicates(["lot"])
    )
    cumulative_size = F.sum("size").over(Window.orderBy("lot"))
    limited_df = (
        sampled_df.orderBy("lot").limit(max_rows).withColumn("so_far", cumulative_size)
    )
    return limited_df.filter(col("so_far") <= max_bytes).select("example.*")


def build_bitset(bits_df: DataFrame, n_words: int) -> np.ndarray:
    """Build a bitset of `n_words` 64-bit words with each `bit` in `bits_df` set, collecting at most a row per word."""
    grouped_bits = bits_df.groupBy(shiftright("bit", 6).alias("word"))
    words = grouped_bits.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitset.view(np.uint64)
