"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyard.llm.frames import checkpoint
from tallyard.operators.skew import lookup
from tallyard.sources.folders import StagedSteps


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    mins = (
        edges.groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("node", "low")
    )
    changed = col("least").isNotNull()
    return lookup(edges, mins, "low").select(
        "high", coalesce("least", "low").alias("low"), changed.alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    mins = edges.groupBy("high").agg(F.min("low").alias("least"))
    changed = col("low") != col("least")
    high = when(changed, col("low")).otherwise(col("high"))
    updated_edges = lookup(edges, mins, "high").select(
        high.alias("high"),
        col("least").alias("low"),
        (changed | col("moved")).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `id_pairs` is an edge list with two id columns. Self-loops and edges with a null endpoint are ignored.
    Adjacency lists are never collected: each step is a min aggregation and a join that Spark can split across
    tasks. Each iteration's checkpoint replaces the previous one, and the loop ends when no edge changes.
    """
    edges = id_pairs.select(
        greatest(*id_pairs.columns).alias("high"), least(*id_pairs.columns).alias("low")
    )
    with StagedSteps() as checkpoints:
        edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
        while True:
            edges = checkpoint(_small_star(_large_star(edges)))
            checkpoints.keep_newest()
            if not edges.agg(F.max("moved")).first()[0]:
                return edges.select(col("high").alias("node"), col("low").alias("root"))
