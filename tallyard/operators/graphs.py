"""Reachability in graphs stored as edge lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyard.sources.folders import stage


def shortest_paths(df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each graph's reachable (`source`, `target`) pairs with the minimum hop count as `depth`.

    Self-pairs are excluded. Uses path doubling: once all shortest paths of up to k hops are known, each
    longer one of up to 2k hops is a path of exactly k hops followed by a known path. A chain of 1,000 edges
    therefore takes ten iterations. Each iteration materializes only new pairs, which also guarantees
    termination on cyclic graphs.
    """
    keys = [*graph_keys, "source", "target"]
    paths_df = new_df = stage(
        df.filter("source != target")
        .select(*keys)
        .distinct()
        .withColumn("depth", lit(1))
    )
    max_depth = 1
    while not (frontier_df := new_df.filter(f"depth = {max_depth}")).isEmpty():
        prefixes_df = frontier_df.selectExpr(*graph_keys, "source", "target AS via")
        suffixes_df = paths_df.selectExpr(
            *graph_keys, "source AS via", "target", f"depth + {max_depth} AS depth"
        )
        extended_df = prefixes_df.join(suffixes_df, [*graph_keys, "via"]).filter(
            "source != target"
        )
        new_df = stage(
            extended_df.groupBy(*keys)
            .agg(F.min("depth").alias("depth"))
            .join(paths_df, keys, "left_anti")
        )
        paths_df = paths_df.unionByName(new_df)
        max_depth *= 2
    return paths_df
