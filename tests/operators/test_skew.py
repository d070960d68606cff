"""Tests for operators that must remain correct and parallel under heavy key skew."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tallyard.operators.graphs import shortest_paths
from tallyard.operators.intervals import peak_overlap
from tallyard.operators.recency import keep_latest, newest, find_stale_keys
from tallyard.operators.skew import lookup, ordered_scan
from tests.support import (
    assert_same_rows,
    feb,
    make_df,
    get_executed_plan,
    collect_rows,
)


def test_ordered_scan_matches_naive_loop(spark, many_tasks):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 2 + list("abcdefgh")
    data = [(rng.choice(keys), pos, rng.choice([None, 1, 5, -2])) for pos in range(900)]
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            expected.append(
                (*row, values[i], values[i + 2], sum(filter(None, values[: i + 2])))
            )
    df = make_df(spark, "k STRING, place INT, v INT", data)
    scanned_df = ordered_scan(
        df,
        ["k"],
        ["place"],
        previous={"p": "v"},
        following={"f": "v"},
        running={"sum": "v"},
    )
    assert_same_rows(scanned_df, expected)


def test_ordered_scan_splits_hot_key_across_partitions(spark, many_tasks):
    scanned_df = ordered_scan(
        spark.range(9000).withColumn("k", lit(1)), ["k"], ["id"], running={"sum": "id"}
    )
    partition_stats_df = scanned_df.groupBy(spark_partition_id()).agg(
        count("sum").alias("n"), F.max("sum")
    )
    assert max(n for _, n, _ in collect_rows(partition_stats_df)) < 2500


def test_lookup_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 100 = 0, id, 0) AS k", "xxhash64(id) AS v"
    )
    joined_df = lookup(
        facts_df, spark.range(999).groupBy((col("id") % 500).alias("k")).count(), "k"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("spark_limit", ["1000", "1"])
def test_keep_latest_returns_top_n_per_key(spark, configure, spark_limit):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": spark_limit})
    df = make_df(
        spark, "k STRING, at INT", [("hot", ts) for ts in range(2000)] + [("rare", 1)]
    )
    assert collect_rows(keep_latest(df, ["k"], ["at"], n=2)) == [
        ("hot", 1998, 2),
        ("hot", 1999, 1),
        ("rare", 1, 1),
    ]


def test_newest_returns_latest_row_even_with_null_value(spark):
    df = make_df(
        spark,
        "k INT, at INT, id INT, v STRING",
        [(1, 5, 1, "tied"), (1, 5, 2, None), (1, 4, 3, "older")],
    )
    assert collect_rows(newest(df, ["k"], ["at", "id"])) == [(1, 5, 2, None)]


def test_key_is_stale_only_when_age_exceeds_threshold(spark):
    now = feb(1, 1)
    heartbeats = [
        (1, feb(1, 0, 55)),
        (2, feb(1, 0, 54, 59.5)),
        (2, feb(1, 2)),
        (3, None),
    ]
    stale_df = find_stale_keys(
        make_df(spark, "k INT, at TIMESTAMP_NTZ", heartbeats), "k", "at", now
    )
    assert collect_rows(stale_df) == [(2, feb(1, 0, 54, 59.5), 300.5)]


def test_peak_overlap_matches_per_second_counts(spark, many_tasks):
    rng = random.Random(2)
    intervals = [
        (start, start + rng.randrange(-3, 20))
        for start in rng.choices(range(900), k=300)
    ]
    concurrency = [
        sum(start <= second < end for start, end in intervals) for second in range(1000)
    ]
    data = [
        (1, feb(1, second=start), feb(1, second=end)) for start, end in intervals
    ] + [(2, feb(1), None)]
    peaks_df = peak_overlap(
        make_df(spark, "k INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", data),
        ["k"],
        "a",
        "b",
        limit=3,
    )
    peak_at = feb(1, second=concurrency.index(max(concurrency)))
    assert collect_rows(peaks_df) == [
        (
            1,
            max(concurrency),
            peak_at,
            sum(n > 0 for n in concurrency),
            sum(n > 3 for n in concurrency),
        )
    ]


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(3)
    cycle_edges = [(1, node, (node + 1) % 21) for node in range(21)]
    edges = (
        cycle_edges
        + [(2, rng.randrange(25), rng.randrange(25)) for _ in range(45)]
        + [(3, 0, 0)]
    )
    expected = []
    for graph_id, source in {edge[:2] for edge in edges}:
        visited, frontier, depth = {source}, {source}, 0
        while (
            frontier := {
                dst for g, src, dst in edges if g == graph_id and src in frontier
            }
            - visited
        ):
            depth += 1
            visited |= frontier
            expected += [(graph_id, source, target, depth) for target in frontier]
    assert_same_rows(
        shortest_paths(make_df(spark, "g INT, source INT, target INT", edges), ["g"]),
        expected,
    )
