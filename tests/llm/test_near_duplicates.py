import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark import TaskContext

from tallyard.llm import near_duplicates
from tallyard.llm.components import connected_components
from tallyard.llm.minhash import MinHasher
from tallyard.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support import make_df, collect_rows


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force(texts, threshold, n):
    shingles = []
    for words in (text.encode().lower().split() for text in texts):
        shingles.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )
    pairs = [(a, b) for a, b in combinations(range(len(shingles)), 2) if shingles[a]]
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def near_duplicate_rows(spark, texts, **options):
    return collect_rows(
        group_near_duplicates(make_documents_df(spark, texts), **options).drop("text")
    )


def make_near_duplicate_texts():
    """Generate clusters by mutating an original text and its variants, with many pairs near the similarity threshold."""
    rng, texts = random.Random(0), []
    for seed, size in enumerate([120, 40, 10, 3, 2, 1]):
        cluster = [random_words(seed, 120)]
        while len(cluster) < size:
            variant = list(rng.choice([cluster[0], cluster[-1], rng.choice(cluster)]))
            for i in rng.sample(range(120), rng.randint(0, 5)):
                variant[i] = f"new{rng.random()}"
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("threshold", "n", "block_docs"), [(0.85, 3, 512), (0.85, 3, 7), (0.8, 5, 20)]
)
def test_groups_match_brute_force_for_any_block_size(
    spark, side_by_side, threshold, n, block_docs
):
    def compute_groups(threshold, n, block_docs):
        return near_duplicate_rows(
            spark,
            make_near_duplicate_texts(),
            threshold=threshold,
            shingle_words=n,
            block_docs=block_docs,
        )

    assert side_by_side(compute_groups) == brute_force(
        make_near_duplicate_texts(), threshold, n
    )


def test_handles_tokenization_short_texts_and_threshold_boundary(spark):
    texts = [
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\0",
        "a",
        "x" * 9,
        "x" * 17,
    ]
    texts += [
        "b b b b b",
        random_text(1, 22),
        random_text(1, 19),
        random_text(2, 22),
        random_text(2, 18),
    ]
    actual = near_duplicate_rows(spark, texts, threshold=0.85, shingle_words=3)
    assert actual == brute_force(texts, 0.85, 3)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [3, 15]


def test_large_cluster_comparisons_are_distributed_across_tasks(
    spark, many_tasks, configure, monkeypatch, tmp_path
):
    class PartitionTrackingMinHasher(MinHasher):
        def link(self, signatures, texts):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            return super().link(signatures, texts)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(near_duplicates, "MinHasher", PartitionTrackingMinHasher)
    texts = [f"{random_text(1, 200)} ending{i}" for i in range(200)]
    assert near_duplicate_rows(spark, texts, block_docs=5) == brute_force(texts, 0.8, 5)
    assert len(list(tmp_path.iterdir())) > 6


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (3, text),
            (4, text + " more"),
            (5, other_text),
            (6, None),
            (6, None),
            (None, text),
        ],
    )
    assert collect_rows(remove_near_duplicates(docs_df)) == [
        (None, text),
        (3, text),
        (5, other_text),
        (6, None),
    ]


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(299, leaf) for leaf in range(200, 299)]]
    edges += [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(50)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (500, 500), (501, None)])
    )
    assert collect_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
