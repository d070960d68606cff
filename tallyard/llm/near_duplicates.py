"""Group near-duplicate documents using MinHash LSH, exact verification and connected components.

Candidate pairs are never materialized as rows. Identical shingle sets are reduced to one representative. Each
LSH bucket is merged into the candidate group of its most connected member, the *hub*, so a cluster of duplicates
is shuffled about once instead of once per band. Candidate groups (the `circles` column) are compared in blocks
of bounded size, and each block emits one edge per member.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyard.llm import arrays
from tallyard.llm.components import connected_components
from tallyard.llm.frames import (
    DOC_KEY,
    add_columns,
    join_by_doc_key,
    select_keyed_texts,
    columns_except,
    checkpoint,
)
from tallyard.llm.minhash import MinHasher
from tallyard.operators.skew import lookup
from tallyard.sources.folders import StagedSteps

_SET_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = (
    "n_shingles long, set_high long, set_low long, signature binary, bands array<long>"
)
# Each document uses one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048


def _compute_sketches(texts: pa.Array, hasher: MinHasher) -> list:
    shingle_sets = hasher.shingle_sets(texts)
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets),
        np.int64,
    )
    min_hashes = np.stack([hasher.minima(shingles) for shingles in shingle_sets])
    row_offsets = np.arange(len(shingle_sets) + 1)
    signatures = arrays.to_binary(
        min_hashes.astype(np.uint8).ravel(), row_offsets * min_hashes.shape[1]
    )
    bands = arrays.to_lists(
        row_offsets * hasher.n_bands, hasher.band_keys(min_hashes).ravel()
    )
    return [
        [len(shingles) for shingles in shingle_sets],
        digests[::2],
        digests[1::2],
        signatures,
        bands,
    ]


def _assign_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per document with `same_as`, the smallest id that has the same shingle set.

    Documents with a null id or no shingles map to their own id.
    """
    documents = sketches.groupBy(*DOC_KEY, "n_shingles", *_SET_KEY).agg(
        count("*").alias("n_rows")
    )
    min_ids = sketches.groupBy(*_SET_KEY).agg(F.min("doc_id").alias("least"))
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative_id = when(can_link, col("least")).otherwise(col("doc_id"))
    return lookup(documents, min_ids, _SET_KEY).select(
        *DOC_KEY, "n_rows", "n_shingles", representative_id.alias("same_as")
    )


def _block_counts(members: DataFrame, block_docs: int, name: str) -> DataFrame:
    n_slots = F.sum(col("n_shingles") + _SHINGLES_PER_SLOT) / _SHINGLES_PER_SLOT
    return members.groupBy("hub").agg(ceil(n_slots / block_docs).alias(name))


def _build_candidate_groups(sketches: DataFrame, block_docs: int) -> DataFrame:
    """Return `circles`, the candidate groups as (`hub`, `n_blocks`), for each document that shares an LSH bucket."""
    member_cols = [*DOC_KEY, "n_shingles"]
    doc_bands = sketches.select(*member_cols, explode("bands").alias("band"))
    shared_buckets = doc_bands.groupBy("band").count().filter(col("count") > 1)
    collision_counts = lookup(doc_bands, shared_buckets, "band", "inner").groupBy(
        *member_cols
    )
    collision_counts = checkpoint(
        collision_counts.agg(
            collect_set("band").alias("bands"), F.sum("count").alias("company")
        )
    )
    doc_bands = collision_counts.select(
        *member_cols, "company", explode("bands").alias("band")
    )
    hubs = doc_bands.groupBy("band").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
    )
    members = (
        lookup(doc_bands, hubs, "band", "inner").select(*member_cols, "hub").distinct()
    )
    with_block_counts = lookup(
        members, _block_counts(members, block_docs, "n_blocks"), "hub", "inner"
    )
    return with_block_counts.groupBy(*DOC_KEY).agg(
        collect_list(struct("hub", "n_blocks")).alias("circles")
    )


def _assigned_block(count_col: str) -> Column:
    return pmod(xxhash64(*DOC_KEY), col(count_col))


def _all_blocks(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _compare_within_tiles(
    tiles: DataFrame, keys: list[str], hasher: MinHasher
) -> DataFrame:
    """Find each member's `root` (the smallest id in its component within the tile) and whether it connects to its hub."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id").combine_chunks()
        signatures = arrays.from_binary(tile["signature"].chunk(0))[0].reshape(
            tile.num_rows, -1
        )
        ids = tile["doc_id"].to_numpy()
        roots = hasher.link(signatures, tile["text"].chunk(0))
        connected_to_hub = np.isin(roots, roots[ids == tile["hub"].to_numpy()])
        return pa.table(
            {
                **{name: tile[name] for name in ["hub", *DOC_KEY]},
                "root": ids[roots],
                "with_hub": connected_to_hub,
            }
        )

    # Repartition explicitly: a join's partitioning by hub would satisfy the groupBy and put a whole group in one task.
    grouped = (
        tiles.select("hub", *keys, *DOC_KEY, "signature", "text")
        .repartition("hub", *keys)
        .groupBy("hub", *keys)
    )
    return grouped.applyInArrow(
        compare_tile,
        "hub long, doc_id long, text_hash int, root long, with_hub boolean",
    )


def _build_duplicate_edges(
    candidates: DataFrame, hasher: MinHasher, block_docs: int
) -> DataFrame:
    """Build edges that give the same connected components as comparing all pairs within each candidate group.

    The first pass compares each block's members with each other and with the hub. Members connected to the hub
    need no further comparison with each other, so a group of close duplicates takes linear time. The second
    pass compares only the remaining, unmatched members against every block.
    """
    members = candidates.select("*", inline("circles")).drop("circles")
    blocks = when(col("doc_id") == col("hub"), _all_blocks("n_blocks")).otherwise(
        array(_assigned_block("n_blocks"))
    )
    first_pass = checkpoint(
        _compare_within_tiles(
            members.withColumn("block", explode(blocks)), ["block"], hasher
        )
    )

    multi_block_members = members.filter(col("n_blocks") > 1)
    unmatched = checkpoint(
        multi_block_members.join(
            first_pass.filter(~col("with_hub")), ["hub", *DOC_KEY], "left_semi"
        )
    )
    unmatched_block_counts = _block_counts(unmatched, block_docs, "n_stray_blocks")
    replicated_unmatched = lookup(
        unmatched, unmatched_block_counts, "hub", "inner"
    ).withColumns(
        {
            "stray_block": _assigned_block("n_stray_blocks"),
            "block": explode(_all_blocks("n_blocks")),
        }
    )
    replicated_members = lookup(
        multi_block_members, unmatched_block_counts, "hub", "inner"
    ).withColumns(
        {
            "stray_block": explode(_all_blocks("n_stray_blocks")),
            "block": _assigned_block("n_blocks"),
        }
    )
    second_pass = _compare_within_tiles(
        replicated_unmatched.unionByName(replicated_members),
        ["stray_block", "block"],
        hasher,
    )
    return first_pass.unionByName(second_pass).select("doc_id", "root")


def _assign_components(
    texts: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_hashes: int = 256,
    miss_chance: float = 1e-5,
    block_docs: int = 512,
) -> DataFrame:
    """Return one row per document with `n_rows`, `n_shingles` and `root`.

    `root` is the smallest id in the document's component, or null if that is the document's own id.
    """
    hasher = MinHasher.plan(shingle_words, threshold, n_hashes, miss_chance)
    with StagedSteps() as steps:
        sketches = checkpoint(
            add_columns(
                texts,
                partial(_compute_sketches, hasher=hasher),
                _SKETCH_SCHEMA,
                col("text"),
            ).drop("text")
        )
        documents = checkpoint(_assign_representatives(sketches))
        representatives = documents.filter(
            (col("doc_id") == col("same_as")) & (col("n_shingles") > 0)
        )
        candidate_groups = _build_candidate_groups(
            sketches.join(representatives, DOC_KEY, "left_semi"), block_docs
        )
        candidate_signatures = (
            sketches.drop("bands", *_SET_KEY)
            .join(candidate_groups, DOC_KEY)
            .dropDuplicates(DOC_KEY)
        )
        candidates = checkpoint(
            texts.join(candidate_signatures, DOC_KEY).dropDuplicates(DOC_KEY)
        )
        edges = _build_duplicate_edges(candidates, hasher, block_docs).union(
            documents.select("doc_id", "same_as")
        )
        roots = connected_components(edges).withColumnRenamed("node", "doc_id")
        assignments = checkpoint(documents.join(roots, "doc_id", "left"))
        steps.keep_newest()
    return assignments


def group_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (true for that id).

    Texts are split on ASCII whitespace and only A-Z is lowercased. Documents are linked if their shingle sets,
    with `shingle_words` (5) words per shingle, have a Jaccard similarity of at least `threshold` (0.8). Every link
    is verified on the full sets. With `n_hashes` (256) hash functions, a pair exactly at the threshold is missed
    with probability at most `miss_chance` (0.00001). Each task compares `block_docs` (512) documents, fewer if
    they are long, against as many others.

    Texts that are null or have no words are never linked. Rows with the same id belong to the same component.
    Rows with a null id have no component and are kept.
    """
    joined, struct_col = join_by_doc_key(
        docs,
        _assign_components(select_keyed_texts(docs, id_col, text_col), **settings),
        id_col,
        text_col,
    )
    assignment = col(struct_col)
    output_cols = {
        "n_shingles": assignment["n_shingles"],
        "component_id": coalesce(assignment["root"], assignment["doc_id"]),
        "kept": assignment["root"].isNull(),
    }
    return joined.select(
        *columns_except(docs, output_cols),
        *[value.alias(name) for name, value in output_cols.items()]
    )


def remove_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Return the documents kept by `group_near_duplicates`. If a document has multiple rows, keep the one that sorts first."""
    assignments = _assign_components(
        select_keyed_texts(docs, id_col, text_col), **settings
    )
    multi_row_docs = assignments.filter(col("root").isNull() & (col("n_rows") > 1))
    joined, struct_col = join_by_doc_key(
        docs,
        assignments.filter(col("root").isNotNull()).union(multi_row_docs),
        id_col,
        text_col,
    )
    single_row_docs = joined.filter(col(struct_col).isNull()).drop(struct_col)
    joined, struct_col = join_by_doc_key(
        docs, checkpoint(multi_row_docs), id_col, text_col
    )
    min_row = F.min(struct(*columns_except(docs, []))).alias("row")
    return single_row_docs.union(
        joined.filter(col(struct_col).isNotNull())
        .groupBy(struct_col)
        .agg(min_row)
        .select("row.*")
    )
