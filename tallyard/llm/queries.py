"""Queries that run each corpus operator with production settings on a full table from `tables_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyard.llm.decontamination import find_benchmark_leaks
from tallyard.llm.frames import text_or_empty
from tallyard.llm.language_id import identify_languages, train_language_filters
from tallyard.llm.near_duplicates import group_near_duplicates
from tallyard.llm.quality import score_quality, train_quality_model
from tallyard.llm.repeated_lines import remove_repeated_lines
from tallyard.llm.repeated_spans import remove_repeated_spans
from tallyard.llm.sentence_pieces import encode_pieces
from tallyard.llm.sharding import assign_shards
from tallyard.llm.tables import read_corpus_table
from tallyard.llm.token_counts import count_tokens
from tallyard.llm.tokenizer_files import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from tallyard.llm.top_k import quantize, top_k_inner_products
from tallyard.llm.training import bounded_sample
from tallyard.sources.folders import output_folder

__all__ = [
    "balanced_shards",
    "benchmark_leaks",
    "language_predictions",
    "near_duplicate_groups",
    "nearest_vectors",
    "piece_encoding",
    "quality_scores",
    "repeated_line_removal",
    "repeated_span_removal",
    "token_counts",
]


def _n_bytes() -> Column:
    return octet_length(text_or_empty("text")).cast("long").alias("n_bytes")


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def balanced_shards(
    spark: SparkSession, tables_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and a slot, so that shards are contiguous and nearly equal in bytes."""
    return assign_shards(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
        n_shards,
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_span_removal(
    spark: SparkSession, tables_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Deduplicate substrings of at least `min_bytes`, and summarize each document's removed and remaining bytes."""
    return remove_repeated_spans(
        read_corpus_table(spark, tables_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, and return each document's remaining text and removed spans."""
    return remove_repeated_lines(
        read_corpus_table(spark, tables_dir, "documents"), min_words=1
    ).select(
        "doc_id",
        col("kept_text").alias("text"),
        (length(text_or_empty("text")) - length("kept_text"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
    )


def piece_encoding(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, and check whether the round trip is lossless."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing one edit per ten characters."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    annotated = find_benchmark_leaks(docs, benchmark)
    return annotated.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def nearest_vectors(
    spark: SparkSession, tables_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """For each vector whose id is a multiple of `query_every`, find the `k` others with the highest inner product."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged `held_out`."""
    docs = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over three-word shingles."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    grouped = group_near_duplicates(docs, threshold=0.85, shingle_words=3)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(
    spark: SparkSession,
    tables_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents over `limit`. Creates a new cache if `cache_dir` is not set."""
    docs = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", _n_bytes()
    )
    counted = count_tokens(
        docs,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        output_folder(spark, cache_dir),
    )
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def quality_scores(
    spark: SparkSession, tables_dir: str, max_examples: int = 8_000
) -> DataFrame:
    """Score each document's quality, training on at most `max_examples` labels with one of three folds `held_out`."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels").filter(
        ~_in_fold(3, 1) & col("quality").isin(0, 1)
    )
    matched_labels = labels.join(docs, "doc_id", "left_semi")
    examples = docs.join(
        broadcast(bounded_sample(matched_labels, max_examples)), "doc_id"
    )
    return score_quality(
        docs, train_quality_model(examples, max_rows=max_examples)
    ).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
