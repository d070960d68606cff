"""Corpus pipeline: language identification, near-deduplication, substring deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the tables directory. All but the last return exactly
the columns of `documents`, and all accept an empty table. Exact duplicate rows are deduplicated in the second
stage; a row with a null id is never treated as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    map_from_arrays,
    size,
    try_element_at,
    when,
)

from tallyard.llm.decontamination import find_benchmark_leaks
from tallyard.llm.frames import checkpoint
from tallyard.llm.language_id import (
    identify_languages,
    compute_rejection_thresholds,
    train_language_filters,
)
from tallyard.llm.near_duplicates import remove_near_duplicates
from tallyard.llm.repeated_spans import remove_repeated_spans
from tallyard.llm.sentence_pieces import encode_pieces
from tallyard.llm.tables import read_corpus_table
from tallyard.llm.tokenizer_files import PIECE_MODEL, tokenizer_path
from tallyard.sources.folders import StagedSteps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Lower bound on the per-language thresholds learned from held-out documents.
MIN_LANGUAGE_SCORE = 0.3
# Shuffles in the earlier stages fill the executor heaps, leaving less memory for the encoder's cache.
ENCODER_CACHE_SIZE = 170_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no labelled language, and fill in a missing `lang`.

    Each language's score threshold is learned from its held-out documents. If no document is labelled, there is
    no training data and all rows are kept. Otherwise, empty texts are dropped, long texts are scored in full,
    duplicate rows get the same result and ties are broken by language name.
    """
    model = train_language_filters(docs)
    if not model.languages:
        return docs.select(*DOCUMENT_COLUMNS)
    learned_thresholds = compute_rejection_thresholds(docs)
    min_scores = [
        max(learned_thresholds.get(language, 0.0), MIN_LANGUAGE_SCORE)
        for language in model.languages
    ]
    thresholds = map_from_arrays(lit(list(model.languages)), lit(min_scores))
    known_df = identify_languages(docs, model).filter(
        col("lang_score") >= try_element_at(thresholds, "lang_pred")
    )
    return known_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, and keep the smallest id in each cluster.

    Rows with a null or empty text or a null id are never clustered and are kept. Long texts are compared in full.
    Among rows with the same id and text, the one that sorts first is kept.
    """
    return remove_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 100 bytes or more that occur earlier in the corpus, and drop documents that become empty.

    Documents are ordered by id, with ties broken by text hash. Null and empty texts, and those with a null id, are
    unchanged. Rows with the same id and text are not deduplicated against each other. `n_chars` is recomputed.
    """
    deduped_df = remove_repeated_spans(docs, 100, whole_characters=True)
    filtered_df = deduped_df.filter(
        (length("kept_bytes") > 0) | (size("removed_spans") == 0)
    )
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    return filtered_df.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match for an item in the `benchmark` table.

    Null and empty texts are never contaminated. Long texts are searched in full; duplicate rows get the same result.
    """
    flagged_df = find_benchmark_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, the token count and whether the encoding is lossless.

    Returns one row per input row, including duplicates. Null and empty texts have no tokens, and long texts
    are not truncated.
    """
    encoded_df = encode_pieces(
        docs, tokenizer_path(PIECE_MODEL), memo_entries=ENCODER_CACHE_SIZE
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet in the shared directory.

    The previous checkpoint is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with StagedSteps() as checkpoints:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
            checkpoints.keep_newest()
    return docs
