"""Validate each query on the sample tables against SQL, brute force, the tokenizer libraries or held-out labels."""

import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyard.llm import queries, sql
from tests.llm.support import byte_tokenizer, piece_model
from tests.llm.test_repeated_spans import brute_force
from tests.support import assert_matches_sql, collect_rows, sha256, read_source_rows


@pytest.fixture(scope="module")
def docs(sample_tables):
    return sorted(
        read_source_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    )


def test_balanced_shards(spark, sample_tables, docs):
    result_df = queries.balanced_shards(spark, sample_tables)
    assert_matches_sql(
        result_df.select("doc_id", "size", "shard", "slot"),
        sql.BALANCED_SHARDS_SQL,
        sample_tables,
    )
    assert collect_rows(result_df, "doc_id", "text_crc32") == [
        (doc["doc_id"], zlib.crc32(doc["text"].encode())) for doc in docs
    ]


def test_repeated_span_removal(spark, sample_tables, docs):
    expected = [
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
            spans,
        )
        for doc, (kept_bytes, spans) in zip(
            docs, brute_force([doc["text"] for doc in docs], 100)
        )
    ]
    assert collect_rows(queries.repeated_span_removal(spark, sample_tables)) == expected


def test_repeated_line_removal_deduplicates_long_lines_and_preserves_vocabulary(
    spark, sample_tables, docs
):
    cleaned_texts = [
        text
        for _, text in collect_rows(
            queries.repeated_line_removal(spark, sample_tables), "doc_id", "text"
        )
    ]
    long_lines = [
        line for text in cleaned_texts for line in text.split("\n") if len(line) > 40
    ]
    assert len(long_lines) == len(set(long_lines))
    assert set(" ".join(cleaned_texts).casefold().split()) == {
        word for doc in docs for word in doc["text"].casefold().split()
    }


def test_repeated_line_removal_removes_all_occurrences_after_first(
    spark, sample_tables, docs
):
    removed_spans = dict(
        collect_rows(
            queries.repeated_line_removal(spark, sample_tables),
            "doc_id",
            "removed_spans",
        )
    )
    seen = set()
    for doc in docs:
        for line in re.finditer(r"\S(?:.*\S)?", doc["text"]):
            if line[0] in seen:
                assert any(
                    span["start"] <= line.start() < line.end() <= span["end"]
                    for span in removed_spans[doc["doc_id"]]
                )
            seen.add(line[0])


def test_piece_encoding(spark, sample_tables, docs):
    encoded = SentencePieceProcessor(model_file=piece_model()).encode(
        [doc["text"] for doc in docs]
    )
    expected = [
        (doc["doc_id"], token_ids, len(token_ids), True)
        for doc, token_ids in zip(docs, encoded)
    ]
    assert collect_rows(queries.piece_encoding(spark, sample_tables)) == expected


def test_benchmark_leaks(spark, sample_tables, docs):
    items = read_source_rows(sample_tables, "benchmark")
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    leaks = collect_rows(
        queries.benchmark_leaks(spark, sample_tables).selectExpr(
            "doc_id", "inline(leaks)"
        )
    )
    assert exact_matches and exact_matches <= {
        (doc_id, item_id) for doc_id, item_id, distance in leaks if distance == 0
    }
    assert len(leaks) < 1.5 * len(exact_matches)


def test_nearest_vectors(spark, sample_tables):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_tables),
        sql.NEAREST_VECTORS_SQL,
        sample_tables,
    )


def test_language_predictions(spark, sample_tables, docs):
    predictions = collect_rows(queries.language_predictions(spark, sample_tables))
    assert [held_out for _, held_out, *_ in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in docs
    ]
    is_correct = [
        lang == doc["lang"]
        for doc, (_, held_out, lang, _) in zip(docs, predictions)
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_near_duplicate_groups(spark, sample_tables):
    groups_df = queries.near_duplicate_groups(spark, sample_tables)
    assert_matches_sql(groups_df, sql.NEAR_DUPLICATE_GROUPS_SQL, sample_tables)


def test_token_counts(spark, sample_tables, docs):
    counts = map(
        len,
        Tokenizer.from_file(byte_tokenizer()).encode_batch(
            [doc["text"] for doc in docs]
        ),
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(docs, counts)
    ]
    assert collect_rows(queries.token_counts(spark, sample_tables)) == expected


def test_quality_scores(spark, sample_tables):
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_source_rows(sample_tables, "labels")
    }
    predictions = collect_rows(
        queries.quality_scores(spark, sample_tables).filter("held_out"),
        "doc_id",
        "predicted",
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.97 * len(is_correct)
