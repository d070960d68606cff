"""Contract tests for all document operators: nulls, long texts, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from tallyard.llm.decontamination import find_benchmark_leaks
from tallyard.llm.language_id import identify_languages, train_language_filters
from tallyard.llm.near_duplicates import group_near_duplicates
from tallyard.llm.quality import score_quality, train_quality_model
from tallyard.llm.repeated_lines import remove_repeated_lines
from tallyard.llm.repeated_spans import remove_repeated_spans
from tallyard.llm.sentence_pieces import decode_pieces, encode_pieces
from tallyard.llm.sharding import assign_shards
from tallyard.llm.tables import SCHEMAS
from tallyard.llm.token_counts import count_tokens
from tallyard.sources.folders import output_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    make_documents_df,
    piece_model,
    random_text,
)
from tests.support import make_df

PASSAGE = random_text(1, 40)
ROWS = [
    *enumerate([None, *EDGE_CASE_TEXTS, random_text(2, 60_000), "la " * 30_000]),
    *[(50, PASSAGE)] * 2,
    (50, random_text(3, 40)),
    (None, PASSAGE),
    (None, None),
]
PASSTHROUGH_COLUMNS = [
    "facts",
    "facts_",
    "text_hash",
    "key",
    "row",
    "block",
    "digest",
    "content",
    "root",
    "first",
    "a.b",
    "x y",
]
OVERWRITTEN_COLUMNS = [
    "size",
    "SHARD",
    "slot",
    "kept_bytes",
    "removed_spans",
    "kept_text",
    "token_ids",
    "lossless",
    "decoded_text",
    "contaminated",
    "leaks",
    "lang_pred",
    "lang_score",
    "n_shingles",
    "component_id",
    "kept",
    "n_tokens",
    "quality_score",
]

OPERATORS = {
    "shards": lambda df: assign_shards(df, 4),
    "spans": remove_repeated_spans,
    "lines": remove_repeated_lines,
    "pieces": lambda df: decode_pieces(encode_pieces(df, piece_model()), piece_model()),
    "leaks": lambda df: find_benchmark_leaks(
        df, make_df(df.sparkSession, SCHEMAS["benchmark"], [(1, PASSAGE)])
    ),
    "languages": lambda df: identify_languages(
        df, train_language_filters(df, label_col="key")
    ),
    "near copies": group_near_duplicates,
    "token counts": lambda df: count_tokens(
        df, byte_tokenizer(), output_folder(df.sparkSession, None)
    ),
    "quality": lambda df: score_quality(
        df, train_quality_model(df.withColumn("quality", col("doc_id") % 2))
    ),
}
EXPECTED_FOR_NULL_TEXT = {
    "shards": {"size": 1},
    "spans": {"kept_bytes": b"", "removed_spans": []},
    "lines": {"kept_text": "", "removed_spans": []},
    "pieces": {"token_ids": [], "lossless": True, "decoded_text": ""},
    "leaks": {"contaminated": False, "leaks": []},
    "languages": {"lang_pred": "und", "lang_score": 0.0},
    "near copies": {"n_shingles": 0, "kept": True},
    "token counts": {"n_tokens": 0},
    "quality": {},
}
EXPECTED_FOR_NULL_ID_DUPLICATE = {
    "spans": {"kept_bytes": PASSAGE.encode()},
    "lines": {"kept_text": PASSAGE},
    "leaks": {"contaminated": True},
    "near copies": {"component_id": None, "kept": True},
}


def make_documents_with_extra_columns(spark, rows):
    return make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in [*PASSTHROUGH_COLUMNS, *OVERWRITTEN_COLUMNS]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_returns_expected_values(
    spark, side_by_side, name
):
    result = side_by_side(
        lambda name: OPERATORS[name](
            make_documents_with_extra_columns(spark, ROWS)
        ).toArrow()
    )
    result_rows = result.to_pylist()
    assert sorted(map(str.lower, result.column_names)) == sorted(
        map(str.lower, make_documents_with_extra_columns(spark, []).columns)
    )
    assert sorted(
        [(row["doc_id"], row["text"]) for row in result_rows], key=repr
    ) == sorted(ROWS, key=repr)
    assert {row[column] for row in result_rows for column in PASSTHROUGH_COLUMNS} == {
        "mine"
    }
    for row in result_rows:
        if row["text"] is None:
            assert row | EXPECTED_FOR_NULL_TEXT[name] == row
        elif row["doc_id"] is None:
            assert row | EXPECTED_FOR_NULL_ID_DUPLICATE.get(name, {}) == row
    first_row, duplicate_row = [
        row | {"slot": 0, "shard": 0}
        for row in result_rows
        if (row["doc_id"], row["text"]) == (50, PASSAGE)
    ]
    assert first_row == duplicate_row


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, side_by_side, name):
    assert (
        side_by_side(
            lambda name: OPERATORS[name](
                make_documents_with_extra_columns(spark, [])
            ).collect()
        )
        == []
    )
