from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyard.llm.sentence_pieces import decode_pieces
from tallyard.llm.tables import SCHEMAS
from tests.llm.support import piece_model, random_text
from tests.support import arrow_table, make_df, collect_rows, read_source_rows

STAGES = dict(corpus_pipeline.STAGES)
ITEM = random_text(100, 30, "abcdef")
PASSAGE = random_text(101, 60, "abcdef")


def text(seed):
    return random_text(seed, 200, "abcdef")


def make_document(doc_id, content, lang="xx"):
    return (doc_id, content, lang, "web", content and len(content) or 0)


@pytest.fixture
def corpus(tables):
    """Create a tables directory containing a one-item benchmark and return its path."""
    Path(tables).mkdir()
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], [(1, ITEM)]), f"{tables}/benchmark.parquet"
    )
    return tables


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_results(
    spark, corpus, shared
):
    rows = [
        make_document(1, text(1)),
        make_document(2, text(1) + " fad"),
        make_document(3, f"{text(3)}<{PASSAGE}>"),
        make_document(4, f"{text(4)}[{PASSAGE}]", lang=None),
        make_document(5, f"{text(5)} {ITEM}"),
        make_document(6, "12345 !!!"),
        make_document(7, random_text(7, 50, "uvwxyz"), lang=None),
        make_document(8, None),
        make_document(9, PASSAGE),
        make_document(1, text(1)),
    ]
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), f"{corpus}/documents.parquet"
    )
    decoded_df = decode_pieces(corpus_pipeline.run(spark, corpus), piece_model())
    assert collect_rows(decoded_df, "doc_id", "lang", "decoded_text") == [
        (1, "xx", text(1)),
        (3, "xx", f"{text(3)}<{PASSAGE}>"),
        (4, "xx", f"{text(4)}[]"),
    ]
    assert len(list(shared.iterdir())) == 1


def test_drops_unknown_languages_in_same_script_and_keeps_clean_documents(
    spark, sample_tables
):
    # Synthetic Italian, Dutch and Indonesian sentences.
    unknown_lang_texts = [
        "Il governo ha deciso di rinviare la riunione alla prossima settimana perché mancano ancora molti documenti.",
        "De regering heeft besloten de vergadering uit te stellen tot volgende week omdat er nog stukken ontbreken.",
        "Pemerintah memutuskan untuk menunda rapat sampai minggu depan karena dokumen belum lengkap.",
    ]
    clean_docs = [
        make_document(doc["doc_id"], doc["text"], doc["lang"])
        for doc in read_source_rows(sample_tables, "documents")
    ]
    unlabelled_docs = [
        make_document(-i, content, lang=None)
        for i, content in enumerate(unknown_lang_texts, start=1)
    ]
    filtered_df = STAGES["language_id"](
        spark,
        make_df(spark, SCHEMAS["documents"], clean_docs + unlabelled_docs),
        sample_tables,
    )
    assert collect_rows(filtered_df, "doc_id") == sorted(doc[:1] for doc in clean_docs)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, corpus, side_by_side, stage
):
    rows = [
        make_document(1, text(1)),
        make_document(1, text(1)),
        make_document(2, ""),
        (3, None, None, None, None),
    ]
    rows += [
        make_document(None, text(4)),
        make_document(5, random_text(5, 50_000, "abcdef")),
    ]
    extra_cols = dict.fromkeys(
        ["kept", "facts", "lang_score", "kept_bytes", "contaminated", "token_ids"],
        lit("mine"),
    )
    docs_df = make_df(spark, SCHEMAS["documents"], rows).withColumns(extra_cols)
    result = side_by_side(lambda stage: STAGES[stage](spark, docs_df, corpus).toArrow())
    expected = {"language_id": [1, 1, 5, None], "near_dedup": [1, 2, 3, 5, None]}.get(
        stage, [1, 1, 2, 3, 5, None]
    )
    assert result.sort_by("doc_id")["doc_id"].to_pylist() == expected
    if stage != "sentence_pieces":
        assert {tuple(row.values()) for row in result.to_pylist()} <= set(rows)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, corpus, side_by_side, stage):
    assert (
        side_by_side(
            lambda stage: STAGES[stage](
                spark, make_df(spark, SCHEMAS["documents"], []), corpus
            ).count()
        )
        == 0
    )
