import hashlib
import os
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from tokenizers import Tokenizer

from tallyard.llm.frames import checkpoint
from tallyard.llm.token_counts import TokenCounter, _find_cache_misses, count_tokens
from tallyard.llm.workers import BoundedCache
from tests.llm.support import EDGE_CASE_TEXTS, byte_tokenizer, make_documents_df
from tests.support import collect_rows


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(byte_tokenizer()).read_bytes())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_tokenizer())


def get_token_counts(spark, texts, cache_dir, tokenizer_path=None, **options):
    counts_df = count_tokens(
        make_documents_df(spark, texts),
        tokenizer_path or byte_tokenizer(),
        cache_dir,
        **options,
    )
    return [n for _, n in collect_rows(counts_df, "doc_id", "n_tokens")]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_TEXTS, "'s", "\n", " ", "<|endoftext|>"])
        | st.text(max_size=4)
    ).map("".join)
)
def test_per_word_counting_matches_reference_tokenizer(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_unicode_whitespace_splitting_matches_reference_tokenizer(counter, library):
    for space in [
        *filter(str.isspace, map(chr, range(sys.maxunicode))),
        chr(0x180E),
        chr(0x200B),
        chr(0xFEFF),
    ]:
        text = f"a{space}b \n{space}\n\n c.{space}{space} {space}'s\n\n{space}"
        assert counter.count(text) == len(library.encode(text))


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, out):
    assert get_token_counts(spark, ["one two", "one two", None, ""], out) == [
        2,
        2,
        0,
        0,
    ]
    (cache_dir,) = Path(out).iterdir()
    assert pq.read_table(cache_dir).num_rows == 2
    # Seed the cache with a deliberately wrong count to verify that cached texts are not re-encoded.
    fake_entries = {
        "digest": [hashlib.sha256(b"stored").digest()] * 2,
        "n_tokens": [99, 99],
    }
    pq.write_table(pa.table(fake_entries), cache_dir / "part-planted.parquet")
    assert get_token_counts(spark, ["one two", "stored", "three"], out) == [2, 99, 1]
    assert pq.read_table(cache_dir).num_rows == 5


def test_few_misses_in_large_cache_are_selected_before_shuffling_text(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    contents_df = checkpoint(
        spark.range(5000).selectExpr(
            "unhex(sha2(string(id), 256)) AS digest", "string(id) AS content"
        )
    )
    misses_df = _find_cache_misses(
        contents_df, checkpoint(contents_df.filter("content != '7'").select("digest"))
    )
    misses_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]
    assert collect_rows(misses_df, "content") == [("7",)]


def test_counts_are_cached_per_tokenizer(spark, out):
    for path in (
        byte_tokenizer(),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    ):
        encoded = Tokenizer.from_file(path).encode_batch(
            EDGE_CASE_TEXTS, add_special_tokens=False
        )
        assert get_token_counts(spark, EDGE_CASE_TEXTS, out, path) == list(
            map(len, encoded)
        )


def test_texts_equal_after_normalization_share_cache_entry(spark, out):
    assert get_token_counts(spark, ["one two", "  one two "], out, normalize=trim) == [
        2,
        2,
    ]
    assert pq.read_table(out).num_rows == 1


def test_cache_respects_limits_and_returns_correct_values():
    cache = BoundedCache(len, capacity=8, longest_key=20)
    assert [cache["x" * length] for length in range(40)] == list(range(40))
    assert len(cache) <= 8 and max(map(len, cache)) <= 20
