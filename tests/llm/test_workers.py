import gc
import weakref
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallyard.llm.sentence_pieces import PieceCodec
from tallyard.llm.token_counts import TokenCounter
from tallyard.llm.workers import BoundedCache
from tests.llm.support import EDGE_CASE_TEXTS, byte_tokenizer, piece_model, random_text


@pytest.fixture
def no_cycle_collector():
    gc.collect()
    gc.disable()
    yield
    gc.enable()


def find_live_memos():
    return {
        id(obj): weakref.ref(obj)
        for obj in gc.get_objects()
        if type(obj) is BoundedCache
    }


@pytest.mark.parametrize(
    ("kind", "use", "file"),
    [
        (PieceCodec, PieceCodec.encode, piece_model),
        (TokenCounter, TokenCounter.count, byte_tokenizer),
    ],
)
def test_deleting_tokenizer_frees_caches_without_cyclic_gc(
    no_cycle_collector, kind, use, file
):
    existing_caches = find_live_memos()
    tokenizer = kind(Path(file()).read_bytes())
    use(tokenizer, random_text(1, 50))
    new_cache_refs = [
        ref
        for cache_id, ref in find_live_memos().items()
        if cache_id not in existing_caches
    ]
    del tokenizer
    assert new_cache_refs and all(ref() is None for ref in new_cache_refs)


def test_full_cache_retains_earliest_keys_and_returns_correct_values():
    cache = BoundedCache(str.upper, capacity=8, longest_key=3)
    keys = [f"k{i}" for i in range(30)] + ["too long"]
    assert [cache[key] for key in keys] == [key.upper() for key in keys]
    assert len(cache) <= 8 and "k0" in cache and "too long" not in cache


def test_cache_rejects_zero_capacity():
    with pytest.raises(ValueError, match="room"):
        BoundedCache(str.upper, capacity=0)


@pytest.mark.parametrize("memo_entries", [1, 10])
def test_cache_size_does_not_affect_token_ids(memo_entries):
    text = " ".join([random_text(1, 100), *EDGE_CASE_TEXTS] * 2)
    codec = PieceCodec(Path(piece_model()).read_bytes(), memo_entries)
    assert codec.encode(text).tolist() == SentencePieceProcessor(
        model_file=piece_model()
    ).encode(text)
