import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.decontamination import find_benchmark_leaks
from tallyard.llm.edit_distance import (
    min_substring_edit_distance,
    may_match_within_edits,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import make_df, collect_rows


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def add_typos(text, n_edits, rng):
    """Return a copy of `text` with synthetic typos: random deletions, substitutions and insertions."""
    chars = list(text)
    for i in rng.sample(
        [i for i, char in enumerate(text) if char != " " and text[i - 1] != " "],
        n_edits,
    ):
        new_char = rng.choice(string.ascii_lowercase)
        chars[i] = rng.choice(["", new_char, chars[i] + new_char])
    return "".join(chars)


def find_leaks(spark, texts, items, **options):
    result_df = find_benchmark_leaks(
        make_documents_df(spark, texts),
        make_df(spark, "item_id long, text string", items),
        **options,
    )
    return [
        [tuple(leak.values()) for leak in doc_leaks]
        for _, doc_leaks in collect_rows(result_df, "doc_id", "leaks")
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_edit_distance_matches_reference_implementation(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 1000), st.integers(0, 20))
def test_prefilter_has_no_false_negatives(seed, n_edits):
    pattern = random_text(seed, 20)
    text = add_typos(pattern, n_edits, random.Random(seed))
    assert may_match_within_edits(
        pattern, text, min_substring_edit_distance(pattern, text)
    )


def test_prefilter_rejects_text_sharing_only_a_phrase():
    pattern = random_text(1, 40)
    assert not may_match_within_edits(
        pattern, pattern[:50] + random_text(2, 40), len(pattern) // 10
    )


def test_detects_heavily_edited_items_with_exact_edit_distance(spark):
    rng = random.Random(0)
    items = [random_text(seed, 8 + seed) for seed in range(40)]
    leaked_item_ids = [i % 40 for i in range(160)]
    texts = [
        f"{random_text(1000 + i, i % 9)} {add_typos(items[item_id], len(items[item_id]) // 10, rng)} {random_text(2000 + i, 4)}"
        for i, item_id in enumerate(leaked_item_ids)
    ]
    leaks = find_leaks(
        spark,
        texts + [random_text(3000 + i, 200) for i in range(50)],
        list(enumerate(items)),
    )
    assert not any(leaks[160:])
    assert sum(map(bool, leaks)) >= 0.95 * 160
    for doc_leaks, item_id, text in zip(leaks, leaked_item_ids, texts):
        assert doc_leaks in (
            [],
            [(item_id, reference_edit_distance(items[item_id], text))],
        )


def test_detects_unedited_item_at_any_offset_ignoring_case_and_punctuation(spark):
    item = random_text(1, 13)
    texts = [
        f"{'x' * offset} {item.upper().replace(' ', ',  ')}!" for offset in range(70)
    ]
    assert find_leaks(spark, texts, [(7, item)]) == [[(7, 0)]] * 70


def test_partial_match_is_not_a_leak(spark):
    item = random_text(1, 60)
    assert find_leaks(
        spark, [item[: len(item) // 2] + random_text(2, 60)], [(1, item)]
    ) == [[]]


def test_short_items_require_exact_whole_word_match(spark):
    texts = [
        "Quiz: WHO wrote  it? 42, 42",
        "who wrote it",
        "who wrote items 142",
        "who wrote",
        "it",
        "who wrate it",
    ]
    assert find_leaks(spark, texts, [(1, "Who wrote it?"), (2, "42"), (3, "?!")]) == [
        [(1, 0), (2, 0)],
        [(1, 0)],
        *[[]] * 4,
    ]


def test_reduces_tile_width_when_repetitions_miss_target_recall(spark):
    rng = random.Random(0)
    items = [random_text(seed, 20)[:23] + "x" for seed in range(100)]
    texts = [add_typos(item, 6, rng) for item in items]
    leaks = find_leaks(spark, texts, list(enumerate(items)), max_edit_ratio=0.25)
    assert (
        sum(item_id in dict(doc_leaks) for item_id, doc_leaks in enumerate(leaks)) >= 97
    )


def test_handles_edge_case_benchmark_items(spark):
    ascii_text = random_text(1, 20)
    japanese_text = "これはテストのために作られた十分に長い日本語の文章です"
    items = [
        (1, None),
        (2, ""),
        (3, "the"),
        (5, ascii_text),
        (4, ascii_text.title()),
        (None, japanese_text),
        (6, "a" * 300),
    ]
    assert find_leaks(
        spark, [f"the {ascii_text} {japanese_text}", "a" * 50_000], items
    ) == [[(None, 0), (3, 0), (4, 0)], [(6, 0)]]


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(spark, [random_text(1, 50)], []) == [[]]


def test_rejects_oversized_tile_width(spark):
    with pytest.raises(ValueError, match="tile"):
        find_leaks(spark, [], [], tile_widths=[32])
