import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.arrays import counts_to_offsets
from tallyard.llm.repeated_spans import remove_repeated_spans
from tallyard.llm.suffix_array import build_suffix_arrays
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_rows


def brute_force(texts, width):
    """Return each text's kept bytes and removed spans by tracking every sliding window in a set."""
    seen, results = set(), []
    for data in (text.encode() for text in texts):
        removed = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed)
        ]
        results.append(
            (
                bytes(
                    byte for byte, is_removed in zip(data, removed) if not is_removed
                ),
                spans,
            )
        )
    return results


def make_overlapping_texts(seed, n_texts):
    """Generate texts from substrings of a shared passage, random words and short repeating patterns."""
    rng = random.Random(seed)
    passage = random_text(seed, 90, "abcdé\x00")

    def make_fragment():
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.randint(20, 260)]
        pattern = rng.choice(["a", "ab", "abc ", "\x00"])
        return rng.choice(
            [
                excerpt,
                excerpt,
                random_text(rng.random(), rng.randint(0, 12)),
                pattern * rng.randint(1, 120),
            ]
        )

    return [
        "".join(make_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(n_texts)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = counts_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("width", "max_bucket"), [(100, 128), (100, 2), (32, 128), (45, 1)]
)
def test_span_removal_matches_brute_force_for_any_bucket_size(
    spark, configure, side_by_side, width, max_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = make_overlapping_texts(7, 200)

    def remove_spans(width, max_bucket):
        deduplicated_df = remove_repeated_spans(
            make_documents_df(spark, texts), width, max_bucket=max_bucket
        )
        return collect_rows(deduplicated_df, "doc_id", "kept_bytes", "removed_spans")

    assert [row[1:] for row in side_by_side(remove_spans)] == brute_force(texts, width)


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = random_text(1, 40)[:100]
    texts = [
        passage,
        "#" + passage[:99] + "#",
        "+" + passage[:50],
        passage[50:] + "+",
        "<" + passage + ">",
    ]
    actual = collect_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "kept_bytes"
    )
    assert [kept_bytes.decode() for _, kept_bytes in actual] == [*texts[:4], "<>"]


def test_whole_characters_option_preserves_partially_repeated_characters(spark):
    passage = random_text(1, 40)
    docs_df = make_documents_df(spark, [f"é{passage}é", f"©{passage}è"])
    assert collect_rows(remove_repeated_spans(docs_df), "doc_id", "kept_bytes")[1] == (
        1,
        b"\xc2\xa8",
    )
    assert collect_rows(
        remove_repeated_spans(docs_df, whole_characters=True), "doc_id", "kept_bytes"
    )[1] == (1, "©è".encode())
