"""Deduplicate lines or paragraphs across a corpus by grouping on digests of their normalized text."""

import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, struct

from tallyard.llm import arrays
from tallyard.llm.frames import (
    DOC_KEY,
    add_columns,
    join_by_doc_key,
    column,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)

Span = tuple[int, int]
# (start, end, is_whole), where is_whole is True for a line or paragraph and False for a sentence.
Unit = tuple[int, int, bool]

_UNIT_DELIMITERS = {
    "line": re.compile(r"\n(?:\s*\n)?"),
    "paragraph": re.compile(r"\n\s*\n"),
}
_SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")
_DIGESTS_SCHEMA = "digests array<struct<high: long, low: long>>"
_RESULT_SCHEMA = "kept_text string, removed_spans array<struct<start: long, end: long>>"


def _normalize_unit(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _split_units(text: str, unit_end: re.Pattern, sentences: bool) -> list[Unit]:
    """Return the span of each line or paragraph, including trailing newlines, optionally followed by its sentences."""
    units = []
    for start, end in pairwise(
        [0, *[match.end() for match in unit_end.finditer(text)], len(text)]
    ):
        if length := len(text[start:end].rstrip()):
            units.append((start, end, True))
            if sentences:
                splits = [
                    match.end() for match in _SENTENCE_END.finditer(text, start, end)
                ]
                units += [
                    (low, high, False)
                    for low, high in pairwise(
                        [start, *splits, start + length if splits else end]
                    )
                ]
    return units


def _hash_units(texts: pa.Array, units_of: Callable[[str], list[Unit]]) -> list:
    digests, counts = bytearray(), []
    for text in arrays.to_strings(texts):
        units = units_of(text)
        counts.append(len(units))
        for start, end, is_whole in units:
            # Seed with is_whole so that a short line is not treated as a duplicate of a sentence it happens to equal.
            digests += xxhash.xxh3_128_digest(
                _normalize_unit(text[start:end]).encode(), is_whole
            )
    halves = np.frombuffer(digests, np.int64)
    return [
        arrays.to_lists(
            arrays.counts_to_offsets(counts), {"high": halves[::2], "low": halves[1::2]}
        )
    ]


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _find_spans_to_remove(
    text: str, duplicates: list[Unit], min_chars: int, min_words: int
) -> list[Span]:
    """Return duplicate lines or paragraphs of at least `min_words`, and runs of duplicates of at least `min_chars`."""
    runs = _merge_spans([(start, end) for start, end, _ in duplicates])
    long_runs = [
        (start, end)
        for start, end in runs
        if len(_normalize_unit(text[start:end])) >= min_chars
    ]
    whole_units = [(start, end) for start, end, is_whole in duplicates if is_whole]
    return _merge_spans(
        long_runs
        + [
            (start, end)
            for start, end in whole_units
            if len(text[start:end].split()) >= min_words
        ]
    )


def _remove_repeated_units(
    texts: pa.Array,
    firsts: pa.ListArray,
    has_id: pa.Array,
    units_of: Callable[[str], list[Unit]],
    min_chars: int,
    min_words: int,
) -> list:
    indices, offsets = arrays.from_lists(firsts)
    indices = indices.to_numpy().tolist()
    kept_texts = []
    removed_spans = []
    for text, (low, high), row_has_id in zip(
        arrays.to_strings(texts), pairwise(offsets), has_id.to_pylist()
    ):
        first_indices = set(indices[low:high])
        duplicates = [
            unit
            for index, unit in enumerate(units_of(text))
            if row_has_id and index not in first_indices
        ]
        removed_spans.append(
            _find_spans_to_remove(text, duplicates, min_chars, min_words)
        )
        bounds = [
            0,
            *[bound for span in removed_spans[-1] for bound in span],
            len(text),
        ]
        kept_texts.append(
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return [kept_texts, removed_spans]


def remove_repeated_lines(
    docs: DataFrame,
    unit: str = "line",
    *,
    min_chars: int = 40,
    min_words: int = 2,
    sentences: bool = True,
    rank_by: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the first occurrence of each 'line' or 'paragraph', ignoring case, spacing and Unicode form.

    Adds `kept_text` and `removed_spans` (half-open character offsets in the original text). Documents are ordered
    by `rank_by` (ascending, nulls first), then id, then text hash. With `sentences`, each unit's sentences
    are also hashed, which detects passages pasted into the middle of a line.
    A duplicate unit of at least `min_words` is always removed, so a value of 1 removes every duplicate unit.
    Shorter units and sentences can repeat by chance, so they are removed only when a run of adjacent
    duplicates totals at least `min_chars`.
    Null texts produce empty results, and rows with a null id keep all their text.

    Only digests are grouped, with map-side aggregation, so a very common line shuffles one row per task.
    """
    if unit not in _UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {sorted(_UNIT_DELIMITERS)}.")
    units_of = partial(
        _split_units, unit_end=_UNIT_DELIMITERS[unit], sentences=sentences
    )
    rank_cols = [f"rank_{index}" for index in range(len(rank_by))]
    texts = select_keyed_texts(
        docs,
        id_col,
        text_col,
        *[rank.alias(name) for rank, name in zip(rank_by, rank_cols)],
    )
    texts = texts.filter(col("doc_id").isNotNull())
    first_occurrences = (
        add_columns(
            texts, partial(_hash_units, units_of=units_of), _DIGESTS_SCHEMA, col("text")
        )
        .select(*rank_cols, *DOC_KEY, posexplode("digests").alias("number", "digest"))
        .groupBy("digest.high", "digest.low")
        .agg(F.min(struct(*rank_cols, *DOC_KEY, "number")).alias("first"))
        .select("first.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list("number").alias("firsts"))
    )
    joined, lookup_col = join_by_doc_key(
        docs, checkpoint(first_occurrences), id_col, text_col
    )
    deduplicate = partial(
        _remove_repeated_units,
        units_of=units_of,
        min_chars=min_chars,
        min_words=min_words,
    )
    inputs = (
        text_or_empty(text_col),
        col(lookup_col)["firsts"],
        column(id_col).isNotNull(),
    )
    return add_columns(joined, deduplicate, _RESULT_SCHEMA, *inputs).drop(lookup_col)
