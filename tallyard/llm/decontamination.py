"""Detect documents that contain an exact or approximate copy of a benchmark item.

Every item-sized window of every document is compared with every item using locality-sensitive hashes of
its random-walk embedding. Walks diverge over long strings, so the walk restarts on each *tile*, a
fixed-width span of the document, and a window is a candidate if any of its tile hashes matches one of the
item's. Overlapping windows share their tiles, and items are hashed at every offset so that the tiles align.
An item too short for tiling is a *phrase*, which is hashed whole and matched on word boundaries.
"""

import math
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyard.llm import arrays
from tallyard.llm.edit_distance import (
    WalkHash,
    min_substring_edit_distance,
    may_match_within_edits,
    to_symbols,
)
from tallyard.llm.frames import (
    DOC_KEY,
    add_columns,
    join_by_doc_key,
    column,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)
from tallyard.llm.training import build_bitset
from tallyard.llm.workers import BoundedCache, once_per_worker
from tallyard.operators.skew import lookup

HashersFactory = Callable[[], Mapping[tuple[int, int], WalkHash]]

_LETTERS_AND_DIGITS = "LMN"
_N_SAMPLES = 12
_TRIALS_PER_ITEM = 8
_MAX_REPETITIONS = 128
# Sentinel tile width for phrases, which are not tiled.
_NO_TILE_WIDTH = 0
# The Bloom filter sets four bits in a single word per item hash, and is capped at 64 MB.
_FILTER_SHIFTS = (0, 6, 12, 18)
_FILTER_WORD_SHIFT = 24
_MAX_FILTER_WORDS = 1 << 23
_TILES_SCHEMA = "tiles array<struct<hash: long, at: long>>"
_RESULT_SCHEMA = (
    "contaminated boolean, leaks array<struct<item_id: long, distance: int>>"
)


def _normalize_texts(texts: pa.Array) -> list[str]:
    code_points, offsets = arrays.normalize_code_points(
        arrays.to_strings(texts), _LETTERS_AND_DIGITS
    )
    return [
        text_points.tobytes().decode("utf-32-le").strip(" ")
        for text_points in np.split(code_points, offsets[1:-1])
    ]


def _symbols(pattern: str) -> np.ndarray:
    return to_symbols(np.frombuffer(pattern.encode("utf-32-le"), np.uint32))


def _apply_random_edits(
    symbols: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `symbols` with `n_edits` random deletions, substitutions or insertions."""
    positions = rng.choice(len(symbols), n_edits, replace=False)
    repeats = np.ones(len(symbols), int)
    repeats[positions] = rng.integers(3, size=n_edits)
    edited = symbols.repeat(repeats)
    changed = positions[repeats[positions] > 0]
    edited[np.cumsum(repeats)[changed] - 1] = rng.choice(symbols, len(changed))
    return edited


def _run_recall_trials(
    pattern: str, width: int, n_edits: int, hashes: HashersFactory
) -> np.ndarray:
    """Return the number of hash repetitions needed to detect each of several randomly edited copies of an item."""
    symbols = _symbols(pattern)
    rng = np.random.default_rng(zlib.crc32(pattern.encode()))
    copies = [
        _apply_random_edits(symbols, n_edits, rng) for _ in range(_TRIALS_PER_ITEM)
    ]
    tiles = [
        sliding_window_view(copy, width)[rng.integers(width) :: width]
        for copy in copies
    ]
    trial_indices = arrays.offsets_to_parent_indices(
        arrays.counts_to_offsets([len(copy_tiles) for copy_tiles in tiles])
    )
    windows = np.vstack([*tiles, sliding_window_view(symbols, width)]).T
    repetitions_needed = np.ones(len(copies), np.int32)
    missed = np.ones(len(copies), bool)
    while (
        missed.any()
        and (repetition := int(repetitions_needed.max()) - 1) < _MAX_REPETITIONS
    ):
        copy_hashes, item_hashes = np.split(
            hashes()[width, repetition](windows), [len(trial_indices)]
        )
        missed[trial_indices[np.isin(copy_hashes, item_hashes)]] = False
        repetitions_needed += missed
    return repetitions_needed


def _estimate_repetitions(
    items: DataFrame, hashes: HashersFactory, target_recall: float
) -> dict[int, int | None]:
    """Estimate the minimum repetitions per tile width to reach `target_recall` on maximally edited copies.

    A width maps to None if it cannot reach the target within `_MAX_REPETITIONS`.
    """

    def run_trials(*columns: pa.Array) -> list:
        return [
            [
                _run_recall_trials(*item, hashes)
                for item in zip(*[values.to_pylist() for values in columns])
            ]
        ]

    trials = add_columns(
        items,
        run_trials,
        "needed array<int>",
        col("pattern"),
        col("width"),
        col("max_edits"),
    )
    by_width = trials.select("width", explode("needed").alias("n")).groupBy("width")
    recall = avg((col("n") <= _MAX_REPETITIONS).cast("int"))
    min_repetitions = least(ceil(percentile("n", target_recall)), lit(_MAX_REPETITIONS))
    return dict(by_width.agg(when(recall >= target_recall, min_repetitions)).collect())


def _calibrate_tile_widths(
    items: DataFrame,
    hashes: HashersFactory,
    target_recall: float,
    tile_widths: Sequence[int],
) -> tuple[DataFrame, dict[int, int]]:
    """Reduce tile widths until `target_recall` is met. Return the updated items and the repetitions per width."""
    while True:
        repetitions = _estimate_repetitions(
            items.filter(col("width") != _NO_TILE_WIDTH), hashes, target_recall
        )
        failed_widths = [width for width, n in repetitions.items() if n is None]
        if not failed_widths:
            return items, repetitions
        if 1 in failed_widths:
            raise ValueError(
                "No tile is narrow enough to reach target_recall with so many edits."
            )
        new_widths = {
            failed: max(
                (width for width in tile_widths if width < failed), default=failed // 2
            )
            for failed in failed_widths
        }
        items = items.replace(new_widths, subset="width")


def _hash_phrases(
    code_points: np.ndarray,
    offsets: np.ndarray,
    lengths: Sequence[int],
    passes: Callable,
) -> list:
    """Hash whole-word spans of the given `lengths`. Return hashes accepted by `passes` and their first start per text."""
    starts = (
        np.flatnonzero(
            (code_points[:-1] == arrays.SPACE) & (code_points[1:] != arrays.SPACE)
        )
        + 1
    )
    state = np.zeros(len(starts), np.uint64)
    matches = []
    for length in range(1, max(lengths) + 1):
        starts = starts[: np.searchsorted(starts, len(code_points) - length)]
        state = arrays.mix64(state[: len(starts)] + code_points[starts + length - 1])
        if length in lengths:
            ends_word = code_points[starts + length] == arrays.SPACE
            hash_values = (state[ends_word] >> 16).view(np.int64)
            hits = np.stack((hash_values, starts[ends_word]))[:, passes(hash_values)]
            text_indices = np.searchsorted(offsets, hits[1])
            matches.append(
                hits[
                    :,
                    np.unique(
                        np.stack((hits[0], text_indices)), axis=1, return_index=True
                    )[1],
                ]
            )
    return matches


def _hash_tiles(
    texts: pa.Array,
    hashes: HashersFactory,
    repetitions: Mapping[int, int],
    phrase_lengths: Sequence[int],
    every_shift: bool,
    passes: Callable,
) -> list:
    """Return each text's phrase and tile hashes, across all repetitions, with their positions, filtered by `passes`."""
    code_points, offsets = arrays.normalize_code_points(
        arrays.to_strings(texts), _LETTERS_AND_DIGITS
    )
    symbols = to_symbols(code_points)
    text_starts = offsets[:-1] + 1
    lengths = np.diff(offsets) - 2
    matches = [np.zeros((2, 0), np.int64)]
    for width, n_repetitions in repetitions.items():
        stride = 1 if every_shift else width
        counts = np.maximum((lengths - width) // stride + 1, 0)
        starts = text_starts.repeat(counts) + stride * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = symbols[starts + np.arange(width)[:, None]].astype(np.int64)
        for repetition in range(n_repetitions):
            hash_values = hashes()[width, repetition](windows)
            selected = passes(hash_values)
            matches.append(np.stack((hash_values[selected], starts[selected])))
    if phrase_lengths:
        matches += _hash_phrases(code_points, offsets, phrase_lengths, passes)
    matches = np.hstack(matches)
    hash_values, starts = matches[:, matches[1].argsort()]
    tile_offsets = np.searchsorted(starts, offsets)
    return [
        arrays.to_lists(
            tile_offsets,
            {
                "hash": hash_values,
                "at": starts
                - text_starts[arrays.offsets_to_parent_indices(tile_offsets)],
            },
        )
    ]


def _build_hash_index(
    items: DataFrame, hashes: HashersFactory, repetitions: Mapping[int, int]
) -> DataFrame:
    """Build an inverted index from `hash` to `item`, with the hash's first and last position in the item."""

    def hash_items(patterns: pa.Array, widths: pa.Array) -> list:
        tile_arrays = []
        for i, width in enumerate(widths.to_pylist()):
            hash_args = (
                ({}, [len(patterns[i].as_py())])
                if width == _NO_TILE_WIDTH
                else ({width: repetitions[width]}, [])
            )
            tile_arrays += _hash_tiles(
                patterns[i : i + 1],
                hashes,
                *hash_args,
                every_shift=True,
                passes=lambda _: slice(None),
            )
        return [pa.concat_arrays(tile_arrays)]

    hashed = add_columns(
        items, hash_items, _TILES_SCHEMA, col("pattern"), col("width")
    ).select("item", inline("tiles"))
    return hashed.groupBy("hash", "item").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )


def _build_prefilter(index: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the indexed hashes, so that most tiles are dropped before the shuffle."""
    n_words = min(1 << index.count().bit_length(), _MAX_FILTER_WORDS)
    word_index = shiftright("hash", _FILTER_WORD_SHIFT).bitwiseAND(n_words - 1)
    bits = array(
        *[
            word_index * 64 + shiftright("hash", shift).bitwiseAND(63)
            for shift in _FILTER_SHIFTS
        ]
    )
    bitset = build_bitset(index.select(explode(bits).alias("bit")), n_words).view(
        np.int64
    )
    get_bitset = once_per_worker(index.sparkSession, lambda: bitset)

    def prefilter(hash_values: np.ndarray) -> np.ndarray:
        words = get_bitset().take(hash_values >> _FILTER_WORD_SHIFT & (n_words - 1))
        selected = np.flatnonzero(words >> (hash_values >> _FILTER_SHIFTS[0] & 63) & 1)
        for shift in _FILTER_SHIFTS[1:]:
            selected = selected[
                words[selected] >> (hash_values[selected] >> shift & 63) & 1 == 1
            ]
        return selected

    return prefilter


def _prepare_benchmark_items(
    benchmark: DataFrame,
    max_edit_ratio: float,
    min_item_chars: int,
    tile_widths: Sequence[int],
) -> DataFrame:
    """Normalize and deduplicate items, adding the edit limit and the widest tile guaranteed to fit in any copy."""
    normalized = add_columns(
        benchmark,
        lambda texts: [_normalize_texts(texts)],
        "pattern string",
        col("text"),
    )
    length = F.length("pattern")
    is_phrase = length < min_item_chars
    max_edits = when(is_phrase, 0).otherwise(floor(length * max_edit_ratio))
    width = array_max(
        F.filter(
            lit(list(tile_widths)), lambda width: 2 * width - 1 <= length - max_edits
        )
    )
    width = when(is_phrase, _NO_TILE_WIDTH).otherwise(width)
    distinct_items = (
        normalized.filter(length > 0)
        .groupBy("pattern")
        .agg(F.min("item_id").alias("item_id"))
    )
    return distinct_items.withColumns(
        {"item": xxhash64("pattern"), "max_edits": max_edits, "width": width}
    )


def _candidate_edit_distance(text: str, candidate: dict) -> int:
    """Return the minimum edit distance between an item and the text around its candidate start positions.

    A result above the item's edit limit is not exact and only indicates that there is no match.
    """
    pattern = candidate["pattern"]
    max_edits = candidate["max_edits"]
    if candidate["width"] == _NO_TILE_WIDTH:
        return int(f" {pattern} " not in f" {text} ")
    margin, spans = max_edits + candidate["width"], []
    for start_range in candidate["places"]:
        start, end = (
            max(start_range["earliest"] - margin, 0),
            start_range["latest"] + len(pattern) + margin,
        )
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    substrings = [
        substring
        for start, end in spans
        if may_match_within_edits(pattern, substring := text[start:end], max_edits)
    ]
    return min(
        (min_substring_edit_distance(pattern, substring) for substring in substrings),
        default=max_edits + 1,
    )


def _verify_candidates(texts: pa.Array, suspects: pa.ListArray) -> list:
    leaks = []
    for text, candidates in zip(_normalize_texts(texts), suspects.to_pylist()):
        item_distances = [
            (item, _candidate_edit_distance(text, item)) for item in candidates or []
        ]
        leaks.append(
            [
                (item["item_id"], distance)
                for item, distance in item_distances
                if distance <= item["max_edits"]
            ]
        )
    return [list(map(bool, leaks)), leaks]


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_ratio: float = 0.1,
    target_recall: float = 0.99,
    min_item_chars: int = 24,
    tile_widths: Sequence[int] = (8, 16, 32),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `item_id` and exact edit `distance` of each item found in the text.

    `benchmark` must have `item_id` and `text` columns. Texts are lowercased and runs of non-alphanumeric
    characters are collapsed to one space. An item matches if its edit distance to a substring of the text is at
    most `max_edit_ratio` times its length. Exact copies are always found. Hashing is repeated until it reaches
    `target_recall` on maximally edited trial copies of the items, using narrower tiles if repetition is not enough.

    Items shorter than `min_item_chars` only match exactly and on word boundaries, so an item that is a common
    word flags every text containing that word. Items without a letter or digit never match, and duplicate items
    are reported once under their smallest id. Null texts are not flagged. Rows with a null id are still searched.
    Only a bounded-size Bloom filter is broadcast, so the benchmark can be arbitrarily large.
    """
    if (
        min_item_chars - math.floor(min_item_chars * max_edit_ratio)
        < 2 * min(tile_widths) - 1
    ):
        raise ValueError(
            "An edited item of min_item_chars must be sure to hold a whole tile; allow narrower tiles."
        )
    hashes = once_per_worker(
        docs.sparkSession, lambda: BoundedCache(lambda key: WalkHash(*key, _N_SAMPLES))
    )
    benchmark = benchmark.select(
        column("item_id").cast("long").alias("item_id"),
        text_or_empty("text").alias("text"),
    )
    items = checkpoint(
        _prepare_benchmark_items(benchmark, max_edit_ratio, min_item_chars, tile_widths)
    )
    items, repetitions = _calibrate_tile_widths(
        items, hashes, target_recall, tile_widths
    )
    phrases = items.filter(col("width") == _NO_TILE_WIDTH)
    phrase_lengths = [
        row[0] for row in phrases.select(F.length("pattern")).distinct().collect()
    ]
    index = checkpoint(_build_hash_index(items, hashes, repetitions))

    hash_tiles = partial(
        _hash_tiles,
        hashes=hashes,
        repetitions=repetitions,
        phrase_lengths=phrase_lengths,
    )
    hash_and_filter = partial(
        hash_tiles, every_shift=False, passes=_build_prefilter(index)
    )
    tiles = add_columns(
        select_keyed_texts(docs, id_col, text_col),
        hash_and_filter,
        _TILES_SCHEMA,
        col("text"),
    )
    start_range = expr("struct(at - last_at AS earliest, at - first_at AS latest)")
    collisions = (
        tiles.select(*DOC_KEY, inline("tiles"))
        .join(index, "hash")
        .groupBy(*DOC_KEY, "item")
    )
    collisions = collisions.agg(sort_array(collect_set(start_range)).alias("places"))
    candidate_items = sort_array(
        collect_list(struct("item_id", "pattern", "max_edits", "width", "places"))
    )
    candidates = (
        lookup(collisions, items, "item")
        .groupBy(*DOC_KEY)
        .agg(candidate_items.alias("items"))
    )

    joined, struct_col = join_by_doc_key(docs, checkpoint(candidates), id_col, text_col)
    candidate_text = when(col(struct_col).isNotNull(), text_or_empty(text_col))
    return add_columns(
        joined,
        _verify_candidates,
        _RESULT_SCHEMA,
        candidate_text,
        col(struct_col)["items"],
    ).drop(struct_col)
