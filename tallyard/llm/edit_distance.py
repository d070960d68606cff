"""Locality-sensitive hashing for edit distance, and exact edit distance for verifying candidate matches.

The embedding of Chakraborty, Goldenberg and Koucký (2016) walks along a string, emits the current symbol,
and advances or stays according to a random bit determined by the step and the symbol. Two walks tend to
resynchronize after an edit, so strings with a small edit distance have embeddings with a small Hamming distance.
Hashing a few sampled positions of the embedding therefore often gives the same value for both strings.
"""

from collections import defaultdict

import numpy as np

_N_SYMBOLS = 64
_STEP_BITS = 16


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to the walk's 64-symbol alphabet. Lowercase ASCII letters, digits and space stay distinct."""
    return ((code_points & 31) | (code_points >> 1 & 32)).astype(np.uint8)


class WalkHash:
    """Hash windows of `width` symbols (at most 512) by sampling `n_samples` positions of a random-walk embedding."""

    def __init__(self, width: int, repetition: int, n_samples: int):
        rng = np.random.default_rng([width, repetition])
        # A walk takes two steps per symbol on average. Samples are spread over the steps that nearly all walks reach.
        n_steps = 7 * width // 4
        sampled_steps = (
            (np.arange(n_samples) + rng.random(n_samples)) * n_steps / n_samples
        ).astype(int)
        hash_increments = np.zeros((n_steps, _N_SYMBOLS), np.int64)
        hash_increments[sampled_steps] = (
            rng.integers(1 << 48, size=(n_samples, _N_SYMBOLS)) << _STEP_BITS
        )
        stay_flags = rng.integers(2, size=hash_increments.shape)
        # State delta per (step, symbol) until the walk advances: hash in the high bits, step in the low bits.
        transitions = np.zeros((n_steps + 1, _N_SYMBOLS), np.int64)
        for step in reversed(range(n_steps)):
            transitions[step] = (
                hash_increments[step]
                + _N_SYMBOLS
                + stay_flags[step] * transitions[step + 1]
            )
        self._effects = transitions.ravel()
        self._salt = rng.integers(1 << 47) << _STEP_BITS

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Return the 48-bit hash of each column of `windows`."""
        state = np.full(windows.shape[1], self._salt)
        for symbols in windows:
            indices = state & ((1 << _STEP_BITS) - 1)
            indices += symbols
            state += self._effects.take(indices, mode="wrap")
        return state >> _STEP_BITS


def may_match_within_edits(pattern: str, text: str, max_edits: int) -> bool:
    """Return False only if no substring of `text` is within `max_edits` of `pattern`.

    This prefilter is much cheaper than computing the distance. The pattern is split into about
    twice as many segments as there are allowed edits, and each edit affects at most one segment.
    """
    segment_size = max(len(pattern) // (2 * max_edits + 1), 1)
    return (
        sum(
            pattern[start : start + segment_size] not in text
            for start in range(0, len(pattern), segment_size)
        )
        <= max_edits
    )


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    One column of the distance matrix is stored as bit vectors of its positive and negative deltas (Myers, 1999).
    """
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        matches = char_masks[character] | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
