"""Word shingling, MinHash signatures and pairwise comparison within a block of documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm import arrays

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    set_indices = arrays.offsets_to_parent_indices(
        arrays.counts_to_offsets([len(values) for values in sets])
    )
    elements = np.concatenate(sets)
    order = elements.argsort()
    counts = np.diff(arrays.run_offsets(np.diff(elements[order]) != 0))
    set_indices = set_indices[order][(counts > 1).repeat(counts)]
    offsets = arrays.counts_to_offsets(counts[counts > 1])
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        membership = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        membership[
            set_indices[batch_offsets[0] : batch_offsets[-1]],
            arrays.offsets_to_parent_indices(batch_offsets),
        ] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (neighbor_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = neighbor_roots[neighbor_roots]
    return roots


@dataclass(frozen=True)
class MinHasher:
    """MinHash functions, LSH bands and a signature filter with a bounded false negative rate at `threshold`."""

    shingle_words: int
    threshold: Fraction
    n_bands: int
    band_rows: int
    min_agreement: int
    multipliers: np.ndarray
    increments: np.ndarray

    @classmethod
    def plan(
        cls, shingle_words: int, threshold: float, n_hashes: int, miss_chance: float
    ) -> "MinHasher":
        """Choose the most rows per band and the strictest signature filter that `miss_chance` allows."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1."
            )
        error_budget = miss_chance / 2
        valid_band_rows = [
            rows
            for rows in range(1, n_hashes + 1)
            if (1 - threshold**rows) ** (n_hashes // rows) <= error_budget
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{n_hashes} hashes are too few for this threshold and miss_chance."
            )
        binomial_pmf = (
            math.comb(n_hashes, n) * threshold**n * (1 - threshold) ** (n_hashes - n)
            for n in range(n_hashes)
        )
        min_agreement = sum(cdf <= error_budget for cdf in accumulate(binomial_pmf))
        multipliers, increments = np.random.default_rng(0).integers(
            1 << 32, size=(2, n_hashes), dtype=np.uint32
        )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        return cls(
            shingle_words,
            exact_threshold,
            n_hashes // valid_band_rows[-1],
            valid_band_rows[-1],
            min_agreement,
            multipliers | 1,
            increments,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words, offsets = arrays.hash_words(*arrays.from_binary(pc.ascii_lower(texts)))
        # Pad each text with empty words to complete short shingles and keep shingles from crossing text boundaries.
        n_padding = self.shingle_words - 1
        n_words = np.diff(offsets)
        padded = np.insert(words, offsets[1:].repeat(n_padding), 0)
        hashes = np.zeros(len(padded) - n_padding, np.uint64)
        for position in range(self.shingle_words):
            hashes = hashes * arrays.STRIDE + padded[position : position + len(hashes)]
        hashes, starts = arrays.mix64(hashes), offsets[:-1] + n_padding * np.arange(
            len(texts)
        )
        counts = np.maximum(n_words - n_padding, n_words > 0)
        return [
            _distinct(hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each multiply-add hash function over a shingle set."""
        keys = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(len(self.multipliers), 0xFFFFFFFF, np.uint32)
        for start, end in pairwise(
            [*range(0, len(keys), _SHINGLE_BATCH_SIZE), len(keys)]
        ):
            hash_values = keys[start:end] * self.multipliers
            hash_values += self.increments
            np.minimum(min_hashes, hash_values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per document and band, hashed from the band's index and MinHash values."""
        keys = np.arange(self.n_bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = arrays.mix64(
                keys + min_hashes[:, row * self.n_bands : (row + 1) * self.n_bands]
            )
        return keys.view(np.int64)

    def link(self, signatures: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return the smallest index in each document's component within a block, using exact Jaccard similarity."""
        agreement = np.stack(
            [
                (signatures == signature).sum(axis=1, dtype=np.uint16)
                for signature in signatures
            ]
        )
        is_candidate_pair = agreement >= self.min_agreement
        roots = np.arange(len(texts))
        if len(candidates := np.flatnonzero(is_candidate_pair.sum(axis=1) > 1)):
            shingle_sets = self.shingle_sets(texts.take(candidates))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            intersection_sizes = _intersection_sizes(shingle_sets)
            union_sizes = sizes + sizes[:, None] - intersection_sizes
            is_similar = (
                self.threshold.denominator * intersection_sizes
                >= self.threshold.numerator * union_sizes
            )
            roots[candidates] = candidates[_component_roots(is_similar)]
        return roots
