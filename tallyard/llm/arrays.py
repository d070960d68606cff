"""NumPy views over Arrow text batches, and array utilities shared by the operators."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
# The odd 64-bit constants of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each `(start, count)` pair."""
    shifts = np.repeat(starts + counts - np.cumsum(counts), counts)
    return shifts + np.arange(len(shifts))


def run_offsets(is_boundary: np.ndarray) -> np.ndarray:
    """Return the run offsets of a non-empty array, given a boundary flag for each pair of adjacent elements."""
    return np.flatnonzero(np.concatenate(([True], is_boundary, [True])))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True in `mask`, split at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_lists(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array. If `values` is a dict of arrays, the list elements are structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    data, offsets = from_binary(texts)
    return [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(offsets.tolist())
    ]


def slices_by_size(offsets: np.ndarray, target_size: int) -> list[slice]:
    """Batch consecutive lists into slices of about `target_size` elements, with at least one list per slice."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(np.diff(offsets[:-1] // target_size) != 0).tolist()
        )
    ]


def pack_byte_8grams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash per word, plus each text's offset into the hashes."""
    starts, ends = find_true_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    chunks = pack_byte_8grams(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(chunks + remaining_bytes * STRIDE), counts_to_offsets(n_chunks)[:-1]
    )
    return mix64(hashes), np.searchsorted(starts, offsets)


def normalize_code_points(
    texts: list[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of `texts` and the per-text offsets.

    Each run of characters outside the Unicode major `categories` (such as "LN") collapses to a single
    space, and every text is padded to begin and end with a space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    offsets = counts_to_offsets([len(text) + 2 for text in texts])
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[code_points] = SPACE
    for code_point in np.flatnonzero(lookup_table).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = lookup_table[code_points]
    is_extra_space = code_points == SPACE
    is_extra_space[1:] &= code_points[:-1] == SPACE
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
