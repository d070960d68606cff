"""Batched suffix array construction for short texts, grouping suffixes by their longest Lyndon prefix.

Implements the non-recursive algorithm from Baier, "Linear-time Suffix Sorting" (2016). It processes groups
sequentially, so work is vectorized across texts: each array operation handles one group per text.
"""

from typing import NamedTuple

import numpy as np

from tallyard.llm.arrays import offsets_to_parent_indices, concat_ranges, run_offsets


class _LyndonRound(NamedTuple):
    """The groups finalized in one iteration, one per text.

    Each member consists of one or more repeats of its Lyndon prefix, followed by a suffix from a lower group.
    Members of a group therefore sort by repeat count, then by the slot of that smaller suffix.
    """

    members: np.ndarray
    slots: np.ndarray
    by_repeats: np.ndarray
    smaller_suffixes: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. Each group covers a range of suffix array slots, and its first slot is its ID."""

    def __init__(self, n_positions: int):
        self.of_suffix, self.end, self.ending_at = np.zeros((3, n_positions), np.intp)
        # Member lists are written once, at group creation. Stale entries are filtered out on read.
        self._list_start, self._list_length = np.zeros((2, n_positions), np.intp)
        self._lists = np.empty(2 * n_positions, np.intp)
        self._n_listed = 0

    def create(
        self, suffixes: np.ndarray, offsets: np.ndarray, groups: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self.resize(groups, groups + sizes)
        self._list_start[groups], self._list_length[groups] = (
            self._n_listed + offsets[:-1],
            sizes,
        )
        self._lists[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)

    def resize(self, groups: np.ndarray, ends: np.ndarray) -> None:
        self.end[groups], self.ending_at[ends] = ends, groups

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length[groups]
        suffixes = self._lists[concat_ranges(self._list_start[groups], lengths)]
        return suffixes[self.of_suffix[suffixes] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes with an extended prefix to new groups just above their old ones, by ascending `repeats`."""
        keys = self.of_suffix[suffixes] << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        old_groups = keys >> 32
        old_offsets = run_offsets(old_groups[1:] != old_groups[:-1])
        old_groups = old_groups[old_offsets[:-1]]
        counts = old_offsets[1:] - old_offsets[:-1]
        ends = self.end[old_groups] - counts
        is_nonempty = ends > old_groups
        self.resize(old_groups[is_nonempty], ends[is_nonempty])
        offsets = run_offsets(keys[1:] != keys[:-1])
        self.create(suffixes[order], offsets, concat_ranges(ends, counts)[offsets[:-1]])


def _build_lyndon_groups(
    symbols: np.ndarray, offsets: np.ndarray
) -> list[_LyndonRound]:
    """Finalize each text's groups in descending order, appending their prefix to each previous smaller suffix."""
    groups = _SuffixGroups(len(symbols) + 1)
    keys = offsets_to_parent_indices(offsets) << 9 | symbols
    order = np.sort(keys << 32 | np.arange(len(keys)))
    group_offsets = run_offsets(np.diff(order >> 32) != 0)
    groups.create(order & 0xFFFFFFFF, group_offsets, group_offsets[:-1])

    # Unprocessed suffixes form a linked list. All are in lower groups, so links give the previous/next smaller suffix.
    prev_links = np.arange(-1, len(symbols))
    next_links = np.arange(1, len(symbols) + 2)
    lower_bounds = offsets[:-1] + 1
    upper_bounds = offsets[1:]
    rounds = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = upper_bounds[is_active]
        current = groups.ending_at[upper_bounds]
        members = groups.members(current)
        sizes = upper_bounds - current
        runs = run_offsets(next_links[members[:-1]] != members[1:])
        repeats = runs[1:] - runs[:-1]
        prev_smaller = prev_links[members[runs[:-1]]]
        next_smaller = next_links[members[runs[1:] - 1]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, repeats)
        by_repeats = (
            current.repeat(sizes) + runs[1:].repeat(repeats) - np.arange(len(members))
        )
        rounds.append(
            _LyndonRound(
                members,
                concat_ranges(current, sizes),
                by_repeats,
                next_smaller.repeat(repeats),
            )
        )
        upper_bounds = current
    return rounds


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated per-text suffix arrays as positions in `data`. Suffixes stop at text boundaries."""
    # Prepend a sentinel smaller than any byte to each text. It also terminates the previous text.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    sentinel_offsets = offsets + np.arange(len(offsets))
    ranks = np.zeros(len(symbols) + 1, np.intp)
    for members, slots, by_repeats, smaller_suffixes in reversed(
        _build_lyndon_groups(symbols, sentinel_offsets)
    ):
        ranks[
            members[(by_repeats << 32 | ranks[smaller_suffixes]).argsort(kind="stable")]
        ] = slots
    order = np.empty(len(data), np.intp)
    order[
        np.delete(ranks, sentinel_offsets) - offsets_to_parent_indices(offsets) - 1
    ] = np.arange(len(data))
    return order
