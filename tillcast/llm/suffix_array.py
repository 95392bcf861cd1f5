"""Suffix sorting by Lyndon-prefix groups (Baier 2016, "Linear-time suffix sorting"), for batches of short texts.

The Lyndon prefix of a suffix extends up to the next smaller suffix. Suffixes with equal Lyndon prefixes form a group,
and each group is contiguous in the suffix array. The first phase builds the groups in descending order; the second
fills them by induced sorting, without comparisons. The algorithm needs neither renaming nor recursion.

Both phases are sequential within a text, so they are vectorised across texts: each step processes the next group or
slot of every text.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillcast.llm.buffers import concat_ranges, run_lengths, run_starts


class _LyndonGrouping(NamedTuple):
    """Result of the grouping phase, as arrays indexed by text position.

    ``slot`` is the first slot of the position's group, and ``inducer`` is its next smaller suffix. ``turn`` is its
    rank among the positions with the same inducer, and ``n_induced`` is the number of positions that it induces.
    """

    slot: np.ndarray
    inducer: np.ndarray
    turn: np.ndarray
    n_induced: np.ndarray


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of concatenated texts, each made of symbols from 1 to 256 and ending in a zero sentinel.

    Within the range of each text, the result lists that text's positions in ascending order of their suffixes.
    """
    ends = (symbols == 0).nonzero()[0] + 1
    starts = np.concatenate([[0], ends])[:-1]
    slot, inducer, turn, n_induced = _build_lyndon_groups(symbols, starts, ends)
    induced_offsets = n_induced.cumsum() - n_induced
    non_sentinels = symbols.nonzero()[0]
    induced = np.empty_like(non_sentinels)
    suffixes = np.empty(len(symbols), np.intp)
    next_free_slot = np.arange(len(symbols))
    (
        induced[induced_offsets[inducer[non_sentinels]] + turn[non_sentinels]],
        suffixes[starts],
    ) = (non_sentinels, ends - 1)
    groups, lengths = slot[induced], ends - starts

    # Members of a group differ only in their inducers. In an ascending scan of the suffix array, each suffix can thus
    # write the suffixes it induces to the next free slots of their groups, which are distinct and ahead of the scan.
    for prev_length, length in pairwise([0, *np.bincount(lengths).nonzero()[0]]):
        active_starts = starts[lengths >= length]
        for rank in range(prev_length, length):
            inducers = suffixes[active_starts + rank]
            induced_indices = concat_ranges(
                induced_offsets[inducers], n_induced[inducers]
            )
            target_groups = groups[induced_indices]
            slots = next_free_slot[target_groups]
            suffixes[slots], next_free_slot[target_groups] = (
                induced[induced_indices],
                slots + 1,
            )
    return suffixes


def _build_lyndon_groups(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _LyndonGrouping:
    """Build the Lyndon-prefix groups, finalising them in descending order.

    Unprocessed positions are kept in a doubly linked list. By the time a group is processed, all larger suffixes have
    been unlinked, so the predecessor of a run of its members is their previous smaller suffix. That suffix's known
    prefix is extended by the run, which ranks it above the members of its own group whose prefix is not extended.
    """
    groups = _GroupPartition(
        np.arange(len(starts)).repeat(ends - starts) * 257 + symbols
    )
    prev_links = np.arange(-1, len(symbols) - 1)
    next_links = np.arange(1, len(symbols) + 1)
    (turn, n_induced), group_ends = np.zeros((2, len(symbols)), np.intp), ends
    while (is_active := group_ends > starts + 1).any():
        starts = starts[is_active]
        group_ends = group_ends[is_active]
        slots, members = groups.ending_at(group_ends)
        predecessors = prev_links[members]
        run_heads = np.concatenate(
            [[True], predecessors[1:] != members[:-1]]
        ).nonzero()[0]
        run_sizes = run_lengths(run_heads, len(members))
        inducers = next_links[members]
        turn[members] = prior_counts = n_induced[inducers]
        n_induced[inducers] = prior_counts + 1
        prev_smaller = predecessors[run_heads]
        next_smaller = inducers[run_heads + run_sizes - 1]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, run_sizes)
        group_ends = slots
    return _LyndonGrouping(groups.group_of, next_links, turn, n_induced)


class _GroupPartition:
    """A partition of positions into groups, each identified by the first suffix array slot that it will fill.

    A group's members are stored in a shared pool, in text order. Deletion is lazy: a position that moves to another
    group leaves a stale entry in its old list, which is skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.group_of, self.end_of, self.listed_at, self.listed, self.ending = np.empty(
            (5, self.size + 1), np.intp
        )
        self.pool = np.empty(2 * self.size, np.intp)
        self.used = 0
        keys, positions = np.divmod(
            np.sort(keys * self.size + np.arange(self.size)), self.size
        )
        group_starts = run_starts(keys)
        self._open(group_starts, positions, group_starts)
        # The first text has no predecessor, so it links to this extra entry, in the group of the last text's sentinel.
        self.group_of[-1] = self.group_of[-2]

    def ending_at(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups with the given exclusive end slots, and all their members."""
        groups = self.ending[ends]
        entry_counts = self.listed[groups]
        positions = self.pool[concat_ranges(self.listed_at[groups], entry_counts)]
        return (
            groups,
            positions[self.group_of[positions] == groups.repeat(entry_counts)],
        )

    def promote(self, positions: np.ndarray, levels: np.ndarray) -> None:
        """Move positions to new groups at the upper end of their old groups, one per level in ascending order."""
        old_groups = self.group_of[positions]
        keys = old_groups * self.size + levels
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        group_starts = run_starts(keys[order])
        source_groups = old_groups[group_starts]
        slots = self.end_of[source_groups] - (
            old_groups.searchsorted(source_groups, side="right") - group_starts
        )
        first_splits = run_starts(source_groups)
        shrunk = first_splits[slots[first_splits] > source_groups[first_splits]]
        self.end_of[source_groups[shrunk]], self.ending[slots[shrunk]] = (
            slots[shrunk],
            source_groups[shrunk],
        )
        self._open(slots, positions[order], group_starts)

    def _open(
        self, slots: np.ndarray, positions: np.ndarray, group_starts: np.ndarray
    ) -> None:
        sizes = run_lengths(group_starts, len(positions))
        self.end_of[slots], self.ending[slots + sizes] = slots + sizes, slots
        self.listed_at[slots], self.listed[slots] = self.used + group_starts, sizes
        self.group_of[positions] = slots.repeat(sizes)
        self.pool[self.used : self.used + len(positions)] = positions
        self.used += len(positions)
