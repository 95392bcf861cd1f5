"""Byte-level BPE merge loop, driven by a bucket queue keyed on merge rank.

All text pieces in a batch share one linked list and one queue, so pairs of the same rank are merged in a single
vectorised step, whether they come from many words or from one very long word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from tillcast.llm.buffers import run_lengths, run_starts

# Sentinel greater than any real rank. Marks a pair that is not in the vocabulary, or a position with no token.
NO_RANK = 1 << 20
# Maximum number of positions from one bucket to merge per step.
_CHUNK_SIZE = 1 << 12


class RankBucketQueue:
    """Priority queue of positions with one bucket per rank and a hierarchical bitmap of the non-empty buckets.

    The bitmap uses 64-bit words. Finding the lowest rank takes one find-first-set per level, so four operations
    cover a million ranks regardless of how many positions are queued.
    """

    def __init__(self):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (1 + (NO_RANK >> bits)) for bits in (6, 12, 18, 24)]

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Enqueue ``positions``, which must be in ascending order, under a single rank."""
        bucket = self._buckets.setdefault(rank, [])
        bucket.append(positions)
        if len(bucket) == 1:
            for bitmap in self._levels:
                bitmap[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6

    def push_each(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue distinct positions under their respective ranks, skipping those with :data:`NO_RANK`."""
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_RANK])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(entries)])
        ):
            self.push(rank, positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until empty. Callers may push while iterating."""
        while self._buckets:
            rank = 0
            for bitmap in reversed(self._levels):
                rank = (rank << 6) + (bitmap[rank] & -bitmap[rank]).bit_length() - 1
            bit = rank
            for bitmap in self._levels:
                bitmap[bit >> 6] ^= 1 << (bit & 63)
                if bitmap[bit := bit >> 6]:
                    break
            bucket = self._buckets.pop(rank)
            yield rank, (
                bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))
            )


def build_merge_table(
    ranks: Mapping[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's token id, the sorted packed keys of all mergeable id pairs, and the merged tokens' ranks."""
    pairs = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pair_keys, merged_ranks = np.array([*pairs, (NO_RANK << 33, NO_RANK)]).T.copy()
    return (
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pair_keys,
        merged_ranks.astype(np.int32),
    )


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, merge_table: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to the pieces of ``data`` delimited by ``offsets``. Return token ids and per-piece offsets.

    Tokens form a doubly linked list indexed by the position of their first byte, with -1 marking a piece boundary.
    The queue uses lazy deletion: entries invalidated by a merge stay queued and are skipped when popped.
    """
    byte_ids, pair_keys, merged_ranks = merge_table

    def lookup_rank(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        query_keys = np.int64(left) << 32 | right
        indices = pair_keys.searchsorted(query_keys)
        return np.where(
            pair_keys[indices] == query_keys, merged_ranks[indices], NO_RANK
        )

    ids = np.append(byte_ids[data], np.int32(NO_RANK))
    next_links, prev_links = (
        np.arange(shift, len(ids) + shift, dtype=np.int32) for shift in (1, -1)
    )
    next_links[offsets - 1] = prev_links[offsets] = -1
    pair_ranks = np.full(len(ids), NO_RANK, np.int32)
    pair_ranks[:-2] = lookup_rank(byte_ids[:, None], byte_ids)[data[:-1], data[1:]]
    pair_ranks[offsets - 1] = NO_RANK
    queue = RankBucketQueue()
    queue.push_each(pair_ranks, np.arange(len(ids)))

    for rank, bucket in queue.drain():
        positions = bucket[:_CHUNK_SIZE]
        last_processed = positions[-1]
        positions = positions[pair_ranks[positions] == rank]
        if len(positions):
            positions = _drop_overlapping_pairs(positions, next_links)
            removed = next_links[positions]
            before = prev_links[positions]
            after = next_links[removed]
            adjacent = (after[:-1] == positions[1:]).nonzero()[0]
            before[adjacent + 1] = positions[adjacent]
            left_ids = ids[before]
            left_ids[adjacent + 1] = rank
            left_ranks = lookup_rank(left_ids, rank)
            right_ranks = lookup_rank(rank, ids[after])
            # If a merge creates a lower-ranked pair, that pair must be merged next, so defer the rest of the bucket.
            preempting = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
            if len(preempting):
                arrays = (positions, removed, before, after, left_ranks, right_ranks)
                positions, removed, before, after, left_ranks, right_ranks = (
                    array[: preempting[0] + 1] for array in arrays
                )
                last_processed = positions[-1]
            ids[positions], ids[removed], pair_ranks[removed] = rank, NO_RANK, NO_RANK
            next_links[positions], prev_links[after] = after, positions
            right_ranks[adjacent[adjacent + 1 < len(positions)]] = NO_RANK
            pair_ranks[positions] = right_ranks
            pair_ranks[before] = left_ranks
            queue.push_each(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([before, positions]),
            )
        if last_processed < bucket[-1]:
            queue.push(
                rank, bucket[bucket.searchsorted(last_processed, side="right") :]
            )

    token_starts = (ids != NO_RANK).nonzero()[0]
    return ids[token_starts], token_starts.searchsorted(offsets)


def _drop_overlapping_pairs(
    positions: np.ndarray, next_links: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the leftmost."""
    is_run_start = np.concatenate([[True], next_links[positions[:-1]] != positions[1:]])
    if is_run_start.all():
        return positions
    starts = is_run_start.nonzero()[0]
    return positions[
        (np.arange(len(positions)) - starts.repeat(run_lengths(starts, len(positions))))
        % 2
        == 0
    ]
