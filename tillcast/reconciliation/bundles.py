"""Row-level UDF logic of the exact solver. A row is a bundle of sibling stores or one block above store level.

Each message lists the leaves it refers to, so a block only processes the leaves in its own subtree.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np

from tillcast.reconciliation.blocks import (
    BlockBatch,
    SubtreeEstimate,
    ParentAdjustment,
    build_summing_matrix,
)

# Code of the dummy leaf that pads blocks to a common size. It has no forecast and is never adjusted.
_PADDING_INDEX = -1
# Blocks are batched by size, but all blocks with at most this many leaves share one batch.
_SMALL_BLOCK_SIZE = 16

NodeArrays = dict[str, np.ndarray]


def report(nodes: NodeArrays, below: list[bytes] | None) -> bytes:
    """Sum the blocks' estimates and serialise the result as a message to the parent."""
    leaf_codes, estimate = _sum_estimates(
        (leaf_codes, batch.estimate)
        for _, leaf_codes, batch in _iter_block_batches(nodes, below)
    )
    return pickle.dumps((leaf_codes, tuple(estimate)))


def merge(reports: list[bytes]) -> bytes:
    """Merge the messages of several siblings into one by summing their estimates."""
    leaf_codes, estimate = _sum_estimates(map(pickle.loads, reports))
    return pickle.dumps((leaf_codes, tuple(estimate)))


def settle(nodes: NodeArrays, below: list[bytes] | None, above: bytes | None) -> dict:
    """Return the nodes' reconciled means and variances, and the message to the row's children if it has any."""
    reconciled = np.empty((2, len(nodes["block"]) + 1))
    message = None
    for row_idx, leaf_codes, batch in _iter_block_batches(nodes, below):
        leaf_ids = leaf_codes[:, :, 0]
        parent_leaf_ids, adjustment = (
            pickle.loads(above)
            if above
            else (leaf_ids[0], ParentAdjustment.none(leaf_ids.shape[1]))
        )
        adjustment = ParentAdjustment(*adjustment)
        leaf_idx = parent_leaf_ids.searchsorted(leaf_ids)
        reconciled[:, row_idx] = batch.settle(adjustment, leaf_idx)
        if below:
            message = pickle.dumps(
                (leaf_ids[0], tuple(batch.pull(adjustment, leaf_idx[0])))
            )
    return {"mean": reconciled[0, :-1], "variance": reconciled[1, :-1], "pull": message}


def _iter_block_batches(
    nodes: NodeArrays, below: list[bytes] | None
) -> Iterator[tuple[np.ndarray, np.ndarray, BlockBatch]]:
    """Yield the node row indices (-1 for padding), the leaf codes and the blocks of each batch."""
    child_estimates = [pickle.loads(message) for message in below or []]
    code_width = (
        child_estimates[0][0].shape[2]
        if child_estimates
        else max(nodes["code"].shape[1], 1)
    )
    codes = np.vstack(
        [nodes["code"].reshape(-1, code_width), np.full(code_width, _PADDING_INDEX)]
    )
    forecasts = np.ones((3, len(codes)))
    forecasts[:, :-1] = nodes["mean"], nodes["variance"], nodes["weight"]

    def build_batch(
        row_idx: np.ndarray, leaf_codes: np.ndarray, estimate: SubtreeEstimate | None
    ) -> tuple:
        return (
            row_idx,
            leaf_codes,
            BlockBatch(
                build_summing_matrix(codes[row_idx], leaf_codes),
                row_idx >= 0,
                forecasts[:, row_idx],
                estimate,
            ),
        )

    if below is not None:
        yield build_batch(
            np.arange(len(codes) - 1)[None],
            *_sum_estimates(
                child_estimates or [(codes[None, -1:], SubtreeEstimate.none(1))]
            ),
        )
        return
    # Sort the nodes into two contiguous segments per block: leaves first, then aggregates.
    block_idx = np.unique(nodes["block"], return_inverse=True)[1]
    segment_ids = 2 * block_idx + (codes[:-1] == 0).any(axis=1)
    sort_order, counts = np.append(segment_ids.argsort(), -1), np.bincount(
        segment_ids, minlength=2 * block_idx.max() + 2
    )
    offsets, counts = (counts.cumsum() - counts).reshape(-1, 2), counts.reshape(-1, 2)
    size_buckets = np.ceil(np.log2(np.maximum(counts[:, 0], _SMALL_BLOCK_SIZE)))
    for bucket in set(size_buckets):
        leaf_rows, aggregate_rows = (
            sort_order[_build_padded_indices(*segment)]
            for segment in zip(
                offsets[size_buckets == bucket].T, counts[size_buckets == bucket].T
            )
        )
        yield build_batch(
            np.hstack([leaf_rows, aggregate_rows]), codes[leaf_rows], None
        )


def _build_padded_indices(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    positions = np.arange(max(counts.max(), 1))
    return np.where(positions < counts[:, None], offsets[:, None] + positions, -1)


def _sum_estimates(
    parts: Iterable[tuple[np.ndarray, SubtreeEstimate]],
) -> tuple[np.ndarray, SubtreeEstimate]:
    """Sum batches of estimates into a batch of size one, over the union of their leaves sorted by id."""
    parts = list(parts)
    codes = np.vstack(
        [leaf_codes.reshape(-1, leaf_codes.shape[2]) for leaf_codes, _ in parts]
    )
    leaf_ids, first_idx = np.unique(codes[:, 0], return_index=True)
    total = SubtreeEstimate.none(len(leaf_ids))
    for leaf_codes, (missing, *terms) in parts:
        leaf_idx = leaf_ids.searchsorted(leaf_codes[:, :, 0])
        pair_idx = leaf_idx[:, :, None] * len(leaf_ids) + leaf_idx[:, None, :]
        total.missing[0] += missing.sum(axis=0)
        for acc, flat_idx, term in zip(
            total[1:], (leaf_idx, pair_idx, pair_idx), terms
        ):
            acc += np.bincount(flat_idx.ravel(), term.ravel(), acc.size).reshape(
                acc.shape
            )
    return codes[None, first_idx], total
