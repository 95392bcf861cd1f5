"""Batched linear algebra for blocks, each of which holds the product nodes of one location in the geography tree.

A block's unknowns are its totals per product leaf. Its children provide an initial estimate, its own forecasts
update that estimate, and its parent supplies a final adjustment. See ``docs/reconciliation.md`` for the
equations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillcast.frames import key_hash
from tillcast.operators.hierarchy import is_aggregated


def encode_node_expr(keys: Sequence[str]) -> str:
    """Return SQL that encodes a node as a numeric array: an id, then each key's hash, or 0 if the key is aggregated."""
    return f"array({', '.join([key_hash(keys), *(f'IF({is_aggregated(key)}, 0L, xxhash64({key}))' for key in keys)])})"


def build_summing_matrix(node_codes: np.ndarray, leaf_codes: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per node and one column per leaf, with 1 where the node includes the leaf."""
    node_keys = node_codes[..., :, None, 1:]
    leaf_keys = leaf_codes[..., None, :, 1:]
    return ((node_keys == 0) | (node_keys == leaf_keys)).all(axis=-1).astype(float)


class SubtreeEstimate(NamedTuple):
    """The message from a block to its parent. Sibling estimates are additive.

    Attributes:
        missing: the counts of blocks with a null mean and with a null variance.
        totals: the block's totals, estimated from its own subtree only.
        give: the sensitivity of the totals to the parent's ``force``.
        covariance: the covariance of the totals.
    """

    missing: np.ndarray
    totals: np.ndarray
    give: np.ndarray
    covariance: np.ndarray

    @classmethod
    def none(cls, n_leaves: int) -> SubtreeEstimate:
        """Return the all-zero estimate of a single empty block."""
        return cls(
            np.zeros((1, 2)),
            np.zeros((1, n_leaves, 1)),
            *np.zeros((2, 1, n_leaves, n_leaves)),
        )


class ParentAdjustment(NamedTuple):
    """The message from a block to its children.

    Attributes:
        missing: whether any block in the group has a null mean, and whether any has a null variance.
        force: the Lagrange multipliers that adjust each child's totals.
        stiffness: the rate at which ``force`` decreases as the children's estimates increase.
        covariance: the covariance of the sum of the children's estimates.
        noise: a square-root factor of the covariance that all other forecasts contribute to ``force``. The full
            covariance would lose its small components when weights differ by many orders of magnitude.
    """

    missing: np.ndarray
    force: np.ndarray
    stiffness: np.ndarray
    covariance: np.ndarray
    noise: np.ndarray

    @classmethod
    def none(cls, n_leaves: int) -> ParentAdjustment:
        """Return the all-zero adjustment for the root block."""
        return cls(
            np.zeros(2), np.zeros((n_leaves, 1)), *np.zeros((3, n_leaves, n_leaves))
        )


class BlockBatch:
    """A batch of blocks, each combining its own forecasts with its children's estimate, ``below``.

    ``summing_matrix`` has, per block, one row per product node with a 1 for each leaf under it. ``present`` marks
    the rows that are not padding, and ``forecasts`` stacks their means, variances and weights. Bottom-level blocks
    have no ``below``: their leaf forecasts, which come first, are used instead.
    """

    def __init__(
        self,
        summing_matrix: np.ndarray,
        present: np.ndarray,
        forecasts: np.ndarray,
        below: SubtreeEstimate | None,
    ):
        n_leaves = summing_matrix.shape[2]
        has_null_mean, has_null_variance, has_null_weight = np.isnan(forecasts).any(
            axis=2
        )
        missing = np.column_stack(
            [has_null_mean | has_null_weight, has_null_variance]
        ).astype(float)
        mean, variance, weight = np.nan_to_num(forecasts, nan=1.0)[..., None]
        design = summing_matrix * present[:, :, None]
        if below is None:
            leaf_mask = design[:, :n_leaves]
            below = SubtreeEstimate(
                0,
                leaf_mask @ mean[:, :n_leaves],
                leaf_mask * weight[:, :n_leaves],
                leaf_mask * variance[:, :n_leaves],
            )
            mean, variance, weight, design = (
                array[:, n_leaves:] for array in (mean, variance, weight, design)
            )

        node_sensitivity = design @ below.give
        self._system = node_sensitivity @ design.mT + weight * np.eye(design.shape[1])
        gain = np.linalg.solve(self._system, node_sensitivity).mT
        self._kept = np.eye(n_leaves) - gain @ design
        self._gap = mean - design @ below.totals
        self._cover = summing_matrix
        self._sums = design
        self._gain = gain
        self._variance = variance
        self._below = below
        self.estimate = SubtreeEstimate(
            missing + below.missing,
            below.totals + gain @ self._gap,
            self._kept @ below.give @ self._kept.mT + gain @ (weight * gain.mT),
            self._kept @ below.covariance @ self._kept.mT + gain @ (variance * gain.mT),
        )

    def settle(
        self, parent: ParentAdjustment, leaf_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the reconciled mean and variance of every product node, with NaN where a null has propagated.

        ``leaf_idx`` gives the positions of each block's leaves among the leaves of their common parent.
        """
        missing, totals, sensitivity, subtree_cov = self.estimate
        parent_gain = sensitivity @ parent.stiffness[leaf_idx]
        noise = sensitivity @ parent.noise[leaf_idx]
        cross_cov = (
            np.take_along_axis(parent_gain, leaf_idx[:, None, :], axis=2) @ subtree_cov
        )
        covariance = (
            subtree_cov
            - cross_cov
            - cross_cov.mT
            + parent_gain @ parent.covariance @ parent_gain.mT
            + noise @ noise.mT
        )
        mean = (self._cover @ (totals + sensitivity @ parent.force[leaf_idx]))[:, :, 0]
        variance = np.maximum(((self._cover @ covariance) * self._cover).sum(axis=2), 0)
        missing = missing + parent.missing
        mean[missing[:, 0] > 0] = np.nan
        variance[missing.any(axis=1)] = np.nan
        return mean, variance

    def pull(self, parent: ParentAdjustment, leaf_idx: np.ndarray) -> ParentAdjustment:
        """Compute the adjustment to send to the block's children. The batch must hold a single block."""
        residual_gain = np.linalg.solve(self._system[0], self._sums[0]).T
        prior_weight = self._kept[0]
        propagated_stiffness = prior_weight.T @ parent.stiffness[leaf_idx]
        sibling_cov = parent.covariance.copy()
        sibling_cov[np.ix_(leaf_idx, leaf_idx)] -= self.estimate.covariance[0]
        eigenvalues, eigenvectors = np.linalg.eigh(sibling_cov)
        block_noise = (
            residual_gain - propagated_stiffness[:, leaf_idx] @ self._gain[0]
        ) * np.sqrt(self._variance[0]).T
        sibling_noise = propagated_stiffness @ (
            eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
        )
        noise = np.hstack(
            [block_noise, sibling_noise, prior_weight.T @ parent.noise[leaf_idx]]
        )
        return ParentAdjustment(
            self.estimate.missing[0] + parent.missing,
            residual_gain @ self._gap[0] + prior_weight.T @ parent.force[leaf_idx],
            residual_gain @ self._sums[0]
            + propagated_stiffness[:, leaf_idx] @ prior_weight,
            self._below.covariance[0],
            np.linalg.qr(noise.T, mode="r").T,
        )
