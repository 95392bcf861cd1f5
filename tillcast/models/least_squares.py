"""Batched Levenberg-Marquardt solver for many small bounded least-squares problems.

Damping and convergence are tracked per problem, so each result is independent of the other
problems in the batch.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np

# Problems that do not converge within this many iterations are marked as failed. Nearly all need fewer than fifty.
MAX_STEPS = 2000
FINITE_DIFF_STEP = 1e-7
POINTS_PER_CALL = 960
# Upper bound on the relative error in a sum of squares caused by summation order.
ROUNDING_TOLERANCE = 1e-9

# Both are relative to the sum of squares. A problem has converged when its predicted reduction is below the first.
# After a reduction below the second, Gauss-Newton would be slow, so BFGS updates are used (Fletcher and Xu, 1987).
CONVERGENCE_TOLERANCE = 1e-5
SLOW_PROGRESS_THRESHOLD = 5e-3

# For data scaled to about 1, a sum of squares this small counts as a perfect fit.
PERFECT_FIT_THRESHOLD = 1e-16

ResidualFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def minimise_squares(
    residuals: ResidualFunction,
    start: np.ndarray,
    free: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    width: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best parameters and the sum of squares for each problem.

    The sum of squares is infinite if the starting point is invalid or the problem does not converge.

    ``start`` and the mask ``free`` have one row per problem. ``residuals(problem_ids, points)`` takes one column
    of parameters per entry of ``problem_ids`` and returns one column of residuals for each. It receives about
    ``width`` times :data:`POINTS_PER_CALL` columns per call.
    """
    n_problems, n_params = start.shape
    best = start.copy()
    cost = np.full(n_problems, np.inf)
    damping = np.full(n_problems, 0.05)
    gradient = np.zeros((n_problems, n_params))
    hessian = np.zeros((n_problems, n_params, n_params))
    active, trial = np.arange(n_problems), start
    for _ in range(MAX_STEPS):
        gram = _gram_matrices(
            residuals, active, trial, free[active], cost[active], width
        )
        improved = (gram[:, 0, 0] < cost[active]) & np.isfinite(gram).all(axis=(1, 2))
        accepted, gram = active[improved], gram[improved]
        param_delta = trial[improved] - best[accepted]
        gradient_delta = gram[:, 0, 1:] - gradient[accepted]
        bfgs_hessian, is_pos_def = _bfgs_update(
            hessian[accepted], param_delta, gradient_delta
        )
        is_slow = gram[:, 0, 0] > (1 - SLOW_PROGRESS_THRESHOLD) * cost[accepted]
        hessian[accepted] = np.where(
            (is_slow & is_pos_def)[:, None, None], bfgs_hessian, gram[:, 1:, 1:]
        )
        best[accepted], cost[accepted], gradient[accepted] = (
            trial[improved],
            gram[:, 0, 0],
            gram[:, 0, 1:],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.2, 10), 1e-9
        )

        active = active[
            np.isfinite(cost[active]) & (cost[active] > PERFECT_FIT_THRESHOLD)
        ]
        current = best[active]
        slope = gradient[active] / cost[active, None]
        update_mask = (
            free[active]
            & ~((current <= lower) & (slope > 0))
            & ~((current >= upper) & (slope < 0))
        )
        step = _damped_step(
            hessian[active] / cost[active, None, None],
            slope,
            damping[active],
            update_mask,
        )
        unconverged = -(slope * step).sum(axis=1) > CONVERGENCE_TOLERANCE
        active = active[unconverged]
        trial = np.clip(current + step, lower, upper)[unconverged]
        if not len(active):
            break
    cost[active] = np.inf
    return best, cost


def corrected_aic(
    deviance: np.ndarray, n_params: int | np.ndarray, length: int
) -> np.ndarray:
    """Compute the AICc from the deviance (-2 * log-likelihood), counting the error variance as an extra parameter."""
    n_estimated = n_params + 1
    return deviance + 2 * n_estimated * length / np.maximum(
        length - n_estimated - 1.0, 0
    )


def _gram_matrices(
    residuals: ResidualFunction,
    problem_ids: np.ndarray,
    points: np.ndarray,
    free: np.ndarray,
    best_cost: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute each problem's Gram matrix of its residuals (index 0) and their finite-difference derivatives.

    For large batches, the residuals are evaluated first. Points whose sum of squares is clearly above
    ``best_cost`` then skip the derivatives and get a matrix of NaNs.
    """
    n_problems, n_params = points.shape
    eval_mask = np.column_stack([np.ones(n_problems, bool), free])
    perturbations = FINITE_DIFF_STEP * np.eye(n_params + 1, n_params, -1)

    def evaluate(rows: np.ndarray, perturbation_idx: np.ndarray | int) -> np.ndarray:
        return residuals(
            problem_ids[rows], (points[rows] + perturbations[perturbation_idx]).T.copy()
        ).T

    def split_batches(rows: np.ndarray, n_points: int) -> list[np.ndarray]:
        return (
            np.array_split(rows, ceil(n_points / (width * POINTS_PER_CALL)))
            if n_points
            else []
        )

    candidates, offset, gram = (
        np.arange(n_problems),
        0,
        np.full((n_problems, n_params + 1, n_params + 1), np.nan),
    )
    if eval_mask.sum() > POINTS_PER_CALL and np.isfinite(best_cost).all():
        base_residuals = np.concatenate(
            [evaluate(batch, 0) for batch in split_batches(candidates, n_problems)]
        )
        candidates = np.flatnonzero(
            np.einsum("ij,ij->i", base_residuals, base_residuals)
            < (1 + ROUNDING_TOLERANCE) * best_cost
        )
        # NumPy sums a single column in a different order, so re-evaluate the residuals if only one problem remains.
        offset = int(len(candidates) > 1)
    for batch in split_batches(candidates, eval_mask[candidates, offset:].sum()):
        row_idx, perturbation_idx = np.nonzero(eval_mask[batch, offset:])
        values = evaluate(batch[row_idx], offset + perturbation_idx)
        vectors = np.zeros((len(batch), n_params + 1, values.shape[1]))
        vectors[row_idx, offset + perturbation_idx] = values
        if offset:
            vectors[:, 0] = base_residuals[batch]
        vectors[:, 1:] -= vectors[:, :1].copy()
        scale = eval_mask[batch] / np.array([1] + [FINITE_DIFF_STEP] * n_params)
        gram[batch] = vectors @ vectors.mT * scale[:, :, None] * scale[:, None, :]
    return gram


def _bfgs_update(
    hessian: np.ndarray, step: np.ndarray, gradient_delta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BFGS-updated Hessians and a mask of those that remain safely positive definite."""
    expected_delta = (hessian @ step[:, :, None])[:, :, 0]
    actual_curvature = (step * gradient_delta).sum(axis=1)
    expected_curvature = (step * expected_delta).sum(axis=1)
    is_pos_def = (expected_curvature > 0) & (
        actual_curvature > 0.05 * expected_curvature
    )

    def scaled_outer(vector: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return (
            vector[:, :, None]
            * (vector / np.where(is_pos_def, curvature, 1)[:, None])[:, None, :]
        )

    return (
        hessian
        + scaled_outer(gradient_delta, actual_curvature)
        - scaled_outer(expected_delta, expected_curvature),
        is_pos_def,
    )


def _damped_step(
    hessian: np.ndarray, slope: np.ndarray, damping: np.ndarray, update_mask: np.ndarray
) -> np.ndarray:
    diagonal = np.arange(slope.shape[1])
    system = hessian * (update_mask[:, :, None] & update_mask[:, None, :])
    system[:, diagonal, diagonal] += damping[:, None] * (
        system[:, diagonal, diagonal] + 0.1
    )
    return np.linalg.solve(system, -(slope * update_mask)[:, :, None])[:, :, 0]
