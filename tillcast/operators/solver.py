"""Numerical solver for model fitting: finds the posterior modes (MAP estimates) of a batch of small regressions.

For each series it minimizes the following over the weights ``w`` and the noise variance ``v``::

    n/2 * log(v) + |y - Xw|^2 / 2v + v / (2 * noise_scale^2) + sum(smooth^2 / 2 scale^2) + sum(|sparse|) / sparse_scale

It uses alternating minimization: for fixed ``v`` the weights solve a lasso problem, and for fixed weights ``v`` has a
closed form. The first axis of every array indexes the series, so each NumPy call is vectorized over the whole batch.
"""

from typing import NamedTuple

import numpy as np

MAX_TURNS = 500
MAX_LASSO_STEPS = 500
TOLERANCE = 1e-7


class Priors(NamedTuple):
    """Normal prior scales for the leading (smooth) weights, a Laplace scale for the rest, and noise scale and floor."""

    smooth_scales: np.ndarray
    sparse_scale: float
    noise_scale: float
    noise_floor: float


class PosteriorModes(NamedTuple):
    weights: np.ndarray
    variance: np.ndarray
    converged: np.ndarray
    cost: np.ndarray


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray, x0: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize ``x'Gx/2 - m'x + penalty*|x|`` exactly with an active-set method. Returns ``x`` and a convergence mask.

    Adjacent slope changes are nearly collinear, which would stall coordinate or gradient descent.
    """
    x, signs = x0.copy(), np.sign(x0)
    solved = np.full(len(x), x.shape[1] == 0)
    for _ in range(MAX_LASSO_STEPS):
        pending = np.flatnonzero(~solved)
        if not len(pending):
            break
        m = moment[pending]
        l1_penalty = penalty[pending, None]
        weights = x[pending]
        sign = signs[pending]

        # Few weights are active, so restrict each system to its active set and pad it to the largest in the batch.
        active_cols = np.argsort(sign == 0, axis=1, kind="stable")[
            :, : np.count_nonzero(sign, axis=1).max()
        ]
        active_idx = np.arange(len(pending))[:, None], active_cols
        g = gram[pending[:, None], active_cols]
        active = sign[active_idx] != 0
        active_gram = np.take_along_axis(g, active_cols[:, None, :], axis=2)
        system = np.where(
            active[:, :, None] & active[:, None, :],
            active_gram,
            np.eye(active_cols.shape[1]),
        )
        target = np.zeros_like(weights)
        target[active_idx] = np.linalg.solve(
            system, ((m - l1_penalty * sign)[active_idx] * active)[..., None]
        )[..., 0]

        # Step toward the active-set optimum, stopping at the first zero crossing.
        crosses_zero = target * sign < 0
        max_steps = np.divide(
            weights, weights - target, out=np.ones_like(weights), where=crosses_zero
        )
        step = max_steps.min(axis=1, keepdims=True)
        sign[crosses_zero & (max_steps == step)] = 0
        weights = (weights + step * (target - weights)) * (sign != 0)

        # If no weight crossed zero, activate the one with the largest KKT violation.
        neg_gradient = m - _batch_matvec(g.mT, weights[active_idx])
        violation = np.where(
            sign == 0, np.abs(neg_gradient) - l1_penalty * (1 + TOLERANCE), 0
        )
        at_optimum = ~crosses_zero.any(axis=1)
        violating = np.flatnonzero(at_optimum & (violation.max(axis=1) > 0))
        entering = violation[violating].argmax(axis=1)
        sign[violating, entering] = np.sign(neg_gradient[violating, entering])
        at_optimum[violating] = False
        x[pending], signs[pending], solved[pending] = weights, sign, at_optimum
    return x, solved


def _coordinate_descent(
    products: np.ndarray, counts: np.ndarray, priors: Priors, variance: np.ndarray
) -> PosteriorModes:
    """Alternate weight and noise variance updates, starting from ``variance``, until the variance converges."""
    n_smooth = len(priors.smooth_scales)
    weights = np.zeros((len(counts), products.shape[1] - 1))
    variance = variance.copy()
    squared_error = np.zeros(len(counts))
    converged = np.zeros(len(counts), dtype=bool)
    for _ in range(MAX_TURNS):
        pending = np.flatnonzero(~converged)
        if not len(pending):
            break
        p = products[pending] if converged.any() else products
        n = counts[pending]
        v = variance[pending]

        # The smooth weights are linear in the sparse ones. Eliminating them leaves a lasso in the sparse ones alone.
        ridge = p[:, :n_smooth, :n_smooth] + v[:, None, None] * np.diag(
            priors.smooth_scales**-2.0
        )
        ridge_coefs = np.linalg.solve(ridge, p[:, :n_smooth, n_smooth:])
        schur = p[:, n_smooth:, n_smooth:] - p[:, n_smooth:, :n_smooth] @ ridge_coefs
        sparse, solved = solve_lasso(
            schur[:, :-1, :-1],
            schur[:, :-1, -1],
            v / priors.sparse_scale,
            weights[pending, n_smooth:],
        )
        weights[pending] = np.hstack(
            [
                ridge_coefs[:, :, -1] - _batch_matvec(ridge_coefs[:, :, :-1], sparse),
                sparse,
            ]
        )

        resid_coefs = np.hstack([weights[pending], -np.ones((len(pending), 1))])
        squared_error[pending] = rss = np.maximum(
            (resid_coefs * _batch_matvec(p, resid_coefs)).sum(axis=1), 0
        )
        optimal_variance = (
            2 * rss / (n + np.sqrt(n * n + 4 * rss / priors.noise_scale**2))
        )
        variance[pending] = np.maximum(optimal_variance, priors.noise_floor**2)
        converged[pending] = solved & (np.abs(variance[pending] - v) <= TOLERANCE * v)

    cost = (
        (
            counts * np.log(variance)
            + squared_error / variance
            + variance / priors.noise_scale**2
        )
        / 2
        + ((weights[:, :n_smooth] / priors.smooth_scales) ** 2).sum(axis=1) / 2
        + np.abs(weights[:, n_smooth:]).sum(axis=1) / priors.sparse_scale
    )
    return PosteriorModes(weights, variance, converged, cost)


def find_posterior_modes(
    products: np.ndarray, counts: np.ndarray, priors: Priors
) -> PosteriorModes:
    """Find each series' posterior mode from its row count and the cross ``products`` of its columns ``[X, y]``.

    The objective is non-convex: a sharp pattern can be treated as noise or fitted closely at a high penalty. The solver
    starts from a high variance, then restarts from a low one for series where an unpenalized fit would more than halve
    the variance. The restart is kept if it converges to a lower cost.
    """
    modes = _coordinate_descent(products, counts, priors, np.ones(len(counts)))

    gram = products[:, :-1, :-1]
    moment = products[:, :-1, -1]
    ols_weights = np.linalg.solve(
        gram + 1e-8 * np.eye(gram.shape[1]), moment[..., None]
    )[..., 0]
    ols_var = np.maximum(
        (products[:, -1, -1] - (ols_weights * moment).sum(axis=1)) / counts,
        priors.noise_floor**2,
    )
    restart_idx = np.flatnonzero(ols_var < modes.variance / 2)
    restart_modes = _coordinate_descent(
        products[restart_idx], counts[restart_idx], priors, ols_var[restart_idx]
    )
    improved = restart_modes.converged & (restart_modes.cost < modes.cost[restart_idx])
    for field, restart_field in zip(modes, restart_modes):
        field[restart_idx[improved]] = restart_field[improved]
    return modes
