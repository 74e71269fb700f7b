"""Trend smoothers for a single time series. The x values must be distinct and ascending."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from starmill.kernels import polynomial

# Local fits are computed in chunks of about this many weights, regardless of series length.
_MAX_CELLS_PER_CHUNK = 1 << 16
# Search grid for the spline smoothing parameter, from almost no smoothing to a linear fit.
_SMOOTHING_GRID = np.logspace(-10, 10, 2001)


class Curve(NamedTuple):
    """Fitted values, with standard errors and degrees of freedom when available."""

    fitted: np.ndarray
    errors: np.ndarray | None = None
    df: float | None = None


def polynomial_curve(
    x: np.ndarray, y: np.ndarray, grid: np.ndarray, degree: int
) -> Curve:
    """Fit a least-squares polynomial and evaluate it on ``grid``."""
    fit = polynomial.fit(x, y, degree)
    basis = fit.basis_at(grid)
    # The recurrence loses all precision at an isolated, distant x, so reuse the stored basis there.
    nearest = np.minimum(np.searchsorted(x, grid), len(x) - 1)
    basis = np.where(x[nearest] == grid, fit.basis[:, nearest], basis)
    df = len(x) - degree - 1
    if df == 0:
        return Curve(fit.weights @ basis)
    return Curve(
        fit.weights @ basis, np.sqrt(fit.rss / df) * np.linalg.norm(basis, axis=0), df
    )


def _fit_local_quadratics(
    x: np.ndarray, y: np.ndarray, targets: np.ndarray, span: float
) -> np.ndarray:
    """Return the fitted value, sum of squared smoother weights and leverage at each target."""
    kth = int(span * len(x)) - 1
    offset = x - targets[:, None]
    offset /= np.partition(np.abs(offset), kth, axis=1)[:, [kth]]
    kernel_base = np.maximum(1 - offset * offset * np.abs(offset), 0)
    tricube = kernel_base * kernel_base * kernel_base

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", tricube, values)[:, None]

    # Weighted orthogonal polynomials stay numerically stable across gaps in the series.
    total_weight = tricube.sum(axis=1, keepdims=True)
    centre = weighted_sum(offset) / total_weight
    linear = offset - centre
    square = linear * linear
    sum_squares = weighted_sum(square)
    skew = weighted_sum(square * linear) / sum_squares
    quadratic = square - skew * linear - sum_squares / total_weight
    quad_at_target = centre * (centre + skew) - sum_squares / total_weight
    slope = -centre / sum_squares
    curvature = quad_at_target / weighted_sum(quadratic * quadratic)

    weights = tricube * (1 / total_weight + slope * linear + curvature * quadratic)
    leverage = 1 / total_weight - slope * centre + curvature * quad_at_target
    return np.array(
        [weights @ y, np.einsum("ij,ij->i", weights, weights), leverage[:, 0]]
    )


def _fit_local_quadratics_chunked(
    x: np.ndarray, y: np.ndarray, targets: np.ndarray, span: float
) -> np.ndarray:
    n_chunks = min(1 + len(targets) * len(x) // _MAX_CELLS_PER_CHUNK, len(targets))
    chunks = np.array_split(targets, n_chunks)
    return np.hstack([_fit_local_quadratics(x, y, chunk, span) for chunk in chunks])


def loess_residuals(
    x: np.ndarray, y: np.ndarray, span: float, subset: slice
) -> tuple[float, float]:
    """Return the partial residual sum of squares and degrees of freedom for ``subset``."""
    fitted, weight_ss, leverage = _fit_local_quadratics_chunked(x, y, x[subset], span)
    return np.sum((y[subset] - fitted) ** 2), np.sum(1 - 2 * leverage + weight_ss)


def loess_curve(
    x: np.ndarray,
    y: np.ndarray,
    grid: np.ndarray,
    span: float,
    rss: float | None = None,
    df: float | None = None,
) -> Curve:
    """Fit tricube-weighted quadratics to the nearest ``span`` fraction of points (Cleveland, 1979).

    Pass the ``rss`` and ``df`` totals from ``loess_residuals`` to include standard errors.
    """
    fitted, weight_ss, _ = _fit_local_quadratics_chunked(x, y, grid, span)
    return (
        Curve(fitted)
        if df is None
        else Curve(fitted, np.sqrt(rss * weight_ss / df), df)
    )


def _build_natural_spline_basis(knots: np.ndarray) -> tuple[Callable, np.ndarray]:
    """Build a natural cubic spline basis parameterized by knot values (Green and Silverman, 1994).

    Return a function that evaluates the basis at x, and a square root of the roughness penalty.
    """
    gaps = np.diff(knots)
    identity = np.eye(len(knots))
    slope_diffs = np.diff(np.diff(identity, axis=0) / gaps[:, None], axis=0)
    gram = np.diag(gaps[:-1] + gaps[1:]) + np.diag(gaps[1:-1], 1)
    gram = (gram + gram.T) / 6
    curvatures = np.pad(np.linalg.solve(gram, slope_diffs), ((1, 1), (0, 0)))

    def evaluate_basis(x: np.ndarray) -> np.ndarray:
        left = np.clip(np.searchsorted(knots, x) - 1, 0, len(gaps) - 1)
        gap = gaps[left, None]
        fraction = (x - knots[left])[:, None] / gap
        return sum(
            weight * identity[knot]
            + (weight**3 - weight) * gap**2 / 6 * curvatures[knot]
            for knot, weight in ((left, 1 - fraction), (left + 1, fraction))
        )

    return evaluate_basis, np.linalg.solve(np.linalg.cholesky(gram), slope_diffs)


def spline_curve(x: np.ndarray, y: np.ndarray, grid: np.ndarray, knots: int) -> Curve:
    """Fit a penalized cubic regression spline, selecting its smoothness by REML (Wood, 2011)."""
    basis, sqrt_penalty = _build_natural_spline_basis(
        np.quantile(x, np.linspace(0, 1, knots))
    )
    q, r = np.linalg.qr(basis(x))
    projection = q.T @ y
    unpenalized_rss = np.sum((y - q @ projection) ** 2)

    # Along each singular vector, the penalty reduces the unpenalized fit by a ``shrinkage`` fraction.
    _, singular_values, vt = np.linalg.svd(
        sqrt_penalty @ np.linalg.inv(r), full_matrices=False
    )
    coeffs = vt @ projection
    penalties = (
        _SMOOTHING_GRID[:, None] * (singular_values / np.median(singular_values)) ** 2
    )
    shrinkage_grid = penalties / (1 + penalties)
    deviance = np.maximum(
        unpenalized_rss + shrinkage_grid @ coeffs**2, np.finfo(float).tiny
    )
    shrinkage = shrinkage_grid[
        np.argmin((len(x) - 2) * np.log(deviance) - np.log(shrinkage_grid).sum(axis=1))
    ]

    df = len(x) - knots + shrinkage.sum()
    variance = (unpenalized_rss + np.sum((shrinkage * coeffs) ** 2)) / df
    grid_basis = basis(grid) @ np.linalg.inv(r)
    shrunk_basis = grid_basis - grid_basis @ vt.T * shrinkage @ vt
    std_errors = np.sqrt(variance * np.abs(np.sum(shrunk_basis * grid_basis, axis=1)))
    return Curve(shrunk_basis @ projection, std_errors, df)
