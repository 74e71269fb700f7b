"""Least-squares polynomial regression on a bounded number of points.

Raw powers of a date are nearly collinear, so the fit uses a basis that is orthonormal on the
data points (Brubeck, Nakatsukasa and Trefethen, "Vandermonde with Arnoldi", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from starmill.kernels.student import two_sided_p

# Relative deviations below this threshold are treated as accumulated rounding error.
_NOISE_TOLERANCE = 1e-11


class LeastSquares(Protocol):
    """A least-squares fit to ``n`` observations, stored as ``weights`` in an orthonormal basis."""

    n: float
    weights: np.ndarray
    rss: float

    def basis_in_powers(self) -> np.ndarray:
        """Return the monomial coefficients of each basis polynomial, one polynomial per row."""

    def coefficients(self) -> np.ndarray:
        """Return the monomial coefficients of the fit, lowest degree first."""


class Polynomial(NamedTuple):
    """A polynomial stored as ``weights`` in the basis ``recurrence`` generates around ``centre``.

    ``n`` is the observation count, ``fitted`` the fitted values and ``rss`` the residual sum of
    squares. ``basis`` holds each basis polynomial (rows) evaluated at each data point (columns).
    """

    recurrence: np.ndarray
    weights: np.ndarray
    centre: float
    n: float
    fitted: np.ndarray
    rss: float
    basis: np.ndarray

    def _generate(self, constant: np.ndarray, multiply_by_x: Callable) -> np.ndarray:
        basis = [constant / math.sqrt(self.n)]
        for k, coeffs in enumerate(self.recurrence.T[:-1]):
            basis.append(
                (multiply_by_x(basis[k]) - coeffs[: k + 1] @ basis) / coeffs[k + 1]
            )
        return np.array(basis)

    def basis_at(self, x: np.ndarray) -> np.ndarray:
        """Evaluate each basis polynomial (rows) at each x (columns)."""
        return self._generate(
            np.ones(len(x)), lambda values: (x - self.centre) * values
        )

    def basis_in_powers(self, origin: float = 0.0) -> np.ndarray:
        """Return the coefficients of each basis polynomial (rows) in powers of ``x - origin``."""
        shift = origin - self.centre
        constant = np.eye(len(self.weights))[0]
        return self._generate(
            constant, lambda coeffs: np.roll(coeffs, 1) + shift * coeffs
        )

    def coefficients(self, origin: float = 0.0) -> np.ndarray:
        """Return the coefficients of the fit in powers of ``x - origin``, lowest degree first."""
        return self.weights @ self.basis_in_powers(origin)

    def orthogonal_coefficients(self) -> np.ndarray:
        """Return the mean, followed by the orthonormal basis coefficients of degree 1, 2, ..."""
        return np.array([self.weights[0] / math.sqrt(self.n), *self.weights[1:]])


def fit(
    x: np.ndarray, y: np.ndarray, degree: int, counts: np.ndarray | None = None
) -> Polynomial:
    """Fit y on x with frequency weights ``counts``. Requires more distinct x than ``degree``."""
    counts = np.ones(len(x)) if counts is None else counts
    n = float(counts.sum())
    centre = float(counts @ x) / n
    sqrt_counts = np.sqrt(counts)
    basis = np.zeros((degree + 1, len(x)))
    basis[0] = sqrt_counts / math.sqrt(n)
    for k in range(degree):
        vector = (x - centre) * basis[k]
        # Orthogonalize twice to remove the rounding error left by the first pass.
        vector -= basis @ vector @ basis
        vector -= basis @ vector @ basis
        basis[k + 1] = vector / math.sqrt(vector @ vector)
    weights = basis @ (sqrt_counts * y)
    fitted = weights @ basis / sqrt_counts
    rss = float(counts @ (y - fitted) ** 2)
    return Polynomial(
        basis * (x - centre) @ basis.T,
        weights,
        centre,
        n,
        fitted,
        rss,
        basis / sqrt_counts,
    )


def reduce_to_quadrature_points(points: np.ndarray, degree: int) -> np.ndarray:
    """Reduce ``points`` (rows x, y and count) to ``degree + 1`` points that give the same fit.

    The result is the Gauss quadrature rule of the input (Golub and Welsch, 1969). It preserves
    every sum that least squares needs, so reduced sets can be merged and reduced again.
    """
    x, y, counts = points
    polynomial = fit(x, y, degree, counts)
    nodes, vectors = np.linalg.eigh(polynomial.recurrence)
    sqrt_counts = math.sqrt(polynomial.n) * vectors[0]
    return np.array(
        [
            nodes + polynomial.centre,
            polynomial.weights @ vectors / sqrt_counts,
            sqrt_counts**2,
        ]
    )


def compute_fit_statistics(polynomial: LeastSquares) -> dict[str, float | None]:
    """Return ``sigma``, ``r2``, ``adj_r2`` and ``f_stat``, with None for undefined statistics."""
    degree = len(polynomial.weights) - 1
    df = polynomial.n - degree - 1
    ess = float(polynomial.weights[1:] @ polynomial.weights[1:])
    noise_floor = _NOISE_TOLERANCE**2 * float(polynomial.weights @ polynomial.weights)
    rss, ess = (
        value if value > noise_floor else 0.0 for value in (polynomial.rss, ess)
    )
    r2 = ess / (ess + rss) if ess + rss else None
    return {
        "sigma": math.sqrt(rss / df) if df else None,
        "r2": r2,
        "adj_r2": (
            1 - (1 - r2) * (polynomial.n - 1) / df if df and r2 is not None else None
        ),
        "f_stat": ess / degree / (rss / df) if df and rss and degree else None,
    }


def f_test(polynomial: Polynomial) -> dict[str, float | None]:
    """Test the fit against a constant model and return ``n``, ``r2``, ``f_stat`` and ``p_value``.

    The degree must be even, which makes the upper tail of the F distribution a finite sum.
    """
    degree = len(polynomial.weights) - 1
    if degree % 2:
        raise ValueError(f"the F test needs an even degree, not {degree}")
    df = polynomial.n - degree - 1
    ess = float(polynomial.weights[1:] @ polynomial.weights[1:])
    if not polynomial.rss:
        return {"n": round(polynomial.n), "r2": 1.0, "f_stat": None, "p_value": 0.0}
    ratio = ess / polynomial.rss
    r2 = ess / (ess + polynomial.rss)
    terms = [math.exp(-df / 2 * math.log1p(ratio))]
    for k in range(1, degree // 2):
        terms.append(terms[-1] * r2 * (df / 2 + k - 1) / k)
    f_stat = ratio * df / degree
    return {"n": round(polynomial.n), "r2": r2, "f_stat": f_stat, "p_value": sum(terms)}


def build_coefficient_table(polynomial: LeastSquares) -> dict[str, list]:
    """Return a regression summary as a dict of columns, with one row per raw power of x."""
    n_terms = len(polynomial.weights)
    statistics = {"n": round(polynomial.n)} | compute_fit_statistics(polynomial)
    estimates = polynomial.coefficients()
    std_errors = statistics["sigma"] * np.linalg.norm(
        polynomial.basis_in_powers(), axis=0
    )
    t_values = [
        float(value / se) if se else None for value, se in zip(estimates, std_errors)
    ]
    return {
        "term": list(range(n_terms)),
        "estimate": estimates.tolist(),
        "std_error": std_errors.tolist(),
        "t_value": t_values,
        "p_value": [
            None if t is None else two_sided_p(t, polynomial.n - n_terms)
            for t in t_values
        ],
        **{name: [value] * n_terms for name, value in statistics.items()},
    }


def format_equation(
    coefficients: Sequence[float],
    adj_r2: float | None,
    format_spec: str = ".2f",
    orthogonal: bool = False,
) -> str:
    """Format a fit as ``c0 + c1*x + c2*x^2 + ...; adj_r2 = a``, without negative zeros.

    If ``orthogonal`` is set, the terms are named ``P1(x)``, ``P2(x)``, ... instead.
    """
    terms = [f"{coefficients[0]:z{format_spec}}"]
    for power, value in enumerate(coefficients[1:], start=1):
        name = f"P{power}(x)" if orthogonal else f"x^{power}".removesuffix("^1")
        terms.append(f"{value:z{format_spec}}*{name}")
    return (
        " + ".join(terms)
        + "; adj_r2 = "
        + ("NA" if adj_r2 is None else f"{adj_r2:z.2f}")
    )
