"""Student's t distribution, for any positive degrees of freedom.

With ``t = sqrt(df) * sinh(u)`` the density of u is proportional to ``cosh(u) ** -df``. It is
smooth and decays exponentially, so fixed Gauss-Legendre quadrature integrates it to full precision.
"""

from __future__ import annotations

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)
# Truncate the integral where the density has decayed by a factor of exp(-_DECAY).
_DECAY = 40.0
_MAX_ITERATIONS = 100


def _density(u: np.ndarray | float, df: float) -> np.ndarray:
    return np.exp(-df * np.log1p(2 * np.sinh(u / 2) ** 2))


def _integrate_tail(u: float, df: float) -> float:
    half_length = np.arcsinh(np.sqrt(np.expm1(_DECAY / df) / 2))
    return float(half_length * _WEIGHTS @ _density(u + half_length * (_NODES + 1), df))


def two_sided_p(t: float, df: float) -> float:
    """Return the two-sided p-value for the statistic ``t``."""
    return _integrate_tail(np.arcsinh(abs(t) / np.sqrt(df)), df) / _integrate_tail(
        0.0, df
    )


def critical_value(level: float, df: float) -> float:
    """Return the two-sided critical t value for the given confidence ``level``."""
    target = (1 - level) * _integrate_tail(0.0, df)
    u = 0.0
    # The tail integral is convex, so Newton's method converges from below.
    for _ in range(_MAX_ITERATIONS):
        step = (_integrate_tail(u, df) - target) / _density(u, df)
        u += step
        if step <= 1e-13 * u:
            break
    return float(np.sqrt(df) * np.sinh(u))
