"""Least-squares polynomial regression from QR factors that can be merged in any order.

The R factor of a QR decomposition is a sufficient statistic for least squares, and factoring two
stacked R factors gives the R of their combined rows (Demmel et al., "Communication-optimal Parallel
and Sequential QR and LU Factorizations", 2012). Each factor uses the Chebyshev basis of its own x
range and is converted to the combined range on merge, so no initial pass is needed to scale x.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import chebyshev


def _scale_to_unit_range(x: np.ndarray, low: float, high: float) -> np.ndarray:
    """Rescale x from ``[low, high]`` to ``[-1, 1]``."""
    return ((x - low) - (high - x)) / ((high - low) or 1.0)


@dataclass(frozen=True)
class QRFactor:
    """The R factor of the design matrix augmented with y, for ``n`` points in ``[low, high]``.

    ``distinct`` holds up to ``n_terms`` distinct x values, used to check for full rank.
    """

    n: int
    low: float
    high: float
    r: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of_points(cls, x: np.ndarray, y: np.ndarray, degree: int) -> QRFactor:
        """Compute the factor for one or more points."""
        low, high = float(x.min()), float(x.max())
        rows = np.column_stack(
            [chebyshev.chebvander(_scale_to_unit_range(x, low, high), degree), y]
        )
        return cls(
            len(x), low, high, np.linalg.qr(rows, "r"), np.unique(x)[: degree + 1]
        )

    @classmethod
    def merge(cls, parts: Sequence[QRFactor]) -> QRFactor:
        """Merge partial factors into a single factor covering all their points."""
        if len(parts) == 1:
            return parts[0]
        low = min(part.low for part in parts)
        high = max(part.high for part in parts)
        r = np.linalg.qr(np.vstack([part._on_range(low, high) for part in parts]), "r")
        distinct = np.unique(np.concatenate([part.distinct for part in parts]))
        return cls(
            sum(part.n for part in parts), low, high, r, distinct[: parts[0].n_terms]
        )

    @property
    def n_terms(self) -> int:
        """The number of coefficients."""
        return self.r.shape[1] - 1

    def _on_range(self, low: float, high: float) -> np.ndarray:
        """Return ``r`` in the basis of a wider range. That basis is bounded by 1 on this range."""
        bounds = _scale_to_unit_range(np.array([self.low, self.high]), low, high)
        degree = self.n_terms - 1
        nodes = chebyshev.chebpts1(self.n_terms)
        target_basis = chebyshev.chebvander(
            bounds.mean() + nodes * np.ptp(bounds) / 2, degree
        )
        change_of_basis = np.linalg.solve(
            chebyshev.chebvander(nodes, degree), target_basis
        )
        return np.column_stack([self.r[:, :-1] @ change_of_basis, self.r[:, -1]])

    @property
    def is_testable(self) -> bool:
        """Whether the fit is full rank with more points than terms, as the members below require."""
        return len(self.distinct) == self.n_terms < self.n

    @property
    def weights(self) -> np.ndarray:
        """The coefficients of the fit in the basis that is orthonormal on the data points."""
        return self.r[:-1, -1]

    @property
    def rss(self) -> float:
        """The residual sum of squares."""
        return float(self.r[-1, -1] ** 2)

    def basis_in_powers(self) -> np.ndarray:
        """Return the monomial coefficients of each orthonormal polynomial, one per row."""
        scale = 2 / ((self.high - self.low) or 1.0)
        shift = -scale * (self.low + self.high) / 2
        basis = [np.eye(self.n_terms)[0]]
        while len(basis) < self.n_terms:
            times_z = scale * np.roll(basis[-1], 1) + shift * basis[-1]
            basis.append(2 * times_z - basis[-2] if len(basis) > 1 else times_z)
        return np.linalg.inv(self.r[:-1, :-1]).T @ basis

    def coefficients(self) -> np.ndarray:
        """Return the monomial coefficients of the fit, lowest degree first."""
        return self.weights @ self.basis_in_powers()
