"""Reference least squares in rational arithmetic, with Student's t from Spark's Commons Math."""

import math
from fractions import Fraction


def t_distribution(spark, degrees_of_freedom):
    """Return an Apache Commons Math t distribution."""
    return getattr(spark._jvm, "org.apache.commons.math3.distribution.TDistribution")(
        float(degrees_of_freedom), 1e-13
    )


def _invert_matrix(matrix):
    size = len(matrix)
    rows = [
        [*row, *(Fraction(i == k) for k in range(size))] for i, row in enumerate(matrix)
    ]
    for k in range(size):
        rows[k] = pivot = [value / rows[k][k] for value in rows[k]]
        for i in set(range(size)) - {k}:
            rows[i] = [a - rows[i][k] * b for a, b in zip(rows[i], pivot)]
    return [row[size:] for row in rows]


def _dot(a, b):
    return sum(p * q for p, q in zip(a, b))


class ExactFit:
    """Polynomial regression on raw powers that solves the normal equations exactly."""

    def __init__(self, x, y, degree, counts=None):
        x, y, counts = (
            list(map(Fraction, x)),
            list(map(Fraction, y)),
            counts or [1] * len(x),
        )
        self.powers = range(degree + 1)
        moments = [
            _dot(counts, [value**k for value in x]) for k in range(2 * degree + 1)
        ]
        self.inverse = _invert_matrix(
            [[moments[i + k] for k in self.powers] for i in self.powers]
        )
        xty = [_dot(counts, [b * a**k for a, b in zip(x, y)]) for k in self.powers]
        self.coefficients = [_dot(row, xty) for row in self.inverse]
        self.n = sum(counts)
        self.df = self.n - degree - 1
        sum_of_squares = _dot(counts, [value * value for value in y])
        self.rss = sum_of_squares - _dot(self.coefficients, xty)
        self.tss = sum_of_squares - xty[0] ** 2 / self.n

    @property
    def sigma(self):
        return math.sqrt(self.rss / self.df)

    @property
    def adj_r2(self):
        is_defined = self.df and self.tss
        return (
            float(1 - self.rss / self.df / (self.tss / (self.n - 1)))
            if is_defined
            else None
        )

    def at(self, x):
        return float(_dot(self.coefficients, [Fraction(x) ** k for k in self.powers]))

    def error_at(self, x):
        features = [Fraction(x) ** k for k in self.powers]
        return self.sigma * math.sqrt(
            _dot(features, [_dot(row, features) for row in self.inverse])
        )

    def tests(self, spark):
        """Yield the term, estimate, standard error, t-statistic and p-value of each coefficient."""
        t_dist = t_distribution(spark, self.df)
        for k, estimate in enumerate(map(float, self.coefficients)):
            std_error = self.sigma * math.sqrt(self.inverse[k][k])
            t = estimate / std_error
            yield k, estimate, std_error, t, 2 * t_dist.cumulativeProbability(-abs(t))
