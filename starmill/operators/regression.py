"""Distributed fitting of a single polynomial regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.kernels import polynomial
from starmill.operators.selection import quantile_ranks, select_ranks
from starmill.operators.series import SUMMARY_SCHEMA
from starmill.sources.tables import create_small_table

_RESIDUAL_QUANTILES = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}
REGRESSION_SCHEMA = SUMMARY_SCHEMA + "".join(
    f", {name} double" for name in _RESIDUAL_QUANTILES
)
# Each task emits at most this many points per polynomial term.
_POINTS_PER_TERM = 8


@dataclass(frozen=True)
class Regression:
    """A fitted polynomial, and its ``points`` with their ``fitted`` values."""

    fit: polynomial.Polynomial
    points: DataFrame

    def label(self) -> str:
        """Format the equation and its adjusted R-squared to two decimal places."""
        adj_r2 = polynomial.compute_fit_statistics(self.fit)["adj_r2"]
        return polynomial.format_equation(self.fit.coefficients(), adj_r2)

    def summary(self) -> DataFrame:
        """Return one row per term with its estimate, t-test, fit statistics and residual quartiles."""
        residuals_df = self.points.selectExpr("0 AS series", "y - fitted AS value", "n")
        margin = 4 * (self.fit.rss / self.fit.n) ** 0.5 or 1.0
        ranks_fn = quantile_ranks(list(_RESIDUAL_QUANTILES.values()))
        selection = select_ranks(residuals_df, ranks_fn, guess=(-margin, margin))[0]
        table = polynomial.build_coefficient_table(self.fit)
        for name, p in _RESIDUAL_QUANTILES.items():
            table[name] = [selection.quantile(p)] * len(table["term"])
        return create_small_table(self.points.sparkSession, table, REGRESSION_SCHEMA)


def _compress_points(points_df: DataFrame, degree: int) -> np.ndarray:
    """Reduce each partition to a few weighted points that give the same fit, and collect them."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        points = np.empty((3, 0))
        for batch in batches:
            points = np.hstack(
                [points, [column.to_numpy() for column in batch.columns]]
            )
            if points.shape[1] > _POINTS_PER_TERM * (degree + 1):
                points = polynomial.reduce_to_quadrature_points(points, degree)
        yield pa.record_batch(list(points), ["x", "y", "n"])

    doubles_df = points_df.selectExpr(
        "double(x) AS x", "double(y) AS y", "double(n) AS n"
    )
    compressed = (
        doubles_df.mapInArrow(compress_partition, doubles_df.schema)
        .toArrow()
        .sort_by("x")
    )
    return np.array([column.to_numpy() for column in compressed.columns])


def fit_polynomial(
    points_df: DataFrame, degree: int, spare: int = 0
) -> Regression | None:
    """Regress ``y`` on powers of ``x``, given one row per distinct ``x`` with frequency ``n``.

    Returns None if any ``y`` is null or there are fewer than ``degree + 1 + spare`` points.
    ``points_df`` is read several times, so it should be materialized.
    """
    n_points, n_non_null, n = points_df.agg(
        F.count("*"), F.count("y"), F.sum("n")
    ).first()
    if n_non_null < n_points or n_points < degree + 1 + spare:
        return None
    x, y, weights = _compress_points(points_df, degree)
    fit = polynomial.fit(x, y, degree, weights)

    fitted = F.lit(0.0)
    for coefficient in fit.coefficients(fit.centre)[::-1].tolist():
        fitted = fitted * (F.col("x") - fit.centre) + coefficient
    points_df = points_df.withColumn("fitted", fitted)
    rss = points_df.selectExpr("sum(n * pow(y - fitted, 2))").first()[0]
    return Regression(fit._replace(n=n, rss=rss), points_df)
