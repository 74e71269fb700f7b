"""Curve fitting and smoothing for many time series in parallel.

A *series* table has the key columns ``by`` and one point ``x``, ``y`` per key and period. Spark
aggregates the ratings into those points and distributes the series across tasks. A series' length
is bounded by the number of periods, not the number of ratings, so each is fitted in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.kernels import polynomial, smoothers, student
from starmill.session import shuffle_partitions

# The number of evenly spaced points on a trend curve, and the level of its confidence band.
CURVE_POINTS = 80
CONFIDENCE = 0.95
# The fraction of a series used in each local fit, and the number of spline knots.
LOESS_SPAN = 0.75
SPLINE_KNOTS = 10

SUMMARY_SCHEMA = (
    "term int, estimate double, std_error double, t_value double, p_value double, n bigint,"
    " sigma double, r2 double, adj_r2 double, f_stat double"
)
_CURVE_SCHEMA = (
    "point int, x double, fitted double, low double, high double, edf double"
)
# A local quadratic needs this many neighbours to be well determined.
_LOESS_NEIGHBOURS = 7
# A LOESS confidence band needs a local fit at every point. These run in chunks of this size.
_LOCAL_FITS_PER_PART = 1024

SeriesFunction = Callable[..., dict[str, Sequence]]


def repartition_series(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by series key across all tasks; Spark would coalesce so little data into one."""
    return (
        series.repartition(shuffle_partitions(series.sparkSession), *by)
        if by
        else series
    )


def _packed(series: DataFrame, by: Sequence[str], min_points: int) -> DataFrame:
    """Pack each series of at least ``min_points`` into ``x`` and ``y`` arrays, sorted by ``x``."""
    point = F.when(F.isnotnull("x"), F.expr("struct(double(x) AS x, double(y) AS y)"))
    points = F.sort_array(F.collect_list(point)).alias("points")
    packed_df = repartition_series(series, by).groupBy(*by).agg(points)
    return packed_df.where(F.size("points") >= max(min_points, 1)).select(
        *by, "points.x", "points.y"
    )


def _map_packed(
    packed_df: DataFrame, by: Sequence[str], func: SeriesFunction, schema: str
) -> DataFrame:
    """Call ``func`` on each row's ``x`` and ``y``, passing other non-key columns by keyword."""
    extra_cols = packed_df.drop(*by, "x", "y").columns
    result_schema = StructType.fromDDL(schema)
    result_fields = list(to_arrow_schema(result_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_kwargs = (
                {name: batch[name][i].as_py() for name in extra_cols} for i in count()
            )
            results = [
                func(x.values.to_numpy(), y.values.to_numpy(), **kwargs)
                for x, y, kwargs in zip(batch["x"], batch["y"], row_kwargs)
            ]
            lengths = [len(result[result_fields[0].name]) for result in results]
            source_indices = np.repeat(np.arange(len(results)), lengths)
            columns = {key: batch[key].take(source_indices) for key in by}
            for field in result_fields:
                values = chain.from_iterable(result[field.name] for result in results)
                columns[field.name] = pa.array(list(values), field.type)
            yield pa.record_batch(columns)

    return packed_df.mapInArrow(
        map_batches,
        StructType([*(packed_df.schema[key] for key in by), *result_schema]),
    )


def map_series(
    series: DataFrame,
    by: Sequence[str],
    func: SeriesFunction,
    schema: str,
    min_points: int,
) -> DataFrame:
    """Apply ``func(x, y)`` to each series of at least ``min_points``; return its keys and results.

    Points with a null ``x`` are ignored.
    """
    return _map_packed(_packed(series, by, min_points), by, func, schema)


def _fit_curves(
    packed_df: DataFrame, by: Sequence[str], smoother: Callable[..., smoothers.Curve]
) -> DataFrame:
    def fit_curve(
        x: np.ndarray, y: np.ndarray, **residual_stats: float
    ) -> dict[str, Sequence]:
        grid = np.linspace(x[0], x[-1], CURVE_POINTS)
        curve = smoother(x, y, grid, **residual_stats)
        columns = {"point": range(CURVE_POINTS), "x": grid, "fitted": curve.fitted}
        if curve.errors is None:
            return columns | dict.fromkeys(
                ("low", "high", "edf"), [None] * CURVE_POINTS
            )
        margin = student.critical_value(CONFIDENCE, curve.df) * curve.errors
        edf = [len(x) - curve.df] * CURVE_POINTS
        return columns | {
            "low": curve.fitted - margin,
            "high": curve.fitted + margin,
            "edf": edf,
        }

    return _map_packed(packed_df, by, fit_curve, _CURVE_SCHEMA)


def _with_loess_residuals(
    packed_df: DataFrame, by: Sequence[str], span: float
) -> DataFrame:
    """Add ``rss`` and ``df``. The cost is quadratic in series length, so it is split across tasks."""
    chunk_size = _LOCAL_FITS_PER_PART

    def fit_chunk(x: np.ndarray, y: np.ndarray, first: int) -> dict[str, Sequence]:
        rss, dof = smoothers.loess_residuals(
            x, y, span, slice(first, first + chunk_size)
        )
        return {
            "rss": [rss],
            "df": [dof],
            "x": [None if first else x],
            "y": [None if first else y],
        }

    chunk_starts = F.explode(F.sequence(F.lit(0), F.size("x") - 1, F.lit(chunk_size)))
    chunks_df = repartition_series(
        packed_df.withColumn("first", chunk_starts), [*by, "first"]
    )
    schema = "rss double, df double, x array<double>, y array<double>"
    agg_exprs = ("max(x) AS x", "max(y) AS y", "sum(rss) AS rss", "sum(df) AS df")
    return (
        _map_packed(chunks_df, by, fit_chunk, schema)
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )


def polynomial_curves(
    series: DataFrame, degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares polynomial to each series.

    Returns ``point``, ``x``, ``fitted``, ``low`` and ``high``. A series with only ``degree + 1``
    points has no confidence band, and shorter series are dropped.
    """
    smoother = partial(smoothers.polynomial_curve, degree=degree)
    return _fit_curves(_packed(series, by, degree + 1), by, smoother).drop("edf")


def loess_curves(
    series: DataFrame,
    by: Sequence[str] = (),
    span: float = LOESS_SPAN,
    band: bool = True,
) -> DataFrame:
    """Smooth each series with LOESS, including ``low`` and ``high`` only if ``band`` is set.

    Series that are too short for the span, under ten points by default, are dropped.
    """
    if not 0 < span <= 1:
        raise ValueError(f"the span must be above 0 and at most 1, not {span}")
    packed_df = _packed(series, by, int(np.ceil(_LOESS_NEIGHBOURS / span)))
    packed_df = _with_loess_residuals(packed_df, by, span) if band else packed_df
    curves_df = _fit_curves(
        packed_df, by, partial(smoothers.loess_curve, span=span)
    ).drop("edf")
    return curves_df if band else curves_df.drop("low", "high")


def spline_curves(
    series: DataFrame, by: Sequence[str] = (), knots: int = SPLINE_KNOTS
) -> DataFrame:
    """Fit a spline to each series of more than ``knots`` points, estimating its smoothness.

    ``edf`` is the effective degrees of freedom, from 2 for a straight line up to ``knots``.
    """
    smoother = partial(smoothers.spline_curve, knots=knots)
    return _fit_curves(_packed(series, by, knots + 1), by, smoother)


def polynomial_summaries(
    series: DataFrame, degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the regression on raw powers of x for each series of over ``degree + 1`` points."""

    def summarize(x: np.ndarray, y: np.ndarray) -> dict[str, Sequence]:
        return polynomial.build_coefficient_table(polynomial.fit(x, y, degree))

    return map_series(series, by, summarize, SUMMARY_SCHEMA, degree + 2)


def orthogonal_fits(
    series: DataFrame, degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each series' mean (``term`` 0) and its ``coefficient`` on each orthonormal polynomial.

    A series that is too short gets null coefficients instead of failing the job.
    """
    n_terms = degree + 1

    def fit_orthogonal(x: np.ndarray, y: np.ndarray) -> dict[str, Sequence]:
        coefficients, adj_r2 = [None] * n_terms, None
        if len(x) >= n_terms:
            fit = polynomial.fit(x, y, degree)
            coefficients = fit.orthogonal_coefficients()
            adj_r2 = polynomial.compute_fit_statistics(fit)["adj_r2"]
        return {
            "term": range(n_terms),
            "n": [len(x)] * n_terms,
            "coefficient": coefficients,
            "adj_r2": [adj_r2] * n_terms,
        }

    schema = "term int, n bigint, coefficient double, adj_r2 double"
    return map_series(series, by, fit_orthogonal, schema, min_points=1)


def polynomial_fitted_values(
    series: DataFrame, degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the polynomial's ``fitted`` value at each non-null ``x``, skipping too-short series."""

    def evaluate(x: np.ndarray, y: np.ndarray) -> dict[str, Sequence]:
        return {"x": x.tolist(), "fitted": polynomial.fit(x, y, degree).fitted.tolist()}

    schema = "x double, fitted double"
    return map_series(series, by, evaluate, schema, degree + 1)


def equations(
    series: DataFrame, degree: int, by: Sequence[str] = (), orthogonal: bool = False
) -> DataFrame:
    """Return each series' point count ``n`` and its fitted equation as a display ``label``.

    Coefficients have three significant digits. They apply to the raw powers of x, or match
    ``orthogonal_fits`` if ``orthogonal`` is set.
    """

    def describe_fit(x: np.ndarray, y: np.ndarray) -> dict[str, Sequence]:
        fit = polynomial.fit(x, y, degree)
        coefficients = (
            fit.orthogonal_coefficients() if orthogonal else fit.coefficients()
        )
        adj_r2 = polynomial.compute_fit_statistics(fit)["adj_r2"]
        label = polynomial.format_equation(coefficients, adj_r2, ".3g", orthogonal)
        return {"n": [len(x)], "adj_r2": [adj_r2], "label": [label]}

    return map_series(
        series, by, describe_fit, "n bigint, adj_r2 double, label string", degree + 1
    )
