"""Per-group regressions on unaggregated rows, checked against exact rational least squares."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.kernels.triangles import QRFactor
from starmill.operators.grouped_regression import fit_polynomials
from starmill.plans import trends
from starmill.plans.common_sql import TITLED_RATINGS
from tests.exact_fits import ExactFit
from tests.support import assert_rows, create_df, measuring, run_sql, settings


def _summary(spark, x, y, degree):
    fit = ExactFit(x, y, degree)
    if not fit.rss:
        zero_rss_stats = (0.0, None, None, fit.n, 0.0, fit.adj_r2, fit.adj_r2, None)
        return [
            (term, float(coef), *zero_rss_stats)
            for term, coef in enumerate(fit.coefficients)
        ]
    r2 = 1 - fit.rss / fit.tss
    f_stat = (fit.tss - fit.rss) / degree / (fit.rss / fit.df)
    fit_stats = (fit.n, fit.sigma, float(r2), fit.adj_r2, float(f_stat))
    return [(*test, *fit_stats) for test in fit.tests(spark)]


@pytest.mark.parametrize("n_parts", [1, 7, 300])
def test_merged_qr_factors_of_narrow_ranges_match_exact_fit(n_parts):
    rng = np.random.default_rng(1)
    x = np.sort(rng.integers(9500, 14_000, 300)).astype(float)
    y = rng.integers(1, 11, 300) / 2
    factors = [
        QRFactor.of_points(*xy, 9)
        for xy in np.array_split(np.array([x, y]), n_parts, 1)
    ]
    while len(factors) > 1:
        factors = [
            QRFactor.merge(factors[k : k + 2]) for k in range(0, len(factors), 2)
        ]
    exact = ExactFit(x, y, 9)
    assert factors[0].coefficients() == pytest.approx(
        list(map(float, exact.coefficients)), 1e-8, 0
    )
    assert factors[0].rss == pytest.approx(float(exact.rss), rel=1e-12)


def test_fits_quartic_per_genre_combination(spark, odd_dir, no_broadcasts):
    groups = defaultdict(list)
    for row in run_sql(
        odd_dir, f"WITH {TITLED_RATINGS} SELECT * FROM titled"
    ).to_pylist():
        groups[row["genres"]].append((Fraction(row["ts"], 86_400), row["rating"]))
    expected = [
        (genres, *row)
        for genres, points in groups.items()
        if len(points) > 5 and len({x for x, _ in points}) > 4
        for row in _summary(spark, *zip(*points), 4)
    ]
    assert None in {row[0] for row in expected}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_rows(trends.rating_fits_by_genres(spark, odd_dir), expected, 1e-7)


def test_skewed_group_is_aggregated_before_shuffle(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, id % 2, 9) AS key", "id AS x"
    )
    y = 2 + 3 * F.col("x") - F.col("key") * F.col("x") * F.col("x") / 1e6
    with measuring(spark, tmp_path / "log") as metrics:
        fits = fit_polynomials(df, F.col("x"), y, 2, ["key"]).toArrow()
    expected = [
        (key, *term) for key in (0, 1, 9) for term in enumerate([2, 3, -key / 1e6])
    ]
    assert_rows(fits.select(["key", "term", "estimate"]), expected, 1e-8)
    assert metrics["shuffled"] <= 3 * (12 + 8)


def test_skips_degenerate_groups_and_null_or_non_finite_rows(spark):
    points = [(0.0, 1.0), (1.0, 2.0), (2.0, 4.0)]
    rows = [
        ("ok", *point) for point in [*points, (None, 1.0), (3.0, np.nan), (np.inf, 1.0)]
    ]
    rows += [("one x", 5.0, float(y)) for y in range(9)] + [
        ("two", *point) for point in points[:2]
    ]
    df = create_df(spark, rows, "key string, x double, y double")
    expected = [("ok", *row) for row in _summary(spark, *zip(*points), 1)]
    assert_rows(fit_polynomials(df, F.col("x"), F.col("y"), 1, ["key"]), expected)
