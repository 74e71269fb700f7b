"""Tests for Bayes' rule and the polynomial regression on its posterior."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.kernels.polynomial import format_equation
from starmill.models import bayes
from starmill.operators.regression import fit_polynomial
from starmill.plans import probability
from starmill.plans.common_sql import HOLDOUT
from starmill.plans.probability_sql import BAYES_POSTERIOR
from tests.exact_fits import ExactFit
from tests.support import assert_rows, create_df, to_sorted_rows, run_sql, settings

POINTS_SCHEMA = "x double, n bigint, y double"


def test_posterior_curve_and_summary_match_exact_fit(spark, odd_dir):
    query = f"SELECT rating, count(*), min(posterior) FROM ({BAYES_POSTERIOR}) GROUP BY rating"
    points = to_sorted_rows(run_sql(odd_dir, query))
    x, counts, y = zip(*points)
    fit = ExactFit(x, y, 6, counts)

    powers = ["", "*x", "*x^2", "*x^3", "*x^4", "*x^5", "*x^6"]
    terms = [
        f"{float(round(c, 2)):.2f}{power}" for c, power in zip(fit.coefficients, powers)
    ]
    label = f"{' + '.join(terms)}; adj_r2 = {fit.adj_r2:.2f}"
    expected_curve = [(*point, fit.at(point[0]), label) for point in points]
    assert_rows(probability.posterior_curve(spark, odd_dir), expected_curve)

    residuals = np.repeat([yi - fit.at(xi) for xi, yi in zip(x, y)], counts)
    fit_stats = (
        fit.n,
        fit.sigma,
        fit.adj_r2,
        *np.quantile(residuals, [0, 0.25, 0.5, 0.75, 1]),
    )
    expected_summary = [(*term, *fit_stats) for term in fit.tests(spark)]
    assert_rows(probability.posterior_fit_summary(spark, odd_dir), expected_summary)


def test_fit_across_partitions_and_batches_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 5, 6000)
    counts = rng.integers(1, 50, 6000)
    y = np.sin(x) + rng.normal(0, 0.1, 6000)
    points = create_df(spark, zip(x, counts, y), POINTS_SCHEMA).repartitionByRange(
        5, "x"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        fit = fit_polynomial(points, 6).fit
    expected, (rss, *_) = np.polynomial.polynomial.polyfit(
        x, y, 6, w=np.sqrt(counts), full=True
    )
    assert fit.coefficients() == pytest.approx(expected, abs=1e-9)
    assert (fit.n, fit.rss) == (counts.sum(), pytest.approx(rss[0]))


@pytest.mark.parametrize(
    ("posteriors", "curve_rows", "summary_rows"),
    [
        ([0.1, 0.5] * 3, 0, 0),
        ([0.1] * 6 + [0.5], 7, 0),
        ([0.1, 0.5] * 4 + [None], 0, 0),
    ],
    ids=["too few ratings", "just enough", "undefined posterior"],
)
def test_degenerate_fits_return_no_rows(spark, posteriors, curve_rows, summary_rows):
    points = create_df(
        spark, [(x, 2, y) for x, y in enumerate(posteriors)], POINTS_SCHEMA
    )
    assert bayes.posterior_polynomial(points).count() == curve_rows
    assert bayes.posterior_regression(points).count() == summary_rows


@pytest.mark.parametrize(
    ("users", "rating", "posterior"),
    [
        ((1, 2), 2.0, 0.25),
        ((1, 2), 1e6, None),
        ((1, 3), 2.0, None),
        ((1, 9), 2.0, None),
    ],
    ids=["equal classes", "both densities zero", "no spread", "missing user"],
)
def test_posterior_edge_cases(spark, users, rating, posterior):
    rows = [(user, 1, stars, 0) for user in (1, 2) for stars in (1.0, 4.0)] + [
        (3, 1, 3.7, 0)
    ] * 4
    rule = bayes.fit_bayes_rule(create_df(spark, rows, "ratings"), users)
    assert_rows(spark.range(1).select(rule.posterior(F.lit(rating))), [(posterior,)])


def test_format_equation_rounds_half_to_even_and_avoids_negative_zero():
    label = format_equation([0.125, -0.004, -0.5, 0.375], None)
    assert label == "0.12 + 0.00*x + -0.50*x^2 + 0.38*x^3; adj_r2 = NA"


def test_f_test_with_custom_event_and_users(spark, odd_dir):
    job_params = {"event_rating": 5.0, "event_user": 1, "other_user": 7}
    train = np.array(
        to_sorted_rows(
            run_sql(odd_dir, f"WITH {HOLDOUT} SELECT user_id, rating FROM kept")
        )
    )
    event_dist, other_dist = (
        NormalDist.from_samples(train[train[:, 0] == user, 1]) for user in (1, 7)
    )
    prior = (train[:, 1] == 5).mean()
    holdout_counts = run_sql(
        odd_dir, f"WITH {HOLDOUT} SELECT rating, count(*) FROM held GROUP BY rating"
    )
    x, counts = zip(*to_sorted_rows(holdout_counts))
    y = [
        1
        / (1 + other_dist.pdf(rating) * (1 - prior) / (event_dist.pdf(rating) * prior))
        for rating in x
    ]
    fit = ExactFit(x, y, 6, counts)
    r2 = 1 - (1 - fit.adj_r2) * (fit.n - 7) / (fit.n - 1)
    expected = [(fit.n, r2, r2 / 6 / ((1 - r2) / (fit.n - 7)), 0.0)]
    assert_rows(
        probability.posterior_f_test(spark, odd_dir, **job_params),
        expected,
        tolerance=1e-6,
    )


def test_weak_fit_p_value_matches_f_distribution_tail(spark):
    rows = zip(range(30), [1] * 30, np.random.default_rng(1).uniform(size=30))
    result = bayes.posterior_significance(create_df(spark, rows, POINTS_SCHEMA)).first()
    distribution = spark._jvm.org.apache.commons.math3.distribution.FDistribution(
        6.0, 23.0
    )
    assert result.p_value == pytest.approx(
        1 - distribution.cumulativeProbability(result.f_stat)
    )
    assert 0.01 < result.p_value < 0.99
    constant_points = create_df(spark, [(x, 2, 0.3) for x in range(9)], POINTS_SCHEMA)
    assert bayes.posterior_significance(constant_points).isEmpty()
