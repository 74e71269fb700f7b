"""Tests for smoothers and polynomial trends against naive reference implementations."""

import datetime
import math
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle

from starmill.kernels import polynomial, smoothers, student
from starmill.operators import series
from starmill.plans import trends
from starmill.plans.common_sql import TITLED_RATINGS
from tests.exact_fits import ExactFit, t_distribution
from tests.support import assert_rows, create_df, to_sorted_rows, run_sql, seconds

EPOCH = datetime.date(1970, 1, 1)


def _round_to_week(date):
    candidates = [date + datetime.timedelta(days) for days in range(-3, 4)]
    return next(day for day in candidates if day.isoweekday() == 7)


def _round_to_year(date):
    if date <= datetime.date(1996, 8, 2):
        return None
    year_starts_desc = [
        datetime.date(date.year + 1, 1, 1),
        datetime.date(date.year, 1, 1),
    ]
    return min(year_starts_desc, key=lambda start: abs(start - date))


@pytest.fixture(scope="module")
def rows(odd_dir):
    return run_sql(odd_dir, f"WITH {TITLED_RATINGS} SELECT * FROM titled").to_pylist()


def _build_time_series(rows, round_date, column=None):
    """Return period starts (epoch days), mean ratings and counts for each value of ``column``."""
    groups = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if start := round_date(EPOCH + datetime.timedelta(seconds=row["ts"])):
            groups[row.get(column)][(start - EPOCH).days].append(row["rating"])
    return {
        key: tuple(
            zip(*((x, float(np.mean(y)), len(y)) for x, y in sorted(periods.items())))
        )
        for key, periods in groups.items()
    }


def _polynomial_curve(spark, x, y, degree):
    fit = ExactFit(x, y, degree)
    t = t_distribution(spark, fit.df).inverseCumulativeProbability(0.975)
    return [
        (k, x0, *(fit.at(x0) + sign * t * fit.error_at(x0) for sign in (0, -1, 1)))
        for k, x0 in enumerate(np.linspace(x[0], x[-1], 80))
    ]


def _loess_weights(x, x0):
    distance = np.abs(np.array(x) - x0)
    bandwidth = np.sort(distance)[math.floor(0.75 * len(x)) - 1]
    sqrt_weights = np.sqrt(
        np.where(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3, 0)
    )
    design = np.vander((np.array(x) - x0) / 1000, 3, increasing=True)
    return np.linalg.pinv(design * sqrt_weights[:, None])[0] * sqrt_weights


@pytest.mark.parametrize("df", [1, 2, 3.7, 30, 674, 100_000])
def test_student_t_matches_reference(spark, df):
    reference = t_distribution(spark, df)
    for t in (0.0, -0.3, 1.96, 12.0):
        assert student.two_sided_p(t, df) == pytest.approx(
            2 * reference.cumulativeProbability(-abs(t)), rel=1e-9, abs=0
        )
    quantile = reference.inverseCumulativeProbability(0.975)
    assert student.critical_value(0.95, df) == pytest.approx(quantile, rel=1e-9)


def test_student_t_converges_to_normal():
    assert student.two_sided_p(2.0, 1e13) == pytest.approx(
        math.erfc(math.sqrt(2)), rel=1e-11
    )


def test_weekly_quartic_fit_matches_reference(spark, odd_dir, rows):
    x, y, _ = _build_time_series(rows, _round_to_week)[None]
    fit = ExactFit(x, y, 4)
    f_stat = (fit.tss - fit.rss) / 4 / (fit.rss / fit.df)
    fit_stats = (
        fit.n,
        fit.sigma,
        float(1 - fit.rss / fit.tss),
        fit.adj_r2,
        float(f_stat),
    )
    result = to_sorted_rows(trends.weekly_polynomial_fit(spark, odd_dir))
    for row, term in zip(result, fit.tests(spark), strict=True):
        assert row == pytest.approx((*term, *fit_stats), rel=1e-8, abs=0)
    assert_rows(
        trends.weekly_polynomial_trend(spark, odd_dir),
        _polynomial_curve(spark, x, y, 4),
    )


def test_weekly_loess_and_confidence_band_match_reference(spark, odd_dir, rows):
    x, y, _ = _build_time_series(rows, _round_to_week)[None]
    hat_matrix = np.array([_loess_weights(x, x0) for x0 in x])
    dof = len(x) - 2 * np.trace(hat_matrix) + np.sum(hat_matrix**2)
    t = t_distribution(spark, dof).inverseCumulativeProbability(0.975)
    variance = np.sum((y - hat_matrix @ y) ** 2) / dof
    expected = []
    for k, x0 in enumerate(np.linspace(x[0], x[-1], 80)):
        weights = _loess_weights(x, x0)
        margin = t * math.sqrt(variance * weights @ weights)
        expected.append(
            (k, x0, weights @ y, weights @ y - margin, weights @ y + margin)
        )
    assert_rows(trends.weekly_loess_trend(spark, odd_dir), expected)


def test_weekly_loess_for_large_genres_matches_reference(spark, odd_dir, rows):
    expected = [
        (genres, k, x0, _loess_weights(x, x0) @ y)
        for genres, (x, y, counts) in _build_time_series(
            rows, _round_to_week, "genres"
        ).items()
        if sum(counts) >= 1000
        for k, x0 in enumerate(np.linspace(x[0], x[-1], 80))
    ]
    assert expected
    assert_rows(trends.weekly_loess_by_genres(spark, odd_dir), expected)


def test_yearly_trends_for_drama_and_most_rated_title_match_reference(
    spark, odd_dir, rows
):
    x, y, _ = _build_time_series(rows, _round_to_year, "genres")["Drama"]
    assert_rows(
        trends.genre_yearly_trend(spark, odd_dir), _polynomial_curve(spark, x, y, 9)
    )
    title = Counter(
        row["title"] for row in rows if row["title"] is not None
    ).most_common(1)[0][0]
    x, y, _ = _build_time_series(rows, _round_to_year, "title")[title]
    expected = [(title, *row) for row in _polynomial_curve(spark, x, y, 9)]
    assert_rows(trends.title_yearly_trend(spark, odd_dir), expected)


def _orthogonal_coefficients(x, y):
    """Derive orthogonal coefficients: each degree reduces the RSS by its squared coefficient."""
    fits = [ExactFit(x, y, degree) for degree in range(10)]
    return [np.mean(y)] + [
        math.copysign(math.sqrt(prev_fit.rss - fit.rss), fit.coefficients[-1])
        for prev_fit, fit in zip(fits, fits[1:])
    ]


def test_orthogonal_fits_by_genres_match_reference(spark, odd_dir, rows):
    expected = []
    for genres, (x, y, _) in _build_time_series(rows, _round_to_year, "genres").items():
        coefficients = _orthogonal_coefficients(x, y) if len(x) >= 10 else [None] * 10
        adj_r2 = ExactFit(x, y, 9).adj_r2 if len(x) >= 10 else None
        expected += [
            (genres, k, len(x), value, adj_r2) for k, value in enumerate(coefficients)
        ]
    assert_rows(trends.yearly_fits_by_genres(spark, odd_dir), expected)


def _reference_yearly_fits(rows, column):
    for key, (x, y, counts) in _build_time_series(rows, _round_to_year, column).items():
        fitted = list(map(ExactFit(x, y, 9).at, x)) if len(x) >= 10 else [None] * len(x)
        year_starts = [EPOCH + datetime.timedelta(day) for day in x]
        yield from ((key, *row) for row in zip(year_starts, counts, y, fitted))


def test_yearly_trends_by_title_match_reference(spark, odd_dir, rows):
    expected = [
        row for row in _reference_yearly_fits(rows, "title") if row[0] is not None
    ]
    assert_rows(trends.yearly_trends_by_title(spark, odd_dir), expected)


def test_yearly_trends_by_genres_apply_cutoff_date(spark, odd_dir, rows):
    filtered_rows = [row for row in rows if row["ts"] >= seconds("1998-01-01")]
    result_df = trends.yearly_trends_by_genres(
        spark, odd_dir, after=datetime.date(1997, 12, 31)
    )
    assert_rows(result_df, _reference_yearly_fits(filtered_rows, "genres"))


def test_trend_equation_labels(spark, odd_dir, rows):
    labels = {
        row.trend: row.label for row in trends.trend_equations(spark, odd_dir).collect()
    }
    weekly_fit = ExactFit(*_build_time_series(rows, _round_to_week)[None][:2], 4)
    template = (
        "{:.3g} + {:.3g}*x + {:.3g}*x^2 + {:.3g}*x^3 + {:.3g}*x^4; adj_r2 = {:z.2f}"
    )
    assert labels["weekly"] == template.format(
        *map(float, weekly_fit.coefficients), weekly_fit.adj_r2
    )
    mean, linear_coef, *_ = _orthogonal_coefficients(
        *_build_time_series(rows, _round_to_year, "genres")["Drama"][:2]
    )
    assert labels["genre_yearly"].startswith(f"{mean:.3g} + {linear_coef:.3g}*P1(x) + ")
    assert "*P9(x); adj_r2 = " in labels["title_yearly"]


def test_fits_handle_short_and_constant_series(spark):
    points = [
        (key, x, x**2)
        for key, length in (("short", 4), (None, 5))
        for x in range(length)
    ]
    points += [("flat", x, 3.7) for x in range(12)]
    points_df = create_df(spark, points, "key string, x bigint, y double")
    curves_df = series.polynomial_curves(points_df, 4, ["key"]).where("point = 79")
    assert_rows(
        curves_df,
        [(None, 79, 4.0, 16.0, None, None), ("flat", 79, 11.0, 3.7, 3.7, 3.7)],
    )
    summary_df = series.polynomial_summaries(points_df, 4, ["key"]).where("term = 0")
    assert_rows(
        summary_df, [("flat", 0, 3.7, 0.0, None, None, 12, 0.0, None, None, None)]
    )
    assert_rows(
        series.loess_curves(points_df, ["key"]).select("key").distinct(), [("flat",)]
    )


def test_polynomial_fit_is_numerically_stable_with_outlier_year():
    x = np.array([*range(9862, 14_300, 365), 900_000], float)
    y = np.random.default_rng(2).normal(3.5, 0.3, len(x))
    assert polynomial.fit(x, y, 9).fitted == pytest.approx(
        list(map(ExactFit(x, y, 9).at, x))
    )


@pytest.mark.parametrize(("wave", "least", "most"), [(0.0, 2, 3.5), (0.3, 7, 10)])
def test_spline_adapts_smoothness_to_data(wave, least, most):
    x = np.arange(2000.0)
    grid = np.linspace(0, 1999, 80)

    def true_signal(points):
        return 3.5 - points / 10_000 + wave * np.sin(points / 250)

    y = true_signal(x) + np.random.default_rng(4).normal(0, 0.3, len(x))
    curve = smoothers.spline_curve(x, y, grid, knots=10)
    assert least <= len(x) - curve.df <= most
    assert np.sqrt(np.mean((curve.fitted - true_signal(grid)) ** 2)) < 0.03
    assert np.mean(np.abs(curve.fitted - true_signal(grid)) < 1.96 * curve.errors) > 0.8


def test_daily_spline_beats_mean_baseline_on_holdout_days(spark, sample_dir):
    ratings = run_sql(
        sample_dir, f"WITH {TITLED_RATINGS} SELECT * FROM titled"
    ).to_pylist()
    x, y, _ = map(np.array, _build_time_series(ratings, lambda date: date)[None])
    predictions = smoothers.spline_curve(
        x[::2].astype(float), y[::2], x[1::2], knots=10
    ).fitted
    assert np.mean((y[1::2] - predictions) ** 2) < np.mean(
        (y[1::2] - y[::2].mean()) ** 2
    )

    curve = trends.daily_spline_trend(spark, sample_dir).toPandas()
    assert list(curve.x) == pytest.approx(np.linspace(x[0], x[-1], 80))
    full_fit = smoothers.spline_curve(x, y, curve.x.to_numpy(), knots=10)
    assert list(curve.fitted) == pytest.approx(full_fit.fitted)
    assert ((curve.low < curve.fitted) & (curve.fitted < curve.high)).all()


def test_smoothers_handle_millisecond_timestamp_outlier():
    x = np.array([*range(9500, 14_000, 7), 12_000_000], float)
    y = 3 + (x - 9500) / 1e7
    assert smoothers.spline_curve(x, y, x, knots=10).fitted == pytest.approx(y)
    assert smoothers.loess_curve(x, y, x, span=0.75).fitted == pytest.approx(y)


def test_pickled_kernels_run_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, numpy; sys.modules['starmill'] = None; x = numpy.arange(5.0);"
        "print(pickle.load(sys.stdin.buffer)(x, 2 * x, x, 1).fitted[-1])"
    )
    payload = cloudpickle.dumps(smoothers.polynomial_curve)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert float(stdout) == pytest.approx(8)


def test_loess_confidence_band_is_independent_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = [(key, 7 * x, rng.normal()) for key in ("a", None) for x in range(150)]
    points_df = create_df(spark, points, "key string, x bigint, y double")
    single_task_result = series.loess_curves(points_df, ["key"]).toArrow()
    monkeypatch.setattr(series, "_LOCAL_FITS_PER_PART", 11)
    assert len(single_task_result) == 160
    assert_rows(series.loess_curves(points_df, ["key"]), single_task_result)
