"""Tests that out-of-range timestamps (e.g. logged in microseconds) are never silently dropped."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starmill.functions import dates
from starmill.plans import effects, evaluation, trends
from tests.exact_fits import ExactFit
from tests.support import assert_rows, create_df, seconds, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    ratings = [(1, 1, 4.0, seconds("2000-01-02")), (1, 1, 2.0, seconds("2001-01-07"))]
    ratings += [(1, 1, 1.0, 10**15), (2, 1, 5.0, 10**18)]
    return write_tables(
        tmp_path_factory.mktemp("far"), ratings=ratings, movies=[(1, "A", "Drama")]
    )


def test_each_grain_has_one_null_period(spark, data_dir):
    null_period_df = trends.rating_means_by_period(spark, data_dir).filter(
        "period IS NULL"
    )
    assert_rows(
        null_period_df, [(grain, None, 2, 3.0) for grain in ("day", "week", "year")]
    )


def test_yearly_means_have_a_null_year(spark, data_dir):
    dated_rows = [
        (datetime.date(2000, 1, 1), 1, 4.0),
        (datetime.date(2001, 1, 1), 1, 2.0),
    ]
    expected = [("A", *row, None) for row in [*dated_rows, (None, 2, 3.0)]]
    assert_rows(trends.yearly_trends_by_title(spark, data_dir), expected)


def test_week_effects_have_one_null_week(spark, data_dir):
    assert_rows(
        effects.week_effects(spark, data_dir).filter("week IS NULL"),
        [(None, 2, -2 / 3)],
    )


def test_backtest_includes_32_bit_years_and_counts_overflow_separately(spark, data_dir):
    expected = [
        (2001, 1, 1, 0, 2.0),
        (31_690_708, 2, 1, 0, 2.0),
        (None, None, 1, None, None),
    ]
    assert_rows(evaluation.yearly_backtest_rmse(spark, data_dir), expected)


def _year_start_day(year):
    """Return the epoch day of 1 January for any year, computed by counting leap years."""
    prev_year = year - 1
    return (
        365 * prev_year + prev_year // 4 - prev_year // 100 + prev_year // 400 - 719_162
    )


def test_date_functions_are_exact_for_extreme_timestamps(spark):
    years = [
        -(2**31) - 1,
        -(2**31),
        -400,
        0,
        1,
        9999,
        10_000,
        31_690_708,
        2**31 - 1,
        2**31,
        10**11,
    ]
    timestamps = create_df(
        spark, [(_year_start_day(year) * 86_400,) for year in years], "ts bigint"
    )
    days = (
        dates.seconds_to_epoch_day(F.col("ts") + offset)
        for offset in (-1, 183 * 86_400 - 1, 183 * 86_400)
    )
    actual = timestamps.select(
        dates.seconds_to_year(F.col("ts")), *map(dates.nearest_new_year, days)
    )
    expected = [
        (
            year if -(2**31) <= year < 2**31 else None,
            *map(_year_start_day, (year, year, year + 1)),
        )
        for year in years
    ]
    assert_rows(actual, expected)


def test_as_date_returns_null_outside_years_1_to_9999(spark):
    days = [
        (_year_start_day(year) + offset,) for year in (1, 10_000) for offset in (-1, 0)
    ]
    actual = create_df(spark, days, "day bigint").select(dates.as_date(F.col("day")))
    assert_rows(actual, [(None,), (datetime.date.min,), (datetime.date.max,), (None,)])


def test_trend_fits_include_out_of_range_year(spark, tmp_path):
    years = [*range(1997, 2009), 31_690_709]
    rating_values = [1 + year * year % 9 / 2 for year in years]
    timestamps = [*(_year_start_day(year) * 86_400 for year in years[:-1]), 10**15]
    ratings = [(1, 1, *rating) for rating in zip(rating_values, timestamps)]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=[(1, "A", "Drama")])
    exact_fit = ExactFit(list(map(_year_start_day, years)), rating_values, 9)

    fits = trends.yearly_fits_by_genres(spark, data_dir).select("n", "adj_r2")
    assert_rows(fits, [(13, exact_fit.adj_r2)] * 10, 1e-6)
    assert len(trends.trend_equations(spark, data_dir).collect()) == 3
    for job in (trends.genre_yearly_trend, trends.title_yearly_trend):
        first, *interior, last = job(spark, data_dir).collect()
        assert (len(interior), last.x) == (78, _year_start_day(years[-1]))
        assert first.fitted == pytest.approx(exact_fit.at(first.x), abs=1e-5)
        assert last.fitted == pytest.approx(exact_fit.at(last.x), abs=1e-5)
        assert all(
            math.isclose(row.fitted, exact_fit.at(row.x), rel_tol=1e-5)
            for row in interior
        )
