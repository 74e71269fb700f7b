"""Tests for date and numeric column expressions."""

import datetime
import math
import statistics

import pytest
from pyspark.sql import functions as F

from starmill.functions import dates, numeric
from tests.support import assert_rows, create_df, seconds


def test_days_round_to_nearest_sunday_and_new_year(spark):
    day = F.col("id")
    days = spark.range(-800, 12_000).select(
        *map(
            dates.as_date, (day, dates.nearest_sunday(day), dates.nearest_new_year(day))
        )
    )
    for date, sunday, new_year in days.collect():
        assert sunday.isoweekday() == 7 and abs((sunday - date).days) <= 3
        year_starts_desc = [
            datetime.date(date.year + 1, 1, 1),
            datetime.date(date.year, 1, 1),
        ]
        assert new_year == min(
            year_starts_desc, key=lambda candidate: abs(candidate - date)
        )


@pytest.mark.parametrize(
    ("instant", "by_day", "by_instant"),
    [
        ("2024-01-10T11:59:59", "2024-01-07", "2024-01-07"),
        ("2024-01-10T12:00:00", "2024-01-07", "2024-01-14"),
        ("2024-01-11T00:00:00", "2024-01-14", "2024-01-14"),
        ("1969-12-31T11:59:59", "1969-12-28", "1969-12-28"),
        ("1969-12-31T23:59:59", "1969-12-28", "1970-01-04"),
    ],
)
def test_week_rules_differ_only_on_wednesday_afternoons(
    spark, instant, by_day, by_instant
):
    ts = F.lit(seconds(instant))
    weeks = [
        dates.as_date(rule(ts)) for rule in (dates.week_of_day, dates.week_of_instant)
    ]
    assert [str(week) for week in spark.range(1).select(*weeks).first()] == [
        by_day,
        by_instant,
    ]


def test_out_of_range_timestamps_have_week_but_null_date(spark):
    week = dates.week_of_instant(F.col("ts"))
    timestamps = create_df(spark, [(2**63 - 1,), (-(2**63),)], "ts bigint")
    assert_rows(
        timestamps.select(week.isNotNull(), dates.as_date(week)), [(True, None)] * 2
    )


def test_normal_density_is_null_unless_sd_is_positive(spark):
    df = create_df(spark, [(0.8,), (0.0,), (None,)], "sd double")
    densities = df.select(numeric.normal_density(F.lit(2.0), F.lit(3.5), F.col("sd")))
    assert_rows(
        densities, [(statistics.NormalDist(3.5, 0.8).pdf(2.0),), (None,), (None,)]
    )


def test_is_finite_excludes_nan_infinity_and_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    finite_df = create_df(spark, zip(values), "x double").filter(
        numeric.is_finite(F.col("x"))
    )
    assert_rows(finite_df, [(0.0,), (-1e308,)])


def test_floor_power_of_ten_is_exact_at_boundaries(spark):
    cases = [(1, 1), (9, 1), (10, 10), (999, 100), (1000, 1000), (10**18 - 1, 10**17)]
    df = create_df(spark, cases, "n bigint")
    assert_rows(df.select("n", numeric.floor_power_of_ten(F.col("n"))), cases)


def test_sample_sd_is_null_for_one_value_and_zero_for_equal_values(spark):
    df = create_df(
        spark, [(1, 3.7), *[(2, 3.7)] * 37, (3, 1.0), (3, 2.0)], "k int, x double"
    )
    sd_by_key = dict(df.groupBy("k").agg(numeric.sample_sd("x")).collect())
    assert sd_by_key == {1: None, 2: 0.0, 3: pytest.approx(math.sqrt(0.5))}
