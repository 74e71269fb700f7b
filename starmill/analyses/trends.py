"""Time series of mean ratings, used as input to smoothers and polynomial fits.

In each series, ``x`` is the period's date in days since 1970-01-01, ``y`` is its mean rating
and ``n`` is its rating count. Periods with no ratings are omitted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.analyses.catalogue import join_catalogue, with_genres
from starmill.analyses.means import MIN_RATINGS
from starmill.functions import dates
from starmill.models.effects import rating_totals
from starmill.operators.bloom import apply_bloom_filter
from starmill.operators.grouped_regression import fit_polynomials
from starmill.operators.joins import join_on
from starmill.operators.series import (
    repartition_series,
    equations,
    polynomial_fitted_values,
)
from starmill.operators.stacking import union_with_label
from starmill.session import is_small
from starmill.storage.scratch import materialize

# Polynomial degrees for the weekly and yearly trends, followed by the exclusive start date and
# default genres value for yearly trends.
WEEKLY_DEGREE = 4
YEARLY_DEGREE = 9
TREND_START = datetime.date(1996, 8, 2)
TREND_GENRES = "Drama"


def _rating_day() -> Column:
    return dates.seconds_to_epoch_day(F.col("ts"))


def _aggregate_series(totals: DataFrame, *group_cols: str) -> DataFrame:
    mean = F.expr("sum(total) / sum(n) AS y")
    return totals.groupBy(*group_cols, "x").agg(F.sum("n").alias("n"), mean)


def daily_means(ratings: DataFrame) -> DataFrame:
    """Compute the daily mean rating series, grouped by UTC date."""
    return _aggregate_series(rating_totals(ratings, _rating_day().alias("x")))


def weekly_means(ratings: DataFrame) -> DataFrame:
    """Compute the weekly mean rating series, grouped by nearest Sunday."""
    return _aggregate_series(
        rating_totals(ratings, dates.nearest_sunday(_rating_day()).alias("x"))
    )


def compute_period_means(ratings: DataFrame) -> DataFrame:
    """Compute count and mean per ``grain`` and ``period``, rolling days up into weeks and years."""
    day = F.col("day")
    rollup_cols = {
        "week": dates.nearest_sunday(day),
        "year": dates.nearest_new_year(day),
    }
    daily_totals = rating_totals(ratings, _rating_day().alias("day")).withColumns(
        rollup_cols
    )
    periods = daily_totals.unpivot(["n", "total"], ["day", *rollup_cols], "grain", "x")
    means = _aggregate_series(
        periods.withColumn("x", dates.null_if_out_of_range(F.col("x"))), "grain"
    )
    period = dates.as_date(F.col("x")).alias("period")
    return means.select("grain", period, "n", F.col("y").alias("mean_rating"))


def compute_weekly_means_by_genres(
    ratings: DataFrame, catalogue: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute a weekly series for each genre combination with at least ``min_ratings`` ratings."""
    # Most films have one rating per week, so pre-aggregating would barely shrink the join input.
    week = dates.nearest_sunday(_rating_day()).alias("x")
    series = _aggregate_series(
        rating_totals(with_genres(ratings, catalogue), "genres", week), "genres"
    )
    series = repartition_series(series, ["genres"])
    with_counts = series.withColumn(
        "ratings", F.sum("n").over(Window.partitionBy("genres"))
    )
    return with_counts.filter(F.col("ratings") >= min_ratings).drop("ratings")


def filter_after_date(ratings: DataFrame, after: datetime.date) -> DataFrame:
    """Keep ratings whose UTC date is later than ``after``."""
    return ratings.filter(
        F.col("ts") >= (dates.date_to_epoch_day(after) + 1) * dates.SECONDS_PER_DAY
    )


def _aggregate_by_film_year(ratings: DataFrame, after: datetime.date) -> DataFrame:
    year = dates.nearest_new_year(F.col("day")).alias("x")
    return rating_totals(
        filter_after_date(ratings, after).withColumn("day", _rating_day()),
        "item_id",
        year,
    )


def compute_yearly_means_by(
    ratings: DataFrame,
    catalogue: DataFrame,
    group_col: str,
    after: datetime.date = TREND_START,
) -> DataFrame:
    """Compute a yearly series (nearest 1 January) per title or genres for dates past ``after``."""
    return _aggregate_series(
        _aggregate_by_film_year(ratings, after).join(catalogue, "item_id", "left"),
        group_col,
    )


def compute_yearly_means_for_value(
    ratings: DataFrame,
    catalogue: DataFrame,
    column: str,
    value: str | None,
    after: datetime.date = TREND_START,
) -> DataFrame:
    """Compute the yearly series for films whose title or genres equals ``value``; empty for None.

    Matching film ids are materialized to get an accurate size. If small enough to broadcast, they
    filter the ratings during the scan. Otherwise a Bloom filter prefilters the ratings, which are
    aggregated per film before the exact join to avoid hot keys.
    """
    film_ids = materialize(
        catalogue.filter(F.col(column) == F.lit(value)).select("item_id"), "segment"
    )
    if is_small(film_ids):
        return _aggregate_series(
            _aggregate_by_film_year(
                ratings.join(film_ids, "item_id", "left_semi"), after
            )
        )
    candidates = apply_bloom_filter(ratings, film_ids, "item_id")
    return _aggregate_series(
        _aggregate_by_film_year(candidates, after).join(
            film_ids, "item_id", "left_semi"
        )
    )


def with_yearly_fit(yearly: DataFrame, group_col: str) -> DataFrame:
    """Add fitted polynomial values to each group's yearly series; null if the series is too short.

    Out-of-range years are merged into one row with a null ``year_start`` and excluded from the fit.
    """
    derived_cols = {
        "x": dates.null_if_out_of_range(F.col("x")),
        "total": F.col("n") * F.col("y"),
    }
    yearly = _aggregate_series(
        repartition_series(yearly, [group_col]).withColumns(derived_cols), group_col
    )
    fitted = polynomial_fitted_values(yearly, YEARLY_DEGREE, [group_col])
    return join_on(yearly, fitted, [group_col, "x"]).select(
        group_col,
        dates.as_date(F.col("x")).alias("year_start"),
        "n",
        F.col("y").alias("mean_rating"),
        "fitted",
    )


def fit_rating_trends_by(
    ratings: DataFrame, catalogue: DataFrame, group_col: str, degree: int
) -> DataFrame:
    """Fit a polynomial regression of individual ratings on time in days, per title or genres."""
    enriched = join_catalogue(ratings, catalogue.select("item_id", group_col))
    days = F.col("ts") / dates.SECONDS_PER_DAY
    return fit_polynomials(enriched, days, F.col("rating"), degree, [group_col])


def label_trends(
    weekly: DataFrame, genre_yearly: DataFrame, title_yearly: DataFrame
) -> DataFrame:
    """Return the equations of the three polynomial trends, labelled by ``trend``."""
    trend_equations = {
        "weekly": equations(weekly, WEEKLY_DEGREE),
        "genre_yearly": equations(genre_yearly, YEARLY_DEGREE, orthogonal=True),
        "title_yearly": equations(title_yearly, YEARLY_DEGREE, orthogonal=True),
    }
    return union_with_label(trend_equations, "trend")
