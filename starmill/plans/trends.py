"""Jobs that compute trends in the mean rating over time.

Each period is one observation, regardless of its rating count. In a curve, ``x`` is in days since
1970-01-01, and ``low`` and ``high`` bound the 95% confidence interval of ``fitted``. Yearly trends
use only ratings dated later than ``after``. If ``split_dir`` is given, a job uses only the train
set of that split.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses import trends
from starmill.analyses.catalogue import aggregate_by_film
from starmill.analyses.popularity import get_most_rated_title
from starmill.analyses.trends import (
    TREND_GENRES,
    TREND_START,
    WEEKLY_DEGREE,
    YEARLY_DEGREE,
)
from starmill.operators import series
from starmill.operators.series import LOESS_SPAN, SPLINE_KNOTS
from starmill.plans.segments import read_partitioned_ratings, read_tables_for_films
from starmill.plans.splits import read_chart_ratings
from starmill.sources.tables import read_catalogue


def _read_trend_inputs(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_chart_ratings(spark, data_dir, split_dir), read_catalogue(
        spark, data_dir
    )


def _compute_weekly_means(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> DataFrame:
    return trends.weekly_means(read_chart_ratings(spark, data_dir, split_dir))


def _read_segment_inputs(
    spark: SparkSession,
    data_dir: str,
    films: Column,
    split_dir: str | None,
    shelves_dir: str | None,
) -> tuple[DataFrame, DataFrame]:
    if split_dir is None:
        return read_tables_for_films(spark, data_dir, films, shelves_dir)
    if shelves_dir is not None:
        raise ValueError(
            "shelves hold all ratings, so give either split_dir or shelves_dir"
        )
    return _read_trend_inputs(spark, data_dir, split_dir)


def rating_means_by_period(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Count and average the ratings per UTC day, per nearest Sunday and per nearest 1 January."""
    return trends.compute_period_means(read_chart_ratings(spark, data_dir, split_dir))


def daily_spline_trend(
    spark: SparkSession,
    data_dir: str,
    knots: int = SPLINE_KNOTS,
    split_dir: str | None = None,
) -> DataFrame:
    """Fit a spline to the daily mean rating, estimating its smoothness (``edf``) from the data."""
    daily_means = trends.daily_means(read_chart_ratings(spark, data_dir, split_dir))
    return series.spline_curves(daily_means, knots=knots)


def weekly_loess_trend(
    spark: SparkSession,
    data_dir: str,
    span: float = LOESS_SPAN,
    split_dir: str | None = None,
) -> DataFrame:
    """Smooth the weekly mean rating using LOESS, with a confidence band."""
    return series.loess_curves(
        _compute_weekly_means(spark, data_dir, split_dir), span=span
    )


def weekly_loess_by_genres(
    spark: SparkSession,
    data_dir: str,
    span: float = LOESS_SPAN,
    split_dir: str | None = None,
) -> DataFrame:
    """Smooth the weekly mean rating of every genre combination with at least 1,000 ratings."""
    weekly_means = trends.compute_weekly_means_by_genres(
        *_read_trend_inputs(spark, data_dir, split_dir)
    )
    return series.loess_curves(weekly_means, ["genres"], span, band=False)


def weekly_polynomial_fit(
    spark: SparkSession,
    data_dir: str,
    degree: int = WEEKLY_DEGREE,
    split_dir: str | None = None,
) -> DataFrame:
    """Fit a polynomial to the weekly mean rating; report its coefficients and fit statistics."""
    return series.polynomial_summaries(
        _compute_weekly_means(spark, data_dir, split_dir), degree
    )


def weekly_polynomial_trend(
    spark: SparkSession,
    data_dir: str,
    degree: int = WEEKLY_DEGREE,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute the polynomial trend of the weekly mean rating, with a confidence band."""
    return series.polynomial_curves(
        _compute_weekly_means(spark, data_dir, split_dir), degree
    )


def genre_yearly_trend(
    spark: SparkSession,
    data_dir: str,
    genres: str = TREND_GENRES,
    after: date = TREND_START,
    split_dir: str | None = None,
    shelves_dir: str | None = None,
) -> DataFrame:
    """Fit a degree-9 trend to the yearly mean rating of one exact genre combination."""
    tables = _read_segment_inputs(
        spark, data_dir, F.col("genres") == genres, split_dir, shelves_dir
    )
    yearly_means = trends.compute_yearly_means_for_value(
        *tables, "genres", genres, after
    )
    return series.polynomial_curves(yearly_means, YEARLY_DEGREE)


def title_yearly_trend(
    spark: SparkSession,
    data_dir: str,
    title: str | None = None,
    after: date = TREND_START,
    split_dir: str | None = None,
    shelves_dir: str | None = None,
) -> DataFrame:
    """Fit a degree-9 trend to the yearly mean rating of one title, by default the most rated."""
    if title is None and shelves_dir is None:
        title = get_most_rated_title(
            aggregate_by_film(*_read_trend_inputs(spark, data_dir, split_dir))
        )
    elif title is None:
        title = get_most_rated_title(
            read_partitioned_ratings(spark, data_dir, shelves_dir).films
        )
    tables = _read_segment_inputs(
        spark, data_dir, F.col("title") == title, split_dir, shelves_dir
    )
    yearly_means = trends.compute_yearly_means_for_value(*tables, "title", title, after)
    curve = series.polynomial_curves(yearly_means, YEARLY_DEGREE)
    return curve.select(F.lit(title).cast("string").alias("title"), "*")


def trend_equations(
    spark: SparkSession,
    data_dir: str,
    genres: str = TREND_GENRES,
    after: date = TREND_START,
    split_dir: str | None = None,
) -> DataFrame:
    """Return the equation and adjusted R-squared of the weekly, genre and title trends."""
    ratings, catalogue = _read_trend_inputs(spark, data_dir, split_dir)
    title = get_most_rated_title(aggregate_by_film(ratings, catalogue))
    return trends.label_trends(
        trends.weekly_means(ratings),
        trends.compute_yearly_means_for_value(
            ratings, catalogue, "genres", genres, after
        ),
        trends.compute_yearly_means_for_value(
            ratings, catalogue, "title", title, after
        ),
    )


def yearly_fits_by_genres(
    spark: SparkSession,
    data_dir: str,
    after: date = TREND_START,
    split_dir: str | None = None,
) -> DataFrame:
    """Fit degree-9 orthogonal polynomials to the yearly mean rating of every genre combination."""
    yearly_means = trends.compute_yearly_means_by(
        *_read_trend_inputs(spark, data_dir, split_dir), "genres", after
    )
    return series.orthogonal_fits(yearly_means, YEARLY_DEGREE, ["genres"])


def yearly_trends_by_genres(
    spark: SparkSession,
    data_dir: str,
    after: date = TREND_START,
    split_dir: str | None = None,
) -> DataFrame:
    """Return yearly mean ratings per genre combination, with a fit for those with 10+ years."""
    yearly_means = trends.compute_yearly_means_by(
        *_read_trend_inputs(spark, data_dir, split_dir), "genres", after
    )
    return trends.with_yearly_fit(yearly_means, "genres")


def yearly_trends_by_title(
    spark: SparkSession,
    data_dir: str,
    after: date = TREND_START,
    split_dir: str | None = None,
) -> DataFrame:
    """Return yearly mean ratings per title, with a degree-9 fit for those with 10+ years."""
    yearly_means = trends.compute_yearly_means_by(
        *_read_trend_inputs(spark, data_dir, split_dir), "title", after
    )
    return trends.with_yearly_fit(yearly_means.filter("title IS NOT NULL"), "title")


def rating_fits_by_genres(
    spark: SparkSession,
    data_dir: str,
    degree: int = WEEKLY_DEGREE,
    split_dir: str | None = None,
) -> DataFrame:
    """Test each genre combination for rating drift using polynomial regression on time.

    Each individual rating is an observation here, so periods with more ratings have more weight.
    ``term`` is the exponent of the days since 1970-01-01. Combinations with too few ratings to
    test a fit are omitted.
    """
    return trends.fit_rating_trends_by(
        *_read_trend_inputs(spark, data_dir, split_dir), "genres", degree
    )
