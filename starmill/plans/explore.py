"""Exploratory analysis jobs that profile the ratings before any model is fitted.

If ``split_dir`` is given, correlations and mean ratings use only that split's training set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses import catalogue, inspection, means, popularity, spreads, trends
from starmill.models.bayes import user_distributions
from starmill.operators import columns
from starmill.operators.boxplots import boxplots
from starmill.operators.ranking import number_rows
from starmill.plans.splits import read_chart_ratings
from starmill.sources.tables import read_catalogue, read_table, read_usable_ratings
from starmill.storage.scratch import materialize


def _read_all_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)


def _read_valid_rows(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_chart_ratings(spark, data_dir, split_dir), read_catalogue(
        spark, data_dir
    )


def _film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.aggregate_by_film(*_read_all_rows(spark, data_dir))


def _value_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ratings, films = _read_valid_rows(spark, data_dir)
    return materialize(spreads.film_value_counts(ratings), "value-counts"), films


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that would distort a model: incomplete, off-scale, duplicate or untitled."""
    return inspection.quality_report(*_read_all_rows(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, schema and nulls of all ratings, the catalogue and their join."""
    return inspection.profile_tables(*_read_all_rows(spark, data_dir))


def head_tail_ratings(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return the first and last ``k`` raw ratings by user, film and time, with title and genres."""
    return inspection.get_ratings_head_and_tail(*_read_all_rows(spark, data_dir), k)


def head_tail_movies(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return the first and last ``k`` films in the catalogue, ordered by id."""
    return inspection.get_head_and_tail(read_catalogue(spark, data_dir), ["item_id"], k)


def sort_ratings_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rating rows by ascending rating, film, user and time, nulls last."""
    ratings = read_table(spark, data_dir, "ratings")
    sort_keys = [
        F.asc_nulls_last(name) for name in ("rating", "item_id", "user_id", "ts")
    ]
    return number_rows(ratings, sort_keys, "row_no").select("row_no", *ratings.columns)


def top_titles(
    spark: SparkSession, data_dir: str, k: int = popularity.DEFAULT_TOP_K
) -> DataFrame:
    """Rank titles by rating count, including incomplete rows and keeping ties."""
    return popularity.get_most_rated(_film_counts(spark, data_dir), "title", k)


def top_genres(
    spark: SparkSession, data_dir: str, k: int = popularity.DEFAULT_TOP_K
) -> DataFrame:
    """Rank genre combinations by rating count, including incomplete rows and keeping ties."""
    return popularity.get_most_rated(_film_counts(spark, data_dir), "genres", k)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that account for at least 0.5% of all rating rows."""
    frequent_titles = popularity.find_frequent_titles(_film_counts(spark, data_dir))
    return frequent_titles.withColumnRenamed("n", "n_estimate")


def approx_raters_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per genre combination over all rating rows."""
    return popularity.estimate_users_by_genres(*_read_all_rows(spark, data_dir))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genre combinations of films with at least one rating row."""
    return catalogue.get_rated_genres(_film_counts(spark, data_dir))


def rated_item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map film ids to titles for films with a title and at least one rating row."""
    return catalogue.rated_titles(_film_counts(spark, data_dir))


def top_title_boxplots(
    spark: SparkSession, data_dir: str, k: int = popularity.DEFAULT_TOP_K
) -> DataFrame:
    """Compute box plot statistics for the most-rated titles, ordered by median rating."""
    return spreads.compute_top_title_boxplots(*_value_counts(spark, data_dir), k)


def top_title_outliers(
    spark: SparkSession, data_dir: str, k: int = popularity.DEFAULT_TOP_K
) -> DataFrame:
    """Count the box plot outliers of the most-rated titles by rating value."""
    return spreads.count_top_title_outliers(*_value_counts(spark, data_dir), k)


def first_title_boxplots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute box plot statistics for exactly the ``k`` most-rated titles, breaking ties."""
    return spreads.compute_first_title_boxplots(*_value_counts(spark, data_dir), k)


def item_rating_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each film's ratings."""
    counts, _ = _value_counts(spark, data_dir)
    return boxplots(counts, ["item_id"], "rating")


def title_levels_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated titles by median rating and, separately, by mean rating."""
    return spreads.rank_titles_by_rating(*_value_counts(spark, data_dir))


def rating_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each rating value."""
    return popularity.compute_rating_distribution(read_usable_ratings(spark, data_dir))


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns in one pass, approximating quartiles with a sketch."""
    return columns.summarize_approximately(read_usable_ratings(spark, data_dir))


def correlation_matrix(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, including ids and the timestamp."""
    return columns.correlation_matrix(read_chart_ratings(spark, data_dir, split_dir))


def correlation_classes(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Correlate the columns of the correlation matrix and bin the results into six classes."""
    ratings = read_chart_ratings(spark, data_dir, split_dir)
    matrix = columns.correlation_matrix(ratings)
    return columns.correlation_classes(matrix, columns.numeric_columns(ratings))


def user_rating_params(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each user's ratings."""
    return user_distributions(read_chart_ratings(spark, data_dir, split_dir))


def genre_mean_intervals(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = means.MIN_RATINGS,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute the mean rating and error bars for genre combinations that meet ``min_ratings``."""
    genre_means = means.genre_means(*_read_valid_rows(spark, data_dir, split_dir))
    return means.compute_genre_error_bars(genre_means, min_ratings)


def user_mean_histogram(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute a 30-bin histogram of the mean rating per user."""
    return means.distribution(user_rating_params(spark, data_dir, split_dir))


def active_user_mean_histogram(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = 100,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute a histogram of active users' mean ratings, avoiding spikes from one-time users."""
    return means.distribution(
        user_rating_params(spark, data_dir, split_dir), min_ratings
    )


def genre_mean_histogram(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = 1,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute a 30-bin histogram of the mean rating per genre combination."""
    genre_means = means.genre_means(*_read_valid_rows(spark, data_dir, split_dir))
    return means.distribution(genre_means, min_ratings)


def daily_mean_histogram(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = 1,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute a 30-bin histogram of the mean rating per UTC date."""
    daily_means = trends.daily_means(read_chart_ratings(spark, data_dir, split_dir))
    return means.distribution(daily_means, min_ratings, column="y")
