"""Raw mean ratings by genre combination, and distributions of group means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analyses.catalogue import aggregate_by_film
from starmill.operators.histogram import histogram
from starmill.operators.ranking import number_rows

# Minimum sample sizes: groups for a histogram of means, and ratings for error bars and trends.
MIN_GROUPS = 100
MIN_RATINGS = 1000
# Half-width of an error bar, in standard errors.
ERROR_BAR_MULTIPLIER = 2


def distribution(
    groups: DataFrame, min_ratings: int = 1, column: str = "mean_rating"
) -> DataFrame:
    """Compute a histogram of mean ratings for groups with ``n >= min_ratings``."""
    return histogram(
        groups.filter(F.col("n") >= min_ratings), column, min_values=MIN_GROUPS
    )


def genre_means(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean_rating`` and its standard error ``se`` for each genre combination."""
    film_stats = aggregate_by_film(
        ratings,
        catalogue,
        F.sum("rating").alias("total"),
        F.expr("sum(rating * rating) AS squares"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    sum_sq_dev = "greatest(sum(squares) - pow(sum(total), 2) / sum(n), 0)"
    variance = (
        f"try_divide(IF(min(lowest) = max(highest), 0, {sum_sq_dev}), sum(n) - 1)"
    )
    return film_stats.groupBy("genres").agg(
        F.sum("n").alias("n"),
        F.expr("sum(total) / sum(n) AS mean_rating"),
        F.expr(f"sqrt({variance} / sum(n)) AS se"),
    )


def compute_genre_error_bars(
    means: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Filter ``genre_means`` by count; add ``low``/``high`` bounds and a rank by mean, ``level``."""
    mean = F.col("mean_rating")
    margin = ERROR_BAR_MULTIPLIER * F.col("se")
    error_bars = means.filter(F.col("n") >= min_ratings).withColumns(
        {"low": mean - margin, "high": mean + margin, "rounded": F.round(mean, 9)}
    )
    ranked = number_rows(error_bars, ["rounded", F.asc_nulls_last("genres")], "level")
    return ranked.drop("rounded").withColumn("level", F.col("level").cast("int"))
