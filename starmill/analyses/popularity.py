"""Popularity metrics: rating counts, distinct user counts and the rating distribution.

``films`` is the output of ``aggregate_by_film``, with a rating count ``n``, title and genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analyses.catalogue import aggregate_by_film
from starmill.operators.ranking import top_with_ties

DEFAULT_TOP_K = 20
# 2 ** 13 registers give distinct counts a relative standard error of about 1.2%.
_HLL_PRECISION = 13


def sum_counts_by(df: DataFrame, *group_cols: str) -> DataFrame:
    """Group by ``group_cols`` and sum the counts in ``n``."""
    return df.groupBy(*group_cols).agg(F.sum("n").alias("n"))


def get_most_rated(films: DataFrame, column: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` titles or genres by rating count, including ties."""
    return top_with_ties(sum_counts_by(films, column), "n", k)


def get_most_rated_title(films: DataFrame) -> str | None:
    """Return the title with the most ratings, or None if no rated film has a title."""
    title_counts = sum_counts_by(films, "title").filter("title IS NOT NULL")
    top_row = title_counts.orderBy(F.desc("n"), "title").first()
    return None if top_row is None else top_row["title"]


def find_frequent_titles(films: DataFrame, support_divisor: int = 200) -> DataFrame:
    """Return ``n`` and ``n_total`` for titles with at least ``1 / support_divisor`` of all ratings.

    Counts are exact. A sketch would require joining the title to every rating, which is more
    expensive than counting per film.
    """
    counts = sum_counts_by(films, "title")
    counts = counts.withColumn("n_total", counts.agg(F.sum("n")).scalar())
    return counts.filter(F.col("n") * support_divisor >= F.col("n_total"))


def estimate_users_by_genres(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and HyperLogLog distinct user estimate ``n_users`` by genres."""
    film_sketches = aggregate_by_film(
        ratings, catalogue, F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("users")
    )
    return film_sketches.groupBy("genres").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the count ``n`` and ``share`` of each rating value."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())
