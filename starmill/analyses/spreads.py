"""How the ratings of each title are spread: box plots, and titles in order of their medians.

The ratings are read once, by ``film_value_counts``. The other functions take its result as
``values`` and read it several times, so it should be stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analyses.popularity import DEFAULT_TOP_K, sum_counts_by
from starmill.operators.boxplots import boxplots, flag_outliers, group_quartiles
from starmill.operators.joins import join_on, lookup
from starmill.operators.ranking import top_k_rows, number_rows, top_with_ties
from starmill.session import is_tiny
from starmill.storage.scratch import materialize

_BOX_KEYS = ("title", "genres", "place")


def film_value_counts(ratings: DataFrame) -> DataFrame:
    """How often each film got each rating."""
    return ratings.groupBy("item_id", "rating").agg(F.count("*").alias("n"))


def _get_selected_value_counts(
    values: DataFrame, catalogue: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stored value counts by title and genres, for the titles that ``choose`` gives a place."""
    films = sum_counts_by(values, "item_id").join(catalogue, "item_id", "left")
    titles = choose(sum_counts_by(films, "title")).select("title", "place")
    chosen = lookup(films.drop("n"), {"title": titles}, likely_small=True).dropna(
        subset="place"
    )
    placed = lookup(values, {"item_id": chosen}, likely_small=True).dropna(
        subset="place"
    )
    counts = materialize(sum_counts_by(placed, *_BOX_KEYS, "rating"), "title-values")
    # Twenty titles are usually a few hundred rows, and in one partition those need no shuffle.
    return counts.coalesce(1) if is_tiny(counts) else counts


def _get_top_value_counts(values: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    return _get_selected_value_counts(
        values, catalogue, lambda titles: top_with_ties(titles, "n", k)
    )


def _with_rank(titles: DataFrame, statistic: str, name: str) -> DataFrame:
    rounded = titles.withColumn("_rounded", F.round(statistic, 9))
    return number_rows(rounded, ["_rounded", F.asc_nulls_last("title")], name).drop(
        "_rounded"
    )


def compute_top_title_boxplots(
    values: DataFrame, catalogue: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Box plots by title and genres for the top titles; ``level`` orders titles by their median."""
    counts = _get_top_value_counts(values, catalogue, k)
    medians = group_quartiles(
        sum_counts_by(counts, "title", "rating"), ["title"], "rating"
    )
    levels = _with_rank(medians, "median", "level").selectExpr(
        "title", "int(level) AS level"
    )
    return join_on(
        boxplots(counts, _BOX_KEYS, "rating").drop("place"), levels, ["title"]
    )


def count_top_title_outliers(
    values: DataFrame, catalogue: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The ratings beyond the whiskers of those box plots, and how often each was given."""
    flagged = flag_outliers(
        _get_top_value_counts(values, catalogue, k), _BOX_KEYS, "rating"
    )
    return flagged.filter("is_outlier").select("title", "genres", "rating", "n")


def compute_first_title_boxplots(
    values: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Box plots for exactly the first ``k`` titles. The null title takes a place but has no box."""

    def first(titles: DataFrame) -> DataFrame:
        return top_k_rows(titles, [F.desc("n"), F.asc_nulls_last("title")], k).dropna()

    return boxplots(
        _get_selected_value_counts(values, catalogue, first), _BOX_KEYS, "rating"
    )


def rank_titles_by_rating(values: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every rated title with its position by ascending median rating, and by ascending mean."""
    titled = lookup(values, {"item_id": catalogue.select("item_id", "title")})
    counts = materialize(sum_counts_by(titled, "title", "rating"), "title-values")
    titles = group_quartiles(counts, ["title"], "rating")
    titles = titles.selectExpr("title", "n", "median", "mean AS mean_rating")
    return _with_rank(
        _with_rank(titles, "median", "median_level"), "mean_rating", "mean_level"
    )
