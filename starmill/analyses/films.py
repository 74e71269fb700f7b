"""Film effect reports. ``items`` is a model's per-film table with ``n`` and ``residual_sum``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.models.effects import DEFAULT_PENALTY, regularized_effect
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_and_bottom_k, top_k_per_group
from starmill.storage.scratch import materialize

FILM_REPORT_SCHEMA = "item_id bigint, title string, genres string, n bigint, b_i double"
# Round effects before comparing them so that floating-point summation order cannot break ties.
_DECIMALS = 6


def _score_films(items: DataFrame, catalogue: DataFrame, penalty: float) -> DataFrame:
    effects = items.select("item_id", "n", regularized_effect(penalty).alias("b_i"))
    return effects.withColumn("score", F.round("b_i", _DECIMALS)).join(
        catalogue, "item_id", "left"
    )


def get_best_and_worst_films(
    items: DataFrame,
    catalogue: DataFrame,
    penalty: float,
    titled_only: bool = False,
    k: int = 10,
) -> DataFrame:
    """Return the top and bottom ``k`` films by effect, breaking ties by ascending ``item_id``."""
    films = _score_films(items, catalogue, penalty)
    if titled_only:
        films = films.filter("title IS NOT NULL")
    orderings = {"best": [F.desc("score"), "item_id"], "worst": ["score", "item_id"]}
    return top_and_bottom_k(films, orderings, k).select(
        "side", "place", "item_id", "title", "b_i", "n"
    )


def get_top_films_by_genres(
    items: DataFrame,
    catalogue: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` films by effect for each genre combination."""
    films = _score_films(items, catalogue, penalty)
    top_films = top_k_per_group(films, ["genres"], [F.desc("score"), "item_id"], k)
    return top_films.select("genres", "place", "item_id", "title", "b_i", "n")


def shrinkage(items: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return each film's raw and regularized effect. ``n_overlap`` counts films per plotted point."""
    points = items.select(
        "item_id",
        "n",
        F.sqrt("n").alias("sqrt_n"),
        regularized_effect(0.0).alias("original"),
        regularized_effect(penalty).alias("regularized"),
    )
    coords = {
        "x": F.round("original", _DECIMALS),
        "y": F.round("regularized", _DECIMALS),
    }
    points = materialize(points.withColumns(coords), "shrinkage")
    overlap_counts = points.groupBy(*coords).agg(F.count("*").alias("n_overlap"))
    return lookup(points, {tuple(coords): overlap_counts}, likely_small=True).drop(
        *coords
    )


def film_report(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue film with its rating count and unregularized effect (null if unrated)."""
    return catalogue.join(items, "item_id", "left").select(
        *catalogue.columns,
        F.coalesce("n", F.lit(0)).alias("n"),
        regularized_effect(0.0).alias("b_i"),
    )
