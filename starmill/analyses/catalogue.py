"""Joins between ratings and the film catalogue.

``title`` and ``genres`` are matched exactly, and ``genres`` is never split. Both are null for
ratings of films missing from the catalogue, and null is treated as its own category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import join_on, lookup, skewed_left_join
from starmill.session import is_small


def join_catalogue(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich each rating with its film's ``title`` and ``genres``."""
    return lookup(ratings, {"item_id": catalogue})


def join_catalogue_entries(
    ratings: DataFrame, entries: DataFrame, join_keys: tuple[str, ...] = ("item_id",)
) -> DataFrame:
    """Left join ratings to catalogue entries, allowing multiple entries per film.

    If the entries are too large to broadcast, duplicates are collapsed before the join and expanded
    afterwards, and skewed keys (films with many distinct entries or ratings) are split across tasks.
    """
    if is_small(entries):
        return join_on(ratings, entries, join_keys)
    entry_counts = entries.groupBy(*entries.columns).agg(F.count("*").alias("_copies"))
    copy_index = F.explode_outer(F.sequence(F.lit(1), "_copies"))
    joined = skewed_left_join(ratings, entry_counts, join_keys)
    return joined.withColumn("_copy", copy_index).drop("_copies", "_copy")


def with_genres(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``genres`` to each rating. Omitting titles can make the lookup small enough to broadcast."""
    return join_catalogue(ratings, catalogue.select("item_id", "genres"))


def aggregate_by_film(
    ratings: DataFrame, catalogue: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per rated film with its rating count ``n``, ``aggregates``, title and genres.

    This is the basis for reports by title or genres. Aggregating before the join avoids copying
    long titles to every rating and prevents popular films from becoming hot keys.
    """
    films = ratings.groupBy("item_id").agg(F.count("*").alias("n"), *aggregates)
    return films.join(catalogue, "item_id", "left")


def get_rated_genres(films: DataFrame) -> DataFrame:
    """Return the distinct ``genres`` values in the output of ``aggregate_by_film``."""
    return films.select("genres").distinct()


def rated_titles(films: DataFrame) -> DataFrame:
    """Select ``item_id`` and ``title`` from ``aggregate_by_film`` output, excluding null titles."""
    return films.filter("title IS NOT NULL").select("item_id", "title")
