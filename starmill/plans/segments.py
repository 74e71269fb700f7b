"""Jobs for individual titles or genre combinations, and the partitioned layout they read.

Run ``shelve_ratings`` once and pass its output directory as ``shelves_dir`` to these jobs or to a
single-segment yearly trend job. Partition pruning then skips files that cannot contain the segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses import trends
from starmill.analyses.popularity import sum_counts_by
from starmill.analyses.trends import TREND_GENRES, TREND_START, YEARLY_DEGREE
from starmill.operators.bloom import semi_join
from starmill.operators.series import polynomial_curves
from starmill.sources.shelves import MIN_PARTITIONS, PartitionedRatings
from starmill.sources.tables import (
    RATING_COLUMNS,
    read_catalogue,
    read_usable_ratings,
    table_paths,
)
from starmill.storage.outputs import OutputFolder, was_built_from


def _shelve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    min_shelves: int = MIN_PARTITIONS,
) -> PartitionedRatings:
    input_paths = table_paths(data_dir, "ratings", "movies")
    output = OutputFolder.open(
        spark, output_dir, input_paths, {"min_shelves": min_shelves}
    )
    ratings = read_usable_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return PartitionedRatings.write(ratings, catalogue, output, min_shelves)


def read_partitioned_ratings(
    spark: SparkSession, data_dir: str, shelves_dir: str | None = None
) -> PartitionedRatings:
    """Load the partitioned ratings from ``shelves_dir``, or build them if it is not given.

    Raises ``ValueError`` if the stored partitions were not built from the current tables in
    ``data_dir``.
    """
    if shelves_dir is None:
        return _shelve(spark, data_dir, None)
    for source in table_paths(data_dir, "ratings", "movies"):
        if not was_built_from(spark, shelves_dir, source):
            raise ValueError(f"{shelves_dir} was not made from the current {source}")
    return PartitionedRatings.open(spark, shelves_dir)


def read_tables_for_films(
    spark: SparkSession, data_dir: str, films: Column, shelves_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the usable ratings and the catalogue, pruning partitions if ``shelves_dir`` is given.

    The ratings cover every film matching the ``films`` predicate, but may include other films.
    """
    if shelves_dir is None:
        return read_usable_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    partitioned = read_partitioned_ratings(spark, data_dir, shelves_dir)
    return partitioned.holding(films), partitioned.catalogue


def shelve_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_shelves: int = MIN_PARTITIONS,
) -> DataFrame:
    """Write ratings evenly partitioned by genres and title; return each film's partition range."""
    films = _shelve(spark, data_dir, output_dir, min_shelves).films
    return films.select("item_id", "title", "genres", "n", "first_shelf", "last_shelf")


def genre_ratings(
    spark: SparkSession,
    data_dir: str,
    genres: str = TREND_GENRES,
    after: date = TREND_START,
    shelves_dir: str | None = None,
) -> DataFrame:
    """Extract the ratings of one exact genre combination that are dated later than ``after``."""
    genre_filter = F.col("genres") == genres
    ratings, catalogue = read_tables_for_films(
        spark, data_dir, genre_filter, shelves_dir
    )
    recent_ratings = trends.filter_after_date(ratings, after).select(*RATING_COLUMNS)
    return semi_join(recent_ratings, catalogue.filter(genre_filter), "item_id")


def title_trend_bands(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str] | None = None,
    k: int = 10,
    after: date = TREND_START,
    shelves_dir: str | None = None,
) -> DataFrame:
    """Fit degree-9 yearly trends with confidence bands for ``titles`` or the ``k`` most rated.

    Only partitions containing those titles are read. Without ``shelves_dir``, the partitioned
    ratings are written first. Titles with fewer than ten years of data have no curve.
    """
    partitioned = read_partitioned_ratings(spark, data_dir, shelves_dir)
    if titles is None:
        counts = sum_counts_by(partitioned.films, "title").dropna(subset="title")
        titles = [row.title for row in counts.orderBy(F.desc("n"), "title").take(k)]
    title_filter = F.col("title").isin(list(titles))
    films = partitioned.catalogue.filter(title_filter)
    yearly_means = trends.compute_yearly_means_by(
        partitioned.holding(title_filter), films, "title", after
    )
    return polynomial_curves(
        yearly_means.filter(title_filter), YEARLY_DEGREE, ["title"]
    )
