"""A partitioned copy of the ratings, to read one title or genre combination without a full scan.

Films are sorted by genres and title, and their ratings are split into equal-sized Parquet
partitions keyed by ``shelf``. A genre combination spans a contiguous range of partitions
proportional to its rating count, a typical film spans one or two, and a hot film spans as many as
it needs. The films table records these ranges, so dynamic partition pruning can skip the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses.catalogue import aggregate_by_film
from starmill.operators.joins import lookup
from starmill.operators.ranking import running_totals
from starmill.sources.tables import RATING_COLUMNS, SCHEMAS
from starmill.storage.outputs import OutputFolder

MIN_PARTITIONS = 64
# About 200 MB of Parquet.
_MAX_RATINGS_PER_PARTITION = 20_000_000


def _assign_film_partitions(
    ratings: DataFrame, catalogue: DataFrame, min_partitions: int
) -> DataFrame:
    """Return each rated film's rating count ``n``, row offset ``before`` and partition range."""
    sort_keys = ["genres", "title", "item_id"]
    films, total = running_totals(
        aggregate_by_film(ratings, catalogue), sort_keys, "n", "before"
    )
    capacity = min(
        max(math.ceil(total / min_partitions), 1), _MAX_RATINGS_PER_PARTITION
    )
    return films.selectExpr(
        "*",
        f"{capacity}L AS capacity",
        "int(before DIV capacity) AS first_shelf",
        "int((before + n - 1) DIV capacity) AS last_shelf",
    )


def _write_ratings(ratings: DataFrame, films: DataFrame, path: str) -> None:
    offsets = films.select("item_id", "n", "before", "capacity")
    # Include the input partition id in the salt so that even exact duplicates can be spread out.
    salted = ratings.withColumn(
        "draw", F.xxhash64(F.spark_partition_id(), *RATING_COLUMNS)
    )
    joined = lookup(salted, {"item_id": offsets}, {"item_id": films})
    assigned = joined.selectExpr(
        *RATING_COLUMNS, "int((before + pmod(draw, n)) DIV capacity) shelf"
    )
    sorted_df = assigned.repartition("shelf").sortWithinPartitions(
        "shelf", "item_id", "ts"
    )
    sorted_df.write.partitionBy("shelf").parquet(path)


@dataclass(frozen=True)
class PartitionedRatings:
    """``ratings`` partitioned by ``shelf``, and rated ``films`` with counts and partition ranges."""

    films: DataFrame
    ratings: DataFrame

    @classmethod
    def write(
        cls,
        ratings: DataFrame,
        catalogue: DataFrame,
        output: OutputFolder,
        min_partitions: int = MIN_PARTITIONS,
    ) -> PartitionedRatings:
        """Write ``ratings`` to ``output`` if not yet written. Large inputs get more partitions."""
        if min_partitions < 1:
            raise ValueError(f"there must be at least one shelf, not {min_partitions}")
        films = output.table(
            "films", lambda: _assign_film_partitions(ratings, catalogue, min_partitions)
        )
        output.folder("ratings", lambda path: _write_ratings(ratings, films, path))
        return cls.open(output.spark, output.path)

    @staticmethod
    def are_written(output: OutputFolder) -> bool:
        """Return whether ``write`` has completed for ``output``."""
        return output.has("ratings")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PartitionedRatings:
        """Load the partitioned ratings from the output folder ``path``."""
        ratings = spark.read.schema(f"{SCHEMAS['ratings']}, shelf int").parquet(
            f"{path}/ratings"
        )
        return cls(spark.read.parquet(f"{path}/films"), ratings)

    @property
    def catalogue(self) -> DataFrame:
        """``item_id``, ``title`` and ``genres`` of the rated films."""
        return self.films.select("item_id", "title", "genres")

    def capacity(self) -> int:
        """Return the target number of ratings per partition."""
        return next(
            (film.capacity for film in self.films.select("capacity").take(1)), 1
        )

    def holding(self, predicate: Column) -> DataFrame:
        """Return all ratings in the partitions of films matching a title or genres predicate.

        Only the partition ids are broadcast, so pruning works for a segment of any size.
        """
        partition_id = F.explode(F.sequence("first_shelf", "last_shelf")).alias("shelf")
        partitions = self.films.filter(predicate).select(partition_id).distinct()
        return self.ratings.join(F.broadcast(partitions), "shelf", "left_semi").drop(
            "shelf"
        )
