"""Ratings bucketed by user, so that aggregations and joins by user need no shuffle.

Bucketing on user alone would send all rows of a hot user to one task, so the bucket key includes a
salt, ``user_part``. Regular users have salt 0, and hot users are spread over salts 1, 2, ... There
are only a few hot users per bucket at any data size, so their values are separated and broadcast.

Each bucket, of ratings or of aggregates, is a single file sorted by user. A sort-merge join streams
through both files once, so memory use is independent of bucket size and nothing spills.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.blocks import BLOCK, in_blocks, store_blocks, with_blocks
from starmill.operators.joins import join_on, lookup
from starmill.session import is_small
from starmill.storage.buckets import get_bucket_spec, read_bucketed, write_bucketed
from starmill.storage.scratch import release, create_scratch_folder

PART = "user_part"
KEYS = ["user_id", PART]
# A user is hot if their row count exceeds the average bucket size divided by this value.
_PARTS_PER_BUCKET = 4


def _collect_to_local_df(small_df: DataFrame) -> DataFrame:
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


@dataclass(frozen=True)
class UserLayout:
    """Bucketing layout: the bucket count, and the ``hot`` users with their ``n_parts`` salts."""

    n_buckets: int
    hot: DataFrame

    @classmethod
    def measure(cls, df: DataFrame, n_buckets: int) -> UserLayout:
        """Detect hot users and assign each a salt count proportional to their share of ``df``."""
        if n_buckets < 1:
            raise ValueError(f"there must be at least one bucket, not {n_buckets}")
        counts = df.groupBy("user_id").agg(F.count("*").alias("n"))
        share = F.col("n") / counts.agg(F.sum("n")).scalar()
        n_salts = F.ceil(share * _PARTS_PER_BUCKET * n_buckets).alias("n_parts")
        return cls(
            n_buckets,
            _collect_to_local_df(
                counts.select("user_id", n_salts).filter("n_parts > 1")
            ),
        )

    def _dealt(self, ratings: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
        # Hash the input partition ID too, so that even exact duplicates can get different salts.
        row_hash = F.hash(F.spark_partition_id(), "item_id", "rating", "ts")
        salt = F.coalesce(1 + F.pmod(row_hash, "n_parts"), F.lit(0)).cast("int")
        joined = join_on(ratings, F.broadcast(self.hot), ["user_id"])
        if sort_cols:
            # observe() stops Spark from eliminating this sort as redundant with a later one.
            joined = joined.sortWithinPartitions(*sort_cols).observe(
                "alike", F.count("*")
            )
        return (
            joined.withColumn(PART, salt)
            .drop("n_parts")
            .repartition(self.n_buckets, *KEYS)
        )

    def _write_dealt(self, salted: DataFrame, path: str) -> None:
        write_bucketed(salted, path, KEYS, self.n_buckets, compression="zstd")

    def write(
        self, ratings: DataFrame, path: str, sort_cols: Sequence[str] = ()
    ) -> None:
        """Write ``ratings`` to a new folder, one file per bucket.

        Rows are sorted by ``sort_cols`` before the shuffle so that repeated values compress well.
        """
        self._write_dealt(self._dealt(ratings, sort_cols), path)

    def write_with(
        self, ratings: DataFrame, path: str, item_lookups: Sequence[DataFrame]
    ) -> None:
        """Write ``ratings`` as in ``write``, joining ``item_lookups`` after the shuffle.

        Each task holds the lookup values for all items in its bucket, so a bucket should not
        exceed the block size.
        """
        salted = self._dealt(ratings)
        if all(map(is_small, item_lookups)):
            self._write_dealt(lookup(salted, {"item_id": item_lookups}), path)
            return
        stored_blocks = store_blocks(
            with_blocks(salted, F.spark_partition_id(), self.n_buckets), "blocks"
        )
        with in_blocks(stored_blocks) as df:
            self._write_dealt(lookup(df, {"item_id": item_lookups}).drop(BLOCK), path)
        release(stored_blocks)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from a Parquet folder, as a bucketed table if a ``UserLayout`` wrote it."""
    n_buckets, bucket_keys = get_bucket_spec(spark, path) or (0, [])
    if bucket_keys != KEYS:
        return spark.read.parquet(path)
    return read_bucketed(spark, path, KEYS, n_buckets).withMetadata(
        PART, {"buckets": n_buckets}
    )


def is_bucketed(df: DataFrame) -> bool:
    """Return whether ``df`` carries the bucket metadata set by ``read_ratings``."""
    return PART in df.columns and "buckets" in df.schema[PART].metadata


@dataclass(frozen=True)
class UserTable:
    """Per-user values: ``parts`` is co-bucketed with the ratings, and ``hot`` is a local DataFrame.

    Rows for hot users in ``parts`` are partial aggregates and are never used.
    """

    parts: DataFrame
    hot: DataFrame

    def rows(self) -> DataFrame:
        """Return an unsalted DataFrame with one row per user."""
        return self.parts.filter(F.col(PART) == 0).drop(PART).unionByName(self.hot)

    def derive(self, name: str, expr: Column) -> UserTable:
        """Return a ``UserTable`` whose only value column is ``name``, computed by ``expr``."""
        aliased = expr.alias(name)
        return UserTable(
            self.parts.select(*KEYS, aliased), self.hot.select("user_id", aliased)
        )

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Left join the values onto ratings with the same layout; unmatched users get nulls."""
        value_cols = self.hot.drop("user_id").columns
        hot_lookup = F.broadcast(
            self.hot.select("user_id", F.struct(*value_cols).alias("_hot"))
        )
        joined = join_on(join_on(ratings, self.parts, KEYS), hot_lookup, ["user_id"])
        coalesced_cols = {
            name: F.coalesce(F.col("_hot")[name], name) for name in value_cols
        }
        return joined.withColumns(coalesced_cols).drop("_hot")


def sum_by_user(ratings: DataFrame, exprs: Mapping[str, Column]) -> UserTable:
    """Sum ``exprs`` per user over bucketed ratings, and write the sums with the same bucketing."""
    spark = ratings.sparkSession
    n_buckets = ratings.schema[PART].metadata["buckets"]
    sums = ratings.groupBy(*KEYS).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    path = f"{create_scratch_folder(spark, 'user-sums')}/rows"
    write_bucketed(sums, path, KEYS, n_buckets)
    partial_sums = read_bucketed(spark, path, KEYS, n_buckets, sums.schema)
    hot_user_groups = (
        _collect_to_local_df(partial_sums.filter(F.col(PART) > 0))
        .coalesce(1)
        .groupBy("user_id")
    )
    return UserTable(
        partial_sums, hot_user_groups.agg(*(F.sum(name).alias(name) for name in exprs))
    )


def filter_to_matching_users(ratings: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep ratings whose user is hot or appears in ``other_df``, which must share their layout."""
    distinct_keys = other_df.groupBy(*KEYS).agg(F.lit(True).alias("_present"))
    joined = join_on(ratings, distinct_keys, KEYS)
    return joined.filter(F.col("_present") | (F.col(PART) > 0)).drop("_present")
