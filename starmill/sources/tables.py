"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.numeric import is_finite

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
# The service's rating scale: 0.5 to 5 stars in half-star steps.
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint,"
        " logged_at timestamp"
    ),
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, file_name string, line string",
    "release_archives": "archive_id bigint, file_name string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the given tables."""
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_usable() -> Column:
    """Return a predicate for ratings with a timestamp and a finite value. It is never null."""
    return (
        F.col("ts").isNotNull()
        & F.col("rating").isNotNull()
        & is_finite(F.col("rating"))
    )


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that have a timestamp and a finite value, without deduplicating."""
    return read_table(spark, data_dir, "ratings").filter(is_usable())


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film catalogue, which has one row per ``item_id``."""
    return read_table(spark, data_dir, "movies")


def create_small_table(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from ``columns``, given in ``schema`` order."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)
