"""Pair each row with its successor in id order, without a single-partition sort."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.session import shuffle_partitions
from starmill.sources.tables import create_small_table

_RANGES_PER_TASK = 4


def with_next_row(df: DataFrame, key: str) -> DataFrame:
    """Return each row and its successor by the integer ``key``, as structs ``row`` and ``next``.

    The last row wraps around to the first. Null keys sort first, and ties are broken by the other
    columns. Rows are shuffled once into key ranges, and each range also gets a copy of the first
    row of the next range. Only those boundary keys, a few per task, are collected to the driver.
    Rows with the same key are never split across ranges, so the key should be an id to avoid skew.
    """
    spark = df.sparkSession
    n_ranges = _RANGES_PER_TASK * shuffle_partitions(spark)
    keyed = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("double"), F.lit(-(2.0**64))).alias("position"),
    )
    probs = [i / n_ranges for i in range(1, n_ranges)]
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *keyed.approxQuantile("position", probs, 0.25 / n_ranges),
    }
    bucketizer = Bucketizer(
        splits=sorted(splits), inputCol="position", outputCol="range"
    )
    bucketed = bucketizer.transform(keyed)

    # Wrap the key in a struct: min() ignores nulls, but a struct containing null sorts first.
    boundaries = sorted(
        bucketed.groupBy("range").agg(F.min(F.struct("key"))["key"]).collect()
    )
    range_ids = [range_id for range_id, _ in boundaries]
    boundary_lookup = create_small_table(
        spark,
        {
            "opener": [min_key for _, min_key in boundaries],
            "host": range_ids[-1:] + range_ids[:-1],
        },
        "opener long, host double",
    )
    is_range_start = F.col("key").eqNullSafe(F.col("opener"))
    replicated = bucketed.join(
        F.broadcast(boundary_lookup), is_range_start, "left"
    ).select(
        "row",
        "key",
        F.posexplode(F.array_compact(F.array("range", "host"))).alias(
            "visiting", "range"
        ),
    )
    next_row = F.lead("row").over(
        Window.partitionBy("range").orderBy("visiting", "key", "row")
    )
    return (
        replicated.withColumn("next", next_row)
        .filter(F.col("visiting") == 0)
        .select("row", "next")
    )
