"""Exact quartiles and box plots for any number of groups.

All functions operate on *value counts*: one row per group and distinct value, with its frequency
``n``. This reduces an item with a billion star ratings to about ten rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import join_on, lookup
from starmill.session import is_tiny
from starmill.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_REACH = 1.5
# Above this many distinct values, a group is no longer sorted in a single task.
MAX_VALUES_PER_TASK = 50_000


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count within each group (``_last``) and the group total (``_total``)."""
    window = Window.partitionBy(*keys)
    cardinality = counts.agg(F.approx_count_distinct(value_col))
    if is_tiny(counts) or cardinality.first()[0] <= MAX_VALUES_PER_TASK:
        return counts.withColumns(
            {
                "_last": F.sum("n").over(window.orderBy(value_col)),
                "_total": F.sum("n").over(window),
            }
        )

    # Range-partition the values, then offset each range's running count by the preceding ranges.
    ranges = counts.repartitionByRange(*keys, value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = materialize(ranges, "value-ranges")
    sizes = ranges.groupBy(*keys, "_range").agg(F.sum("n").alias("_size"))
    offsets = sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(window.orderBy("_range")) - F.col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(window).alias("_total"),
    )
    running_count = F.sum("n").over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    joined = join_on(ranges, offsets, [*keys, "_range"])
    return joined.withColumn("_last", F.col("_before") + running_count)


def _quantile(value_col: str, p: float) -> Column:
    position = f"(1 + {p}D * (_total - 1))"
    lower = f"min(IF(_last >= floor({position}), `{value_col}`, NULL))"
    upper = f"min(IF(_last >= ceil({position}), `{value_col}`, NULL))"
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")


def group_quartiles(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n``, ``mean`` and the interpolated ``q1``, ``median`` and ``q3`` for each group.

    ``counts`` is scanned more than once, so it should be materialized.
    """
    return (
        _with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            (F.sum(F.col(value_col) * F.col("n")) / F.sum("n")).alias("mean"),
            *(_quantile(value_col, p).alias(name) for name, p in QUARTILES.items()),
        )
    )


def flag_outliers(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's quartiles and an ``is_outlier`` flag to each value count."""
    quartiles = group_quartiles(counts, keys, value_col).select(*keys, *QUARTILES)
    # The tolerance prevents a value exactly on a Tukey fence from being flagged.
    fence_offset = WHISKER_REACH * (F.col("q3") - F.col("q1")) + 1e-9
    is_outlier = ~F.col(value_col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    joined = lookup(counts, {tuple(keys): quartiles}, likely_small=True)
    return joined.withColumn("is_outlier", is_outlier)


def boxplots(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each group."""
    inlier_value = F.when(~F.col("is_outlier"), F.col(value_col))
    return (
        flag_outliers(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(F.col("is_outlier"), F.col("n")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )
