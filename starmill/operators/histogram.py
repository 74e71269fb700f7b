"""Histograms with bin widths derived from the data range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 30
# A value may exceed a bin's upper edge by this fraction of the width and still fall in that bin.
_EDGE_TOLERANCE = 1e-8
# Means of equal values can differ by floating-point error, so treat a range this small as zero.
_EPSILON = 1e-12


def _bin_index(value: Column, width: Column) -> Column:
    return F.ceil(value / width - 0.5 - _EDGE_TOLERANCE)


def histogram(
    df: DataFrame, column: str, bins: int = BINS, min_values: int = 1
) -> DataFrame:
    """Count ``column`` values in right-closed bins centred on multiples of the bin width.

    The width is the data range divided by ``bins - 1``. Returns ``bin``, ``center`` and ``n``,
    including empty bins. The result is empty if there are fewer than ``min_values`` values or all
    values are equal within a relative or absolute tolerance of 1e-12.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    low, high = F.min(column), F.max(column)
    has_range = high - low > _EPSILON * F.greatest(F.abs(low), F.abs(high), F.lit(1.0))
    width = F.when(
        has_range & (F.count(column) >= min_values), (high - low) / (bins - 1)
    )
    bin_spec = F.struct(
        width.alias("width"),
        _bin_index(low, width).alias("first"),
        _bin_index(high, width).alias("last"),
    )
    bin_spec = df.agg(bin_spec).scalar()

    binned = df.select(
        _bin_index(F.col(column), bin_spec["width"]).alias("bin"), F.lit(1).alias("n")
    )
    all_bins = F.explode(F.sequence(bin_spec["first"], bin_spec["last"]))
    zero_counts = df.sparkSession.range(0, 1, 1, 1).select(
        all_bins.alias("bin"), F.lit(0).alias("n")
    )
    counts = binned.unionByName(zero_counts).groupBy("bin").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("bin").isNotNull()).select(
        "bin", (F.col("bin") * bin_spec["width"]).alias("center"), "n"
    )
