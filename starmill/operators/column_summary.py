"""Summary statistics for numeric columns that can be stored and merged incrementally.

Counts, minima, maxima and integer sums are exact. Correlations use co-moments about each partial
summary's means, recentred on the combined means when merging (Chan, Golub and LeVeque, 1979), so
even 64-bit IDs lose no precision. Quantiles use Spark's KLL sketches (Karnin, Lang and Liberty,
2016), whose error does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmill.functions.numeric import clamp
from starmill.operators.boxplots import QUARTILES
from starmill.operators.columns import shift_and_cast_to_double
from starmill.session import shuffle_partitions

# A sketch of this size takes about 400 KB and has a rank error within 0.02% at 99% confidence.
SKETCH_SIZE = 16_384


def _merge_sketches(name: str) -> Column:
    """Return an aggregate expression that merges the KLL sketches in column ``name``."""
    sketches = F.collect_list(name)
    remaining = F.slice(sketches, 2, F.size(sketches))
    return F.reduce(
        remaining, F.get(sketches, 0), lambda a, b: F.kll_sketch_merge_double(a, b)
    )


def _aggregate(df: DataFrame, key: str, aggs: Mapping[str, Column]) -> DataFrame:
    aliased = (expr.alias(name) for name, expr in aggs.items())
    return df.groupBy(key).agg(*aliased).drop(key)


@dataclass(frozen=True)
class ColumnSummary:
    """Build, merge and report single-row summaries of the columns in ``names``.

    The columns must contain finite, non-null numbers. Empty input produces an empty summary.
    """

    names: Sequence[str]
    sketch_size: int = SKETCH_SIZE

    def _comoment(self, a: str, b: str) -> str:
        return "_by_".join(sorted((a, b), key=self.names.index))

    def _pairs(self) -> dict[str, tuple[str, str]]:
        pairs = combinations_with_replacement(self.names, 2)
        return {self._comoment(*pair): pair for pair in pairs}

    def of(self, df: DataFrame) -> DataFrame:
        """Summarize ``df`` in a single pass using a two-level tree aggregation."""
        n_branches = math.isqrt(shuffle_partitions(df.sparkSession))
        shifted = shift_and_cast_to_double(df.select(*self.names))
        aggs = {"n": F.count("*")}
        for name in self.names:
            is_integral = isinstance(df.schema[name].dataType, IntegralType)
            as_decimal = F.col(name).cast("decimal(38)")
            as_double = F.col(name).cast("double")
            aggs |= {
                f"{name}_low": F.min(as_decimal if is_integral else as_double),
                f"{name}_high": F.max(as_decimal if is_integral else as_double),
                f"{name}_total": F.sum(as_decimal if is_integral else as_double),
                f"{name}_sketch": F.kll_sketch_agg_double(as_double, self.sketch_size),
            }
        for name, (a, b) in self._pairs().items():
            aggs[name] = F.covar_pop(shifted[a], shifted[b]) * F.count("*")
        branched = df.withColumn("_branch", F.spark_partition_id() % n_branches)
        return self.merge(_aggregate(branched, "_branch", aggs))

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge a small number of partial summaries into one. Any extra columns are summed."""
        # Every summary has n > 0, so all go to one window partition. There are only a few of them.
        partials = summaries.withColumn("_all", F.col("n") > 0)
        window = Window.partitionBy("_all")

        def shifted_total(name: str) -> Column:
            """Return a partial total relative to the global minimum, shifted before rounding."""
            global_min = F.min(f"{name}_low").over(window)
            return (F.col(f"{name}_total") - F.col("n") * global_min).cast("double")

        def mean_delta(name: str) -> Column:
            """Return a partial mean minus the global mean, using the shifted totals."""
            global_mean = F.sum(f"_{name}").over(window) / F.sum("n").over(window)
            return F.col(f"_{name}") / F.col("n") - global_mean

        for step in (shifted_total, mean_delta):
            partials = partials.withColumns(
                {f"_{name}": step(name) for name in self.names}
            )
        aggs = {name: F.sum(name) for name in summaries.columns}
        for name in self.names:
            aggs[f"{name}_low"] = F.min(f"{name}_low")
            aggs[f"{name}_high"] = F.max(f"{name}_high")
            aggs[f"{name}_sketch"] = _merge_sketches(f"{name}_sketch")
        for name, (a, b) in self._pairs().items():
            aggs[name] = F.sum(
                F.col(name) + F.col("n") * F.col(f"_{a}") * F.col(f"_{b}")
            )
        return _aggregate(partials, "_all", aggs)

    def _correlation(self, a: str, b: str) -> Column:
        is_defined = F.expr(f"{a}_low < {a}_high AND {b}_low < {b}_high")
        denominator = F.sqrt(self._comoment(a, a)) * F.sqrt(self._comoment(b, b))
        pearson = clamp(F.try_divide(self._comoment(a, b), denominator), -1.0, 1.0)
        return F.when(is_defined, 1.0 if a == b else pearson)

    def profile(self, summary: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per column with ``n``, ``extra_cols``, statistics and correlations.

        Quartiles are observed values, not interpolated. Correlation with a constant column is null.
        """

        def build_record(name: str) -> Column:
            quartiles = {
                label: F.kll_sketch_get_quantile_double(
                    f"{name}_sketch", F.lit(p)
                ).alias(label)
                for label, p in QUARTILES.items()
            }
            return F.struct(
                F.lit(name).alias("column_name"),
                "n",
                *extra_cols,
                F.col(f"{name}_low").cast("double").alias("min_value"),
                quartiles["q1"],
                quartiles["median"],
                (F.col(f"{name}_total").cast("double") / F.col("n")).alias(
                    "mean_value"
                ),
                quartiles["q3"],
                F.col(f"{name}_high").cast("double").alias("max_value"),
                *(
                    self._correlation(name, other).alias(f"corr_{other}")
                    for other in self.names
                ),
            )

        return summary.select(F.inline(F.array(*map(build_record, self.names))))
