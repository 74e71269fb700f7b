"""Exact order statistics for a few very long series, computed without sorting.

Each pass builds an equal-width histogram and narrows the search to the bucket containing the
target rank, until that bucket has a single distinct value. Only bucket counts are shuffled and
collected, and their number does not depend on the size of the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.sources.tables import create_small_table

BUCKETS = 4096
# With a good initial guess most buckets are empty, so the first pass can afford finer ones.
_INITIAL_BUCKETS = 65_536


class ValueRange(NamedTuple):
    """A range of ``size`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    low: float
    high: float
    before: int
    size: int


class RankSelection(NamedTuple):
    """The length of a series and the run of equal values containing each requested rank."""

    n: int
    at: dict[int, ValueRange]

    def quantile(self, p: float) -> float:
        """Return the linearly interpolated value at position ``1 + p * (n - 1)``."""
        position = 1 + p * (self.n - 1)
        lower = self.at[math.floor(position)].low
        upper = self.at[math.ceil(position)].low
        return (
            lower
            if lower == upper
            else (1 - position % 1) * lower + position % 1 * upper
        )


def _count_buckets(
    df: DataFrame, key: str, bucket: Column
) -> dict[Hashable, pd.DataFrame]:
    """Collect the non-empty buckets for each ``key``, in ascending order."""
    buckets_df = df.groupBy(key, bucket.alias("bucket")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("size"),
    )
    buckets_pdf = buckets_df.drop("bucket").toArrow().sort_by("low").to_pandas()
    return dict(iter(buckets_pdf.groupby(key)))


def _find_bucket_for_rank(buckets: pd.DataFrame, offset: int, rank: int) -> ValueRange:
    sizes = buckets["size"].to_numpy()
    end_ranks = offset + np.cumsum(sizes)
    index = np.searchsorted(end_ranks, rank)
    low, high = (float(buckets[bound].iloc[index]) for bound in ("low", "high"))
    return ValueRange(
        low, high, int(end_ranks[index] - sizes[index]), int(sizes[index])
    )


def _refine_ranges(
    df: DataFrame, ranges: Sequence[tuple[Hashable, ValueRange]]
) -> list[pd.DataFrame]:
    """Build a finer histogram for every range in a single pass."""
    series_type = df.schema["series"].dataType.simpleString()
    probes_df = create_small_table(
        df.sparkSession,
        {
            "probe": range(len(ranges)),
            "series": [series for series, _ in ranges],
            "start": [value_range.low for _, value_range in ranges],
            "stop": [value_range.high for _, value_range in ranges],
            "crowded": [value_range.size > BUCKETS for _, value_range in ranges],
        },
        f"probe int, series {series_type}, start double, stop double, crowded boolean",
    )
    in_range_df = df.join(F.broadcast(probes_df), "series").where(
        "value BETWEEN start AND stop"
    )
    # Halve before subtracting to avoid overflow. Ranges with few values get one bucket per value.
    bucket_sql = (
        f"floor(try_divide(value / 2 - start / 2, stop / 2 - start / 2) * {BUCKETS})"
    )
    bucket = F.expr(f"coalesce(IF(crowded, {bucket_sql}, NULL), value)")
    buckets = _count_buckets(in_range_df, "probe", bucket)
    return [buckets[probe] for probe in range(len(ranges))]


def select_ranks(
    df: DataFrame,
    ranks_fn: Callable[[int], Sequence[int]],
    guess: tuple[float, float] | None = None,
) -> dict[Hashable, RankSelection]:
    """Find the values at the 1-based ranks ``ranks_fn(n)`` in each series of ``n`` values.

    ``df`` has a ``series`` label, a finite ``value`` and its frequency ``n``, and is read once per
    pass. ``guess`` is a range likely to contain the requested values; a good guess saves passes,
    and a bad one does not change the result.
    """
    bucket = F.lit(0)
    if guess is not None:
        bucket = F.width_bucket(
            "value", F.lit(guess[0]), F.lit(guess[1]), _INITIAL_BUCKETS
        )
    selections = {}
    for series, buckets in _count_buckets(df, "series", bucket).items():
        n = int(buckets["size"].sum())
        selections[series] = RankSelection(
            n, {rank: _find_bucket_for_rank(buckets, 0, rank) for rank in ranks_fn(n)}
        )

    while unresolved := [
        (series, rank, value_range)
        for series, selection in selections.items()
        for rank, value_range in selection.at.items()
        if value_range.low < value_range.high
    ]:
        ranges = list(
            dict.fromkeys(
                (series, value_range) for series, _, value_range in unresolved
            )
        )
        histograms = dict(zip(ranges, _refine_ranges(df, ranges)))
        for series, rank, value_range in unresolved:
            selections[series].at[rank] = _find_bucket_for_rank(
                histograms[series, value_range], value_range.before, rank
            )
    return selections


def quantile_ranks(probabilities: Sequence[float]) -> Callable[[int], list[int]]:
    """Return a function mapping a series' length to the ranks needed for the given quantiles."""
    return lambda n: [
        round_fn(1 + p * (n - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    ]
