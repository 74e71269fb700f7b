"""Reproducible hold-out splits of a ratings table.

Rows are drawn by a hash of the seed and their own user, film and time, so a split depends neither
on the order of the input nor on its partitioning, and a task that runs again draws the same rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.operators.ranking import SortOrder, number_rows
from starmill.operators.selection import (
    RankSelection,
    ValueRange,
    quantile_ranks,
    select_ranks,
)
from starmill.operators.stacking import union_with_label
from starmill.sources.tables import RATING_SCALE, is_usable
from starmill.storage.scratch import materialize

HOLDOUT_SHARE = 0.1
SEED = 1

_ROW_KEY = ("user_id", "item_id", "ts")
_QUARTILES = (0.25, 0.5, 0.75)
# Where to look for those first; ratings outside this range only cost a further pass.
_USUAL_RATINGS = (0.0, 10.0)
# A row's draw is this many leading digits of its digest; the whole digest settles equal draws.
_DRAW_DIGITS = 7
_COLD_START_FLAGS = {"user_id": "new_user", "item_id": "new_item"}
# For the copy of all ratings. This format stores ids and times as their differences.
_COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def row_digest(seed: int = SEED) -> Column:
    """The MD5 hex digest of ``seed:user_id:item_id:ts``, which any other tool can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *_ROW_KEY))


def assign_fold(folds: int, seed: int = SEED) -> Column:
    """A row's cross-validation fold, from the end of its digest, which the split leaves random."""
    return (
        F.conv(F.substring(row_digest(seed), -8, 8), 16, 10).cast("long") % folds
    ).cast("int")


def _validate_holdout_share(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(f"the hold-out share must lie between 0 and 1, not {share}")


def stable_holdout(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_holdout`` for about ``share`` of the rows, deciding on each row alone.

    Counts are not exact, but nothing is shuffled and no row changes sides as the table grows.
    """
    _validate_holdout_share(share)
    tickets = 1 << 30
    row = [F.col(name).cast("long") for name in _ROW_KEY]
    ticket = F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(tickets))
    return ratings.withColumn("is_holdout", ticket < round(share * tickets))


def _rating_stats() -> Column:
    """Aggregate: the ratings' count and extremes, and how many lie below and at each half star."""
    runs = (
        f"struct({stars}D, {stars}D, count_if(rating < {stars}D), count_if(rating = {stars}D))"
        for stars in RATING_SCALE
    )
    return F.expr(
        f"struct(count(*), min(rating), max(rating), array({', '.join(runs)})) AS tally"
    )


def _compute_quartile_breaks(drawn: DataFrame, tally: Row) -> list[float]:
    """The distinct quartiles and extremes of the ratings.

    Quartiles nearly always fall on half stars, and then the tally settles them without a pass.
    """
    n, lowest, highest, runs = tally
    if n == 0:
        return []
    ranks = quantile_ranks(_QUARTILES)
    at = {
        rank: run
        for rank in ranks(n)
        for run in map(ValueRange._make, runs)
        if run.before < rank <= run.before + run.size
    }
    found = RankSelection(n, at)
    if set(at) != set(ranks(n)):
        values = drawn.selectExpr("0 AS series", "rating AS value", "1L AS n")
        found = select_ranks(values, ranks, _USUAL_RATINGS)[0]
    return sorted({lowest, *map(found.quantile, _QUARTILES), highest})


def _draw_and_stratify(ratings: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Store the usable ratings with their ``_draw``, add their ``stratum``, and count them."""
    draw = F.conv(F.substring(row_digest(seed), 1, _DRAW_DIGITS), 16, 10).cast("int")
    seen = Observation()
    rows = ratings.filter(is_usable()).withColumn("_draw", draw)
    drawn = materialize(rows.observe(seen, _rating_stats()), "drawn", **_COMPACT)
    tally = seen.get["tally"]
    above = (
        (F.col("rating") > edge).cast("int")
        for edge in _compute_quartile_breaks(drawn, tally)[1:-1]
    )
    return drawn.withColumn("stratum", sum(above, F.lit(1))), tally[0]


class _Cutoff(NamedTuple):
    """A stratum's last held-out ``draw``, the number of ``rows`` with it, and those ``held``."""

    draw: int
    rows: int
    held: int


def _compute_cutoffs(drawn: DataFrame, n: int, share: float) -> dict[int, _Cutoff]:
    """The cutoff of each stratum, in ascending order of the strata."""
    exact_share = Fraction(str(share))
    # Draws are uniform, so the last one lies within a few standard errors of the share.
    margin = 4 * math.sqrt(share * (1 - share) / max(n / 10, 1))
    guess = ((share - margin) * 16**_DRAW_DIGITS, (share + margin) * 16**_DRAW_DIGITS)
    values = drawn.selectExpr("stratum AS series", "double(_draw) AS value", "1L AS n")
    found = select_ranks(values, lambda size: [math.ceil(exact_share * size)], guess)
    return {
        int(stratum): _Cutoff(int(run.low), run.size, quota - run.before)
        for stratum in sorted(found)
        for quota, run in found[stratum].at.items()
    }


def _lookup_by_stratum(values: dict[int, int]) -> Column:
    """The value listed for a row's stratum, or -1."""
    listed = [values.get(stratum, -1) for stratum in range(len(_QUARTILES) + 2)]
    return F.lit(listed)[F.col("stratum")]


def stratified_holdout(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """The usable ratings, each with its ``stratum`` and whether it ``is_holdout``.

    Strata lie between the quartiles of the rating, and each gives up exactly its first
    ``ceil(share * size)`` rows by digest, then rating. Rather than sort a stratum, this finds its
    last held-out draw by counting and compares every row with that. The ratings are read and hashed
    once, and the result is cheap to read again.
    """
    _validate_holdout_share(share)
    drawn, n = _draw_and_stratify(ratings, seed)
    cutoffs = _compute_cutoffs(drawn, n, share)
    last_draw = _lookup_by_stratum(
        {key: cutoff.draw for key, cutoff in cutoffs.items()}
    )
    marked = drawn.withColumn("is_holdout", F.col("_draw") <= last_draw)
    if divided := {
        key: cutoff for key, cutoff in cutoffs.items() if cutoff.held < cutoff.rows
    }:
        marked = _break_cutoff_ties(
            marked, divided, [row_digest(seed), "rating", *ratings.columns]
        )
    return marked.drop("_draw")


def _break_cutoff_ties(
    marked: DataFrame, cutoffs: dict[int, _Cutoff], order: SortOrder
) -> DataFrame:
    """Where a quota ends among rows with equal draws, hold out only the first of them."""
    last_place, numbered = {}, 0
    for stratum, cutoff in cutoffs.items():
        last_place[stratum] = numbered + cutoff.held
        numbered += cutoff.rows
    is_tied = F.col("_draw") == _lookup_by_stratum(
        {key: cutoff.draw for key, cutoff in cutoffs.items()}
    )
    tied = number_rows(marked.filter(is_tied), ["stratum", *order], "_place")
    tied = tied.withColumn(
        "is_holdout", F.col("_place") <= _lookup_by_stratum(last_place)
    )
    return marked.filter(~is_tied).unionByName(tied.drop("_place"))


def _find_exclusive_keys(rows: DataFrame, flag: str) -> DataFrame:
    """Each user and film whose rows all have ``flag``, from one pass. The other id is null."""
    user, item = _COLD_START_FLAGS
    either = F.expr(f"stack(2, {user}, NULL, NULL, {item}) AS ({user}, {item})")
    keys = (
        rows.select(either, flag).groupBy(user, item).agg(F.bool_and(flag).alias(flag))
    )
    return keys.filter(flag).drop(flag)


def flag_cold_start(marked: DataFrame) -> DataFrame:
    """The held-out rows, with ``new_user`` and ``new_item``: is it unseen outside the hold-out?"""
    keys = materialize(_find_exclusive_keys(marked, "is_holdout"), "unseen")
    unseen = {
        key: keys.filter(F.isnotnull(key)).select(key, F.lit(True).alias(flag))
        for key, flag in _COLD_START_FLAGS.items()
    }
    flagged = lookup(marked.filter("is_holdout"), unseen)
    return flagged.fillna(False, list(_COLD_START_FLAGS.values()))


@dataclass(frozen=True)
class Split:
    """Train and validation rows. ``is_holdout`` marks the train rows that were moved back."""

    train: DataFrame
    validation: DataFrame

    @property
    def holdout(self) -> DataFrame:
        """All rows that were drawn, whether they became validation or moved back."""
        return self.validation.unionByName(self.train.filter("is_holdout"))

    @property
    def undrawn(self) -> DataFrame:
        """The train rows before any moved back."""
        return self.train.filter("NOT is_holdout")

    def check_coverage(self) -> None:
        """Raise unless every validation user and film occurs in train."""
        keys = list(_COLD_START_FLAGS)
        sides = {False: self.train.select(keys), True: self.validation.select(keys)}
        unknown = _find_exclusive_keys(
            union_with_label(sides, "validates"), "validates"
        )
        counts = unknown.agg(*map(F.count, keys)).first()
        if missing := {key: n for key, n in zip(keys, counts) if n}:
            raise ValueError(f"train lacks this many of validation's keys: {missing}")


def split_ratings(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> Split:
    """Draw a stratified hold-out, and move its rows of unseen users or films back to train."""
    marked = stratified_holdout(ratings, share, seed).drop("stratum")
    held = materialize(flag_cold_start(marked), "holdout")
    cold = F.col("new_user") | F.col("new_item")
    moved_back = held.filter(cold).select(*marked.columns)
    return Split(
        train=marked.filter("NOT is_holdout").unionByName(moved_back),
        validation=held.filter(~cold).select(*marked.columns),
    )
