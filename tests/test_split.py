"""Tests for holdout splits."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from starmill.operators import split
from starmill.plans import splits
from tests import odd_data
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_file_mtimes,
    create_df,
    to_sorted_rows,
    stopping_at,
)


def _reference_holdout(rows, fraction, seed):
    """Sort each stratum by seeded hash and flag the first ``fraction`` of its rows as holdout."""
    breaks = np.unique(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1]))
    strata = {}
    for row in rows:
        strata.setdefault(max(1, int(np.sum(breaks < row[2]))), []).append(row)

    def sort_key(row):
        return (
            hashlib.md5(f"{seed}:{row[0]}:{row[1]}:{row[3]}".encode()).hexdigest(),
            row[2],
        )

    return [
        (*row, stratum, rank < math.ceil(fraction * len(stratum_rows)))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(sorted(stratum_rows, key=sort_key))
    ]


def _random_rows(count, rating_fn):
    rng = random.Random(count)
    return [
        (rng.randint(-5, 60), rng.randint(1, 40), rating_fn(rng), k)
        for k in range(count)
    ]


CASES = {
    "stars": _random_rows(900, lambda rng: rng.randint(1, 10) / 2),
    "continuous": _random_rows(700, lambda rng: rng.gauss(0, 40)),
    "all equal": _random_rows(30, lambda rng: 3.7),
    "two values": [(1, 1, 1.0, 1), (2, 2, 5.0, 2)],
    "one row": [(1, 1, 3.0, 1)],
    "mostly copies": _random_rows(6, lambda rng: rng.randint(1, 5) * 1.0) * 70,
    "one digest": [(1, 1, k % 17 / 4, 1) for k in range(200)],
}


@pytest.mark.parametrize("case", CASES)
def test_holdout_selects_first_tenth_of_each_stratum(spark, many_tasks, case):
    flagged_df = split.stratified_holdout(create_df(spark, CASES[case], "ratings"))
    assert_rows(flagged_df, _reference_holdout(CASES[case], Fraction(1, 10), 1))


def test_holdout_with_custom_fraction_seed_and_partitioning(spark):
    rows = CASES["stars"]
    flagged_df = split.stratified_holdout(
        create_df(spark, rows[::-1], "ratings").repartition(3), 0.35, 42
    )
    assert_rows(flagged_df, _reference_holdout(rows, Fraction(35, 100), 42))


def test_hash_prefix_collisions_are_ordered_by_full_digest(spark, monkeypatch):
    # A one-digit prefix forces the collisions that seven digits would produce on billions of rows.
    monkeypatch.setattr(split, "_DRAW_DIGITS", 1)
    flagged_df = split.stratified_holdout(create_df(spark, CASES["stars"], "ratings"))
    assert_rows(flagged_df, _reference_holdout(CASES["stars"], Fraction(1, 10), 1))


def test_cold_start_holdout_rows_move_to_train(spark):
    rows = [(k % 150, k % 170, k % 9 / 2, k) for k in range(260)]
    flagged = _reference_holdout(rows, Fraction(1, 10), 1)
    train_users, train_items = (
        {row[k] for row in flagged if not row[5]} for k in (0, 1)
    )
    holdout = [row[:4] for row in flagged if row[5]]
    validation = [
        row for row in holdout if row[0] in train_users and row[1] in train_items
    ]
    assert 0 < len(validation) < len(holdout)

    result = split.split_ratings(create_df(spark, rows, "ratings"))
    assert_rows(result.validation.drop("is_holdout"), validation)
    assert_rows(result.train.drop("is_holdout"), set(rows) - set(validation))
    assert_rows(result.holdout.drop("is_holdout"), holdout)
    assert_rows(result.undrawn.drop("is_holdout"), set(rows) - set(holdout))


def test_check_coverage_raises_on_unseen_item(spark):
    train_df, validation_df = (
        create_df(spark, [(1, item, 3.0, 0)], "ratings") for item in (1, 2)
    )
    with pytest.raises(ValueError, match="item_id"):
        split.Split(train_df, validation_df).check_coverage()


def test_holdout_rejects_fraction_of_one(spark):
    with pytest.raises(ValueError, match="share"):
        split.stratified_holdout(create_df(spark, [], "ratings"), share=1.0)


def test_split_resumes_after_crash_between_table_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "/validation"), pytest.raises(SimulatedCrash):
        splits.train_validation_split(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    resumed_df = splits.train_validation_split(spark, odd_dir, str(tmp_path))
    assert_rows(resumed_df, splits.train_validation_split(spark, odd_dir))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_stable_holdout_is_independent_of_other_rows_and_rating(spark):
    rows = odd_data.ratings()
    modified_rows = [(user, item, 1.0, ts) for user, item, _, ts in rows[::3]]
    full_result, subset_result = (
        set(
            to_sorted_rows(
                split.stable_holdout(create_df(spark, data, "ratings")).drop("rating")
            )
        )
        for data in (rows, modified_rows)
    )
    assert subset_result < full_result


def test_stable_holdout_samples_a_tenth_of_each_large_group(spark, larger_dir):
    rows = (
        splits.stable_holdout_split(spark, larger_dir).distinct().toArrow().to_pylist()
    )
    group_sizes, holdout_counts = Counter(), Counter()
    for row in rows:
        groups = [(name, row[name]) for name in ("user_id", "item_id", "rating")]
        for group in ["all", ("year", row["ts"] // 31_557_600), *groups]:
            group_sizes[group] += 1
            holdout_counts[group] += row["is_holdout"]
    large_groups = {group: n for group, n in group_sizes.items() if n >= 1000}
    assert len(large_groups) > 20
    assert all(
        abs(holdout_counts[group] - n / 10) <= 1.8 * math.sqrt(n)
        for group, n in large_groups.items()
    )
