"""Tests for dense core (k-core) filtering, which iteratively prunes low-degree users and items."""

import random
from collections import Counter

import pytest

from starmill.operators import core
from starmill.plans import splits
from starmill.sources.tables import read_usable_ratings
from tests.support import assert_rows, create_df, measuring, to_sorted_rows


def reference_dense_core(rows, min_items, min_users):
    while True:
        pairs = {row[:2] for row in rows}
        n_items, n_users = (
            Counter(pair[key_index] for pair in pairs) for key_index in (0, 1)
        )
        active_user_rows = (row for row in rows if n_items[row[0]] >= min_items)
        filtered_rows = [
            row for row in active_user_rows if n_users[row[1]] >= min_users
        ]
        if len(filtered_rows) == len(rows):
            return [(*row, n_items[row[0]], n_users[row[1]]) for row in rows]
        rows = filtered_rows


def test_dense_core_matches_reference_on_sample_ratings(spark, sample_dir):
    expected = reference_dense_core(
        to_sorted_rows(read_usable_ratings(spark, sample_dir)), 5, 5
    )
    assert expected
    assert_rows(splits.dense_core_ratings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("min_items", "min_users"), [(4, 2), (9, 30)], ids=["some", "empty"]
)
def test_duplicate_pairs_count_once_with_multiple_partitions(
    spark, no_broadcasts, monkeypatch, min_items, min_users
):
    monkeypatch.setattr(core, "_PAIRS_PER_PIECE", 200)
    rng = random.Random(1)
    rows = [
        (rng.randrange(60), rng.choice([0, *range(40)]), 3.0, ts) for ts in range(260)
    ]
    rows += [(user, 0, 4.0, 0) for user in range(200)] + [(500, 500, 1.0, 0)] * 20
    actual = core.dense_core(create_df(spark, rows, "ratings"), min_items, min_users)
    assert_rows(actual, reference_dense_core(rows, min_items, min_users))


def test_long_chain_is_pruned_in_few_iterations(spark, tmp_path):
    core_rows = [(user, item, 3.0, 0) for user in (-1, 0) for item in (-2, -1)]
    chain_rows = [
        (item + offset, item, 3.0, 0) for item in range(2000) for offset in (0, 1)
    ]
    with measuring(spark, tmp_path / "log") as metrics:
        actual = core.dense_core(
            create_df(spark, core_rows + chain_rows, "ratings"), 2, 2
        ).toArrow()
    assert_rows(actual, [(*row, 2, 2) for row in core_rows])
    assert metrics["jobs"] < 40
