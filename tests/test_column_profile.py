"""Tests that an incremental column profile matches a full recompute, regardless of batching."""

import math
import random
from bisect import bisect_left, bisect_right
from fractions import Fraction

import pytest

from starmill.operators.column_summary import ColumnSummary
from starmill.plans import feed
from starmill.sources.tables import RATING_COLUMNS
from starmill.streaming.incremental import RatingProfile
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    create_df,
    measuring,
    to_sorted_rows,
    run_sql,
    stopping_at,
)


def _correlation(a, b):
    def comoment(p, q):
        return len(p) * sum(u * v for u, v in zip(p, q)) - sum(p) * sum(q)

    variance_product = comoment(a, a) * comoment(b, b)
    return (
        float(comoment(a, b)) / math.sqrt(variance_product)
        if variance_product
        else None
    )


def _assert_profile(profile, rows, n_new):
    columns = dict(zip(RATING_COLUMNS, zip(*rows)))
    int_columns = columns | {
        "rating": [int(Fraction(rating) * 2**60) for rating in columns["rating"]]
    }
    stats_by_column = {row.column_name: row for row in profile.collect()}
    assert set(stats_by_column) == set(columns)
    for name, row in stats_by_column.items():
        values, n = sorted(columns[name]), len(rows)
        assert (row.n, row.n_new) == (n, n_new)
        assert (row.min_value, row.max_value) == (float(values[0]), float(values[-1]))
        assert row.mean_value == pytest.approx(sum(values) / n, rel=1e-12)
        for other in columns:
            expected = _correlation(int_columns[name], int_columns[other])
            assert row[f"corr_{other}"] == pytest.approx(expected, abs=1e-10)
        float_values = list(map(float, values))
        for p, quartile in zip((0.25, 0.5, 0.75), (row.q1, row["median"], row.q3)):
            lower_rank = bisect_left(float_values, quartile)
            upper_rank = bisect_right(float_values, quartile)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (p + 0.001) * n + 1 and upper_rank >= (p - 0.001) * n - 1
            )


def test_merge_column_profile_beyond_sketch_capacity(spark, larger_dir):
    valid_filter = "WHERE ts IS NOT NULL AND isfinite(rating)"
    columns = ", ".join(RATING_COLUMNS)
    history = to_sorted_rows(
        run_sql(larger_dir, f"SELECT {columns} FROM ratings {valid_filter}")
    )
    events_query = (
        f"SELECT {columns} FROM (SELECT DISTINCT * FROM rating_feed) {valid_filter}"
    )
    new_rows = to_sorted_rows(run_sql(larger_dir, events_query))
    _assert_profile(
        feed.merge_column_profile(spark, larger_dir), history + new_rows, len(new_rows)
    )


def test_profile_handles_large_ids_overlapping_batches_and_crash(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def make_rating(user_offset):
        user = user_offset + rng.randrange(500)
        return (
            2**62 + user,
            -(2**63) + user + rng.randrange(300),
            rng.randint(1, 10) / 2,
            77,
        )

    history = [make_rating(0) for _ in range(20_000)]
    events = [
        (event_id, *make_rating(5 * event_id), event_id) for event_id in range(300)
    ]
    invalid_events = [(900, 1, 1, math.nan, 5, 0), (901, 1, 1, 3.0, None, 0)]
    profile = RatingProfile(spark, f"{tmp_path}/profile")
    profile.start(create_df(spark, history, "ratings"))

    late_batch = create_df(spark, events[100:] * 2, "rating_feed")
    with stopping_at(monkeypatch, "summaries"), pytest.raises(SimulatedCrash):
        profile.merge("late", late_batch)
    profile.merge("nothing", create_df(spark, invalid_events, "rating_feed"))
    with measuring(spark, tmp_path / "log") as metrics:
        profile.merge("early", create_df(spark, events[:150], "rating_feed"))
    assert metrics["read"] < 1000

    mtimes_before_replay = get_file_mtimes(tmp_path / "profile")
    profile.merge("late", late_batch)
    assert get_file_mtimes(tmp_path / "profile") == mtimes_before_replay
    _assert_profile(profile.read(), history + [event[1:5] for event in events], 300)


def test_merged_summaries_can_be_merged_again(spark):
    summary = ColumnSummary(["x", "y"])
    batches = [[(1, 1.0)], [(2, 3.0)], [(3, 2.0)]]
    first, second, third = (
        summary.of(create_df(spark, batch, "x bigint, y double")) for batch in batches
    )
    merged = summary.merge(summary.merge(first.union(third)).union(second))
    row = summary.profile(merged).first()
    assert tuple(row) == pytest.approx(("x", 3, 1, 1, 2, 2, 3, 3, 1, 0.5))
