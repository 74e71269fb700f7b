"""Tests that bucketing a split avoids shuffling by user without changing the fitted models."""

import random

import pytest
from pyspark.sql import functions as F

from starmill.models.effects import ALL_EFFECTS, ITEM_KEYS, fit_effects
from starmill.models.tuning import sweep_shared_penalty
from starmill.operators import user_buckets
from starmill.plans import evaluation, evaluation_sql, splits
from starmill.session import SORTED_BUCKETS
from starmill.sources.tables import RATING_COLUMNS
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    final_plan,
    create_df,
    measuring,
    settings,
    stopping_at,
)


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, tmp_path_factory):
    """Return the directory of a bucketed split whose write was resumed after a simulated crash."""
    output_dir = str(tmp_path_factory.mktemp("buckets") / "it's out")
    with stopping_at(pytest.MonkeyPatch, "out/validation"), pytest.raises(
        SimulatedCrash
    ):
        splits.bucketed_split(spark, odd_dir, output_dir, n_buckets=5)
    mtimes_before = get_file_mtimes(output_dir)
    splits.bucketed_split(spark, odd_dir, output_dir, n_buckets=5)
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()
    return output_dir


def test_refit_sweep_and_scoring_do_not_shuffle_by_user_or_item(
    spark, odd_dir, split_dir, no_broadcasts, tmp_path
):
    split = splits.read_split(spark, odd_dir, split_dir, in_buckets=True)
    item_model = fit_effects(split.train, ITEM_KEYS)
    with measuring(spark, tmp_path / "refit") as metrics:
        model = fit_effects(split.train, penalty=3.0, reuse=item_model)
        assert model.predict(split.validation).toArrow().num_rows
    assert metrics["shuffled"] == 0
    with measuring(spark, tmp_path / "rest"):
        fit_effects(split.train, ALL_EFFECTS, reuse=item_model).predict(
            split.validation
        ).toArrow()
        sweep_shared_penalty(
            item_model, split.train, split.validation, [0, 3]
        ).toArrow()
    event_log = (tmp_path / "rest" / "events").read_text()
    assert "Bucketed: true" in event_log and "hashpartitioning(genres" in event_log
    assert (
        "hashpartitioning(user_id" not in event_log
        and "hashpartitioning(item_id" not in event_log
    )
    assert not spark.catalog.listTables()


def test_scoring_joins_sorted_buckets_without_extra_sort(
    spark, odd_dir, split_dir, no_broadcasts
):
    split = splits.read_split(spark, odd_dir, split_dir, in_buckets=True)
    model = fit_effects(split.train, penalty=3.0)
    presorted_df = model.predict(split.train)
    plan = final_plan(presorted_df)
    assert "SortMergeJoin" in plan and "Sort [" not in plan
    with settings(spark, {SORTED_BUCKETS: "false"}):
        resorted_df = model.predict(split.train)
        assert "Sort [" in final_plan(resorted_df)
    assert_rows(presorted_df.collect(), resorted_df.collect())


def test_bucketing_does_not_change_leaderboard(spark, odd_dir, split_dir):
    leaderboard_df = evaluation.model_leaderboard(spark, odd_dir, split_dir=split_dir)
    assert_matches_sql(leaderboard_df, odd_dir, evaluation_sql.MODEL_LEADERBOARD)


def test_bucketed_split_is_readable_as_regular_split(spark, odd_dir, split_dir):
    split = splits.read_split(spark, odd_dir, split_dir)
    assert split.train.columns == [*RATING_COLUMNS, "is_holdout", "genres"]
    chart_ratings_df = splits.read_chart_ratings(spark, odd_dir, split_dir)
    assert_rows(chart_ratings_df, split.train.select(*RATING_COLUMNS))


def test_hot_user_is_spread_across_buckets_and_summed_correctly(
    spark, no_broadcasts, tmp_path
):
    rng = random.Random(1)
    rows = [
        (7 if key % 2 else key % 1000, key, rng.randint(1, 5), 0) for key in range(6000)
    ]
    ratings_df = create_df(spark, rows, "ratings")
    user_buckets.UserLayout.measure(ratings_df, 8).write(ratings_df, f"{tmp_path}/rows")
    bucketed_df = user_buckets.read_ratings(spark, f"{tmp_path}/rows")
    bucket_sizes = (
        bucketed_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    bucket_sizes = bucket_sizes.toArrow()["count"].to_pylist()
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 0.25 * len(rows)

    expected_totals = {}
    for user_id, _, rating, _ in rows:
        expected_totals[user_id] = expected_totals.get(user_id, 0.0) + rating
    user_sums = user_buckets.sum_by_user(bucketed_df, {"total": F.col("rating")})
    assert_rows(user_sums.rows(), expected_totals.items())
    joined_df = user_sums.attach(bucketed_df).select("item_id", "total")
    assert_rows(
        joined_df,
        [(item_id, expected_totals[user_id]) for user_id, item_id, *_ in rows],
    )
