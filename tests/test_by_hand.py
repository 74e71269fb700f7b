"""Tests on tiny tables, checked against hand-computed values or plain Python implementations."""

import hashlib
import math
from statistics import fmean

import pytest

from starmill.analyses import means
from starmill.models import evaluation, tuning
from starmill.models.effects import ALL_EFFECTS, ITEM_KEYS, fit_effects
from starmill.models.recommend import compare_recommenders
from starmill.operators.split import Split
from starmill.plans import effects, explore, feed, splits
from starmill.plans import tuning as tuning_jobs
from starmill.plans.evaluation import yearly_backtest_rmse
from tests import odd_data
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    create_df,
    seconds,
    settings,
    write_tables,
)

SUNDAY = seconds("2000-12-31")
NEXT_SUNDAY = seconds("2001-01-07")
# The global mean is 3. Item effects are +1 (item 1) and -2 (item 2); user effects are then +0.5
# (user 1) and -1 (user 2). The residuals are 0.5, 0 and -0.5, so genre effects are +0.25 (Drama)
# and -0.5 (Comedy), and week effects are +0.25 and -0.125.
TRAIN = [(1, 1, 5.0, SUNDAY), (2, 1, 3.0, NEXT_SUNDAY), (1, 2, 1.0, NEXT_SUNDAY)]
VALIDATION = [(2, 2, 1.5, SUNDAY)]
MOVIES = [(1, "Up", "Drama"), (2, "Down", "Comedy")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    events = [(7, 1, 1, 2.0, SUNDAY, 10)] * 2 + [
        (8, 1, 2, 4.0, SUNDAY, 20),
        (9, 3, 3, None, 0, 30),
    ]
    tables_dir = tmp_path_factory.mktemp("by-hand")
    return write_tables(tables_dir, ratings=TRAIN, movies=MOVIES, rating_feed=events)


def test_leaderboard_and_residual_analyses(spark):
    train = create_df(spark, TRAIN, "ratings")
    validation = create_df(spark, VALIDATION, "ratings")
    catalogue = create_df(spark, MOVIES, "movies")
    model = fit_effects(train, ALL_EFFECTS, catalogue=catalogue)
    sweep = tuning.sweep_shared_penalty(model, train, validation, [0, 1, 9])
    # The predictions are 3, 1, 0, -0.5 and -0.25, then 3 - 1 - 1/3 with penalty 1.
    errors = [1.5, 0.5, 1.5, 2.0, 1.75, 1 / 6]
    rmse_drops = [None, 1.0, -1.0, -0.5, 0.25, 1.75 - 1 / 6]
    leaderboard = evaluation.leaderboard(model, validation, sweep, catalogue).drop(
        "method"
    )
    assert_rows(
        leaderboard,
        zip(range(1, 7), errors, rmse_drops, [1.5 - error for error in errors]),
    )
    largest_residuals = evaluation.get_largest_residuals(model, validation, catalogue)
    assert_rows(largest_residuals, [(1, *VALIDATION[0], "Down", 0.5)])
    assert_rows(
        evaluation.errors_by_item_support(model, validation), [(1, 1, 0.5, 1.0)]
    )


def _reference_prediction(rows, penalty, user, item):
    mu = fmean(row[2] for row in rows)

    def regularized_mean(residuals):
        return sum(residuals) / (len(residuals) + penalty) if residuals else 0

    def b_i(item_id):
        return regularized_mean([row[2] - mu for row in rows if row[1] == item_id])

    return (
        mu
        + b_i(item)
        + regularized_mean(
            [row[2] - mu - b_i(row[1]) for row in rows if row[0] == user]
        )
    )


def test_cross_validation_uses_out_of_fold_predictions(spark):
    rows = odd_data.ratings()[:60]

    def get_fold(row):
        return (
            int(
                hashlib.md5(f"1:{row[0]}:{row[1]}:{row[3]}".encode()).hexdigest()[-8:],
                16,
            )
            % 3
        )

    def get_residual(row, penalty):
        train_rows = [other for other in rows if get_fold(other) != get_fold(row)]
        return row[2] - _reference_prediction(train_rows, penalty, *row[:2])

    expected = [
        (lam, math.sqrt(fmean(get_residual(row, lam) ** 2 for row in rows)))
        for lam in (0.0, 2.0)
    ]
    cv_results = tuning.cross_validate_penalty(
        create_df(spark, rows, "ratings"), 3, [0, 2]
    )
    assert_rows(cv_results.drop("is_best"), expected)


def test_yearly_backtest_rmse(spark, data_dir):
    # Trained on the single rating from 2000, the model always predicts 5, giving errors of 2 and 4.
    assert_rows(yearly_backtest_rmse(spark, data_dir), [(2001, 1, 2, 2, math.sqrt(10))])


def test_item_rankings_and_shrinkage(spark, data_dir):
    best_worst = effects.best_worst_items_regularized(spark, data_dir, k=1)
    assert_rows(
        best_worst.select("side", "title", "b_i"),
        [("best", "Up", 0.4), ("worst", "Down", -0.5)],
    )
    shrinkage = effects.shrinkage_comparison(spark, data_dir)
    assert_rows(
        shrinkage.select("n", "original", "regularized"),
        [(2, 1.0, 0.4), (1, -2.0, -0.5)],
    )
    expected_levels = [("Down", 1, 1.0, 1.0, 1, 1), ("Up", 2, 4.0, 4.0, 2, 2)]
    assert_rows(explore.title_levels_by_median(spark, data_dir), expected_levels)


def test_genre_error_bars(spark):
    genre_means = means.genre_means(
        create_df(spark, TRAIN, "ratings"), create_df(spark, MOVIES, "movies")
    )
    assert_rows(
        means.compute_genre_error_bars(genre_means, 2),
        [("Drama", 2, 4.0, 1.0, 2.0, 6.0, 1)],
    )


def test_counts_data_quality_issues_and_nulls(spark, tmp_path):
    ratings = [
        *[(1, 1, 4.0, 10)] * 2,
        (1, 1, 3.7, 20),
        *[(2, 2, None, None)] * 2,
        (2, 3, math.nan, None),
        (3, 9, 0.0, 30),
    ]
    movies = [(1, "Up", None), (2, None, "Drama"), (3, "", ""), (4, None, None)]
    tables_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    expected_counts = {
        "total": 7,
        "null_rating": 2,
        "null_ts": 3,
        "off_scale": 3,
        "unlisted_item": 1,
        "null_title": 3,
        "repeated_row": 2,
        "repeated_pair": 3,
    }
    assert_rows(
        explore.ratings_quality_report(spark, tables_dir), expected_counts.items()
    )

    rating_columns = [("user_id", "bigint", 0), ("item_id", "bigint", 0)]
    rating_columns += [("rating", "double", 2), ("ts", "bigint", 3)]
    tables = {
        ("ratings", 7): rating_columns,
        ("movies", 4): [
            ("item_id", "bigint", 0),
            ("title", "string", 2),
            ("genres", "string", 2),
        ],
        ("enriched", 7): [
            *rating_columns,
            ("title", "string", 3),
            ("genres", "string", 4),
        ],
    }
    expected = [
        (table, name, column_no, data_type, n_rows, n_null)
        for (table, n_rows), columns in tables.items()
        for column_no, (name, data_type, n_null) in enumerate(columns, 1)
    ]
    assert_rows(explore.table_profile(spark, tables_dir), expected)


def test_bootstrap_samples_duplicates_independently_regardless_of_partitioning(spark):
    model = fit_effects(create_df(spark, TRAIN, "ratings"), ITEM_KEYS)
    # The item effect changes the squared errors from 4 and 0 to 1 and 1. If the first row makes up
    # a fraction p of the sample, the RMSE drop is 2 sqrt(p) - 1. With 400 rows, the 95% interval
    # for p is 0.5 +/- 0.049.
    ratings = create_df(spark, TRAIN[:2] * 200, "ratings")
    rmse_drops = evaluation.bootstrap_drops(model, ratings.coalesce(1)).collect()
    expected = [2 * math.sqrt(fraction) - 1 for fraction in (0.5, 0.451, 0.549)]
    assert [list(row) for row in rmse_drops] == [
        pytest.approx([2, 400, *expected], abs=0.02)
    ]
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(
            evaluation.bootstrap_drops(model, ratings.repartition(5)),
            map(tuple, rmse_drops),
        )


def test_feed_merges_item_stats_and_upserts_latest_ratings(spark, data_dir):
    expected_stats = [(1, 3, 1, 10.0, 1 / 6), (2, 2, 1, 5.0, -0.2)]
    assert_rows(feed.merge_item_stats(spark, data_dir), expected_stats)
    expected_latest = [(1, 1, 2.0, SUNDAY, 7), (*TRAIN[1], None), (*TRAIN[2], None)]
    assert_rows(feed.upsert_latest_ratings(spark, data_dir), expected_latest)


def test_scores_feed_with_four_effects(spark, data_dir):
    expected = [
        (7, 1, 1, 1.0, 0.5, 0.25, 0.25, 5.0, 5.0),
        (8, 1, 2, -2.0, 0.5, -0.5, 0.25, 1.25, 1.25),
        (9, 3, 3, None, None, None, None, None, 3.0),
    ]
    assert_rows(effects.score_feed_with_four_effects(spark, data_dir), expected)


def test_describe_splits_counts_nulls_and_distinct_values(spark):
    unmatched_row = (2, 9, 3.0, SUNDAY)
    split = Split(
        create_df(spark, [*TRAIN, unmatched_row], "ratings"),
        create_df(spark, VALIDATION, "ratings"),
    )
    overview = splits.describe_splits(split, create_df(spark, MOVIES, "movies"))
    null_and_distinct_counts = {
        "user_id": (0, 2),
        "item_id": (0, 3),
        "rating": (0, 3),
        "ts": (0, 2),
        "title": (1, 2),
        "genres": (1, 2),
    }
    expected = [
        ("train", name, 4, *counts) for name, counts in null_and_distinct_counts.items()
    ]
    expected += [("validation", name, 1, 0, 1) for name in null_and_distinct_counts]
    assert_rows(overview.drop("column_no", "data_type"), expected)


def test_compare_recommenders_computes_ranking_metrics(spark):
    train = [
        (1, 1, 3),
        (2, 2, 1),
        (3, 2, 1),
        (3, 2, 1),
        (2, 3, 5),
        (3, 3, 4),
        (3, 4, 5),
    ]
    # Item 3 is relevant to user 1; item 1 is excluded because they rated it in the training set.
    validation = [(1, 3, 4.0), (1, 3, 5.0), (1, 1, 5.0), (2, 4, 3.5)]
    split_dfs = (
        create_df(spark, [(*row, 0) for row in rows], "ratings")
        for rows in (train, validation)
    )
    rank_2_gain = 1 / math.log2(3)
    gains = {"popular": rank_2_gain, "plain": rank_2_gain, "regularized": 1.0}
    expected = [(method, 1, 0.5, 1.0, gain, 2) for method, gain in gains.items()]
    assert_rows(compare_recommenders(Split(*split_dfs), k=2), expected)


def test_tuning_jobs_use_custom_penalty_grid(spark, odd_dir):
    sweep = tuning_jobs.item_lambda_sweep(spark, odd_dir, penalties=[40, 20])
    assert_rows(sweep.select("lam"), [(20.0,), (40.0,)])
    best_pair = tuning_jobs.separate_lambda_search(spark, odd_dir, penalties=[20])
    assert_rows(best_pair.select("lam_item", "lam_user"), [(20.0, 20.0)])
