"""Models with no SQL equivalent, checked against exact solutions or by holdout accuracy."""

import math

import numpy as np
import pytest

from starmill.models.factors import fit_factors
from starmill.models.joint import ConvergenceError, fit_jointly
from starmill.models.matrix import RatingMatrix
from starmill.models.one_star import fit_event_model
from starmill.plans import effects, evaluation, probability
from starmill.plans.common_sql import SPLIT, VALID_RATINGS, item_user_model
from starmill.sources.tables import read_usable_ratings
from starmill.storage import scratch
from tests.support import (
    assert_rows,
    create_df,
    largest_partition_share,
    to_sorted_rows,
    run_sql,
)


def _solve_ridge(rows, penalty=3.0):
    """Return joint effects from a dense ridge solve as (kind, id, n, effect, adjusted mean)."""
    keys = sorted(
        {("item", row[1]) for row in rows} | {("user", row[0]) for row in rows}
    )
    column_index = {key: k for k, key in enumerate(keys)}
    design = np.zeros((len(rows), len(keys)))
    for k, row in enumerate(rows):
        design[k, [column_index["user", row[0]], column_index["item", row[1]]]] = 1
    ratings = np.array([row[2] for row in rows])
    gram = design.T @ design + penalty * np.eye(len(keys))
    solution = np.linalg.solve(gram, design.T @ (ratings - ratings.mean()))
    return [
        (*key, n, b, ratings.mean() + b)
        for key, n, b in zip(keys, design.sum(0), solution)
    ]


def test_joint_effects_match_ridge_solution_within_tolerance(spark, odd_dir):
    expected = _solve_ridge(
        to_sorted_rows(run_sql(odd_dir, f"WITH {VALID_RATINGS} SELECT * FROM used"))
    )
    result = to_sorted_rows(effects.converged_item_user_effects(spark, odd_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert [row[4] for row in result] == pytest.approx(
        [row[4] for row in expected], rel=1e-3
    )


# Users and films form a path graph, so updates propagate slowly from one end to the other.
CHAIN_RATINGS = [
    (k, k + step, 1.0 + k / 4 + step, 0) for k in range(5) for step in (0, 1)
] * 60


def test_joint_effects_converge_on_chain_without_broadcasts(spark, no_broadcasts):
    model = fit_jointly(create_df(spark, CHAIN_RATINGS, "ratings"), tolerance=1e-8)
    assert_rows(
        model.item_and_user_rows(),
        [row[:4] for row in _solve_ridge(CHAIN_RATINGS)],
        1e-7,
    )


def test_non_convergence_raises_without_leaking_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(ConvergenceError):
        fit_jointly(create_df(spark, CHAIN_RATINGS, "ratings"), max_iterations=1)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_rating_matrix_spreads_hot_user_across_partitions(spark):
    df = spark.range(0, 20_000, 1, 32).selectExpr(
        "id % 2 * id AS user_id", "id AS item_id"
    )
    with RatingMatrix(df) as matrix:
        assert largest_partition_share(matrix.by("user_id")) < 0.3


def _query_validation_rows(data_dir, penalty):
    statement = f"""
        WITH {SPLIT}, {item_user_model("train", penalty)}
        SELECT user_id, item_id, rating, ts, mu, b_i, b_u,
               (SELECT avg((rating = 1)::DOUBLE) FROM train) AS one_star_share
        FROM validation JOIN items USING (item_id) JOIN users USING (user_id), overall"""
    return run_sql(data_dir, statement).to_pandas()


def _assert_one_value_per_validation_row(result, validation, keys):
    assert_rows(
        *(table.iloc[:, :4].itertuples(index=False) for table in (result, validation))
    )
    assert np.isfinite(result.iloc[:, 4]).all()
    assert result.groupby(keys)[result.columns[4]].nunique().max() == 1


def _rmse(errors):
    return np.sqrt(np.mean(errors**2))


def test_latent_factors_outperform_regularized_effects(spark, larger_dir):
    result = evaluation.latent_factor_predictions(spark, larger_dir).toPandas()
    validation = _query_validation_rows(larger_dir, 3)
    _assert_one_value_per_validation_row(result, validation, ["user_id", "item_id"])
    baseline = _rmse(
        validation.rating - validation.mu - validation.b_i - validation.b_u
    )
    assert _rmse(result.rating - result.prediction) < 0.95 * baseline


def test_item_factors_match_per_item_ridge_solution(spark, odd_dir, no_broadcasts):
    ratings = read_usable_ratings(spark, odd_dir)
    model = fit_factors(
        ratings, rank=2, factor_penalty=4.0, effect_penalty=1.0, iterations=1
    )
    expected = []
    for item, rows in (
        ratings.toPandas().merge(model.users.toPandas()).groupby("item_id")
    ):
        design = np.column_stack([np.ones(len(rows)), rows.f1, rows.f2])
        rhs = design.T @ (rows.rating - model.mean - rows.effect)
        expected.append(
            (item, *np.linalg.solve(design.T @ design + np.diag([1, 4, 4]), rhs))
        )
    assert_rows(model.items, expected)
    cold_start_df = create_df(spark, [(-1, -1)], "user_id bigint, item_id bigint")
    assert_rows(model.predict(cold_start_df), [(-1, -1, model.mean)])


def _log_loss(ratings, probabilities):
    return -np.mean(np.log(np.where(ratings == 1, probabilities, 1 - probabilities)))


def test_one_star_probabilities_outperform_base_rate(spark, larger_dir):
    result = probability.one_star_probability(spark, larger_dir).toPandas()
    validation = _query_validation_rows(larger_dir, 3)
    _assert_one_value_per_validation_row(
        result, validation, ["user_id", "item_id", "ts"]
    )
    baseline = _log_loss(validation.rating, validation.one_star_share)
    assert _log_loss(result.rating, result.probability) < 0.93 * baseline


@pytest.mark.parametrize("event_rating", [1.0, 1.1], ids=["seen", "never seen"])
def test_probabilities_are_in_range_and_ignore_observed_rating(
    spark, odd_dir, event_rating
):
    model = fit_event_model(read_usable_ratings(spark, odd_dir), event_rating)
    rows = [(user, 2, rating, 10**9) for user in (1, -1) for rating in (1.0, 5.0, None)]
    scored = to_sorted_rows(
        model.predict(create_df(spark, rows, "ratings")).drop("rating").distinct()
    )
    assert len(scored) == 2 and all(0 < row[-1] < 1 for row in scored)


def test_bootstrap_intervals_match_delta_method(spark, sample_dir):
    validation = _query_validation_rows(sample_dir, 0)
    errors = np.cumsum(
        [validation.rating - validation.mu, -validation.b_i, -validation.b_u], axis=0
    )
    result = to_sorted_rows(evaluation.bootstrap_rmse_drops(spark, sample_dir))
    assert [row[:2] for row in result] == [(2, len(validation)), (3, len(validation))]
    for (_, n, drop, low, high), a, b in zip(result, errors, errors[1:]):
        se = np.std(a**2 / _rmse(a) - b**2 / _rmse(b), ddof=1) / (2 * np.sqrt(n))
        assert drop == pytest.approx(_rmse(a) - _rmse(b))
        assert (low, high) == pytest.approx(
            (drop - 1.96 * se, drop + 1.96 * se), abs=0.8 * se
        )


def test_factor_model_handles_extreme_outlier_rating(spark):
    ratings = create_df(spark, [*CHAIN_RATINGS, (1, 1, 1e18, 0)], "ratings")
    predictions = (
        fit_factors(ratings, iterations=1).predict(ratings).toPandas().prediction
    )
    assert np.isfinite(predictions).all()


@pytest.mark.parametrize("fit", [fit_jointly, fit_factors])
def test_iterative_fits_clean_up_intermediate_tables(
    spark, odd_dir, tmp_path, monkeypatch, fit
):
    table_counts = []

    def fake_shared_folder(_):
        table_counts.append(len(list(tmp_path.iterdir())))
        return str(tmp_path)

    monkeypatch.setattr(scratch, "shared_folder", fake_shared_folder)
    ratings = read_usable_ratings(spark, odd_dir)
    model = fit(ratings)
    assert len(table_counts) > 8 and max(table_counts) <= 3
    assert model.predict(ratings).dropna(subset="prediction").count() == ratings.count()


def test_rounded_one_star_features_approximate_exact_fit(spark, odd_dir):
    ratings = read_usable_ratings(spark, odd_dir)
    exact = fit_event_model(ratings, feature_limit=math.inf, feature_step=0)
    rounded = fit_event_model(ratings)
    assert exact.weights != rounded.weights == pytest.approx(exact.weights, abs=0.1)
