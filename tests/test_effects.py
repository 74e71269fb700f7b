"""Tests for fitting, scoring, saving and tuning the additive models."""

import pandas as pd
import pytest

from starmill.models import evaluation, tuning
from starmill.models.effects import ALL_EFFECTS, EFFECT_NAMES, ITEM_KEYS, fit_effects
from starmill.models.recommend import recommend
from starmill.models.store import load_model, model_versions, save_model
from starmill.sources.tables import read_catalogue, read_usable_ratings
from tests.support import (
    SimulatedCrash,
    assert_rows,
    final_plan,
    create_df,
    seconds,
    settings,
    stopping_at,
)

# Small enough to check by hand: the mean is 3.
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 1.0),
    (3, 10, 3.0),
]
VALIDATION = [(1, 30, 3.5), (2, 20, 2.5)]
WEDNESDAY_AFTERNOON = seconds("2024-01-10T15:00:00")


def _create_ratings_df(spark, rows):
    return create_df(spark, [(*row, WEDNESDAY_AFTERNOON) for row in rows], "ratings")


@pytest.mark.parametrize(
    ("penalty", "b_i", "b_u", "predictions"),
    [
        (0.0, [1, -1, -1], [1, 0, -1], [3, 2]),
        (3.0, [0.5, -0.4, -0.25], [0.38, -0.05, -0.42], [3.13, 2.55]),
    ],
)
def test_effects_match_hand_computed_values(spark, penalty, b_i, b_u, predictions):
    model = fit_effects(_create_ratings_df(spark, TRAIN), penalty=penalty)
    assert (model.mean, model.n) == (3.0, 6)
    assert_rows(
        model.effects["item_id"].select("item_id", "b_i"), zip([10, 20, 30], b_i)
    )
    assert_rows(model.effects["user_id"].select("user_id", "b_u"), zip([1, 2, 3], b_u))
    scored_df = model.predict(_create_ratings_df(spark, VALIDATION))
    assert_rows(scored_df.select("user_id", "prediction"), zip([1, 2], predictions))


def test_unseen_key_has_zero_effect_or_null_prediction_when_strict(spark):
    model = fit_effects(_create_ratings_df(spark, TRAIN))
    cold_start_df = _create_ratings_df(spark, [(9, 10, 4.0), (3, 99, 2.0)])
    assert_rows(
        model.predict(cold_start_df).select("user_id", "prediction"),
        [(9, 4.0), (3, 2.0)],
    )
    assert_rows(
        model.predict(cold_start_df, strict=True).select("prediction"), [(None,)] * 2
    )


@pytest.mark.parametrize(
    "keys",
    [("user_id", "week", "genres"), ("genres", "week", "item_id"), ("week", "genres")],
)
def test_effects_can_be_fitted_in_any_order(spark, odd_dir, keys):
    ratings = read_usable_ratings(spark, odd_dir)
    catalogue = read_catalogue(spark, odd_dir)
    model = fit_effects(ratings, keys, penalty=2.0, catalogue=catalogue)

    pdf = ratings.toPandas().merge(catalogue.toPandas(), how="left", on="item_id")
    pdf["week"] = pdf.ts // 86_400 // 7 * 7 + 3
    residual = pdf.rating - pdf.rating.mean()
    for key in keys:
        groups = residual.groupby(pdf[key], dropna=False)
        effect = groups.transform("sum") / (groups.transform("size") + 2.0)
        residual = residual - effect
        expected = {
            None if pd.isna(value) else value: b for value, b in zip(pdf[key], effect)
        }
        assert_rows(model.effects[key].select(key, EFFECT_NAMES[key]), expected.items())


def test_rejects_invalid_arguments(spark):
    train = _create_ratings_df(spark, TRAIN)
    for keys in ([], ["title"], ["item_id", "item_id"]):
        with pytest.raises(ValueError, match="keys"):
            fit_effects(train, keys)
    with pytest.raises(ValueError, match="penalty"):
        fit_effects(train, penalty=-1)
    with pytest.raises(ValueError, match="first effects"):
        fit_effects(train, ["user_id"]).limited_to(ITEM_KEYS)


def test_unseen_week_is_counted_and_makes_error_null(spark):
    catalogue = create_df(spark, [(10, "A", "Drama")], "movies")
    model = fit_effects(
        _create_ratings_df(spark, TRAIN), ALL_EFFECTS, catalogue=catalogue
    )
    errors = evaluation.errors_by_week_rule(
        model, _create_ratings_df(spark, VALIDATION), catalogue
    )
    assert_rows(errors, [("day", 2, 0, 0.5, 0.5), ("instant", 2, 2, None, None)])
    scored_df = model.predict(
        _create_ratings_df(spark, VALIDATION), catalogue, week_rule="day", strict=True
    )
    assert_rows(scored_df.select("prediction"), [(3.0,), (2.0,)])
    with pytest.raises(ValueError, match="week rule"):
        model.predict(
            _create_ratings_df(spark, VALIDATION), catalogue, week_rule="daily"
        )


def test_saved_model_round_trips_and_survives_failed_save(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    train = _create_ratings_df(spark, TRAIN)
    catalogue = create_df(spark, [(10, "A", "Drama")], "movies")
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    model_v1 = fit_effects(train, ALL_EFFECTS, 1.0, catalogue)
    model_v2 = fit_effects(train, ITEM_KEYS, 7.0)
    save_model(spark, model_v1, path)
    with stopping_at(monkeypatch, "v000002"), pytest.raises(SimulatedCrash):
        save_model(spark, model_v2, path)
    assert_rows(
        load_model(spark, path).predict(train, catalogue),
        model_v1.predict(train, catalogue),
    )

    save_model(spark, model_v2, path)
    assert model_versions(spark, path) == [1, 2]
    assert (load_model(spark, path).penalty, load_model(spark, path, 1).penalty) == (
        7.0,
        1.0,
    )


def test_sweep_matches_separate_fits_with_unseen_keys(spark):
    train = _create_ratings_df(spark, TRAIN)
    validation = _create_ratings_df(spark, [*VALIDATION, (9, 10, 4.0), (3, 99, 2.5)])
    model = fit_effects(train, ITEM_KEYS)
    penalties = [3.0, 0.0]
    expected = [
        (
            penalty,
            evaluation.model_error(fit_effects(train, penalty=penalty), validation)
            .first()
            .rmse,
        )
        for penalty in penalties
    ]
    shared_sweep = tuning.sweep_shared_penalty(model, train, validation, penalties)
    assert_rows(shared_sweep.drop("is_best"), expected)
    pair_sweep = tuning.sweep_penalty_pairs(model, train, validation, penalties)
    assert_rows(
        pair_sweep.where("lam_item = lam_user").select("lam_item", "rmse"), expected
    )


def test_sweep_breaks_ties_by_smallest_penalty(spark):
    constant_df = _create_ratings_df(
        spark, [(user, item, 3.7) for user, item, _ in TRAIN * 7]
    )
    sweep = tuning.sweep_shared_penalty(
        fit_effects(constant_df, ITEM_KEYS), constant_df, constant_df, [2, 0.5, 1]
    )
    assert_rows(sweep.where("is_best").select("lam"), [(0.5,)])


def test_larger_penalty_grid_adds_no_shuffles(spark):
    train = _create_ratings_df(spark, TRAIN)
    model = fit_effects(train, ITEM_KEYS)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        small_grid_plan, large_grid_plan = (
            final_plan(tuning.sweep_shared_penalty(model, train, train, grid))
            for grid in ([1.0], tuning.PENALTIES)
        )
    assert len(tuning.PENALTIES) == 41
    assert small_grid_plan.count("Exchange") == large_grid_plan.count("Exchange")


@pytest.mark.parametrize("k", [2, 10])
def test_recommends_top_k_unrated_items(spark, no_broadcasts, k):
    def get_rating(item):
        return 5 - item / 50

    items_by_user = {
        1: range(120),
        2: range(119),
        3: [item for item in range(110) if item not in (3, 50, 51)],
        4: range(0, 120, 2),
        5: [119],
    }
    rows = [(1, item, get_rating(item)) for item in range(120)] * 30
    rows += [
        (user, item, get_rating(item))
        for user, items in items_by_user.items()
        for item in items
    ]
    ratings = _create_ratings_df(spark, rows)
    model = fit_effects(ratings)
    candidates = create_df(
        spark, [(item,) for item in range(200) if item != 1], "item_id bigint"
    )
    expected = [
        (user, rank, item, get_rating(item))
        for user, items in items_by_user.items()
        for rank, item in enumerate(sorted(set(range(120)) - {1, *items})[:k], 1)
    ]
    assert_rows(recommend(model, ratings, candidates, k), expected)
