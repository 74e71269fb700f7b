"""Tests for model serving: scoring, model promotion and item-item recommendations."""

import pytest

from starmill.models import neighbours
from starmill.models.store import load_model, model_versions
from starmill.plans import effects, effects_sql
from starmill.plans.tuning import retrain_and_promote_model
from starmill.storage.scratch import materialize
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    create_df,
    stopping_at,
    write_tables,
)

RESIDUALS_SCHEMA = "user_id bigint, item_id bigint, residual double"


def test_saved_four_effect_model_scores_without_ratings_table(spark, odd_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    expected_df = effects.score_feed_with_four_effects(spark, odd_dir, model_dir)
    for name in ("movies", "rating_feed"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    scored_df = effects.score_with_saved_model(spark, str(tmp_path), model_dir)
    assert_rows(
        scored_df.select("event_id", "prediction"),
        expected_df.select("event_id", "fallback"),
    )


def test_promotion_requires_better_model_and_is_atomic(spark, tmp_path, monkeypatch):
    def retrain(last_rating):
        # The first nine events rate item 1 highly; the tenth is held out for evaluation.
        events = [
            (key, 50 + key, 1, 5.0 if key < 9 else last_rating, 0, key)
            for key in range(10)
        ]
        data_dir = write_tables(
            tmp_path / "data", ratings=[(1, 1, 2.0, 0)], rating_feed=events
        )
        trial_df = retrain_and_promote_model(
            spark, data_dir, f"{tmp_path}/out", penalties=[1, 2]
        )
        return trial_df.select("model", "lam", "n_train", "rmse", "is_live")

    live_dir = f"{tmp_path}/out/model"
    assert_rows(
        retrain(2.0),
        [("current", 3.0, 1, 0.0, True), ("candidate", 1.0, 10, 2.7, False)],
    )
    with stopping_at(monkeypatch, "out/model"), pytest.raises(SimulatedCrash):
        retrain(5.0)
    assert load_model(spark, live_dir).mean == 2.0
    assert_rows(
        retrain(5.0),
        [("current", 3.0, 1, 3.0, False), ("candidate", 1.0, 10, 0.3, True)],
    )
    assert (
        model_versions(spark, live_dir) == [1, 2]
        and load_model(spark, live_dir).n == 10
    )
    score_df = spark.read.parquet(f"{tmp_path}/out/trials/candidate/v000003/test_score")
    assert_rows(score_df.select("lam", "rmse"), [(1.0, 0.3)])


def test_item_similarity_is_independent_of_basket_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "_BASKET_FILMS", 3)
    result_df = effects.similar_items(spark, odd_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_dir, effects_sql.SIMILAR_ITEMS)


def test_item_similarity_matches_known_values_and_prunes_low_support_pairs(
    spark, monkeypatch
):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    # Items 1 to 3 have norms 3, 4 and 3. Item 4 shares only four users with any other item.
    by_item = {1: [2, 2, 1, 0, 0], 2: [2, 2, 2, 2, 0], 3: [-2, -2, -1, 0, 0]}
    by_item[4] = [1, 1, 1, 1, None, 1]
    rows = [
        (user, item, r)
        for item, residuals in by_item.items()
        for user, r in enumerate(residuals)
    ]
    similar_df = neighbours.similar_films(
        create_df(spark, rows, RESIDUALS_SCHEMA).dropna()
    )
    assert_rows(similar_df, [(1, 1, 2, 5, 10 / 12), (2, 1, 1, 5, 10 / 12)])
    assert_rows(
        materialized["film-pairs"].drop("dot"), [(1, 2, 5), (1, 3, 5), (2, 3, 5)]
    )


def test_top_k_recommendations_match_known_values(spark):
    residuals_df = create_df(
        spark,
        [(1, 10, 1.0), (1, 11, 2.0), (1, 12, -1.0), (2, 12, -1.0)],
        RESIDUALS_SCHEMA,
    )
    pairs = [(10, 11, 0.9), (10, 20, 0.4), (11, 20, 0.2), (12, 20, 0.3), (11, 21, 0.25)]
    pairs += [(10, 22, 0.5), (12, 22, 0.5), (10, 23, 0.1)]
    similar_df = create_df(
        spark, pairs, "item_id bigint, similar_id bigint, similarity double"
    )
    recommendations_df = neighbours.recommend_from_neighbours(
        residuals_df, similar_df, k=2
    )
    assert_rows(recommendations_df, [(1, 1, 20, 0.5, 3, 10), (1, 2, 21, 0.5, 1, 11)])
