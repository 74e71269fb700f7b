"""Tests that jobs stay within a per-rating shuffle budget when broadcast joins are disabled."""

import pytest

from starmill.cli import jobs
from tests.support import measuring

N_RATINGS = 100_000
BYTES_PER_RATING = {
    "recommend_from_similar_items": 260,
    "latent_factor_predictions": 170,
    "yearly_backtest_rmse": 39,
    "cross_validated_lambda": 60,
    "converged_item_user_effects": 38,
    "dense_core_ratings": 33,
    "model_leaderboard": 75,
    "bucketed_split": 41,
    "genre_effects": 22,
}


@pytest.mark.parametrize("name", BYTES_PER_RATING)
def test_shuffle_bytes_stay_within_budget(
    spark, larger_dir, no_broadcasts, tmp_path, name
):
    with measuring(spark, tmp_path / "log") as metrics:
        assert jobs()[name](spark, larger_dir).toArrow().num_rows
    assert metrics["shuffled_bytes"] / N_RATINGS <= BYTES_PER_RATING[name]
