"""Splitting, fitting and scoring avoid redundant reads, writes and shuffles."""

from pyspark.sql import functions as F

from starmill.models.effects import ALL_EFFECTS, fit_effects
from starmill.models.promotion import TemporalSplit, retrain
from starmill.operators import blocks
from starmill.operators.split import stratified_holdout
from starmill.plans import evaluation, evaluation_sql
from starmill.plans.effects import score_feed_with_four_effects
from starmill.sources.tables import read_usable_ratings
from tests import support


def _generate_ratings(spark, n_films):
    """Generate 40,000 ratings from 20 users, with each film rated once per week."""
    return spark.range(0, 40_000, 1, 1).selectExpr(
        "id DIV 2000 AS user_id",
        f"id % {n_films} AS item_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
        f"id DIV {n_films} * 604800 AS ts",
    )


def _catalogue(spark, n_films):
    return spark.range(n_films).selectExpr(
        "id AS item_id", "string(id % 150) AS genres"
    )


def test_holdout_split_is_stored_compactly(spark, larger_dir, tmp_path):
    ratings = read_usable_ratings(spark, larger_dir)
    with support.measuring(spark, tmp_path / "log") as metrics:
        split = stratified_holdout(ratings)
    assert support.to_sorted_rows(
        split.select(ratings.columns)
    ) == support.to_sorted_rows(ratings)
    assert metrics["written_bytes"] < 10.5 * ratings.count()


def test_scoring_joins_genres_before_shuffling_by_user(spark):
    ratings = _generate_ratings(spark, 200)
    catalogue = _catalogue(spark, 200)
    model = fit_effects(ratings, ALL_EFFECTS, catalogue=catalogue)
    with support.settings(spark, support.NO_BROADCASTS):
        scored = model.predict(ratings.filter("ts = 0"), catalogue)
        plan = support.final_plan(scored.select("prediction"))
    # Plans list operators in reverse execution order.
    assert plan.index("_right_user_id") < plan.index("genres")
    assert scored.columns[4:] == [
        "week",
        "genres",
        "b_i",
        "b_u",
        "b_g",
        "b_w",
        "prediction",
    ]


def test_scoring_reads_feed_once(spark, tmp_path):
    events = [(key % 5, key % 5, 1, 4.0, 0, 0) for key in range(10_000)]
    tables = {
        "ratings": [(1, 1, 3.0, 0)],
        "movies": [(1, "a", "b")],
        "rating_feed": events,
    }
    args = spark, support.write_tables(tmp_path / "data", **tables), f"{tmp_path}/model"
    expected = score_feed_with_four_effects(*args).toArrow()
    with support.settings(spark, support.NO_BROADCASTS):
        with support.measuring(spark, tmp_path / "log") as metrics:
            support.assert_rows(score_feed_with_four_effects(*args), expected)
        assert metrics["read"] < 2 * len(events)


def test_film_data_is_shuffled_to_blocks_once_for_all_effects(
    spark, no_broadcasts, tmp_path
):
    ratings = _generate_ratings(spark, 2000)
    catalogue = _catalogue(spark, 1990)
    with support.measuring(spark, tmp_path / "log") as metrics:
        model = fit_effects(ratings, ALL_EFFECTS[:3], catalogue=catalogue)
    # Each of the eight blocks shuffles one lookup request and one response per film.
    assert metrics["shuffled"] < 3 * 8 * 2000
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        reference = fit_effects(ratings, ALL_EFFECTS[:3], catalogue=catalogue)
    support.assert_rows(model.effects["genres"], reference.effects["genres"])


def test_genre_week_combinations_are_not_shuffled(spark, no_broadcasts, tmp_path):
    ratings = _generate_ratings(spark, 200)
    catalogue = _catalogue(spark, 190)
    with support.measuring(spark, tmp_path / "log") as metrics:
        model = fit_effects(ratings, ALL_EFFECTS, 3.0, catalogue)
    assert metrics["shuffled"] < 150 * 200 / 2
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        reference = fit_effects(ratings, ALL_EFFECTS, 3.0, catalogue)
    support.assert_rows(model.effects["week"], reference.effects["week"])


def test_refits_shuffle_only_base_rating_columns(
    spark, larger_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 10_000)
    # The genre and week effects fit under this broadcast threshold; the per-film tables do not.
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        with support.measuring(spark, tmp_path / "log") as metrics:
            errors = evaluation.four_effect_penalty_errors(spark, larger_dir)
        support.assert_matches_sql(
            errors, larger_dir, evaluation_sql.FOUR_EFFECT_PENALTY_ERRORS
        )
    assert metrics["shuffled_bytes"] < 50 * 100_000


def test_retraining_shuffles_film_data_to_blocks_once(spark, no_broadcasts, tmp_path):
    ratings = _generate_ratings(spark, 2000)
    # Half of the tuning events are for cold-start films with no prior ratings.
    shifted = ratings.withColumn("item_id", F.col("item_id") + 50)
    tuning = shifted.filter("ts = 0 AND item_id >= 1950")
    split = TemporalSplit(ratings.filter("item_id = 0"), tuning, tuning.limit(0))
    with support.measuring(spark, tmp_path / "log") as metrics:
        model = retrain(ratings, split, [0.0, 5.0])
    assert metrics["shuffled"] < 3 * 8 * 2000
    reference = fit_effects(
        ratings.union(split.early).union(tuning), penalty=model.penalty
    )
    assert model.n == reference.n
    for key, effects in reference.effects.items():
        support.assert_rows(model.effects[key], effects)
