"""Jobs that fit effects on all ratings and use them to rank and recommend items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses import films
from starmill.models.effects import (
    ALL_EFFECTS,
    EFFECT_NAMES,
    DEFAULT_PENALTY,
    EffectModel,
    fit_effects,
    item_effect_table,
)
from starmill.models.joint import fit_jointly
from starmill.models.neighbours import (
    MIN_COMMON_USERS,
    mean_residuals,
    recommend_from_neighbours,
    similar_films,
)
from starmill.models.recommend import recommend
from starmill.models.store import load_model, load_or_fit, save_model
from starmill.operators.histogram import histogram
from starmill.sources.tables import (
    read_catalogue,
    read_table,
    read_usable_ratings,
    table_paths,
)
from starmill.storage.outputs import OutputFolder
from starmill.storage.scratch import materialize, create_scratch_folder

_EVENT_COLUMNS = ("event_id", "user_id", "item_id")


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each item's effect: the average deviation of its ratings from the global mean."""
    return item_effect_table(read_usable_ratings(spark, data_dir))


def regularized_item_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit regularized item effects, which shrink towards zero for items with few ratings."""
    return item_effect_table(read_usable_ratings(spark, data_dir), penalty).drop(
        "residual_sum"
    )


def item_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of item effects."""
    return histogram(item_effects(spark, data_dir), "b_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's effect on the residuals of the item-effect model."""
    return regularized_user_effects(spark, data_dir, penalty=0.0)


def regularized_user_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit regularized user effects on top of regularized item effects."""
    model = fit_effects(read_usable_ratings(spark, data_dir), penalty=penalty)
    return model.effects["user_id"].drop("residual_sum")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each genre combination's effect after the item and user effects."""
    ratings = read_usable_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    model = fit_effects(ratings, ["item_id", "user_id", "genres"], catalogue=catalogue)
    return model.effects["genres"].drop("residual_sum")


def week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each week's effect after the item, user and genre effects."""
    ratings = read_usable_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return fit_effects(ratings, ALL_EFFECTS, catalogue=catalogue).weeks_by_date()


def converged_item_user_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit item and user effects jointly, raising an error if they do not converge."""
    model = fit_jointly(read_usable_ratings(spark, data_dir), penalty)
    return model.item_and_user_rows().withColumn(
        "adjusted_mean", model.mu + F.col("effect")
    )


def best_worst_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` titled items by unregularized effect, with rating counts."""
    items = item_effects(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return films.get_best_and_worst_films(
        items, catalogue, penalty=0.0, titled_only=True, k=k
    )


def best_worst_items_regularized(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` items by regularized effect."""
    items = item_effects(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return films.get_best_and_worst_films(items, catalogue, penalty, k=k)


def best_items_per_genres(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items per genre combination by regularized effect."""
    items = item_effects(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return films.get_top_films_by_genres(items, catalogue, penalty, k)


def shrinkage_comparison(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare each item's unregularized and regularized effects."""
    return films.shrinkage(item_effects(spark, data_dir), penalty)


def recommend_top_items(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` titled items each user has not rated, by predicted rating."""
    ratings = read_usable_ratings(spark, data_dir)
    titled_items = read_catalogue(spark, data_dir).filter(F.col("title").isNotNull())
    return recommend(fit_effects(ratings, penalty=penalty), ratings, titled_items, k)


def similar_items(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    k: int = 10,
    min_common: int = MIN_COMMON_USERS,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine similarity of the model residuals."""
    ratings = read_usable_ratings(spark, data_dir)
    residuals = mean_residuals(fit_effects(ratings, penalty=penalty), ratings)
    return similar_films(residuals, k, min_common)


def recommend_from_similar_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    k: int = 10,
    n_neighbours: int = 10,
    min_common: int = MIN_COMMON_USERS,
) -> DataFrame:
    """Compute and save per-user recommendations using item-based collaborative filtering.

    ``because_id`` identifies the rated item that contributes most to each recommendation's score.
    """

    def build_recommendations() -> DataFrame:
        ratings = read_usable_ratings(spark, data_dir)
        residuals = mean_residuals(fit_effects(ratings, penalty=penalty), ratings)
        neighbours = similar_films(residuals, n_neighbours, min_common)
        return recommend_from_neighbours(residuals, neighbours, k)

    settings = {
        "penalty": penalty,
        "k": k,
        "n_neighbours": n_neighbours,
        "min_common": min_common,
    }
    output = OutputFolder.open(
        spark, output_dir, table_paths(data_dir, "ratings"), settings
    )
    return output.table("personal_lists", build_recommendations)


def _predict_feed(
    spark: SparkSession, data_dir: str, model: EffectModel, strict: bool = False
) -> DataFrame:
    events = (
        read_table(spark, data_dir, "rating_feed")
        .select(*_EVENT_COLUMNS, "ts")
        .distinct()
    )
    catalogue = read_catalogue(spark, data_dir) if "genres" in model.effects else None
    # The joins rescan the events to detect hot keys; materialize to avoid repeating the shuffle.
    return model.predict(materialize(events, "events"), catalogue, strict=strict)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score each feed event with the latest model in ``model_dir``; unseen keys contribute 0.

    The model has item and user effects, and optionally genre and week effects.
    """
    return _predict_feed(spark, data_dir, load_model(spark, model_dir)).selectExpr(
        *_EVENT_COLUMNS,
        "b_u IS NULL AS new_user",
        "b_i IS NULL AS new_item",
        "prediction",
    )


def score_feed_with_four_effects(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the feed with the saved item, user, genre and week model, returning each effect.

    If ``model_dir`` has no model yet, one is first fitted on all ratings and saved there. An unseen
    key has a null effect, which makes ``prediction`` null and contributes 0 to ``fallback``.
    """

    def fit_model() -> EffectModel:
        ratings = read_usable_ratings(spark, data_dir)
        catalogue = read_catalogue(spark, data_dir)
        return fit_effects(ratings, ALL_EFFECTS, catalogue=catalogue)

    model = load_or_fit(
        spark, model_dir or create_scratch_folder(spark, "model"), fit_model
    )
    scored = _predict_feed(spark, data_dir, model.limited_to(ALL_EFFECTS), strict=True)
    fallback = model.predictions_by_step()[-1].alias("fallback")
    return scored.select(
        *_EVENT_COLUMNS, *EFFECT_NAMES.values(), "prediction", fallback
    )


def score_new_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the regularized model, then reload it and score the feed."""
    model_dir = OutputFolder.open(spark, output_dir).location("model")
    save_model(
        spark,
        fit_effects(read_usable_ratings(spark, data_dir), penalty=penalty),
        model_dir,
    )
    return score_with_saved_model(spark, data_dir, model_dir)
