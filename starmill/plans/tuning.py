"""Jobs that tune the regularization penalty.

Each job searches the ``penalties`` grid, by default 41 values from 0 to 10 in steps of 0.25.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.models import promotion, tuning
from starmill.models.effects import ITEM_KEYS, DEFAULT_PENALTY, fit_effects
from starmill.models.evaluation import model_error
from starmill.models.store import load_model, save_model
from starmill.models.tuning import PENALTIES
from starmill.plans.splits import read_split
from starmill.sources.tables import (
    is_usable,
    read_table,
    read_usable_ratings,
    create_small_table,
)
from starmill.storage.outputs import OutputFolder
from starmill.storage.scratch import materialize


def item_lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Evaluate the regularized item model on validation at each penalty and flag the best."""
    split = read_split(spark, data_dir, split_dir)
    return tuning.sweep_item_penalty(
        fit_effects(split.train, ITEM_KEYS), split.validation, penalties
    )


def item_user_lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Evaluate the regularized item-user model on validation at each penalty and flag the best."""
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    item_model = fit_effects(split.train, ITEM_KEYS)
    return tuning.sweep_shared_penalty(
        item_model, split.train, split.validation, penalties
    )


def lambda_error_surface(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Compute the validation error for every pair of item and user penalties."""
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    item_model = fit_effects(split.train, ITEM_KEYS)
    return tuning.sweep_penalty_pairs(
        item_model, split.train, split.validation, penalties
    )


def separate_lambda_search(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Find the pair of item and user penalties with the lowest validation error."""
    return tuning.best_pair(lambda_error_surface(spark, data_dir, split_dir, penalties))


def cross_validated_lambda(
    spark: SparkSession,
    data_dir: str,
    folds: int = tuning.FOLDS,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Cross-validate the penalties on train and evaluate only the best one on validation."""
    split = read_split(spark, data_dir, split_dir)
    sweep = materialize(
        tuning.cross_validate_penalty(split.train, folds, penalties), "sweep"
    )
    model = fit_effects(split.train, penalty=tuning.best_penalty(sweep))
    validation_rmse = model_error(model, split.validation).scalar()
    return sweep.select(
        "lam",
        F.col("rmse").alias("cv_rmse"),
        F.when(F.col("is_best"), validation_rmse).alias("validation_rmse"),
    )


def tune_and_save_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Tune the penalty on validation, save the fitted model, and return its reloaded parameters.

    Each run adds a version to ``model`` in ``output_dir``. Earlier versions remain usable.
    """
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    item_model = fit_effects(split.train, ITEM_KEYS)
    sweep = tuning.sweep_shared_penalty(
        item_model, split.train, split.validation, penalties
    )
    model = fit_effects(
        split.train, penalty=tuning.best_penalty(sweep), reuse=item_model
    )
    model_dir = OutputFolder.open(spark, output_dir).location("model")
    saved_model = load_model(spark, model_dir, save_model(spark, model, model_dir))
    mean_df = create_small_table(
        spark,
        {
            "kind": ["mean"],
            "id": [None],
            "n": [saved_model.n],
            "effect": [saved_model.mean],
        },
        "kind string, id bigint, n bigint, effect double",
    )
    return (
        saved_model.item_and_user_rows()
        .unionByName(mean_df)
        .withColumn("lam", F.lit(saved_model.penalty))
    )


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Retune and retrain with the feed; promote the candidate if it scores better on recent events.

    The baseline is the current model, fitted on the rating log with ``penalty``. Both are saved
    under ``trials`` in ``output_dir``. The better one becomes the latest version of ``model``
    there, which ``score_with_saved_model`` uses. The job is a no-op with fewer than two events.
    """
    events = read_table(spark, data_dir, "rating_feed").filter(is_usable())
    periods = promotion.split_by_arrival(events)
    if periods is None:
        return spark.createDataFrame([], promotion.TRIAL_SCHEMA)
    output = OutputFolder.open(spark, output_dir)
    ratings = read_usable_ratings(spark, data_dir)
    models = {
        "current": fit_effects(ratings, penalty=penalty),
        "candidate": promotion.retrain(ratings, periods, penalties),
    }
    trials_dir = output.location("trials")
    model_dir = output.location("model")
    return promotion.promote_best(models, periods.test, trials_dir, model_dir)
