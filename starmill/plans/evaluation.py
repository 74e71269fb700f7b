"""Jobs that fit models on the training set and evaluate them on the validation set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.models import evaluation
from starmill.models.backtest import backtest_by_year
from starmill.models.effects import (
    ALL_EFFECTS,
    ITEM_KEYS,
    DEFAULT_PENALTY,
    validate_week_rule,
    fit_effects,
    partition_for_joins,
)
from starmill.models.evaluation import LEDGER_SCHEMA, LEADERBOARD_SCHEMA
from starmill.models.factors import fit_factors
from starmill.models.recommend import LIKED_RATING, compare_recommenders
from starmill.models.store import save_model
from starmill.models.tuning import sweep_shared_penalty
from starmill.operators.blocks import choose_block_count
from starmill.operators.split import Split
from starmill.plans.ingest import store_releases
from starmill.plans.splits import (
    bucketed_split,
    read_split,
    get_split_input_paths,
    write_split,
)
from starmill.session import run_concurrently
from starmill.sources.tables import (
    RATING_COLUMNS,
    is_usable,
    read_catalogue,
    read_usable_ratings,
    table_path,
)
from starmill.storage.outputs import OutputFolder
from starmill.storage.scratch import materialize, create_scratch_folder


def _build_leaderboard(
    split: Split, catalogue: DataFrame | None, week_rule: str
) -> DataFrame:
    item_model = fit_effects(split.train, ITEM_KEYS)
    validation = split.validation
    with partition_for_joins(split.train, ALL_EFFECTS) as train:
        fit_tasks = {
            "model": lambda: fit_effects(
                train, ALL_EFFECTS, catalogue=catalogue, reuse=item_model
            ),
            "sweep": lambda: materialize(
                sweep_shared_penalty(item_model, train, validation), "sweep"
            ),
        }
        model, sweep = run_concurrently(train.sparkSession, fit_tasks).values()
    return evaluation.leaderboard(model, validation, sweep, catalogue, week_rule)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_rule: str = "instant",
    split_dir: str | None = None,
) -> DataFrame:
    """Compare six models, from mean baseline to tuned regularized effects, and save their RMSEs."""
    settings = {"week_rule": validate_week_rule(week_rule)}

    def compare_models() -> DataFrame:
        split = read_split(spark, data_dir, split_dir, in_buckets=True)
        return _build_leaderboard(split, read_catalogue(spark, data_dir), week_rule)

    output = OutputFolder.open(
        spark, output_dir, get_split_input_paths(data_dir, split_dir), settings
    )
    return output.tsv("rmse_ledger", LEDGER_SCHEMA, compare_models)


def release_folder_to_ledger(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    week_rule: str = "instant",
) -> DataFrame:
    """Run the full pipeline from a folder of zipped releases to the saved RMSE leaderboard.

    Each stage is checkpointed in ``output_dir``, and a rerun resumes after the last completed one.
    """
    settings = {"week_rule": validate_week_rule(week_rule)}
    output = OutputFolder.open(spark, output_dir, [archive_dir], settings)
    ratings = store_releases(archive_dir, output).filter(is_usable())
    split = write_split(ratings.select(*RATING_COLUMNS, "genres"), output)
    return output.tsv(
        "rmse_ledger", LEDGER_SCHEMA, lambda: _build_leaderboard(split, None, week_rule)
    )


def archives_to_rmse_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from the uploaded releases to the saved RMSE leaderboard."""
    leaderboard = release_folder_to_ledger(
        spark, table_path(data_dir, "release_archives"), output_dir
    )
    return leaderboard.select("step", "method", "rmse")


def mean_baseline_rmse(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the RMSE of the training-mean baseline on the raw holdout and validation sets."""
    return evaluation.mean_baseline(read_split(spark, data_dir, split_dir))


def validation_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict validation ratings from item, user, genre and week effects; null for unseen weeks.

    The model is saved as ``model`` in ``output_dir``, for scoring other rows later.
    """
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    catalogue = read_catalogue(spark, data_dir)
    model = fit_effects(split.train, ALL_EFFECTS, catalogue=catalogue)
    save_model(spark, model, OutputFolder.open(spark, output_dir).location("model"))
    scored = model.predict(split.validation, catalogue, strict=True)
    return scored.select(*RATING_COLUMNS, "prediction")


def week_model_rmse(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the four-effect model's validation RMSE under both week assignment rules."""
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    catalogue = read_catalogue(spark, data_dir)
    model = fit_effects(split.train, ALL_EFFECTS, catalogue=catalogue)
    return evaluation.errors_by_week_rule(model, split.validation, catalogue)


def four_effect_penalty_errors(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.0, DEFAULT_PENALTY, 10.0),
    split_dir: str | None = None,
) -> DataFrame:
    """Refit the item, user, genre and week model for each penalty and compute its RMSE.

    The fits share one bucketed split, which is written first unless ``split_dir`` is given.
    The bucket count scales with the data to keep bucket size bounded, so sorts do not spill.
    """
    if split_dir is None:
        split_dir = create_scratch_folder(spark, "split")
        n_buckets = choose_block_count(
            spark, read_usable_ratings(spark, data_dir).count()
        )
        bucketed_split(spark, data_dir, split_dir, n_buckets)
    split = read_split(spark, data_dir, split_dir, in_buckets=True)
    return evaluation.errors_by_penalty(
        split, penalties, read_catalogue(spark, data_dir)
    )


def largest_residuals(
    spark: SparkSession, data_dir: str, k: int = 10, split_dir: str | None = None
) -> DataFrame:
    """Return the item-effect model's ``k`` largest validation residuals by absolute value."""
    split = read_split(spark, data_dir, split_dir)
    model = fit_effects(split.train, ITEM_KEYS)
    return evaluation.get_largest_residuals(
        model, split.validation, read_catalogue(spark, data_dir), k
    )


def rmse_by_item_support(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    split_dir: str | None = None,
) -> DataFrame:
    """Compare validation RMSE with and without regularization, grouped by item rating count."""
    split = read_split(spark, data_dir, split_dir)
    model = fit_effects(split.train, ITEM_KEYS)
    return evaluation.errors_by_item_support(model, split.validation, penalty)


def bootstrap_rmse_drops(
    spark: SparkSession,
    data_dir: str,
    resamples: int = LEADERBOARD_SCHEMA,
    split_dir: str | None = None,
) -> DataFrame:
    """Bootstrap the validation set to test if item and user effects significantly reduce RMSE."""
    split = read_split(spark, data_dir, split_dir)
    model = fit_effects(split.train)
    return evaluation.bootstrap_drops(model, split.validation, resamples=resamples)


def evaluate_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    penalty: float = DEFAULT_PENALTY,
    liked_rating: float = LIKED_RATING,
    split_dir: str | None = None,
) -> DataFrame:
    """Evaluate popularity and item-effect top-k recommenders against liked validation items."""
    return compare_recommenders(
        read_split(spark, data_dir, split_dir), k, penalty, liked_rating
    )


def yearly_backtest_rmse(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Run an expanding-window backtest, predicting each year's ratings from all earlier years."""
    return backtest_by_year(read_usable_ratings(spark, data_dir), penalty)


def latent_factor_predictions(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Fit user and item latent factors on the training set and predict every validation rating."""
    split = read_split(spark, data_dir, split_dir)
    return fit_factors(split.train).predict(split.validation.select(*RATING_COLUMNS))
