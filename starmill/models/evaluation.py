"""Evaluate fitted effect models on held-out ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numeric import floor_power_of_ten, root_mean_square
from starmill.models.effects import (
    ALL_EFFECTS,
    ITEM_KEYS,
    DEFAULT_PENALTY,
    WEEK_RULES,
    EffectModel,
    fit_effects,
    regularized_effect,
)
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_k_rows, number_rows
from starmill.operators.split import SEED, Split
from starmill.operators.stacking import aggregate_to_rows, union_with_label
from starmill.session import run_concurrently
from starmill.sources.tables import RATING_COLUMNS, create_small_table

LEDGER_SCHEMA = (
    "step int, method string, rmse double, rmse_drop double, total_drop double"
)
LEADERBOARD_SCHEMA = 200

_EFFECT_LABELS = {
    "item_id": "film",
    "user_id": "user",
    "genres": "genres",
    "week": "week",
}
# The probability of a larger Poisson(1) count is below double precision.
_MAX_POISSON = 17


def _error(prediction: Column) -> Column:
    return F.col("rating") - prediction


def model_error(
    model: EffectModel, ratings: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row with the ``rmse`` of ``model`` on ``ratings``. Unseen keys contribute 0."""
    scored = model.predict(ratings, catalogue)
    return scored.agg(root_mean_square(_error(F.col("prediction"))).alias("rmse"))


def errors_by_penalty(
    split: Split, penalties: Sequence[float], catalogue: DataFrame
) -> DataFrame:
    """Refit the four-effect model for each penalty ``lam`` and return its validation ``rmse``.

    Unseen keys contribute 0. All fits reuse the film sums, and a bucketed split is never shuffled.
    """
    if not penalties:
        raise ValueError("give at least one penalty")
    item_model = fit_effects(split.train, ITEM_KEYS)

    def evaluate_penalty(penalty: float) -> float | None:
        model = fit_effects(
            split.train, ALL_EFFECTS, penalty, catalogue, reuse=item_model
        )
        return model_error(model, split.validation, catalogue).first()["rmse"]

    spark = split.train.sparkSession
    grid = sorted(set(map(float, penalties)))
    errors = run_concurrently(
        spark, {str(lam): partial(evaluate_penalty, lam) for lam in grid}
    )
    columns = {"lam": grid, "rmse": list(errors.values())}
    return create_small_table(spark, columns, "lam double, rmse double")


def mean_baseline(split: Split) -> DataFrame:
    """Compute the RMSE of predicting the training mean on the full holdout and validation sets."""
    mu = F.lit(split.train.agg(F.avg("rating")).first()[0]).cast("double")
    metrics = [
        F.count("*").alias("n"),
        mu.alias("mu"),
        root_mean_square(_error(mu)).alias("rmse"),
    ]
    eval_sets = {"holdout": split.holdout, "validation": split.validation}
    return union_with_label(
        {name: df.agg(*metrics) for name, df in eval_sets.items()}, "eval_set"
    )


def leaderboard(
    model: EffectModel,
    validation: DataFrame,
    sweep: DataFrame,
    catalogue: DataFrame | None = None,
    week_rule: str = "instant",
) -> DataFrame:
    """Compare RMSE for the mean, each added effect of ``model``, and the best ``sweep`` result.

    ``rmse_drop`` is the improvement over the previous step, and ``total_drop`` over the mean
    baseline. If the sweep was evaluated on the same rows, the final RMSE is slightly optimistic.
    """
    suffixes = [f" + {_EFFECT_LABELS[key]}" for key in model.effects]
    methods = [
        *accumulate(suffixes, initial="mean"),
        "mean + regularized film + regularized user",
    ]
    errors = [root_mean_square(_error(step)) for step in model.predictions_by_step()]
    step_rmses = model.attach(validation, catalogue, week_rule).agg(
        F.array(*errors).alias("rmses")
    )
    rmses = step_rmses.select(
        F.array_append("rmses", sweep.agg(F.min("rmse")).scalar()).alias("rmses")
    )
    return rmses.select("rmses", F.posexplode("rmses").alias("k", "rmse")).select(
        (F.col("k") + 1).alias("step"),
        F.lit(methods)[F.col("k")].alias("method"),
        "rmse",
        F.expr("get(rmses, k - 1) - rmse AS rmse_drop"),
        F.expr("rmses[0] - rmse AS total_drop"),
    )


def errors_by_week_rule(
    model: EffectModel, validation: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Evaluate the four-effect model on the validation set under each week rule.

    ``n_missing`` counts rows whose week was not seen in training. ``rmse_known`` excludes them,
    while ``rmse`` is null if there are any, so a partial score is not mistaken for a full one.
    """
    scored = model.limited_to(ALL_EFFECTS[:-1]).predict(validation, catalogue)
    for rule, week_fn in WEEK_RULES.items():
        week_effects = model.effects["week"].select("week", F.col("b_w").alias(rule))
        scored = scored.withColumn("week", week_fn(F.col("ts")))
        scored = lookup(scored, {"week": week_effects}, counts=model.effects)

    def build_metrics(rule: str) -> Column:
        error = _error(F.col("prediction") + F.col(rule))
        n_missing = F.count_if(error.isNull())
        return F.struct(
            F.lit(rule).alias("week_rule"),
            F.count("*").alias("n"),
            n_missing.alias("n_missing"),
            root_mean_square(error).alias("rmse_known"),
            F.when(n_missing == 0, root_mean_square(error)).alias("rmse"),
        )

    return aggregate_to_rows(scored, [build_metrics(rule) for rule in WEEK_RULES])


def get_largest_residuals(
    model: EffectModel, validation: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` validation rows by absolute residual from the mean plus film effect."""
    scored = model.limited_to(ITEM_KEYS).predict(validation.select(*RATING_COLUMNS))
    scored = scored.withColumn("residual", _error(F.col("prediction")))
    scored = scored.withColumn("miss", F.round(F.abs("residual"), 6))
    top_residuals = top_k_rows(
        scored, [F.desc("miss"), "item_id", "user_id", "ts", "rating"], k
    )
    with_titles = top_residuals.join(catalogue, "item_id", "left")
    return with_titles.select("place", *RATING_COLUMNS, "title", "residual")


def errors_by_item_support(
    model: EffectModel, validation: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare unregularized and regularized film model RMSE by rating count (1, 10, 100, ...)."""
    item_effects = model.limited_to(ITEM_KEYS).effects["item_id"]
    item_effects = item_effects.select(
        "item_id",
        floor_power_of_ten(F.col("n")).alias("min_support"),
        regularized_effect(0.0).alias("plain"),
        regularized_effect(penalty).alias("regularized"),
    )
    errors = [
        root_mean_square(_error(model.mu + F.col(name))).alias(f"rmse_{name}")
        for name in ("plain", "regularized")
    ]
    scored = lookup(validation, {"item_id": item_effects})
    return scored.groupBy("min_support").agg(F.count("*").alias("n"), *errors)


def _sample_poisson(uniform_col: str) -> Column:
    """Draw a Poisson(1) count from a uniform column using inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON)
    )
    cases = [
        f"WHEN {uniform_col} < {threshold}D THEN {count}"
        for count, threshold in enumerate(cdf)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE {_MAX_POISSON} END")


def bootstrap_drops(
    model: EffectModel,
    validation: DataFrame,
    catalogue: DataFrame | None = None,
    resamples: int = LEADERBOARD_SCHEMA,
    seed: int = SEED,
) -> DataFrame:
    """Return each effect's ``rmse_drop`` with a 95% bootstrap interval (``low``, ``high``).

    The Poisson bootstrap (Hanley and MacGibbon, 2006) weights each row by a Poisson(1) count, so
    tasks need no coordination. Draws are aggregated map-side, and only one row per task and
    resample is shuffled. Resample 0 is the original data.

    Each draw hashes the seed, the resample index and the row number in sorted order. Duplicate rows
    are therefore sampled independently, and the interval does not depend on partitioning.
    """
    steps = {f"e{k}": step for k, step in enumerate(model.predictions_by_step())}
    samples = (
        model.attach(number_rows(validation, RATING_COLUMNS, "place"), catalogue)
        .select(
            "place",
            *(F.pow(_error(step), 2).alias(name) for name, step in steps.items()),
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn(
            "uniform", F.xxhash64(F.lit(seed), "place", "resample") / 2.0**64 + 0.5
        )
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(_sample_poisson("uniform")),
        )
    )
    errors = [
        f"sqrt(try_divide(sum(times * {name}), sum(times))) AS {name}" for name in steps
    ]
    rmses = samples.groupBy("resample").agg(
        F.count("*").alias("n"), *map(F.expr, errors)
    )

    def build_metrics(k: int) -> Column:
        rmse_drop = F.col(f"e{k - 1}") - F.col(f"e{k}")
        resampled_drop = F.when(F.col("resample") > 0, rmse_drop)
        return F.struct(
            F.lit(k + 1).alias("step"),
            F.coalesce(F.max("n"), F.lit(0)).alias("n"),
            F.max(F.when(F.col("resample") == 0, rmse_drop)).alias("rmse_drop"),
            F.percentile(resampled_drop, 0.025).alias("low"),
            F.percentile(resampled_drop, 0.975).alias("high"),
        )

    return aggregate_to_rows(rmses, [build_metrics(k) for k in range(1, len(steps))])
