"""Retrain on new ratings and promote the new model only if it outperforms the live one."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.numeric import root_mean_square
from starmill.models.effects import EffectModel, fit_effects, model_from_totals
from starmill.models.store import annotate_model, load_model, save_model
from starmill.models.tuning import PENALTIES, best_penalty, sweep_shared_penalty
from starmill.operators.blocks import in_blocks
from starmill.operators.joins import lookup
from starmill.operators.ranking import number_rows
from starmill.operators.stacking import union_with_label
from starmill.sources.tables import RATING_COLUMNS
from starmill.storage.scratch import materialize

TRIAL_SCHEMA = (
    "model string, lam double, n_train bigint, n_test bigint, n_cold bigint, rmse double,"
    " is_live boolean"
)
# Round RMSE to this many decimals so floating-point summation order cannot break a tie.
_DECIMALS = 12


class TemporalSplit(NamedTuple):
    """Events split by arrival time: ``early`` (80%), ``tuning`` (10%) and ``test`` (10%)."""

    early: DataFrame
    tuning: DataFrame
    test: DataFrame


def split_by_arrival(events: DataFrame) -> TemporalSplit | None:
    """Deduplicate valid events and split by arrival time. Return None if fewer than two remain."""
    numbered = number_rows(events.distinct(), ["logged_at", "event_id"], "place")
    n = numbered.count()
    if n < 2:
        return None
    holdout_size = math.ceil(n / 10)
    bounds = [0, n - 2 * holdout_size, n - holdout_size, n]
    conditions = (
        F.col("place").between(start + 1, end) for start, end in zip(bounds, bounds[1:])
    )
    return TemporalSplit(
        *(numbered.filter(cond).select(*RATING_COLUMNS) for cond in conditions)
    )


def retrain(
    ratings: DataFrame, split: TemporalSplit, penalties: Sequence[float] = PENALTIES
) -> EffectModel:
    """Select the penalty on the tuning events, then refit on all data before the test events.

    The search and the final fit share one copy of the rows, joined once with the per-film totals.
    """
    dfs_by_label = {False: ratings.unionByName(split.early), True: split.tuning}
    combined = union_with_label(dfs_by_label, "tunes").select(
        "user_id", "item_id", "rating", "tunes"
    )
    totals = combined.groupBy("item_id").agg(
        F.expr("count_if(NOT tunes) AS n_earlier"),
        F.expr("sum(IF(tunes, 0D, rating)) AS total_earlier"),
        F.expr("count_if(tunes) AS n_added"),
        F.expr("sum(IF(tunes, rating, 0D)) AS total_added"),
    )
    totals = materialize(totals, "effects")

    def fit_item_model(
        rows: DataFrame, count_expr: str, sum_expr: str
    ) -> tuple[EffectModel, DataFrame]:
        sums = totals.selectExpr(
            "item_id", f"{count_expr} AS n", f"{sum_expr} AS total"
        ).filter("n > 0")
        item_model = model_from_totals(sums, "item_id")
        item_stats = {
            "item_n": F.expr(count_expr),
            "item_sum": F.expr(sum_expr) - F.expr(count_expr) * item_model.mu,
        }
        return item_model, rows.withColumns(item_stats)

    with in_blocks(combined) as blocks, ExitStack() as stack:
        tables = {"item_id": totals}
        rows = lookup(blocks, tables, counts=tables, keep_until=stack)
        item_model, sweep_train = fit_item_model(
            rows.filter("NOT tunes"), "n_earlier", "total_earlier"
        )
        penalty = best_penalty(
            sweep_shared_penalty(item_model, sweep_train, split.tuning, penalties)
        )
        item_model, train = fit_item_model(
            rows, "n_earlier + n_added", "total_earlier + total_added"
        )
        return fit_effects(train, penalty=penalty, reuse=item_model)


def _evaluate_model(model: EffectModel, test: DataFrame) -> DataFrame:
    return model.predict(test).agg(
        F.lit(model.penalty).alias("lam"),
        F.lit(model.n).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        F.expr("count_if(b_i IS NULL OR b_u IS NULL) AS n_cold"),
        root_mean_square(F.col("rating") - F.col("prediction")).alias("rmse"),
    )


def promote_best(
    models: Mapping[str, EffectModel], test: DataFrame, trials_dir: str, live_dir: str
) -> DataFrame:
    """Save and evaluate each model, then publish the one with the lowest RMSE to ``live_dir``.

    Ties go to the first model. Each model is evaluated after being reloaded from its directory in
    ``trials_dir``, where its ``test_score`` is also stored. Promotion is a single atomic final
    step, so an interrupted run leaves the live model unchanged.
    """
    spark = test.sparkSession
    saved_models = {}
    scores = {}
    for name, model in models.items():
        path = f"{trials_dir}/{name}"
        version = save_model(spark, model, path)
        saved_models[name] = load_model(spark, path, version)
        scores[name] = annotate_model(
            path, version, "test_score", _evaluate_model(saved_models[name], test)
        )

    def get_rmse(name: str) -> float:
        rmse = scores[name].first()["rmse"]
        return math.inf if rmse is None else round(rmse, _DECIMALS)

    best_name = min(models, key=get_rmse)
    save_model(spark, saved_models[best_name], live_dir)
    return union_with_label(scores, "model").withColumn(
        "is_live", F.col("model") == best_name
    )
