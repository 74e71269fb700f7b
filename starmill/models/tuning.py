"""Tune the regularization penalty of the item and user effects model.

An item's effect at any penalty can be derived from its count and residual sum, so a row with those
two values can be scored for the whole grid at once. Each search therefore scans and shuffles the
ratings about as often as a single fit, regardless of the grid size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.kernels.user_blocks import fold_errors
from starmill.models.effects import (
    ITEM_AND_USER_KEYS,
    EffectModel,
    film_sums,
    partition_for_joins,
)
from starmill.models.matrix import RatingMatrix
from starmill.operators.blocks import block_keys, detach_from_blocks
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_k_rows
from starmill.operators.split import SEED, assign_fold
from starmill.operators.user_buckets import (
    is_bucketed,
    filter_to_matching_users,
    sum_by_user,
)
from starmill.storage.scratch import materialize, release


def penalty_grid(stop: float = 10.0, step: float = 0.25) -> tuple[float, ...]:
    """Return penalties from 0 to ``stop`` inclusive, in increments of ``step``."""
    return tuple(k * step for k in range(int(stop / step + 1e-9) + 1))


PENALTIES = penalty_grid()
FOLDS = 5
# Round errors to this many decimals before comparing, so summation order cannot break a tie.
_DECIMALS = 12


def _sorted_unique(penalties: Sequence[float]) -> list[float]:
    if not penalties or min(penalties) < 0:
        raise ValueError("give at least one penalty, and no negative one")
    return sorted({float(penalty) for penalty in penalties})


def _sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expression strings in a single JVM call."""
    return F.expr(f"array({', '.join(expressions)})")


def _penalty_array(penalties: Sequence[float]) -> Column:
    return _sql_array(f"{penalty}D" for penalty in penalties)


def _item_residual(penalty: str) -> str:
    return f"centred - item_sum / (item_n + {penalty})"


def _item_terms(mean: Column, residual_sum: Column, n: Column) -> dict[str, Column]:
    """Return the input columns for ``_item_residual``, giving unseen items a zero effect."""
    return {
        "centred": F.col("rating") - mean,
        "item_sum": F.coalesce(residual_sum, F.lit(0.0)),
        "item_n": F.greatest(n.cast("double"), F.lit(1.0)),
    }


def _with_item_terms(
    df: DataFrame,
    model: EffectModel,
    users: DataFrame | None = None,
    is_train: bool = False,
) -> DataFrame:
    lookup_tables = {} if users is None else {"user_id": users}
    if "item_sum" not in df.columns:
        df = df.select(block_keys(df, "user_id", "item_id", "rating"))
        lookup_tables = {"item_id": film_sums(model), **lookup_tables}
    joined = lookup(df, lookup_tables, model.effects if is_train else None)
    return joined.withColumns(_item_terms(model.mu, F.col("item_sum"), F.col("item_n")))


def _user_sums(
    df: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Compute each user's row count and, per item penalty, residual sum after item effects."""
    sums = _sql_array(f"sum({_item_residual(f'{penalty}D')})" for penalty in penalties)
    return df.groupBy(*keys).agg(F.count("*").alias("user_n"), sums.alias("user_sums"))


def _prepare_validation_rows(
    model: EffectModel,
    train: DataFrame,
    validation: DataFrame,
    penalties: Sequence[float],
) -> DataFrame:
    """Join the item and user sums for every penalty onto the validation rows."""
    # The wide aggregation is only needed for users in the validation set.
    if is_bucketed(train) and is_bucketed(validation):
        residuals = {
            f"_sum{k}": F.expr(_item_residual(f"{p}D")) for k, p in enumerate(penalties)
        }
        matched_train = _with_item_terms(
            filter_to_matching_users(train, validation), model
        )
        user_sums = sum_by_user(matched_train, {"user_n": F.lit(1), **residuals})
        joined = user_sums.attach(_with_item_terms(validation, model))
        return joined.withColumn("user_sums", _sql_array(residuals)).drop(*residuals)
    val_users = materialize(
        validation.groupBy("user_id").agg(F.lit(True).alias("wanted")), "users"
    )
    matched_train = _with_item_terms(train, model, val_users, is_train=True).filter(
        "wanted"
    )
    sums = _user_sums(matched_train, ["user_id"], penalties)
    return _with_item_terms(validation, model, sums)


def _error_curve(df: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Compute the RMSE for each penalty. Exploded rows are aggregated map-side, not shuffled."""
    error = _item_residual("lam")
    if "user_sums" in df.columns:
        error += " - coalesce(user_sums[k] / (user_n + lam), 0D)"
    exploded_grid = F.posexplode(_penalty_array(penalties)).alias("k", "lam")
    grouped = df.select("*", exploded_grid).groupBy("k")
    return _flag_best_penalty(
        grouped.agg(F.expr(f"sqrt(avg(pow({error}, 2))) AS rmse")), penalties
    )


def _flag_best_penalty(scores: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Return ``lam``, ``rmse`` and ``is_best``, given the ``rmse`` for each penalty index ``k``."""
    # Placeholder rows ensure every penalty is listed even when there are no rows to score.
    indices = scores.sparkSession.range(0, len(penalties), 1, 1)
    placeholders = indices.selectExpr("int(id)", "double(NULL)")
    curve = scores.union(placeholders).groupBy("k").agg(F.max("rmse").alias("rmse"))
    ranked = top_k_rows(curve, [F.round("rmse", _DECIMALS), "k"], len(penalties))
    lam = _penalty_array(penalties)[F.col("k")].alias("lam")
    is_best = F.expr("rmse IS NOT NULL AND place = 1 AS is_best")
    return ranked.sortWithinPartitions("k").select(lam, "rmse", is_best)


def sweep_item_penalty(
    model: EffectModel, validation: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Evaluate the item model at each penalty, returning ``lam``, ``rmse`` and ``is_best``.

    ``model`` must be fitted on the training set, with the item effect first.
    """
    return _error_curve(_with_item_terms(validation, model), _sorted_unique(penalties))


def sweep_shared_penalty(
    model: EffectModel,
    train: DataFrame,
    validation: DataFrame,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return ``lam``, ``rmse`` and ``is_best`` for each penalty shared by item and user effects.

    ``model`` must be fitted on ``train``, with the item effect first.
    """
    penalties = _sorted_unique(penalties)
    with partition_for_joins(train, ITEM_AND_USER_KEYS) as df:
        curve = _error_curve(
            _prepare_validation_rows(model, df, validation, penalties), penalties
        )
        return detach_from_blocks(df, curve, "sweep")


def best_penalty(sweep: DataFrame) -> float:
    """Return the penalty with the lowest RMSE, or the smallest penalty if no rows were scored."""
    return sweep.orderBy(F.desc("is_best"), "lam").first()["lam"]


def sweep_penalty_pairs(
    model: EffectModel,
    train: DataFrame,
    validation: DataFrame,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return ``lam_item``, ``lam_user``, ``n`` and ``rmse`` for every pair of penalties.

    A row's error is ``r - s / (user_n + lam_user)``, where r and s depend only on the item penalty.
    Summing r*r, r*s and s*s by ``user_n`` therefore gives the exact RMSE for every user penalty.
    """
    penalties = _sorted_unique(penalties)
    grid = _penalty_array(penalties)
    df = _prepare_validation_rows(model, train, validation, penalties)
    terms = df.select("*", F.posexplode(grid).alias("k", "lam_item")).selectExpr(
        "lam_item",
        "coalesce(user_n, 1) AS user_n",
        f"{_item_residual('lam_item')} AS r",
        "coalesce(user_sums[k], 0D) AS s",
    )
    aggs = ["count(*) AS n", "sum(r * r) AS rr", "sum(r * s) AS rs", "sum(s * s) AS ss"]
    moments = terms.groupBy("lam_item", "user_n").agg(*map(F.expr, aggs))
    sse = "sum(rr - 2 * rs / (user_n + lam_user) + ss / pow(user_n + lam_user, 2))"
    return (
        moments.withColumn("lam_user", F.explode(grid))
        .groupBy("lam_item", "lam_user")
        .agg(
            F.sum("n").alias("n"), F.expr(f"sqrt(greatest({sse}, 0) / sum(n)) AS rmse")
        )
    )


def best_pair(pairs: DataFrame) -> DataFrame:
    """Return the lowest-RMSE row of ``sweep_penalty_pairs``; ties go to smaller penalties."""
    best = F.min(F.struct(F.round("rmse", _DECIMALS), *pairs.columns)).alias("best")
    best_df = pairs.agg(best).select(*(f"best.{name}" for name in pairs.columns))
    return best_df.fillna(0, ["lam_item", "lam_user", "n"])


def cross_validate_penalty(
    train: DataFrame,
    folds: int = FOLDS,
    penalties: Sequence[float] = PENALTIES,
    seed: int = SEED,
) -> DataFrame:
    """Run k-fold cross-validation, returning ``lam``, ``rmse`` and ``is_best`` for each penalty.

    The models for all folds are fitted together. A user's sums for every fold and penalty are
    computed and used within the user's block, so each block emits only squared errors.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    penalties = _sorted_unique(penalties)
    ratings = train.select(
        "user_id", "item_id", "rating", assign_fold(folds, seed).alias("fold")
    )
    ratings = materialize(ratings, "folds")

    def build_fold_array(template: str) -> Column:
        return _sql_array(template.format(fold=fold) for fold in range(folds))

    items = ratings.groupBy("item_id").agg(
        build_fold_array("count_if(fold != {fold})").alias("counts"),
        build_fold_array("sum(IF(fold != {fold}, rating, 0D))").alias("totals"),
    )
    items = materialize(items, "fold-films")
    means = items.agg(
        build_fold_array("try_divide(sum(totals[{fold}]), sum(counts[{fold}]))")
    ).first()[0]

    score_block = partial(fold_errors, means=means, penalties=penalties)
    with RatingMatrix(ratings) as matrix:
        block_errors = matrix.map_blocks(
            items, score_block, "k int, n bigint, squares double"
        )
        rmse = F.expr("sqrt(try_divide(sum(squares), sum(n))) AS rmse")
        scores = materialize(block_errors.groupBy("k").agg(rmse), "fold-errors")
    release(ratings, items)
    return _flag_best_penalty(scores, penalties)
