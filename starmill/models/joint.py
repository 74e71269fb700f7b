"""Film and user effects fitted jointly as a single ridge regression.

Given the film effects, the optimal user effects are regularized means. Substituting them leaves a
linear system ``S x = c`` in the film effects x alone, which preconditioned conjugate gradients
solve in far fewer passes than alternating between films and users would take.

``S`` has non-positive off-diagonal entries and positive row sums (the ``margin`` column). The error
of every effect is therefore bounded by the largest ratio of a film's residual ``c - S x`` (the
``remainder`` column) to its row sum. The solver tests convergence on this bound, not on step size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.kernels.user_blocks import echo_parts, system_parts, user_effects
from starmill.models.effects import (
    EFFECT_NAMES,
    ITEM_AND_USER_KEYS,
    DEFAULT_PENALTY,
    EffectModel,
)
from starmill.models.matrix import RatingMatrix
from starmill.storage.scratch import materialize, release

logger = logging.getLogger(__name__)

# Lower bound on the scale of the relative tolerance, for adjusted means close to zero.
_MIN_SCALE = 1e-8


class ConvergenceError(RuntimeError):
    """The effects did not reach the required accuracy in the allowed number of iterations."""


def _init_solver_state(matrix: RatingMatrix, penalty: float) -> DataFrame:
    """Compute each film's ``n``, ``margin``, ``diagonal``, and ``remainder`` at ``x = 0``."""
    schema = "item_id bigint, n bigint, pull double, remainder double"
    partials = matrix.map_blocks(None, partial(system_parts, penalty=penalty), schema)
    state = partials.groupBy("item_id").agg(
        F.sum("n").alias("n"),
        (penalty * (1 + F.sum("pull"))).alias("margin"),
        (F.sum("n") + penalty - F.sum("pull")).alias("diagonal"),
        F.sum("remainder").alias("remainder"),
    )
    return materialize(state, "films")


def _fit_common_effect(state: DataFrame) -> DataFrame:
    """Initialize ``x`` to the optimal constant effect across all films."""
    effect = state.selectExpr("coalesce(sum(remainder) / sum(margin), 0)").first()[0]
    residual = F.col("remainder") - effect * F.col("margin")
    return state.withColumns(
        {"x": F.lit(effect), "remainder": residual, "step": F.lit(0.0)}
    )


def _with_matvec_product(
    matrix: RatingMatrix, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``, the matrix-vector product of ``S`` and the ``step`` column."""
    kernel = partial(echo_parts, penalty=penalty)
    partials = matrix.map_blocks(
        state.select("item_id", "step"), kernel, "item_id bigint, echo double"
    )
    coupling = materialize(
        partials.groupBy("item_id").agg(F.sum("echo").alias("echo")), "echoes"
    )
    state = state.join(coupling, "item_id")
    product = (F.col("n") + penalty) * F.col("step") - F.col("echo")
    state = materialize(state.withColumn("product", product).drop("echo"), "films")
    release(coupling)
    return state


def _iterate_item_effects(
    matrix: RatingMatrix, penalty: float
) -> Iterator[tuple[DataFrame, float]]:
    """Yield conjugate gradient iterates of the film effects ``x``, each with an error bound.

    Raising all film effects and lowering all user effects barely changes the fit, so that direction
    would converge slowest. It is deflated: ``_fit_common_effect`` solves for it, and ``shift``
    projects it out of every later search direction. Each DataFrame stays valid until the next one
    is requested.
    """
    materialized = _init_solver_state(matrix, penalty)
    state = _fit_common_effect(materialized)
    prev_sq_norm = None
    while True:
        error_bound, sq_norm, shift = state.selectExpr(
            "coalesce(max(abs(remainder) / margin), 0)",
            "sum(remainder * remainder / diagonal)",
            "sum(margin * remainder / diagonal) / sum(margin)",
        ).first()
        if not math.isfinite(error_bound):
            raise ConvergenceError(
                "the ratings are so large that their squares overflow"
            )
        logger.info("joint effects are within %.3g of the minimum", error_bound)
        yield state, error_bound
        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        direction = (
            F.col("remainder") / F.col("diagonal") - shift + beta * F.col("step")
        )
        state = _with_matvec_product(
            matrix, state.withColumn("step", direction), penalty
        )
        prev_sq_norm = sq_norm
        release(materialized)
        materialized = state
        step_size = sq_norm / state.selectExpr("sum(step * product)").first()[0]
        state = state.withColumns(
            {
                "x": F.col("x") + step_size * F.col("step"),
                "remainder": F.col("remainder") - step_size * F.col("product"),
            }
        )


def _solve_user_effects(
    matrix: RatingMatrix, films: DataFrame, penalty: float
) -> DataFrame:
    kernel = partial(user_effects, penalty=penalty)
    schema = "user_id bigint, n bigint, x double"
    return materialize(
        matrix.map_users(films.select("item_id", "x"), kernel, schema), "users"
    )


def _effect_tables(
    films: DataFrame, users: DataFrame, penalty: float
) -> dict[str, DataFrame]:
    residual_sum = (F.col("x") * (F.col("n") + penalty)).alias("residual_sum")
    return {
        key: table.select(key, "n", residual_sum, F.col("x").alias(EFFECT_NAMES[key]))
        for key, table in (("item_id", films), ("user_id", users))
    }


def fit_jointly(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 9e-4,
    max_iterations: int = 100,
) -> EffectModel:
    """Minimize the squared error plus ``penalty`` times the squared film and user effects.

    The mean is held fixed. Every adjusted mean (the mean plus an effect) is within the relative
    ``tolerance`` of its optimal value; otherwise this raises ``ConvergenceError``.
    """
    if penalty <= 0:
        raise ValueError("only a positive penalty makes the minimum unique")
    n, mean = ratings.agg(F.count("*"), F.avg("rating")).first()
    mu = F.lit(mean).cast("double")
    ids = [F.col(key).cast("long") for key in ITEM_AND_USER_KEYS]
    centred_ratings = ratings.select(*ids, (F.col("rating") - mu).alias("centred"))

    # Estimate the smallest adjusted mean until it can be computed from fitted effects.
    scale = max(abs(mean or 0.0) / 4, _MIN_SCALE)
    with RatingMatrix(centred_ratings) as matrix:
        for films, error_bound in islice(
            _iterate_item_effects(matrix, penalty), max_iterations + 1
        ):
            if error_bound > tolerance * scale:
                continue
            users = _solve_user_effects(matrix, films, penalty)
            model = EffectModel(mean, n, penalty, _effect_tables(films, users, penalty))
            min_abs_mean = (
                model.item_and_user_rows()
                .agg(F.min(F.abs(mu + F.col("effect"))))
                .first()[0]
            )
            scale = max((min_abs_mean or 0.0) / (1 + tolerance), _MIN_SCALE)
            if error_bound <= tolerance * scale:
                return model
            release(users)
    raise ConvergenceError(
        f"effects may still be off by {error_bound:.3g} after {max_iterations} steps"
    )
