"""Biased matrix factorization of user and film ratings, trained by alternating least squares.

The prediction is the global mean, plus film and user effects, plus the dot product of their latent
factors (Koren, Bell and Volinsky, 2009). Spark ML's ALS has no bias terms, and it collects all
ratings of a film in one task. Here each user block solves its users locally and emits partial sums
of the films' normal equations, which Spark can aggregate regardless of skew in film popularity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.kernels.user_blocks import film_equations, solve_ridge, user_factors
from starmill.models.effects import (
    ITEM_KEYS,
    ITEM_AND_USER_KEYS,
    DEFAULT_PENALTY,
    fit_effects,
)
from starmill.models.matrix import RatingMatrix
from starmill.operators.joins import lookup
from starmill.operators.split import SEED
from starmill.storage.scratch import materialize, release


@dataclass(frozen=True)
class FactorModel:
    """Global ``mean``, plus user and film tables with ``effect`` and ``f1`` to ``f<rank>``."""

    mean: float | None
    rank: int
    users: DataFrame
    items: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Terms involving an unseen user or film contribute 0."""
        vector = F.array("effect", *_factor_names(self.rank))
        tables = {
            "item_id": self.items.select("item_id", vector.alias("_item")),
            "user_id": self.users.select("user_id", vector.alias("_user")),
        }
        dot_product = " + ".join(
            f"_user[{k}] * _item[{k}]" for k in range(1, self.rank + 1)
        )
        terms = " + ".join(
            f"coalesce({term}, 0)" for term in ("_item[0]", "_user[0]", dot_product)
        )
        prediction = F.lit(self.mean).cast("double") + F.expr(terms)
        return (
            lookup(df, tables)
            .withColumn("prediction", prediction)
            .drop("_item", "_user")
        )


def _factor_names(rank: int) -> list[str]:
    return [f"f{k}" for k in range(1, rank + 1)]


def _schema(key: str, names: list[str]) -> str:
    return ", ".join([f"{key} bigint", *(f"{name} double" for name in names)])


def _solve_user_factors(
    matrix: RatingMatrix, items: DataFrame, penalties: list[float]
) -> DataFrame:
    """Solve for each user's effect and factors, holding the film parameters fixed."""
    names = items.columns[1:]
    kernel = partial(user_factors, names=names, penalties=penalties)
    return materialize(
        matrix.map_users(items, kernel, _schema("user_id", names)), "factors"
    )


def _refit_item_factors(
    matrix: RatingMatrix, items: DataFrame, penalties: list[float]
) -> DataFrame:
    """Refit each film's effect and factors, given the optimal user parameters for ``items``."""
    names = items.columns[1:]
    terms = [f"s{k}" for k in range(len(names) * (len(names) + 3) // 2)]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([batch[term].to_numpy() for term in terms])
            solution = solve_ridge(sums, penalties)
            yield pa.record_batch([batch["item_id"], *solution], ["item_id", *names])

    kernel = partial(film_equations, names=names, penalties=penalties)
    partial_sums = matrix.map_blocks(items, kernel, _schema("item_id", terms))
    equations = partial_sums.groupBy("item_id").agg(
        *(F.sum(term).alias(term) for term in terms)
    )
    return materialize(
        equations.mapInArrow(solve_batches, _schema("item_id", names)), "factors"
    )


def fit_factors(
    train: DataFrame,
    rank: int = 4,
    factor_penalty: float = 5.0,
    effect_penalty: float = DEFAULT_PENALTY,
    iterations: int = 5,
    seed: int = SEED,
) -> FactorModel:
    """Fit the model by ALS, initialized with the film effects and small hash-based factors."""
    if rank < 1 or iterations < 1 or factor_penalty <= 0:
        raise ValueError("rank, iterations and factor_penalty must all be positive")
    baseline = fit_effects(train, ITEM_KEYS, effect_penalty)
    noise = [
        f"xxhash64({seed}, '{f}', item_id) / pow(2, 64) AS {f}"
        for f in _factor_names(rank)
    ]
    items = baseline.effects["item_id"].selectExpr("item_id", "b_i AS effect", *noise)
    items = materialize(items, "factors")
    release(baseline.effects["item_id"])
    penalties = [effect_penalty] + [factor_penalty] * rank
    ids = [F.col(key).cast("long") for key in ITEM_AND_USER_KEYS]
    with RatingMatrix(
        train.select(*ids, (F.col("rating") - baseline.mu).alias("centred"))
    ) as matrix:
        for iteration in range(1, iterations + 1):
            # Only the final user factors are materialized; earlier ones stay local to each block.
            if iteration == iterations:
                users = _solve_user_factors(matrix, items, penalties)
            previous_items, items = items, _refit_item_factors(matrix, items, penalties)
            release(previous_items)
    return FactorModel(baseline.mean, rank, users, items)
