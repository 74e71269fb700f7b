"""Additive rating models: the global mean plus film, user, genres and week effects.

Effects are fitted sequentially, once each, on the residuals of the previous ones. An effect is
``sum(residual) / (n + penalty)``. Without a penalty this is the mean residual; a penalty shrinks
it towards zero, more strongly for keys with fewer ratings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import as_date, week_of_day, week_of_instant
from starmill.operators.blocks import BLOCK, block_count, block_keys, in_blocks
from starmill.operators.joins import lookup
from starmill.operators.user_buckets import PART, UserTable, is_bucketed, sum_by_user
from starmill.session import is_small
from starmill.storage.scratch import transfer_ownership, materialize

# Maps each supported key to its effect column, in the default fitting order.
EFFECT_NAMES = {"item_id": "b_i", "user_id": "b_u", "genres": "b_g", "week": "b_w"}
ITEM_KEYS = ("item_id",)
ITEM_AND_USER_KEYS = ("item_id", "user_id")
ALL_EFFECTS = tuple(EFFECT_NAMES)
# Regularization penalty used when none has been tuned.
DEFAULT_PENALTY = 3.0
# Rules for deriving a row's week at scoring time. Training always uses the "day" rule.
WEEK_RULES = {"day": week_of_day, "instant": week_of_instant}

# Once only these keys remain, ratings can be pre-aggregated to one row per key combination.
_COARSE_KEYS = {"genres", "week"}
# Join genres right after the film to keep the genre strings out of the shuffle by user.
_JOIN_ORDER = ("item_id", "genres", "user_id", "week")


@dataclass(frozen=True)
class EffectModel:
    """The ``mean`` of ``n`` ratings, plus a table of ``n``, ``residual_sum`` and effect per key.

    The mean is None if there were no ratings. The tables are materialized and never collected.
    A model fitted on a bucketed split also keeps its user effects in ``in_buckets``, so it can
    score that split without a shuffle.
    """

    mean: float | None
    n: int
    penalty: float
    effects: Mapping[str, DataFrame]
    in_buckets: UserTable | None = None

    @property
    def mu(self) -> Column:
        """The global mean as a literal column."""
        return F.lit(self.mean).cast("double")

    def limited_to(self, keys: Sequence[str]) -> EffectModel:
        """Return the submodel for ``keys``, which must be a prefix of the fitted effects."""
        if list(keys) != list(self.effects)[: len(keys)]:
            raise ValueError(
                f"{list(keys)} are not the first effects of {list(self.effects)}"
            )
        return replace(self, effects={key: self.effects[key] for key in keys})

    def item_and_user_rows(self) -> DataFrame:
        """Union the film and user effects as ``kind``, ``id``, ``n`` and ``effect``."""
        items = self.effects["item_id"].selectExpr("'item'", "item_id", "n", "b_i")
        users = self.effects["user_id"].selectExpr("'user'", "user_id", "n", "b_u")
        return items.union(users).toDF("kind", "id", "n", "effect")

    def weeks_by_date(self) -> DataFrame:
        """Return ``n`` and ``b_w`` by ``week`` date, grouping weeks without a date under null."""
        weeks = self.effects["week"].groupBy(as_date(F.col("week")).alias("week"))
        return weeks.agg(F.sum("n").alias("n"), F.expr("sum(n * b_w) / sum(n) AS b_w"))

    def attach(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        week_rule: str = "instant",
    ) -> DataFrame:
        """Join each effect onto ``df``, with null for keys not seen in training.

        If ``df`` has no ``genres`` column, it is looked up in ``catalogue``.
        """
        if "week" in self.effects:
            df = df.withColumn(
                "week", WEEK_RULES[validate_week_rule(week_rule)](F.col("ts"))
            )
        needs_genres = "genres" in self.effects and "genres" not in df.columns
        to_join = dict(self.effects)
        if self.in_buckets is not None and is_bucketed(df):
            if to_join.pop("user_id", None) is not None:
                df = self.in_buckets.attach(df)
            if to_join.pop("item_id", None) is not None:
                df = df.withColumn("b_i", _item_effect_from_sums(self.penalty))
        tables = _lookup_tables(to_join, catalogue if needs_genres else None)
        added_columns = [
            table.columns[-1] for key_tables in tables.values() for table in key_tables
        ]
        joined = lookup(df, {key: tables[key] for key in _JOIN_ORDER if key in tables})
        return joined.select(*(f"`{name}`" for name in df.columns), *added_columns)

    def predictions_by_step(self) -> list[Column]:
        """Return the mean, then the cumulative prediction after each effect.

        The expressions require the columns added by ``attach``. Unseen keys contribute 0.
        """
        steps = [self.mu]
        for key in self.effects:
            steps.append(steps[-1] + F.coalesce(EFFECT_NAMES[key], F.lit(0.0)))
        return steps

    def predict(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        week_rule: str = "instant",
        strict: bool = False,
    ) -> DataFrame:
        """Add the effect columns and ``prediction``, the unclamped sum of the mean and effects.

        An unseen key contributes 0, or makes the prediction null if ``strict`` is set.
        """
        strict_prediction = sum(
            (F.col(EFFECT_NAMES[key]) for key in self.effects), self.mu
        )
        prediction = strict_prediction if strict else self.predictions_by_step()[-1]
        return self.attach(df, catalogue, week_rule).withColumn(
            "prediction", prediction
        )


def validate_week_rule(week_rule: str) -> str:
    """Validate and return ``week_rule``, so that jobs can fail fast on a typo."""
    if week_rule not in WEEK_RULES:
        raise ValueError(
            f"the week rule must be one of {list(WEEK_RULES)}, not {week_rule!r}"
        )
    return week_rule


def regularized_effect(penalty: float) -> Column:
    """Compute the regularized effect from the ``residual_sum`` and ``n`` columns."""
    return F.col("residual_sum") / (F.col("n") + penalty)


def _item_effect_from_sums(penalty: float) -> Column:
    """Compute the film effect from the ``item_sum`` and ``item_n`` columns."""
    return F.col("item_sum") / (F.col("item_n") + penalty)


def _lookup_tables(
    effects: Mapping[str, DataFrame], catalogue: DataFrame | None
) -> dict[str, list[DataFrame]]:
    tables = (
        {}
        if catalogue is None
        else {"item_id": [catalogue.select("item_id", "genres")]}
    )
    for key, table in effects.items():
        tables.setdefault(key, []).append(table.select(key, EFFECT_NAMES[key]))
    return tables


def _compute_residuals(
    df: DataFrame,
    keys: Sequence[str],
    effects: Mapping[str, DataFrame],
    catalogue: DataFrame | None,
    exit_stack: ExitStack | None = None,
) -> DataFrame:
    """Return ``df`` with a column for each of ``keys`` and ``effects`` subtracted from ``total``."""
    needs_genres = "genres" in {*keys, *effects} and "genres" not in df.columns
    tables = _lookup_tables(effects, catalogue if needs_genres else None)
    effect_sum = sum((F.col(EFFECT_NAMES[key]) for key in effects), F.lit(0.0))
    joined = lookup(df, tables, counts=effects, keep_until=exit_stack)
    return joined.withColumn("total", F.col("total") - F.col("n") * effect_sum)


def _aggregate_residuals(
    df: DataFrame,
    keys: Sequence[str],
    effects: Mapping[str, DataFrame],
    catalogue: DataFrame | None,
) -> DataFrame:
    """Subtract ``effects``, sum ``n`` and ``total`` by ``keys``, and materialize the result."""
    grouped = _compute_residuals(df, keys, effects, catalogue).groupBy(*keys)
    return materialize(
        grouped.agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "effects"
    )


def _preaggregate_residuals(
    df: DataFrame,
    keys: Sequence[str],
    effects: Mapping[str, DataFrame],
    catalogue: DataFrame | None,
) -> DataFrame:
    """Return the residuals after ``effects`` in a form that is cheap to sum by each of ``keys``.

    Each task sees a large share of all (genres, week) combinations. Rows that can be joined without
    a shuffle are therefore scanned twice instead of being shuffled into one row per combination.
    """
    is_partitioned = block_count(df) or is_bucketed(df)
    if is_partitioned and not effects and "genres" in df.columns:
        return df.select(*block_keys(df, *keys), "n", "total")
    return _aggregate_residuals(df, keys, effects, catalogue)


def film_sums(model: EffectModel) -> DataFrame:
    """Return each film's ``item_n`` and ``item_sum``, which determine its effect at any penalty."""
    item_effects = model.limited_to(ITEM_KEYS).effects["item_id"]
    return item_effects.selectExpr("item_id", "n AS item_n", "residual_sum AS item_sum")


def partition_for_joins(
    train: DataFrame, keys: Sequence[str], needed: bool = True
) -> AbstractContextManager[DataFrame]:
    """Prune ``train`` to the columns needed to fit ``keys`` and partition it into blocks.

    Effects can then be joined without shuffling the ratings. A bucketed split already includes the
    film sums and keeps its existing bucketing.
    """
    if "week" in keys and "ts" in train.columns:
        train = train.withColumn("week", week_of_day(F.col("ts")))
    input_columns = {*keys, "item_id", "rating", "item_n", "item_sum", PART, BLOCK}
    pruned = train.select([name for name in train.columns if name in input_columns])
    return in_blocks(pruned, needed and not is_bucketed(train))


def _with_count_and_total(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "week" in keys and "ts" in train.columns:
        train = train.withColumn("week", week_of_day(F.col("ts")))
    return train.withColumns({"n": F.lit(1), "total": F.col("rating")})


def _effect_table(key: str, sums: DataFrame, penalty: float) -> DataFrame:
    return sums.select(
        key, "n", "residual_sum", regularized_effect(penalty).alias(EFFECT_NAMES[key])
    )


def _fit_remaining_effects(
    model: EffectModel,
    train: DataFrame,
    keys: Sequence[str],
    catalogue: DataFrame | None,
) -> EffectModel:
    """Fit the remaining effects of a ``model`` already fitted on the first of ``keys``."""
    penalty = model.penalty
    effects = dict(model.effects)
    df, unapplied_effects = _with_count_and_total(train, keys), dict(effects)
    if keys[0] == "item_id" and "item_sum" in train.columns:
        residual = F.col("total") - _item_effect_from_sums(penalty)
        df, unapplied_effects = df.withColumn("total", residual), {}
    bucketed_effects = None
    if tuple(keys[:2]) == ITEM_AND_USER_KEYS and is_bucketed(df):
        user_sums = sum_by_user(
            df, {"n": F.lit(1), "residual_sum": F.col("total") - model.mu}
        )
        effects["user_id"] = _effect_table("user_id", user_sums.rows(), penalty)
        bucketed_effects = user_sums.derive("b_u", regularized_effect(penalty))
        df = bucketed_effects.attach(df).withColumn(
            "total", F.col("total") - F.col("b_u")
        )
    with ExitStack() as exit_stack:
        for position, key in enumerate(keys[len(effects) :], start=len(effects)):
            remaining_keys = keys[position:]
            if block_count(df) and len(remaining_keys) > 1:
                df = _compute_residuals(
                    df, remaining_keys, unapplied_effects, catalogue, exit_stack
                )
                unapplied_effects = {}
            if set(remaining_keys) == _COARSE_KEYS:
                df, unapplied_effects = (
                    _preaggregate_residuals(
                        df, remaining_keys, unapplied_effects, catalogue
                    ),
                    {},
                )
            coarse_tables = [
                table
                for name, table in unapplied_effects.items()
                if name in _COARSE_KEYS
            ]
            with in_blocks(df, needed=not all(map(is_small, coarse_tables))) as blocks:
                totals = _aggregate_residuals(
                    blocks, [key], unapplied_effects, catalogue
                )
            sums = centred_totals(totals, model.mu)
            effects[key] = unapplied_effects[key] = _effect_table(key, sums, penalty)
    return replace(model, effects=effects, in_buckets=bucketed_effects)


def model_from_totals(totals: DataFrame, key: str, penalty: float = 0.0) -> EffectModel:
    """Build a model with the mean and a single effect from ``n`` and ``total`` per ``key``."""
    n, mean = totals.selectExpr("coalesce(sum(n), 0)", "sum(total) / sum(n)").first()
    table = _effect_table(
        key, centred_totals(totals, F.lit(mean).cast("double")), penalty
    )
    return EffectModel(mean, n, penalty, {key: table})


def fit_effects(
    train: DataFrame,
    keys: Sequence[str] = ITEM_AND_USER_KEYS,
    penalty: float = 0.0,
    catalogue: DataFrame | None = None,
    reuse: EffectModel | None = None,
) -> EffectModel:
    """Fit the mean and then an effect for each of ``keys``, in order, on valid ratings.

    If ``train`` has no ``genres`` column, it is looked up in ``catalogue``. Film and user effects
    each need one aggregation of ``train``; genres and week share a third. The first aggregation is
    independent of the penalty, so it is skipped if ``reuse`` provides a model fitted on the same
    rows with the same first key. On a bucketed training split, the user effect needs no shuffle.
    """
    if not keys or len(set(keys)) < len(keys) or not set(keys) <= set(EFFECT_NAMES):
        raise ValueError(f"keys must be distinct ones of {ALL_EFFECTS}, not {keys}")
    if penalty < 0:
        raise ValueError(f"the penalty must not be negative, but is {penalty}")

    first_key = keys[0]
    if reuse is None:
        totals = _aggregate_residuals(
            _with_count_and_total(train, keys), [first_key], {}, catalogue
        )
        model = model_from_totals(totals, first_key, penalty)
        table = model.effects[first_key]
        transfer_ownership(totals, table)
    else:
        table = _effect_table(
            first_key, reuse.limited_to([first_key]).effects[first_key], penalty
        )
        model = EffectModel(reuse.mean, reuse.n, penalty, {first_key: table})
    if len(keys) == 1:
        return model
    broadcast_only = len(keys) == 2 and is_small(
        table.select(first_key, EFFECT_NAMES[first_key])
    )
    with partition_for_joins(train, keys, needed=not broadcast_only) as partitioned:
        return _fit_remaining_effects(model, partitioned, keys, catalogue)


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the rating count ``n`` and sum ``total`` by ``keys``. Supports streaming input."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def centred_totals(totals: DataFrame, mean: Column | None = None) -> DataFrame:
    """Add ``residual_sum`` as ``total - n * mean``, using the global mean by default."""
    if mean is None:
        mean = totals.selectExpr("sum(total) / sum(n)").scalar()
    return totals.withColumn("residual_sum", F.col("total") - F.col("n") * mean)


def item_effect_table(ratings: DataFrame, penalty: float = 0.0) -> DataFrame:
    """Return only the film table of ``fit_effects``, as one lazy, unmaterialized aggregation."""
    # A later join would push this filter into only one of the two uses of the totals, and Spark
    # would then scan the ratings twice instead of reusing one shuffle.
    totals = centred_totals(
        rating_totals(ratings.filter("item_id IS NOT NULL"), "item_id")
    )
    return totals.select(
        "item_id", "n", "residual_sum", regularized_effect(penalty).alias("b_i")
    )
