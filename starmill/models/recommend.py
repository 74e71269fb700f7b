"""Top-k recommendations of unrated films, without scoring every user-film pair.

An additive model ranks films in the same order for every user, so a user's recommendations are the
first ``k`` films in the global ranking that they have not rated.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.models.effects import (
    ITEM_KEYS,
    ITEM_AND_USER_KEYS,
    DEFAULT_PENALTY,
    EffectModel,
    fit_effects,
    regularized_effect,
)
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_k_rows, top_k_per_group, number_rows
from starmill.operators.split import Split
from starmill.operators.stacking import union_with_label
from starmill.session import run_concurrently
from starmill.storage.scratch import materialize

# Size of the candidate shortlist, as a multiple of k.
_SHORTLIST_FACTOR = 8
# Minimum rating for a film to count as liked.
LIKED_RATING = 4.0


def _first_missing_ranks(users: DataFrame, rated_ranks: DataFrame, k: int) -> DataFrame:
    """Return each user's first ``k`` ranks, counting from 1, that are not in ``rated_ranks``.

    A gap starts at 1 or right after a rated rank, so the result lies within ``k`` ranks of the
    first ``k`` gap starts. Every join is keyed on user and rank to avoid skew from heavy users.
    """

    def take_first_unrated(ranks: DataFrame) -> DataFrame:
        unrated = ranks.join(rated_ranks, ["user_id", "rank"], "left_anti")
        return top_k_per_group(unrated, ["user_id"], ["rank"], k)

    next_ranks = rated_ranks.selectExpr("user_id", "rank + 1 AS rank")
    gap_starts = take_first_unrated(
        next_ranks.unionByName(users.selectExpr("user_id", "1L AS rank"))
    )
    candidates = gap_starts.selectExpr(
        "user_id", f"explode(sequence(rank, rank + {k - 1})) AS rank"
    )
    return take_first_unrated(candidates.distinct())


def _recommend_from_all_films(
    users: DataFrame, ratings: DataFrame, ranked_films: DataFrame, k: int
) -> DataFrame:
    user_flags = users.select("user_id", F.lit(True).alias("avid"))
    user_ratings = lookup(ratings, {"user_id": user_flags}).filter("avid")
    user_ratings = materialize(
        user_ratings.select("user_id", "item_id").distinct(), "avid-ratings"
    )
    rated_ranks = (
        lookup(user_ratings, {"item_id": ranked_films})
        .select("user_id", "rank")
        .dropna()
    )
    top_ranks = materialize(_first_missing_ranks(users, rated_ranks, k), "avid-picks")
    return lookup(top_ranks, {"rank": ranked_films, "user_id": users}).dropna(
        subset="item_id"
    )


def top_k_unrated(
    users: DataFrame, ratings: DataFrame, films: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` unrated ``films`` with the highest ``score`` for each user in ``users``.

    Scores are compared to six decimals, and ties go to the smaller id. The result has ``place`` and
    the columns of both tables. Most users are served from a fixed shortlist of the top films.
    Users who have rated most of the shortlist fall back to a ranking of all films.
    """
    ratings = ratings.select("user_id", "item_id")
    order = [F.round("score", 6).desc(), "item_id"]
    columns = [*users.columns, "place", *films.columns]

    shortlist_size = _SHORTLIST_FACTOR * k
    shortlist = F.broadcast(top_k_rows(films, order, shortlist_size, "rank"))
    seen = ratings.join(shortlist, "item_id").groupBy("user_id")
    users = users.join(seen.agg(F.collect_set("rank").alias("seen")), "user_id", "left")
    users = materialize(users.withColumn("seen", F.expr("nvl(seen, array())")), "seen")

    needs_fallback = F.size("seen") > shortlist_size - k
    unseen = f"slice(array_except(sequence(1, {k} + size(seen)), seen), 1, {k})"
    top_ranks = users.filter(~needs_fallback).selectExpr(
        "*", f"posexplode({unseen}) AS (before, rank)"
    )
    recs = (
        top_ranks.withColumn("place", F.col("before") + 1)
        .join(shortlist, "rank")
        .select(*columns)
    )

    fallback_users = users.filter(needs_fallback).drop("seen")
    if fallback_users.isEmpty():
        return recs
    ranked_films = number_rows(films, order, "rank")
    fallback_recs = _recommend_from_all_films(
        materialize(fallback_users, "avid-users"), ratings, ranked_films, k
    )
    return recs.unionByName(fallback_recs.select(*columns))


def recommend(
    model: EffectModel, ratings: DataFrame, films: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` of ``films`` to each user in ``model``, excluding pairs in ``ratings``.

    Returns ``user_id``, ``place``, ``item_id`` and ``prediction``.
    """
    effects = model.limited_to(ITEM_AND_USER_KEYS).effects
    candidates = effects["item_id"].join(films, "item_id", "left_semi")
    candidates = candidates.selectExpr("item_id", "b_i AS score")
    recs = top_k_unrated(
        effects["user_id"].select("user_id", "b_u"), ratings, candidates, k
    )
    prediction = model.mu + F.col("score") + F.col("b_u")
    return recs.select("user_id", "place", "item_id", prediction.alias("prediction"))


def _liked_films(split: Split, liked_rating: float) -> DataFrame:
    """Return the distinct user-film pairs that are liked in validation and absent from train."""
    keys = ["user_id", "item_id"]
    liked = split.validation.filter(F.col("rating") >= liked_rating)
    combined = union_with_label(
        {True: liked.select(keys), False: split.train.select(keys)}, "new"
    )
    return (
        combined.groupBy(keys)
        .agg(F.bool_and("new").alias("new"))
        .filter("new")
        .select(keys)
    )


def compare_recommenders(
    split: Split,
    k: int = 10,
    penalty: float = DEFAULT_PENALTY,
    liked_rating: float = LIKED_RATING,
) -> DataFrame:
    """Evaluate recommendations ranked by popularity, plain effects and regularized effects.

    Precision, recall and NDCG are averaged over the ``n_users`` who liked at least one film they
    had not rated in train. ``n_items`` is the number of distinct films recommended to them.
    """
    liked = materialize(_liked_films(split, liked_rating), "liked")
    users = materialize(
        liked.groupBy("user_id").agg(F.count("*").alias("n_liked")), "users"
    )
    n_users = users.count()
    films = fit_effects(split.train, ITEM_KEYS).effects["item_id"]
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(k)))
    )
    gain = 1 / F.log2(F.col("place") + 1)
    hit_weights = {
        f"precision_at_{k}": F.lit(1 / k),
        f"recall_at_{k}": 1 / F.col("n_liked"),
        f"ndcg_at_{k}": gain / ideal_dcg[F.least("n_liked", F.lit(k)) - 1],
    }
    metrics = [
        (F.sum(F.when(F.col("hit"), weight).otherwise(0)) / n_users).alias(name)
        for name, weight in hit_weights.items()
    ]

    def evaluate(score: Column) -> DataFrame:
        recs = top_k_unrated(
            users, split.train, films.select("item_id", score.alias("score")), k
        )
        with_hits = recs.join(
            liked.withColumn("hit", F.lit(True)), liked.columns, "left"
        )
        grouped = with_hits.groupBy(F.lit(n_users).cast("long").alias("n_users"))
        return grouped.agg(*metrics, F.count_distinct("item_id").alias("n_items"))

    scores = {
        "popular": F.col("n"),
        "plain": regularized_effect(0.0),
        "regularized": regularized_effect(penalty),
    }
    jobs = {method: partial(evaluate, score) for method, score in scores.items()}
    return union_with_label(run_concurrently(liked.sparkSession, jobs), "method")
