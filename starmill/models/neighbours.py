"""Item-based collaborative filtering on the residuals of the film and user effects.

Film similarity is the cosine similarity of the residual vectors. It is exact, so its cost grows
with the number of co-rated film pairs per user. Three optimizations limit that cost:

1. Films with too few users to have a neighbour are filtered out first.
2. The most active users, such as shared accounts, generate no candidate pairs. They are too few to
   make two films neighbours by themselves, so they only contribute to pairs that others generate.
3. Per-user pairs are never shuffled. Films are partitioned into groups with a bounded number of
   ratings, which are shuffled and stored once. Each task reads a *tile* of two groups, sums their
   products and emits only the top pairs for each film. A group is therefore read once for each
   other group, but never replicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.kernels.co_ratings import (
    BASKET_SCHEMA,
    DECIMALS,
    best_offers,
    best_pairs,
    packed,
)
from starmill.models.effects import EffectModel
from starmill.operators.blocks import (
    BLOCK,
    block_count,
    block_keys,
    in_blocks,
    sum_by_key_range,
    store_blocks,
)
from starmill.operators.joins import lookup, lookup_by_block
from starmill.operators.ranking import top_k_per_group, running_totals
from starmill.session import default_settings, run_concurrently
from starmill.storage.scratch import materialize, release, materialize_with

MIN_COMMON_USERS = 5
_MIN_NORM = 1e-9
_PAIR = ("user_id", "item_id")
# The films rated by a group's users are packed into rows of up to this many entries.
_BASKET_FILMS = 256
_GROUP_RATINGS = 4_000_000
# Use several tasks per group so that two groups are rarely sorted by the same task.
_TASKS_PER_GROUP = 4
# Tiles are scheduled in waves, each of which scans the residuals about this many times.
_COPIES_PER_WAVE = 4
# Prevent Spark from collapsing a union of single-partition DataFrames into one task.
_TASK_PER_TILE = {"spark.sql.unionOutputPartitioning": "false"}
_TILE_SUMS = "n_common bigint, n_busy bigint, dot double, busy_dot double"
# Each of the most active users takes one bit of a film's bitmask.
_MASK_BITS = 63


def _assign_film_groups(films: DataFrame) -> DataFrame:
    """Assign each film a ``group`` and materialize the result.

    Films are ordered by user count. Most share enough users only with popular films, so only a few
    tiles emit pairs for them. A film large enough to fill a group gets ``n_parts`` dedicated groups
    with negative ids, counting down from ``group``, and its users are hash-partitioned across them.
    """
    with_offsets, n_ratings = running_totals(films, ["n", "item_id"], "n", "before")
    min_groups = math.ceil(
        2 * math.sqrt(films.sparkSession.sparkContext.defaultParallelism)
    )
    size = min(_GROUP_RATINGS, n_ratings // min_groups + 1)
    group = F.expr(
        f"int(IF(n < {size}, before DIV {size}, -1 - before DIV {size})) AS group"
    )
    n_parts = F.expr(f"int(greatest(n DIV {size}, 1)) AS n_parts")
    film_groups = with_offsets.select("item_id", "norm", "mask", "busy", group, n_parts)
    return materialize(film_groups, "film-groups")


def _store_groups(
    residuals: DataFrame, films: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Write ``packed`` films and residuals partitioned by group; return them and the group ids."""
    spark = residuals.sparkSession
    film_groups = _assign_film_groups(films)
    group_lookup = film_groups.select("item_id", "group", "n_parts")
    rows = lookup(residuals, {"item_id": group_lookup}, {"item_id": films}).selectExpr(
        "group - pmod(hash(user_id), n_parts) AS group",
        "user_id",
        "item_id",
        "residual",
    )
    exploded_group = F.expr("explode(sequence(group - n_parts + 1, group))")
    members = film_groups.withColumn("group", exploded_group).drop("n_parts")
    groups = sorted(row.group for row in members.select("group").distinct().collect())
    n_tasks = _TASKS_PER_GROUP * len(groups) + 1
    inputs = rows.dropna(subset=["group", "user_id"]), members
    grouped_rows, grouped_films = (
        df.repartition(n_tasks, "group").groupBy("group") for df in inputs
    )

    def pack_group(residual_table: pa.Table, film_table: pa.Table) -> pa.Table:
        return packed(residual_table, film_table, _BASKET_FILMS)

    def write_groups(path: str) -> DataFrame:
        schema = f"{members.schema.toNullable().toDDL()}, {BASKET_SCHEMA}"
        grouped_rows.cogroup(grouped_films).applyInArrow(
            pack_group, schema
        ).write.partitionBy("group").parquet(path)
        return spark.read.schema(schema).parquet(path)

    packed_df = materialize_with(spark, "grouped-residuals", write_groups)
    release(film_groups)
    return packed_df, groups


def _tile_pairs(
    packed_df: DataFrame, low: int, high: int, k: int, min_common: int
) -> DataFrame:
    """Read two stored groups and compute their ``best_pairs`` in a single task.

    Partial sums over a subset of a film's users have ``whole`` set to false and are not pruned.
    """
    is_complete = low >= 0

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        limits = (k, min_common) if is_complete else (len(tile), 1)
        yield from best_pairs(tile, *limits).to_batches()

    id_type = packed_df.schema["item_id"].dataType.simpleString()
    tile = packed_df.filter(f"group IN ({low}, {high})").coalesce(1)
    pairs = tile.mapInArrow(
        score_tile, f"item_id {id_type}, similar_id {id_type}, {_TILE_SUMS}"
    )
    return pairs.withColumn("whole", F.lit(is_complete))


def _pair_sums(
    residuals: DataFrame, films: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Materialize ``n_common`` and ``dot`` for the pairs that may be in a film's top ``k``.

    Both include the most active users recorded in ``films``. ``dot`` is divided by the two norms.
    """
    if films.isEmpty():
        return films.selectExpr(
            "item_id", "item_id AS similar_id", "n AS n_common", "norm AS dot"
        )
    spark, (packed_df, groups) = residuals.sparkSession, _store_groups(residuals, films)
    tiles = list(combinations_with_replacement(groups, 2))
    n_waves = math.ceil(len(groups) / _COPIES_PER_WAVE)

    def run_wave(index: int) -> DataFrame:
        tile_dfs = (
            _tile_pairs(packed_df, *tile, k, min_common)
            for tile in tiles[index::n_waves]
        )
        return materialize(reduce(DataFrame.union, tile_dfs), "tile-pairs")

    with default_settings(spark, _TASK_PER_TILE):
        waves = run_concurrently(
            spark, {str(i): partial(run_wave, i) for i in range(n_waves)}
        )
    candidates = reduce(DataFrame.union, waves.values())
    pair_keys = ["item_id", "similar_id"]
    partials = candidates.filter("NOT whole").groupBy(pair_keys)
    merged = partials.agg(
        F.expr("sum(n_common) + max(n_busy) AS n_common"),
        F.expr("sum(dot) + max(busy_dot) AS dot"),
    )
    complete = candidates.filter("whole").selectExpr(
        *pair_keys, "n_common + n_busy", "dot + busy_dot"
    )
    pairs = materialize(
        merged.filter(F.col("n_common") >= min_common).union(complete), "film-pairs"
    )
    release(packed_df, *waves.values())
    return pairs


def _collect_user_residuals(user_ids: list[int]) -> Column:
    """Aggregate a film's residuals into an array with one entry per given user, null if unrated."""
    residuals = (
        F.max(F.when(F.col("user_id") == uid, F.col("residual"))) for uid in user_ids
    )
    return F.array(*residuals).cast("array<double>")


def _user_bitmask(user_ids: list[int]) -> Column:
    """Aggregate a bitmask of which of the given users rated a film."""
    bits = (
        F.expr(f"IF(user_id = {uid}L, {1 << bit}L, 0L)")
        for bit, uid in enumerate(user_ids)
    )
    return F.bit_or(sum(bits, F.lit(0).cast("long")))


def mean_residuals(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Materialize the mean ``residual`` for each user-film pair."""
    if "week" not in model.effects:
        ratings = ratings.drop("ts")
    with in_blocks(ratings) as rows:
        residual = F.col("rating") - F.col("prediction")
        scored = model.predict(rows).withColumns(
            {"miss": residual, "n": residual.isNotNull().cast("int")}
        )
        totals = sum_by_key_range(scored, _PAIR, ["miss", "n"])
        means = totals.selectExpr(
            *block_keys(totals, *_PAIR), "try_divide(miss, n) AS residual"
        )
        return store_blocks(means, "residuals")


def similar_films(
    residuals: DataFrame, k: int = 10, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Find each film's ``k`` nearest neighbours that share at least ``min_common`` users with it.

    Takes the output of ``mean_residuals``. Returns ``item_id``, ``place``, ``similar_id``,
    ``n_common`` and ``similarity``, for positive similarities only. Ties go to the smaller id.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be positive, not {min_common}")
    user_counts = (
        residuals.groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    )
    top_users = [
        row.user_id for row in user_counts.take(min(min_common - 1, _MASK_BITS))
    ]
    films = residuals.groupBy("item_id").agg(
        F.count("*").alias("n"),
        F.expr("sqrt(sum(residual * residual)) AS norm"),
        _collect_user_residuals(top_users).alias("busy"),
        _user_bitmask(top_users).alias("mask"),
    )
    is_eligible = (F.col("n") >= min_common) & (F.col("norm") > _MIN_NORM)
    films = materialize(films.filter(is_eligible), "films")

    with in_blocks(residuals) as rows:
        pairs = _pair_sums(
            rows.filter(~F.col("user_id").isin(top_users)), films, k, min_common
        )

    similarities = pairs.withColumnRenamed("dot", "similarity")
    rounded = F.round("similarity", DECIMALS)
    symmetric_pairs = similarities.filter(rounded > 0).selectExpr(
        "stack(2, item_id, similar_id, similar_id, item_id) AS (item_id, similar_id)",
        "n_common",
        "similarity",
    )
    top_k = top_k_per_group(
        symmetric_pairs, ["item_id"], [rounded.desc(), "similar_id"], k
    )
    return top_k.select("item_id", "place", "similar_id", "n_common", "similarity")


def _score_candidates_with_shuffle(
    residuals: DataFrame, neighbour_lists: DataFrame, k: int
) -> DataFrame:
    """Compute ``best_offers`` by shuffling on user and film, which scales to very active users."""
    candidates = lookup(residuals, {"item_id": neighbour_lists}).select(
        "*", F.inline("neighbours")
    )
    contribution = F.col("residual") * F.col("similarity")
    top_contributor = F.min(F.struct(-F.round(contribution, DECIMALS), "item_id"))[
        "item_id"
    ]
    scored = candidates.groupBy("user_id", "similar_id").agg(
        F.sum(contribution).alias("score"),
        F.count("*").alias("n_sources"),
        top_contributor.alias("because_id"),
    )
    rounded = F.round("score", DECIMALS)
    positive_scores = scored.filter(rounded > 0).withColumnRenamed(
        "similar_id", "item_id"
    )
    unrated = positive_scores.join(residuals, ["user_id", "item_id"], "left_anti")
    top_k = top_k_per_group(unrated, ["user_id"], [rounded.desc(), "item_id"], k)
    return top_k.select(
        "user_id", "place", "item_id", "score", "n_sources", "because_id"
    )


def recommend_from_neighbours(
    residuals: DataFrame, similarities: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend each user's top ``k`` unrated films from the ``similar_films`` of those they rated.

    A rated film adds its residual times the similarity to each neighbour, so a disliked film counts
    against its neighbours. ``score`` sums the ``n_sources`` contributions and must be positive, and
    ``because_id`` is the film that contributes most. Ties go to the smaller id.

    Large ``mean_residuals`` outputs are partitioned into user blocks, where contributions are summed
    without a shuffle. Only users who span blocks are shuffled, so a hot user cannot overload a task.
    """
    neighbours = F.collect_list(F.struct("similar_id", "similarity")).alias(
        "neighbours"
    )
    neighbour_lists = materialize(
        similarities.groupBy("item_id").agg(neighbours), "neighbours"
    )
    if not block_count(residuals):
        return _score_candidates_with_shuffle(residuals, neighbour_lists, k)
    blocks_per_user = (
        residuals.select(BLOCK, "user_id").distinct().groupBy("user_id").count()
    )
    spanning_users = materialize(
        blocks_per_user.filter("count > 1").select("user_id"), "spanning-users"
    )
    spanning_recs = _score_candidates_with_shuffle(
        materialize(
            residuals.join(spanning_users, "user_id", "semi").drop(BLOCK), "residuals"
        ),
        neighbour_lists,
        k,
    )

    def score_block(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
        return best_offers(rows, neighbours, k)

    local_residuals = residuals.join(spanning_users, "user_id", "anti").groupBy(BLOCK)
    block_neighbours = lookup_by_block(residuals, ["item_id"], neighbour_lists).filter(
        "neighbours IS NOT NULL"
    )
    return (
        local_residuals.cogroup(block_neighbours.groupBy(BLOCK))
        .applyInArrow(score_block, spanning_recs.schema)
        .union(spanning_recs)
    )
