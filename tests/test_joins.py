"""Lookups have left join semantics and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from starmill.analyses.catalogue import join_catalogue_entries
from starmill.operators.joins import Salting, lookup
from starmill.session import is_small
from tests.support import (
    assert_rows,
    final_plan,
    create_df,
    largest_partition_share,
    settings,
)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookup_is_left_join_with_null_safe_string_keys(spark, broadcast_limit):
    rows = [(k, 1 if k % 2 else k % 40) for k in range(400)]
    films = [(1, "a"), (1, "b"), (2, None), (4, "a"), (99, "c")]
    years = {1: 1990, 6: 1995}
    effects = {"a": 0.5, None: -0.5}
    lookup_tables = {
        "item_id": [
            create_df(spark, films, "item_id bigint, genres string"),
            create_df(spark, years.items(), "item_id bigint, year int"),
        ],
        "genres": create_df(spark, effects.items(), "genres string, effect double"),
    }
    expected = [
        (k, item_id, genres, years.get(item_id), effects.get(genres))
        for k, item_id in rows
        for genres in [genres for film_id, genres in films if film_id == item_id]
        or [None]
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows(
            lookup(create_df(spark, rows, "k int, item_id bigint"), lookup_tables),
            expected,
        )


@pytest.mark.parametrize("hot_key", [7, -1], ids=["listed", "unlisted"])
def test_duplicate_rows_are_spread_across_partitions(spark, many_tasks, hot_key):
    join_key = (
        F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("item_id")
    )
    df = spark.range(0, 40_000, 1, 32).select(join_key)
    lookup_df = spark.range(40_000).selectExpr("id AS item_id", "id * 2 AS value")
    assert largest_partition_share(df.join(lookup_df, "item_id", "left")) > 0.5
    assert largest_partition_share(lookup(df, {"item_id": lookup_df})) < 0.3


def test_hot_key_from_single_input_partition_is_salted(spark, many_tasks):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id AS user_id", "id % 2 * id AS item_id"
    )
    lookup_df = spark.range(40_000).selectExpr("id AS item_id", "id * 2 AS value")
    assert largest_partition_share(lookup(df, {"item_id": lookup_df})) < 0.3


@pytest.mark.parametrize("identity", ["id AS note_id", "struct(id AS note_id) AS row"])
def test_non_rating_rows_are_salted_by_their_id_columns(spark, many_tasks, identity):
    edge_case_cols = ["0 AS `a.b_id`", "struct(0 AS twin_id, 0 AS TWIN_id) AS twins"]
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        identity, "id % 2 * id AS key", *edge_case_cols
    )
    lookup_df = spark.range(40_000).selectExpr("id AS key", "id * 2 AS value")
    assert largest_partition_share(lookup(df, {"key": lookup_df}).select("value")) < 0.3


def test_uniform_keys_are_not_salted(spark):
    assert Salting.measure(spark.range(1000), ["id"]).hot is None


def test_is_small_uses_session_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert is_small(spark.range(10))
        assert not is_small(spark.range(10_000))


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("100k", "BroadcastHashJoin"),
        ("20k", "ShuffledHashJoin"),
        ("1k", "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_table_size(spark, limit, join):
    df = spark.range(100_000).selectExpr("id % 4000 AS item_id")
    lookup_df = spark.range(4000).selectExpr("id AS item_id", "id * 2 AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        total = lookup(df, {"item_id": lookup_df}).agg(F.sum("value"))
        assert set(re.findall(r"\w+Join", final_plan(total))) == {join}
        assert total.first()[0] == 25 * 3999 * 4000


def test_film_with_many_titles_is_spread_across_partitions(spark, many_tasks):
    ratings = spark.range(20_010).selectExpr("id AS user_id", "id AS item_id")
    item_id_expr = "IF(id < 20000, id, 7) AS item_id"
    catalogue = spark.range(200_000).selectExpr(item_id_expr, "hex(id) AS title")
    joined = join_catalogue_entries(ratings, catalogue)
    counts = joined.selectExpr("count(*) AS n", "count(DISTINCT title) AS titles")
    assert_rows(counts, [(200_010, 200_000)])
    assert largest_partition_share(joined) < 0.3
