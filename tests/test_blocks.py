"""Tests that block-partitioned ratings give the same results without a shuffle for every join."""

import json
import random

import numpy as np

from starmill.analyses.inspection import summarise_columns
from starmill.models import neighbours
from starmill.operators.blocks import BLOCK, in_blocks, allows_subset_key_joins
from starmill.operators.joins import lookup
from tests.support import assert_rows, create_df, measuring

RESIDUALS_SCHEMA = "user_id bigint, item_id bigint, residual double"


def test_lookup_does_not_shuffle_block_partitioned_rows(spark, no_broadcasts, tmp_path):
    df = spark.range(0, 20_000, 1, 3).selectExpr(
        "id", "nullif(id % 2 * id % 50, 3) AS item_id"
    )
    lookup_df = spark.range(40).selectExpr("id AS item_id", "id * 2 AS value")
    with measuring(spark, tmp_path / "log") as metrics, in_blocks(df) as blocks:
        actual = lookup(blocks, {"item_id": lookup_df}).drop(BLOCK).toArrow()
    assert_rows(
        actual, df.join(lookup_df, "item_id", "left").select("id", "item_id", "value")
    )
    assert metrics["shuffled"] < 1000
    assert not allows_subset_key_joins(spark)


def test_item_pairs_are_not_shuffled(spark, no_broadcasts, tmp_path):
    rng = random.Random(1)
    items_by_user = {user: rng.sample(range(1500), 150) for user in range(100)}
    rows = [
        (user, item, rng.gauss(0, 1))
        for user, items in items_by_user.items()
        for item in items
    ]
    with measuring(spark, tmp_path / "log") as metrics:
        assert (
            neighbours.similar_films(create_df(spark, rows, RESIDUALS_SCHEMA))
            .toArrow()
            .num_rows
        )
    assert metrics["shuffled"] < 8 * len(rows)


def test_residuals_are_shuffled_once_for_all_tiles(
    spark, no_broadcasts, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "_GROUP_RATINGS", 8000)
    columns = ["id DIV 40 AS user_id", "id % 60 AS item_id", "sin(id) AS residual"]
    residuals = spark.range(0, 80_000, 1, 4).selectExpr(*columns)
    with measuring(spark, tmp_path / "log") as metrics:
        assert neighbours.similar_films(residuals).toArrow().num_rows == 600
    assert metrics["shuffled_bytes"] < 40 * 80_000
    events = map(json.loads, (tmp_path / "log" / "events").read_bytes().splitlines())
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    tile_tasks = sum(
        stage["Number of Tasks"] for stage in stages if "MapInArrow" in str(stage)
    )
    assert tile_tasks == 10 * 11 / 2


def test_similar_films_matches_numpy_with_split_tiles_and_multiple_waves(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbours, "_GROUP_RATINGS", 100)
    monkeypatch.setattr(neighbours, "_COPIES_PER_WAVE", 2)
    rng = np.random.default_rng(1)
    # The first two items each have more ratings than fit in one group.
    is_rated = rng.random((150, 14)) < [1, 0.9, *[0.2] * 12]
    matrix = rng.normal(size=is_rated.shape) * is_rated
    matrix[:, 1] += matrix[:, 0] * is_rated[:, 1]
    n_common = is_rated.T.astype(int) @ is_rated
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    expected = []
    for item, cosines in enumerate(normalized.T @ normalized):
        candidates = [
            k
            for k in np.argsort(-cosines)[1:]
            if cosines[k] > 0 and n_common[item, k] >= 5
        ]
        ranked = enumerate(candidates[:2], 1)
        expected += [
            (item, rank, k, n_common[item, k], cosines[k]) for rank, k in ranked
        ]
    rows = [(user, item, matrix[user, item]) for user, item in np.argwhere(is_rated)]
    assert_rows(
        neighbours.similar_films(create_df(spark, rows, RESIDUALS_SCHEMA), k=2),
        expected,
    )


def test_distinct_timestamp_count_splits_large_partition_across_tasks(
    spark, no_broadcasts, tmp_path
):
    columns = [
        "id % 7 AS user_id",
        "1L AS item_id",
        "3D AS rating",
        "nullif(id, 0) AS ts",
    ]
    ratings = spark.range(0, 40_000, 1, 1).selectExpr(*columns)
    with measuring(spark, tmp_path / "log"):
        actual = summarise_columns(
            ratings, create_df(spark, [(1, "a", None)], "movies")
        ).collect()
    assert ("ts", 4, "bigint", 40_000, 1, 39_999) in map(tuple, actual)
    events = map(json.loads, (tmp_path / "log" / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 10_000
    )
