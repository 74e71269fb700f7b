"""Tests for top-k selection and row numbering."""

import random

from pyspark.sql import functions as F

from starmill.operators.ranking import (
    top_k_rows,
    top_k_per_group,
    number_rows,
    top_with_ties,
)
from tests.support import assert_rows, final_plan, create_df, largest_partition_share

COUNTS = [("a", 5), ("b", 4), ("c", 4), ("d", 1)]


def test_top_with_ties_keeps_ties_and_top_k_rows_truncates(spark):
    counts = create_df(spark, COUNTS, "title string, n bigint")
    assert_rows(top_with_ties(counts, "n", 2), [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)])
    assert_rows(top_with_ties(counts, "n", 9).select("place"), [(1,), (2,), (2,), (4,)])
    assert_rows(
        top_k_rows(counts, [F.desc("n"), "title"], 2), [("a", 5, 1), ("b", 4, 2)]
    )


def test_top_k_rows_limits_each_partition_before_merging(spark):
    top_rows = top_k_rows(spark.range(0, 1000, 1, 8), [F.desc("id")], 3)
    assert_rows(top_rows.filter("place > 1").select("id"), [(998,), (997,)])
    assert "TakeOrderedAndProject" in final_plan(top_rows)


def test_tied_rows_stay_distributed_across_partitions(spark):
    tied = top_with_ties(spark.range(0, 8000, 1, 8).withColumn("n", F.lit(3)), "n", 20)
    assert tied.count() == 8000
    assert largest_partition_share(tied) < 0.2


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 2)
    top_rows = top_k_per_group(df, ["k"], ["id"], 2)
    assert_rows(top_rows, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in final_plan(top_rows)


def test_row_numbers_follow_global_sort_order(spark, many_tasks):
    values = random.Random(1).choices(range(300), k=2000)
    numbered = number_rows(
        create_df(spark, zip(values), "x int"), [F.desc("x")], "place"
    )
    assert_rows(
        numbered, [(x, k) for k, x in enumerate(sorted(values, reverse=True), 1)]
    )


def test_duplicate_rows_are_numbered_by_multiple_tasks(spark, many_tasks):
    duplicates = spark.range(0, 16_000, 1, 16).selectExpr("id DIV 16000 AS x")
    numbered = number_rows(duplicates, ["x"], "place")
    assert_rows(numbered, [(0, k) for k in range(1, 16_001)])
    assert len(numbered.inputFiles()) >= 4


def test_ranking_handles_empty_input(spark):
    empty_df = create_df(spark, [], "n bigint")
    assert number_rows(empty_df, ["n"], "place").isEmpty()
    assert top_with_ties(empty_df, "n", 3).isEmpty()
