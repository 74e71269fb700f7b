"""Queries for one title or genre combination avoid scanning and shuffling unrelated ratings."""

import pytest
from pyspark.sql import functions as F

from starmill.operators import bloom
from starmill.plans import segments, segments_sql, trends
from starmill.sources.tables import read_usable_ratings
from tests.support import (
    assert_matches_sql,
    assert_rows,
    final_plan,
    create_df,
    measuring,
)


@pytest.fixture(scope="module")
def shelves_dir(spark, larger_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shelves"))
    segments.shelve_ratings(spark, larger_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def shelves(spark, larger_dir, shelves_dir):
    return segments.read_partitioned_ratings(spark, larger_dir, shelves_dir)


@pytest.fixture(scope="module")
def title(shelves):
    """Return the title of a frequently rated film that is not the hot key."""
    return (
        shelves.films.dropna(subset="title")
        .orderBy(F.desc("n"), "item_id")
        .take(4)[-1]
        .title
    )


def test_partitions_contain_all_ratings_and_are_balanced_despite_skew(
    spark, larger_dir, shelves
):
    assert_rows(shelves.ratings.drop("shelf"), read_usable_ratings(spark, larger_dir))
    partition_sizes = (
        shelves.ratings.groupBy("shelf").count().toArrow()["count"].to_pylist()
    )
    assert len(partition_sizes) == len(shelves.ratings.inputFiles()) == 64
    assert max(partition_sizes) < 1.25 * sum(partition_sizes) / 64


def test_title_filter_prunes_most_partitions(
    spark, shelves, title, no_broadcasts, tmp_path
):
    pruned_df = shelves.holding(F.col("title") == title)
    with measuring(spark, tmp_path / "log") as metrics:
        plan = final_plan(pruned_df)
    assert "dynamicpruning" in plan
    # Partition files are evenly sized and read in full, so rows read reflects files opened.
    assert 0 < metrics["read"] - shelves.films.count() < shelves.ratings.count() / 10


def test_trends_from_partitioned_ratings_match_unpartitioned(
    spark, larger_dir, shelves_dir, title
):
    expected = trends.title_yearly_trend(spark, larger_dir, title).toArrow()
    assert len(expected) == 80
    options = {"shelves_dir": shelves_dir}
    assert_rows(
        trends.title_yearly_trend(spark, larger_dir, title, **options), expected
    )
    assert_rows(
        segments.title_trend_bands(spark, larger_dir, [title, "?"], **options), expected
    )


def test_partitioned_genre_ratings_match_sql(
    spark, larger_dir, shelves_dir, no_broadcasts
):
    result = segments.genre_ratings(spark, larger_dir, shelves_dir=shelves_dir)
    assert_matches_sql(result, larger_dir, segments_sql.GENRE_RATINGS)


def test_rejects_partitions_from_different_dataset(spark, sample_dir, shelves_dir):
    with pytest.raises(ValueError, match="was not made from"):
        trends.genre_yearly_trend(spark, sample_dir, shelves_dir=shelves_dir)


@pytest.mark.parametrize("n_keys", [500, 2000])
def test_shuffle_volume_scales_with_segment_size(
    spark, no_broadcasts, tmp_path, n_keys
):
    df = spark.range(300_000).selectExpr("id DIV 3 AS key")
    keys_df = spark.range(n_keys).selectExpr("int(37 * id) AS key")
    with measuring(spark, tmp_path / "log") as metrics:
        result = bloom.semi_join(df, keys_df, "key").toArrow()
    assert_rows(result, [(37 * key,) for key in range(n_keys)] * 3)
    assert metrics["shuffled"] < 8 * n_keys + 3000


def test_semi_join_handles_saturated_bloom_filter_and_null_keys(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    keys = [(None,), *((f"k{key}",) for key in range(200))]
    df, keys_df = (
        create_df(spark, rows, "key string") for rows in (keys * 2, keys[:90] * 3)
    )
    assert_rows(bloom.semi_join(df, keys_df, "key"), keys[:90] * 2)
