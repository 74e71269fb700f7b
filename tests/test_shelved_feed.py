"""Tests for merging feed batches into partitioned ratings while preserving partition pruning."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmill.streaming.incremental import IncrementalPartitionedRatings
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_file_mtimes,
    final_plan,
    create_df,
    measuring,
    stopping_at,
)

# Item 8 is in the catalogue but has no historical ratings; item 9 is not in the catalogue.
FILMS = [
    (item_id, f"Film {item_id}", ("Drama", "Comedy")[item_id % 2])
    for item_id in range(9)
]
RATING_LOG = [(user, user % 8, 3.0, user) for user in range(6400)]
LOGGED_AT = datetime.datetime(2009, 1, 1, tzinfo=datetime.UTC)


def _make_rating(event_id):
    return event_id, event_id % 10, 4.5, 10**9 + event_id


def _events(spark, event_ids):
    invalid_rows = [(-1, 1, 1, None, 5, LOGGED_AT), (-2, 1, 1, 2.0, None, LOGGED_AT)]
    return create_df(
        spark,
        [(key, *_make_rating(key), LOGGED_AT) for key in event_ids] + invalid_rows,
        "rating_feed",
    )


def _open(spark, tmp_path):
    return IncrementalPartitionedRatings(
        spark, str(tmp_path / "shelved"), create_df(spark, FILMS, "movies")
    )


@pytest.fixture
def shelved(spark, tmp_path):
    table = _open(spark, tmp_path)
    table.start(create_df(spark, RATING_LOG, "ratings"))
    return table


def test_merge_preserves_history_files_and_partition_pruning(spark, tmp_path, shelved):
    history_mtimes = get_file_mtimes(tmp_path / "shelved" / "history")
    shelved.merge("large", _events(spark, range(2000)))
    assert get_file_mtimes(tmp_path / "shelved" / "history") == history_mtimes

    pruned_df = shelved.holding(F.col("title") == "Film 8")
    with measuring(spark, tmp_path / "log") as metrics:
        assert "dynamicpruning" in final_plan(pruned_df)
    assert metrics["read"] < (len(RATING_LOG) + 2000) / 10
    assert_rows(pruned_df.filter("item_id = 8"), map(_make_rating, range(8, 2000, 10)))


def test_merge_is_exactly_once_across_overlaps_crashes_and_compaction(
    spark, tmp_path, shelved, monkeypatch
):
    shelved.merge("a", _events(spark, [*range(20), 3]))
    with stopping_at(monkeypatch, "batches-1-2/ratings"), pytest.raises(SimulatedCrash):
        shelved.merge("b", _events(spark, range(10, 30)))
    assert_rows(
        shelved.holding(F.lit(True)), [*RATING_LOG, *map(_make_rating, range(20))]
    )

    shelved = _open(spark, tmp_path)
    for name, event_ids in {
        "a": range(20),
        "nothing-new": range(5),
        "c": range(25, 40),
    }.items():
        shelved.merge(name, _events(spark, event_ids))
    with stopping_at(monkeypatch, "batches-0-4/ratings"), pytest.raises(SimulatedCrash):
        shelved.compact()
    before_df = shelved.holding(F.lit(True))
    shelved.compact()
    after_df = shelved.holding(F.lit(True))
    for ratings_df in (before_df, after_df):
        assert_rows(ratings_df, [*RATING_LOG, *map(_make_rating, range(40))])
    assert (
        sum("/batches-" in file and "shelf=" in file for file in after_df.inputFiles())
        == 1
    )


def test_merge_before_start_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="call start"):
        _open(spark, tmp_path).merge("a", _events(spark, range(3)))
