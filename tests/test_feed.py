"""Feed results do not depend on event order, batch boundaries or restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmill.plans import feed, feed_sql
from starmill.sources.tables import read_table
from starmill.streaming import live
from starmill.streaming.incremental import FilmTotals, LatestRatings
from tests import odd_data
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    create_df,
    measuring,
    run_sql,
    stopping_at,
    write_tables,
)


def _make_overlapping_batches():
    """Return the feed events in random order, split into three overlapping batches."""
    events = odd_data.rating_feed()
    random.Random(2).shuffle(events)
    return events[:130], events[100:250], events[230:] + events[:20]


@pytest.fixture
def data_dir(odd_dir, tmp_path):
    """Create a data directory with ratings, movies and an empty feed."""
    directory = tmp_path / "data"
    (directory / "rating_feed.parquet").mkdir(parents=True)
    for name in ("ratings.parquet", "movies.parquet"):
        shutil.copy(Path(odd_dir) / name, directory)
    return str(directory)


def _write_feed_batch(data_dir, batch_index):
    table = arrow_table(_make_overlapping_batches()[batch_index], "rating_feed")
    pq.write_table(table, f"{data_dir}/rating_feed.parquet/{batch_index}.parquet")


@pytest.mark.parametrize(
    ("name", "last_write"),
    [
        ("stream_ingest_ratings", "left_out/"),
        ("stream_item_effects", "table/"),
        ("stream_user_params", "table/"),
        ("stream_weekly_means", "table/"),
        ("stream_top_titles", "rankings/"),
        ("stream_model_rmse", "table/"),
    ],
)
def test_streams_resume_after_crash(
    spark, data_dir, tmp_path, monkeypatch, name, last_write
):
    job = getattr(feed, name)
    output_dir = str(tmp_path / "out")
    _write_feed_batch(data_dir, 0)
    job(spark, data_dir, output_dir)
    _write_feed_batch(data_dir, 1)
    with stopping_at(monkeypatch, last_write), pytest.raises(StreamingQueryException):
        job(spark, data_dir, output_dir)
    _write_feed_batch(data_dir, 2)
    assert_matches_sql(
        job(spark, data_dir, output_dir), data_dir, getattr(feed_sql, name.upper())
    )


def test_invalid_events_are_quarantined_once(spark, odd_dir, tmp_path):
    feed.stream_ingest_ratings(spark, odd_dir, str(tmp_path))
    statement = """SELECT DISTINCT event_id FROM rating_feed
                   WHERE ts IS NULL OR rating IS NULL OR NOT isfinite(rating)"""
    quarantined = spark.read.parquet(f"{tmp_path}/ingest/left_out/*").select("event_id")
    assert_rows(quarantined, run_sql(odd_dir, statement))


def test_running_stream_processes_one_file_per_batch(spark, data_dir, tmp_path):
    events = live.read_feed(spark, f"{data_dir}/rating_feed.parquet", files_per_batch=1)
    table = live.live_weekly_means(events, str(tmp_path / "out"))
    assert table.read().isEmpty()
    for batch_index in range(3):
        _write_feed_batch(data_dir, batch_index)
    conf_before = spark.conf.getAll
    query = table.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), data_dir, feed_sql.STREAM_WEEKLY_MEANS)
    assert len(list((tmp_path / "out" / "table").glob("0*"))) == 3
    assert spark.conf.getAll == conf_before


def test_duplicate_burst_is_deduplicated_before_state_store(spark, data_dir, tmp_path):
    duplicates = arrow_table(odd_data.rating_feed()[:1] * 50_000, "rating_feed")
    pq.write_table(duplicates, f"{data_dir}/rating_feed.parquet/flood.parquet")
    events = live.read_feed(spark, f"{data_dir}/rating_feed.parquet")
    table = live.live_weekly_means(events, str(tmp_path / "out"))
    query = table.start()
    query.awaitTermination()
    assert table.read().first().n == 1
    metrics = [state.customMetrics for state in query.lastProgress.stateOperators]
    assert 0 < sum(state.get("numDroppedDuplicateRows", 0) for state in metrics) < 50


def test_watermark_bounds_state_and_still_drops_late_duplicates(
    spark, data_dir, tmp_path
):
    sorted_events = sorted(odd_data.rating_feed(), key=lambda event: event[0])
    events = live.read_feed(spark, f"{data_dir}/rating_feed.parquet")
    table = live.live_weekly_means(
        events.withWatermark("logged_at", "1 day"), f"{tmp_path}/out"
    )
    for name, batch in (("early", sorted_events[:200]), ("all-again", sorted_events)):
        path = f"{data_dir}/rating_feed.parquet/{name}.parquet"
        pq.write_table(arrow_table(batch, "rating_feed"), path)
        query = table.start()
        query.awaitTermination()
    assert_matches_sql(table.read(), data_dir, feed_sql.STREAM_WEEKLY_MEANS)
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) < 40


@pytest.mark.parametrize(
    ("kind", "read", "last_write", "statement"),
    [
        (FilmTotals, FilmTotals.effects, "totals/", feed_sql.MERGE_ITEM_STATS),
        (LatestRatings, LatestRatings.read, "latest/", feed_sql.UPSERT_LATEST_RATINGS),
    ],
    ids=["film totals", "latest ratings"],
)
def test_merge_handles_overlapping_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, monkeypatch, kind, read, last_write, statement
):
    batches = [
        create_df(spark, events, "rating_feed")
        for events in _make_overlapping_batches()
    ]
    table = kind(spark, str(tmp_path))
    with pytest.raises(ValueError, match="start"):
        table.merge("0", batches[0])
    table.start(read_table(spark, odd_dir, "ratings"))
    table.merge("0", batches[0])
    with stopping_at(monkeypatch, last_write), pytest.raises(SimulatedCrash):
        table.merge("1", batches[1])

    table = kind(spark, str(tmp_path))
    table.start(read_table(spark, odd_dir, "ratings"))
    for batch_index in (2, 1, 0):
        table.merge(str(batch_index), batches[batch_index])
    table.merge("under-another-name", batches[0])
    assert_matches_sql(read(table), odd_dir, statement)


def test_backlog_is_merged_again_only_after_new_events(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    _write_feed_batch(data_dir, 0)
    feed.merge_item_stats(spark, data_dir, output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    feed.merge_item_stats(spark, data_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before
    _write_feed_batch(data_dir, 1)
    result = feed.merge_item_stats(spark, data_dir, output_dir)
    assert_matches_sql(result, data_dir, feed_sql.MERGE_ITEM_STATS)


@pytest.mark.parametrize("job", [feed.merge_item_stats, feed.upsert_latest_ratings])
def test_backlogs_with_same_count_and_max_timestamp_are_both_applied(
    spark, tmp_path, job
):
    write_tables(tmp_path / "data", ratings=[(1, 100, 3.0, 0)])
    for backlog in ((1, 9), (2, 9)):
        events = [(key, 1, key, 4.0, key, key) for key in backlog]
        result = job(
            spark,
            write_tables(tmp_path / "data", rating_feed=events),
            f"{tmp_path}/out",
        )
    assert_rows(result.select("item_id"), zip([1, 2, 9, 100]))


@pytest.mark.parametrize("kind", [FilmTotals, LatestRatings])
def test_rows_read_by_small_merge_do_not_grow_with_history(spark, tmp_path, kind):
    def make_events(start, stop):
        columns = [
            "id AS event_id",
            "id AS user_id",
            "id AS item_id",
            "4D AS rating",
            "id AS ts",
        ]
        logged_at = "timestamp_seconds(id * 3600) AS logged_at"
        return spark.range(start, stop, 1, 1).selectExpr(*columns, logged_at)

    def measure_rows_read(history_size):
        table = kind(spark, f"{tmp_path}/{history_size}")
        table.start(make_events(0, history_size).drop("event_id"))
        table.merge("old", make_events(-history_size, 0))
        table.merge("recent", make_events(0, 20))
        with measuring(spark, tmp_path / f"log-{history_size}") as metrics:
            table.merge("small", make_events(15, 30))
        return metrics["read"]

    assert measure_rows_read(1000) == measure_rows_read(100) < 100
