"""Streaming and incremental jobs that update stored results from the rating feed.

Each job processes the available events and stops. A rerun with the same ``output_dir`` resumes
where it left off. Each event is counted exactly once, even if it is redelivered or arrives late.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses.trends import TREND_GENRES, TREND_START, filter_after_date
from starmill.models.effects import DEFAULT_PENALTY, fit_effects
from starmill.models.store import load_or_fit
from starmill.operators.bloom import semi_join
from starmill.sources.tables import (
    read_catalogue,
    read_table,
    read_usable_ratings,
    table_path,
    table_paths,
)
from starmill.storage.outputs import OutputFolder
from starmill.streaming import live
from starmill.streaming.incremental import (
    FilmTotals,
    LatestRatings,
    RatingProfile,
    IncrementalPartitionedRatings,
    split_into_time_batches,
)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.read_feed(spark, table_path(data_dir, "rating_feed"))


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return OutputFolder.open(spark, output_dir).location(name)


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming ratings, enriched with title and genres, to a table exactly once."""
    feed = _read_feed(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return live.live_ratings(
        feed, catalogue, _folder(spark, output_dir, "ingest")
    ).catch_up()


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each film's unregularized and regularized effects as ratings arrive."""
    folder = _folder(spark, output_dir, "item_effects")
    return live.live_item_effects(_read_feed(spark, data_dir), folder).catch_up()


def stream_user_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's rating mean and standard deviation as ratings arrive."""
    folder = _folder(spark, output_dir, "user_params")
    return live.live_user_distributions(_read_feed(spark, data_dir), folder).catch_up()


def stream_weekly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the weekly mean rating, correcting past weeks for late-arriving ratings."""
    folder = _folder(spark, output_dir, "weekly_means")
    return live.live_weekly_means(_read_feed(spark, data_dir), folder).catch_up()


def stream_top_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ranking of the 20 most-rated titles as ratings arrive."""
    feed = _read_feed(spark, data_dir)
    folder = _folder(spark, output_dir, "top_titles")
    return live.live_top_titles(
        feed, read_catalogue(spark, data_dir), folder
    ).catch_up()


def stream_model_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily RMSE of the regularized model on incoming ratings.

    The model is fitted on the rating log in the first run, and saved so that it stays fixed.
    """
    folder = _folder(spark, output_dir, "model_error")
    ratings = read_usable_ratings(spark, data_dir)
    model = load_or_fit(
        spark, f"{folder}/model", lambda: fit_effects(ratings, penalty=DEFAULT_PENALTY)
    )
    return live.live_model_error(_read_feed(spark, data_dir), model, folder).catch_up()


def _apply_backlog(
    spark: SparkSession,
    data_dir: str,
    table: FilmTotals | LatestRatings | RatingProfile | IncrementalPartitionedRatings,
    batches: int,
) -> None:
    table.start(read_table(spark, data_dir, "ratings"))
    feed = read_table(spark, data_dir, "rating_feed")
    for batch_name, events in split_into_time_batches(feed, batches).items():
        table.merge(batch_name, events)
    table.compact()


def merge_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the feed into stored film totals, refreshing the effects without rereading history."""
    output = OutputFolder.open(spark, output_dir, table_paths(data_dir, "ratings"))
    totals = FilmTotals(spark, output.location("film_totals"))
    _apply_backlog(spark, data_dir, totals, batches)
    return totals.effects()


def merge_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the feed into the stored statistics and correlations of the numeric rating columns.

    Historical ratings are not reread. Quartiles are actual column values with a rank error of at
    most 0.1% of the row count. All other statistics are exact.
    """
    output = OutputFolder.open(spark, output_dir, table_paths(data_dir, "ratings"))
    profile = RatingProfile(spark, output.location("column_profile"))
    _apply_backlog(spark, data_dir, profile, batches)
    return profile.read()


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert new and changed ratings, keeping the latest rating per user and film."""
    output = OutputFolder.open(spark, output_dir, table_paths(data_dir, "ratings"))
    latest_ratings = LatestRatings(spark, output.location("latest_ratings"))
    _apply_backlog(spark, data_dir, latest_ratings, batches)
    return latest_ratings.read()


def current_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    genres: str = TREND_GENRES,
    after: date = TREND_START,
) -> DataFrame:
    """Load the rating log and the feed into a partitioned table and query one genre combination.

    Returns its valid ratings dated later than ``after``; feed events never overwrite ratings. Only
    the matching partitions are read, and ``output_dir`` can be reused for any other combination.
    """
    output = OutputFolder.open(
        spark, output_dir, table_paths(data_dir, "ratings", "movies")
    )
    catalogue = read_catalogue(spark, data_dir)
    genre_filter = F.col("genres") == genres
    partitioned_ratings = IncrementalPartitionedRatings(
        spark, output.location("shelved_ratings"), catalogue
    )
    _apply_backlog(spark, data_dir, partitioned_ratings, batches)
    recent_ratings = filter_after_date(partitioned_ratings.holding(genre_filter), after)
    return semi_join(recent_ratings, catalogue.filter(genre_filter), "item_id")
