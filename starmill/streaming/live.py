"""Result tables maintained by Structured Streaming from a feed of rating events.

The feed has at-least-once delivery and unbounded lateness, so all event ids are kept in the state
store (RocksDB unless the session configures another). If first deliveries are known to be at most
``delay`` late, pass ``feed.withWatermark("logged_at", delay)`` to bound that state.

Every micro-batch is committed under its batch id, so replays after a restart are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.analyses.catalogue import join_catalogue
from starmill.analyses.popularity import DEFAULT_TOP_K, get_most_rated
from starmill.functions import dates
from starmill.models.bayes import user_distributions
from starmill.models.effects import (
    DEFAULT_PENALTY,
    EffectModel,
    centred_totals,
    rating_totals,
    regularized_effect,
)
from starmill.operators.joins import join_on
from starmill.session import SHUFFLE_PARTITIONS, default_settings, shuffle_partitions
from starmill.sources.tables import SCHEMAS, is_usable
from starmill.storage import folders
from starmill.storage.batches import BatchLog, UpsertTable

# Duplicates share ``logged_at``; including it in the key lets a watermark on it evict old state.
_EVENT_KEY = ["event_id", "logged_at"]
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream rating events from a Parquet directory or a single Parquet file."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, _, filename = path.rpartition("/")
        path = f"{parent or '.'}/{{{filename}}}"
    reader = spark.readStream.schema(SCHEMAS["rating_feed"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``changes`` with callbacks to ``store`` a named batch and ``read`` the result."""

    changes: DataFrame
    folder: str
    store: Callable[[str, DataFrame], object]
    read: Callable[[], DataFrame]

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Evaluate the batch to commit the streaming state, even if the batch is already stored.
            batch_df.persist().count()
            self.store(f"batch-{batch_id}", batch_df)
        finally:
            batch_df.unpersist()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or once for available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        spark = self.changes.sparkSession
        # The query copies these settings at startup, and they cannot change after its first run.
        state_settings = {
            SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
            **_STATE_SETTINGS,
        }
        with default_settings(spark, state_settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated result."""
        self.start().awaitTermination()
        return self.read()


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each event.

    Streaming deduplication shuffles every row, so an event resent endlessly by a faulty producer
    would become a hot key. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(_EVENT_KEY)


def _deduplicate_usable_events(feed: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_events(feed.filter(is_usable()).select(*_EVENT_KEY, *columns))


def _live_aggregate(aggregated_df: DataFrame, key: str, folder: str) -> LiveTable:
    """Upsert a streaming aggregation into a table, writing only the rows each batch changes."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, [key]
    )
    return LiveTable(aggregated_df, folder, table.upsert, table.read)


def live_ratings(feed: DataFrame, catalogue: DataFrame, folder: str) -> LiveTable:
    """Deduplicate events and add title and genres. Invalid events are written to ``left_out``."""
    spark = feed.sparkSession
    valid_log = BatchLog(
        spark, f"{folder}/ratings", join_on(feed, catalogue, ["item_id"]).schema
    )
    rejected_log = BatchLog(spark, f"{folder}/left_out", feed.schema)

    def write_batch(batch_name: str, events: DataFrame) -> None:
        valid_log.append(
            batch_name, join_catalogue(events.filter(is_usable()), catalogue)
        )
        rejected_log.append(batch_name, events.filter(~is_usable()))

    return LiveTable(deduplicate_events(feed), folder, write_batch, valid_log.read)


def live_item_effects(
    feed: DataFrame, folder: str, penalty: float = DEFAULT_PENALTY
) -> LiveTable:
    """Maintain each film's unregularized and regularized effect.

    Every event changes the global mean and therefore all effects, so the stream maintains only
    counts and sums, and the effects are computed on read.
    """
    events = _deduplicate_usable_events(feed, "item_id", "rating")
    totals = _live_aggregate(rating_totals(events, "item_id"), "item_id", folder)

    def read_effects() -> DataFrame:
        effects = [
            regularized_effect(0.0).alias("original"),
            regularized_effect(penalty).alias("regularized"),
        ]
        return centred_totals(totals.read()).select("item_id", "n", *effects)

    return replace(totals, read=read_effects)


def live_user_distributions(feed: DataFrame, folder: str) -> LiveTable:
    """Maintain each user's rating count, mean and standard deviation."""
    events = _deduplicate_usable_events(feed, "user_id", "rating")
    return _live_aggregate(user_distributions(events), "user_id", folder)


def live_weekly_means(feed: DataFrame, folder: str) -> LiveTable:
    """Maintain the mean rating per event-time week. Late events update their original week."""
    events = _deduplicate_usable_events(feed, "rating", "ts")
    by_week = events.groupBy(
        dates.null_if_out_of_range(dates.week_of_day(F.col("ts"))).alias("week")
    )
    means = by_week.agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    table = _live_aggregate(means, "week", folder)
    week_date = dates.as_date(F.col("week"))
    return replace(table, read=lambda: table.read().withColumn("week", week_date))


def live_top_titles(
    feed: DataFrame, catalogue: DataFrame, folder: str, k: int = DEFAULT_TOP_K
) -> LiveTable:
    """Maintain per-film counts and publish the ``k`` most-rated titles after each batch."""
    film_counts = (
        _deduplicate_usable_events(feed, "item_id")
        .groupBy("item_id")
        .agg(F.count("*").alias("n"))
    )
    counts_table = _live_aggregate(film_counts, "item_id", folder)
    schema = "title string, n bigint, place int"
    rankings = BatchLog(feed.sparkSession, f"{folder}/rankings", schema)

    def write_batch(batch_name: str, changes: DataFrame) -> None:
        counts_table.store(batch_name, changes)
        films = counts_table.read().join(catalogue, "item_id", "left")
        rankings.append(batch_name, get_most_rated(films, "title", k))

    return replace(counts_table, store=write_batch, read=rankings.read_newest)


def live_model_error(feed: DataFrame, model: EffectModel, folder: str) -> LiveTable:
    """Track the RMSE of a fixed film and user effect model by the UTC date of ``logged_at``."""
    schema = "logged_on date, n bigint, n_cold bigint, squares double"
    daily_errors = UpsertTable(
        feed.sparkSession, f"{folder}/table", schema, ["logged_on"]
    )

    def write_batch(batch_name: str, events: DataFrame) -> None:
        errors = model.predict(events).select(
            dates.as_date(
                dates.seconds_to_epoch_day(F.unix_seconds("logged_at"))
            ).alias("logged_on"),
            F.expr("1L AS n"),
            F.expr("bigint(b_i IS NULL OR b_u IS NULL) AS n_cold"),
            F.expr("pow(rating - prediction, 2) AS squares"),
        )
        daily_errors.add(batch_name, errors)

    def read_rmse() -> DataFrame:
        return daily_errors.read().selectExpr(
            "logged_on", "n", "n_cold", "sqrt(squares / n) AS rmse"
        )

    return LiveTable(
        _deduplicate_usable_events(feed, "user_id", "item_id", "rating"),
        folder,
        write_batch,
        read_rmse,
    )
