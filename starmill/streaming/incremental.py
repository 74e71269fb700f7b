"""Persisted tables initialized from the rating log and updated incrementally with event batches.

Batches are named, and those already applied are skipped. They may have arbitrary boundaries,
overlap or arrive out of order: the result matches a full recompute. The cost of applying a batch
depends on its size, not on the length of the history; ``compact`` keeps reads cheap as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.models.effects import (
    DEFAULT_PENALTY,
    centred_totals,
    rating_totals,
    regularized_effect,
)
from starmill.operators.column_summary import ColumnSummary
from starmill.operators.ranking import top_k_per_group
from starmill.sources.shelves import MIN_PARTITIONS, PartitionedRatings
from starmill.sources.tables import RATING_COLUMNS, SCHEMAS, is_usable
from starmill.storage import folders
from starmill.storage.batches import BatchLog, PartialAggregateLog
from starmill.storage.outputs import OutputFolder

_HISTORY = "history"
_USER_ITEM_KEY = ["user_id", "item_id"]
_MICROS_PER_WEEK = 7 * 86_400 * 10**6
# Batch ranges merged per compaction. Part of the storage layout of IncrementalPartitionedRatings.
_RUNS_PER_MERGE = 4


def split_into_time_batches(feed: DataFrame, n_batches: int) -> dict[str, DataFrame]:
    """Split an event backlog into ``n_batches`` named batches with equal ``logged_at`` intervals.

    Batch names include an order-independent digest of the backlog's event ids, so a rerun on the
    same backlog skips batches already applied, while a run on a different backlog does not.
    """
    if n_batches < 1:
        raise ValueError("a backlog needs at least one batch")
    logged_micros = F.unix_micros("logged_at")
    hashes = F.xxhash64("event_id").cast("decimal(38)")
    min_ts, max_ts, digest = feed.agg(
        F.min(logged_micros), F.max(logged_micros), F.sum(hashes)
    ).first()
    if digest is None:
        return {}
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * k // n_batches for k in range(n_batches + 1)
    ]
    return {
        f"part-{k + 1}-of-{n_batches}_{digest}": feed.filter(
            f"logged_at >= timestamp_micros({start}) AND logged_at < timestamp_micros({end})"
        )
        for k, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    }


def _require_history(
    table: PartialAggregateLog | IncrementalPartitionedRatings,
) -> None:
    if _HISTORY not in table:
        raise ValueError("call start() with the rating log before applying a batch")


class _EventLog(BatchLog):
    """A deduplicated log that stores each event in the first batch that delivered it.

    Duplicates share ``logged_at``. Each batch therefore writes a marker file per week recording
    the time range it covers, and later batches are deduplicated only against overlapping ones.
    """

    def __init__(self, spark: SparkSession, path: str, payload_schema: str) -> None:
        super().__init__(spark, path, f"event_id long, {payload_schema}, logged long")
        self._kept = StructType.fromDDL(payload_schema).names

    def _overlapping(self, week: int, min_ts: int, max_ts: int) -> set[int]:
        markers = folders.list_names(self.spark, f"{self.path}/_weeks/{week}")
        time_ranges = (map(int, marker.split("_")[1:]) for marker in markers)
        return {
            batch_id
            for batch_id, start, end in time_ranges
            if start <= max_ts and min_ts <= end
        }

    def append_new(self, batch_name: str, events: DataFrame) -> None:
        """Append events not seen in earlier batches. No-op if ``batch_name`` is already logged."""
        if batch_name in self:
            return
        logged_micros = F.unix_micros("logged_at").alias("logged")
        events = events.select("event_id", *self._kept, logged_micros)
        batch_id = len(self)
        by_week = events.groupBy(F.expr(f"logged DIV {_MICROS_PER_WEEK}"))
        time_ranges = by_week.agg(F.min("logged"), F.max("logged")).collect()
        # An interrupted run may have left stale markers under the id this batch is about to use.
        overlapping_ids = set().union(
            *(self._overlapping(*row) for row in time_ranges)
        ) - {batch_id}
        for week, min_ts, max_ts in time_ranges:
            folders.touch(
                self.spark, f"{self.path}/_weeks/{week}/_{batch_id}_{min_ts}_{max_ts}"
            )
        self.append(
            batch_name,
            events.distinct().join(self.read(overlapping_ids), "event_id", "left_anti"),
        )


def _merge_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n", "total", "n_new")]
    return totals.groupBy("item_id").agg(*sums)


class FilmTotals:
    """Per-film rating counts and sums, sufficient to compute effects without rescanning history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "item_id bigint, n bigint, total double, n_new bigint"
        self._totals = PartialAggregateLog(
            spark, f"{folder}/totals", schema, _merge_totals
        )
        self._events = _EventLog(
            spark, f"{folder}/events", "item_id long, rating double"
        )

    def start(self, ratings: DataFrame) -> None:
        """Initialize the totals from the rating log. No-op if already initialized."""
        totals = rating_totals(ratings.filter(is_usable()), "item_id")
        self._totals.append(_HISTORY, totals.selectExpr("*", "0L AS n_new"))

    def merge(self, batch_name: str, events: DataFrame) -> None:
        """Add a batch's valid events to the totals, skipping those seen in earlier batches.

        New events are logged first and then aggregated from the log. If the job fails between the
        two steps, the next merge recovers, even if it is for a different batch.
        """
        _require_history(self._totals)
        self._events.append_new(batch_name, events.filter(is_usable()))
        for batch_id in range(len(self._totals) - 1, len(self._events)):
            batch_totals = rating_totals(self._events.read([batch_id]), "item_id")
            self._totals.append(
                f"feed-{batch_id}", batch_totals.selectExpr("*", "n AS n_new")
            )

    def compact(self) -> None:
        """Compact the per-batch totals once enough have accumulated."""
        self._totals.compact()

    def effects(self, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Return each film's ``n``, ``n_new`` (from batches), ``rating_sum`` and effect ``b_i``."""
        totals = centred_totals(self._totals.folded()).withColumnRenamed(
            "total", "rating_sum"
        )
        return totals.select(
            "item_id",
            "n",
            "n_new",
            "rating_sum",
            regularized_effect(penalty).alias("b_i"),
        )


class RatingProfile:
    """Summary statistics and correlations of the four rating columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._summary = ColumnSummary(RATING_COLUMNS)
        empty_df = spark.createDataFrame([], SCHEMAS["ratings"]).limit(0)
        schema = self._summary.of(empty_df).schema.toDDL() + ", n_new bigint"
        self._parts = PartialAggregateLog(
            spark, f"{folder}/summaries", schema, self._summary.merge
        )
        self._events = _EventLog(spark, f"{folder}/events", SCHEMAS["ratings"])

    def start(self, ratings: DataFrame) -> None:
        """Initialize the summary from the rating log. No-op if already initialized."""
        if _HISTORY not in self._parts:
            summary = self._summary.of(ratings.filter(is_usable()))
            self._parts.append(_HISTORY, summary.selectExpr("*", "0L AS n_new"))

    def merge(self, batch_name: str, events: DataFrame) -> None:
        """Add a batch's valid events to the summary, skipping those seen in earlier batches.

        As with ``FilmTotals``, the next merge recovers from a failure at any point.
        """
        _require_history(self._parts)
        self._events.append_new(batch_name, events.filter(is_usable()))
        for batch_id in range(len(self._parts) - 1, len(self._events)):
            batch_summary = self._summary.of(self._events.read([batch_id]))
            self._parts.append(
                f"feed-{batch_id}", batch_summary.selectExpr("*", "n AS n_new")
            )

    def compact(self) -> None:
        """Compact the per-batch summaries once enough have accumulated."""
        self._parts.compact()

    def read(self) -> DataFrame:
        """Return one row per column over all ``n`` ratings, of which ``n_new`` came from batches."""
        return self._summary.profile(self._parts.folded(), "n_new")


def _get_latest_ratings(rows: DataFrame) -> DataFrame:
    valid_df = rows.filter(is_usable()).select(*RATING_COLUMNS, "event_id")
    order_by = [F.desc("ts"), F.desc_nulls_last("event_id"), F.desc("rating")]
    return top_k_per_group(valid_df, _USER_ITEM_KEY, order_by, 1).drop("place")


class LatestRatings:
    """The latest rating by ``ts`` for each user and film.

    Ties prefer feed events over the rating log, then the larger event id, then the larger rating.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "user_id bigint, item_id bigint, rating double, ts bigint, event_id bigint"
        )
        self._table = PartialAggregateLog(
            spark, f"{folder}/latest", schema, _get_latest_ratings
        )

    def start(self, ratings: DataFrame) -> None:
        """Store the latest ratings of the rating log, unless that is done."""
        self._table.append(
            _HISTORY,
            _get_latest_ratings(ratings.selectExpr("*", "bigint(NULL) AS event_id")),
        )

    def merge(self, batch_name: str, events: DataFrame) -> None:
        """Append a batch's latest ratings. Deduplication across batches happens on read."""
        _require_history(self._table)
        self._table.append(f"feed-{batch_name}", _get_latest_ratings(events))

    def compact(self) -> None:
        """Compact the batches once enough have accumulated."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current ratings; ``event_id`` is null for those from the rating log."""
        return self._table.folded()


def _batch_ranges_ending_at(stop: int) -> list[range]:
    """Return the compactable batch ranges ending at ``stop`` (exclusive), longest first."""
    lengths = [1]
    while stop % (lengths[0] * _RUNS_PER_MERGE) == 0:
        lengths.insert(0, lengths[0] * _RUNS_PER_MERGE)
    return [range(stop - length, stop) for length in lengths]


def _format_batch_range(run: range) -> str:
    return f"batches-{run.start}-{run.stop}"


class IncrementalPartitionedRatings:
    """Valid ratings from the log and the feed, partitioned so segment reads can prune partitions.

    The log and each batch get their own ``PartitionedRatings``, so the log is never rewritten and
    new or newly hot films need no special handling. ``compact`` merges ranges of 4, 16, ...
    batches, so a segment's file count grows logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame) -> None:
        self._spark = spark
        self._folder = folder
        self._catalogue = catalogue
        self._events = _EventLog(spark, f"{folder}/events", SCHEMAS["ratings"])

    def _output(self, name: str) -> OutputFolder:
        return OutputFolder(self._spark, f"{self._folder}/{name}")

    def __contains__(self, name: str) -> bool:
        return PartitionedRatings.are_written(self._output(name))

    def _open(self, name: str) -> PartitionedRatings:
        return PartitionedRatings.open(self._spark, self._output(name).path)

    def _is_shelved(self, run: range) -> bool:
        return _format_batch_range(run) in self

    def _n_shelved(self) -> int:
        stops = range(len(self._events), 0, -1)
        return next(
            (stop for stop in stops if self._is_shelved(range(stop - 1, stop))), 0
        )

    def _fewest_runs(self, predicate: Callable[[range], bool]) -> Iterator[range]:
        stop = self._n_shelved()
        while stop:
            run = next(filter(predicate, _batch_ranges_ending_at(stop)))
            yield run
            stop = run.start

    def _shelve(self, run: range) -> None:
        """Write logged batches using the rating log's partition size, so a small batch is one file."""
        if self._is_shelved(run):
            return
        ratings = self._events.read(run).select(*RATING_COLUMNS)
        required_partitions = math.ceil(
            ratings.count() / self._open(_HISTORY).capacity()
        )
        n_partitions = min(max(required_partitions, 1), MIN_PARTITIONS)
        PartitionedRatings.write(
            ratings,
            self._catalogue,
            self._output(_format_batch_range(run)),
            n_partitions,
        )

    def start(self, ratings: DataFrame) -> None:
        """Partition and write the rating log. No-op if already written."""
        PartitionedRatings.write(
            ratings.filter(is_usable()), self._catalogue, self._output(_HISTORY)
        )

    def merge(self, batch_name: str, events: DataFrame) -> None:
        """Partition and write a batch's valid events, skipping those seen in earlier batches.

        As with ``FilmTotals``, the next merge recovers from a failure at any point.
        """
        _require_history(self)
        self._events.append_new(batch_name, events.filter(is_usable()))
        for batch_id in range(self._n_shelved(), len(self._events)):
            self._shelve(range(batch_id, batch_id + 1))

    def compact(self) -> None:
        """Compact batches once enough have accumulated. Concurrent readers see the same ratings."""
        for run in self._fewest_runs(lambda run: True):
            self._shelve(run)

    def holding(self, film_filter: Column) -> DataFrame:
        """Return all ratings in the partitions of films that match a filter on title or genres."""
        _require_history(self)
        names = [
            _HISTORY,
            *map(_format_batch_range, self._fewest_runs(self._is_shelved)),
        ]
        return reduce(
            DataFrame.union, (self._open(name).holding(film_filter) for name in names)
        )
