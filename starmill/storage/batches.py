"""Parquet tables with idempotent writes: each named batch is applied at most once."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.joins import join_on
from starmill.operators.ranking import top_k_per_group
from starmill.operators.stacking import union_with_label
from starmill.storage import folders

_BATCH_NAME = re.compile(r"[\w-]+")
# Batch names are recorded as empty marker files with this prefix, which Spark's readers skip.
_NAMED = "_batch-"

# Part of the UpsertTable storage format: batches 0, 16, 32, ... are full snapshots.
SNAPSHOT_INTERVAL = 16


class BatchLog:
    """An append-only table with one numbered folder per batch.

    The log folder is never listed. Each batch stores its name, which is copied to an index before
    the next batch is added, so an append takes only a few lookups even for a long log.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known_length = 0

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:09d}"

    def _index_entry(self, name: str) -> str:
        if not _BATCH_NAME.fullmatch(name):
            raise ValueError(
                f"a batch name has only letters, digits, '_' and '-', not {name!r}"
            )
        return f"{self.path}/_index/{_NAMED}{name}"

    def __len__(self) -> int:
        def is_missing(number: int) -> bool:
            return not folders.exists(self.spark, self._folder(number))

        low, step = self._known_length, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        self._known_length = bisect_left(
            range(low + step - 1), True, low, key=is_missing
        )
        return self._known_length

    def __contains__(self, name: str) -> bool:
        if folders.exists(self.spark, self._index_entry(name)):
            return True
        return len(self) > 0 and self.name_of(len(self) - 1) == name

    def name_of(self, number: int) -> str:
        """Return the name of the committed batch with this zero-based number."""
        entries = folders.list_names(self.spark, self._folder(number))
        return next(
            entry.removeprefix(_NAMED) for entry in entries if entry.startswith(_NAMED)
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` as the batch ``name``, unless that batch already exists."""
        if name in self:
            return
        if number := len(self):
            folders.touch(self.spark, self._index_entry(self.name_of(number - 1)))
        with folders.publishing(self.spark, self._folder(number)) as staging_path:
            rows.write.parquet(staging_path)
            folders.touch(self.spark, f"{staging_path}/{_NAMED}{name}")

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = map(
            self._folder, range(len(self)) if batch_numbers is None else batch_numbers
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_newest(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(range(len(self))[-1:])


class PartialAggregateLog(BatchLog):
    """A log of partial aggregates, such as sums or maxima, that ``fold`` merges on read.

    Appending a batch therefore reads no existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, f"{path}/batches", schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self._fold = fold

    def _since_snapshot(self) -> range:
        """Return the batch numbers after the latest snapshot, whose name is its batch count."""
        n_snapshots = len(self._snapshots)
        return range(
            int(self._snapshots.name_of(n_snapshots - 1)) if n_snapshots else 0,
            len(self),
        )

    def folded(self) -> DataFrame:
        """Return the merged aggregates of all batches."""
        return self._fold(
            self._snapshots.read_newest().union(self.read(self._since_snapshot()))
        )

    def compact(self) -> None:
        """Write a snapshot once enough batches have accumulated, so reads open fewer files."""
        if len(self._since_snapshot()) >= SNAPSHOT_INTERVAL:
            self._snapshots.append(str(len(self)), self.folded())


class UpsertTable:
    """A merge-on-read table with one row per key, in which each batch inserts or replaces rows.

    A batch stores only its changed rows, which readers merge into the latest full snapshot. Update
    cost therefore scales with the change, and a read opens a bounded number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        self._log = BatchLog(spark, path, schema)
        self._keys = list(keys)

    def upsert(self, name: str, changes: DataFrame) -> None:
        """Upsert ``changes`` (one row per key) as the batch ``name``, unless already applied."""
        if len(self._log) and len(self._log) % SNAPSHOT_INTERVAL == 0:
            changes = self._overlay(self.read(), changes)
        self._log.append(name, changes)

    def add(self, name: str, increments: DataFrame) -> None:
        """Apply the batch ``name`` by adding its non-key columns to each key's stored values."""
        sums = [
            F.sum(column).alias(column)
            for column in increments.drop(*self._keys).columns
        ]
        batch_totals = increments.groupBy(*self._keys).agg(*sums)
        existing = join_on(self.read(), batch_totals, self._keys, "left_semi")
        self.upsert(
            name, existing.unionByName(batch_totals).groupBy(*self._keys).agg(*sums)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        n_batches = len(self._log)
        batch_numbers = range(
            max(n_batches - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL, n_batches
        )
        snapshot = self._log.read(batch_numbers[:1])
        deltas = {number: self._log.read([number]) for number in batch_numbers[1:]}
        if not deltas:
            return snapshot
        changes = union_with_label(deltas, "_batch")
        latest_changes = top_k_per_group(
            changes, self._keys, [F.desc("_batch")], 1, "_place"
        )
        return self._overlay(snapshot, latest_changes.drop("_batch", "_place"))

    def _overlay(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_on(
            existing, changes.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged.unionByName(changes)
