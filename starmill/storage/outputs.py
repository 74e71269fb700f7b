"""Output folders for resumable jobs."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from starmill.session import run_concurrently
from starmill.sources.tsv import read_tsv, write_tsv
from starmill.storage import folders
from starmill.storage.scratch import create_scratch_folder

T = TypeVar("T")

# Empty marker files named with a digest: one for all inputs and settings, and one per input.
_INPUTS_MARKER_PREFIX = "_inputs-"
_SOURCE_MARKER_PREFIX = "_source-"


def _digest(value: object) -> str:
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, default=str).encode()
    ).hexdigest()


def was_built_from(spark: SparkSession, path: str, source: str) -> bool:
    """Return whether the current version of ``source`` was an input to the output at ``path``."""
    marker = _SOURCE_MARKER_PREFIX + _digest(folders.fingerprint_path(spark, source))
    return folders.exists(spark, f"{path}/{marker}")


@dataclass(frozen=True)
class OutputFolder:
    """A folder of tables, each written once and published atomically.

    Tables are passed as builder functions, so a rerun skips even planning those that already
    exist. Only one job at a time may write to a folder.
    """

    spark: SparkSession
    path: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str | None,
        inputs: Sequence[str] = (),
        settings: Mapping[str, object] | None = None,
    ) -> OutputFolder:
        """Open ``path`` for a run on ``inputs``, or a new scratch folder if ``path`` is None.

        Raises ``ValueError`` if the folder was initialized with different input files or
        settings, since resuming would mix stale tables with new ones.
        """
        if path is None:
            return cls(spark, create_scratch_folder(spark, "output"))
        path = path.rstrip("/")
        fingerprints = [folders.fingerprint_path(spark, source) for source in inputs]
        marker = _INPUTS_MARKER_PREFIX + _digest([fingerprints, settings or {}])
        existing_markers = {
            name
            for name in folders.list_names(spark, path)
            if name.startswith(_INPUTS_MARKER_PREFIX)
        }
        if existing_markers - {marker}:
            raise ValueError(
                f"{path} was begun with other inputs or settings; use a new folder"
            )
        for name in (
            marker,
            *(
                _SOURCE_MARKER_PREFIX + _digest(fingerprint)
                for fingerprint in fingerprints
            ),
        ):
            folders.touch(spark, f"{path}/{name}")
        return cls(spark, path)

    def location(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has been published."""
        return folders.exists(self.spark, self.location(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` as Parquet unless the table exists, and read it back."""
        if self.has(name):
            return self.spark.read.parquet(self.location(name))
        df = build()
        with folders.publishing(self.spark, self.location(name)) as staging_path:
            df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(self.location(name))

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run ``table`` concurrently for several independent tables."""
        tasks = {
            name: partial(self.table, name, build) for name, build in builders.items()
        }
        return run_concurrently(self.spark, tasks)

    def tables_from(
        self, prepare: Callable[[], T], builders: Mapping[str, Callable[[T], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run ``tables`` with a shared, expensive ``prepare`` step, skipped if all tables exist."""
        shared = None if all(map(self.has, builders)) else prepare()
        return self.tables(
            {name: partial(build, shared) for name, build in builders.items()}
        )

    def folder(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` to populate the folder ``name`` unless it exists, and return its path."""
        if not self.has(name):
            with folders.publishing(self.spark, self.location(name)) as staging_path:
                write(staging_path)
        return self.location(name)

    def tsv(self, name: str, schema: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` as TSV unless the table exists, and read it back."""
        path = self.folder(name, lambda staging_path: write_tsv(build(), staging_path))
        return read_tsv(self.spark, path, schema)
