"""SparkSession helpers: creation, configuration, table size checks and concurrent actions."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning only: job results do not depend on these settings.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every Column costs more than running a small stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many stages, so avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Required for Spark to use the sort order within the files of a bucketed table.
SORTED_BUCKETS = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_DEFAULT_SETTINGS = {
    SORTED_BUCKETS: "true",
    "spark.sql.session.timeZone": "UTC",
    # Ratings compress to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_ACTIONS = 4
# Number of active ``default_settings`` contexts using each (session, config key) pair.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTING_REF_COUNTS_LOCK = threading.Lock()


def _set_unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("starmill")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_unless_configured(spark, _DEFAULT_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or, if unset, enough to use all cores."""
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_local(spark)
        else max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _SETTING_REF_COUNTS_LOCK:
        applied_keys = _set_unless_configured(spark, defaults)
        managed_keys = [
            key
            for key in defaults
            if key in applied_keys or _SETTING_REF_COUNTS[spark, key]
        ]
        _SETTING_REF_COUNTS.update((spark, key) for key in managed_keys)
    try:
        yield
    finally:
        with _SETTING_REF_COUNTS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def _within_broadcast_limit(table: DataFrame, multiplier: float) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= threshold * multiplier


def is_small(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    This is the check by which Spark itself chooses a broadcast join, and it runs no job. It
    rests on file sizes, so it is sharp for stored tables and overestimates the result of a join.
    """
    return _within_broadcast_limit(table, 1)


def is_tiny(table: DataFrame) -> bool:
    """Return whether ``table`` is within 10% of the broadcast threshold, so one task suffices."""
    return _within_broadcast_limit(table, 0.1)


def is_moderate(table: DataFrame) -> bool:
    """Return whether ``table`` is within three times the broadcast threshold.

    At this size, its per-key aggregates are usually small enough to broadcast.
    """
    return _within_broadcast_limit(table, 3)


def has_small_partitions(table: DataFrame) -> bool:
    """Return whether each partition would fit the broadcast threshold after an even shuffle."""
    return _within_broadcast_limit(
        table, int(table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each action gets its own copy of the caller's job group and other thread-local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
