"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmill.session import is_local
from starmill.storage import folders

_FOLDERS: WeakKeyDictionary[DataFrame, folders.TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession, label: str) -> folders.TemporaryFolder:
    return folders.TemporaryFolder(spark, shared_folder(spark), f"starmill-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    return _create_temp_folder(spark, label).path


def materialize_with(
    spark: SparkSession, label: str, store: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``store`` to write a table to a new path and read it back. Free it with ``release``."""
    folder = _create_temp_folder(spark, label)
    materialized_df = store(f"{folder.path}/rows")
    _FOLDERS[materialized_df] = folder
    return materialized_df


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and return a DataFrame backed by those files.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also allows
    column pruning downstream and gives Spark accurate size statistics for join planning.
    Any ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession

    def write_and_reload(path: str) -> DataFrame:
        df.write.options(**options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return materialize_with(spark, label, write_and_reload)


def transfer_ownership(source_df: DataFrame, target_df: DataFrame) -> None:
    """Reassign the files backing ``source_df`` so that ``release(target_df)`` deletes them."""
    _FOLDERS[target_df] = _FOLDERS.pop(source_df)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. They must not be read again.

    Other tables are ignored.
    """
    for table in tables:
        if folder := _FOLDERS.pop(table, None):
            folder.remove()
