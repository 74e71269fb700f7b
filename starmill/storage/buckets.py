"""Parquet folders that are bucketed and sorted by join key for efficient sort-merge joins.

Spark reads bucketing metadata only from the catalog. Here each folder stores its own bucket spec
and is registered in the catalog only while being written or opened, so no metastore is needed.

Bucketing always avoids the join's shuffle. It also avoids the sort if each bucket is a single file
and the session sets ``session.SORTED_BUCKETS``, as sessions from ``build_session`` do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.storage import folders

# Prefix of an empty marker file whose name encodes the bucket count followed by the keys.
_BUCKET_MARKER_PREFIX = "_sorted-buckets-"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"starmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    sort: bool = True,
    **options: str,
) -> None:
    """Write ``df`` to a new bucketed folder. Each task writes one file per bucket it has rows for.

    ``sort`` is unnecessary if each bucket contains a single key value.
    """
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.write.format("parquet")
            .options(**options)
            .bucketBy(n_buckets, list(keys))
        )
        writer = writer.sortBy(list(keys)) if sort else writer
        writer.saveAsTable(table_name, path=folders.qualify_path(spark, path))
    if not any(name.endswith(".parquet") for name in folders.list_names(spark, path)):
        # Empty input produces no files, so add an empty one to bucket 0 to preserve the schema.
        df.limit(0).write.parquet(path, mode="append")
        folders.change_suffixes(spark, path, ".parquet", "_00000.parquet")
    folders.touch(spark, f"{path}/{_BUCKET_MARKER_PREFIX}{n_buckets}-{'-'.join(keys)}")


def get_bucket_spec(spark: SparkSession, path: str) -> tuple[int, list[str]] | None:
    """Return a folder's bucket count and keys, or None if it is not bucketed."""
    for name in folders.list_names(spark, path):
        if name.startswith(_BUCKET_MARKER_PREFIX):
            n_buckets, *keys = name.removeprefix(_BUCKET_MARKER_PREFIX).split("-")
            return int(n_buckets), keys
    return None


def read_bucketed(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a folder with the given bucket spec, preserving its partitioning and sort order."""
    schema_ddl = (schema or spark.read.parquet(path).schema).toDDL()
    location = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    keys_sql = ", ".join(keys)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys_sql})"
            f" SORTED BY ({keys_sql}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
