"""Corpus table readers and helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.session import default_settings
from starmill.sources.tables import table_path
from starmill.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def digest(content: Column | str) -> Column:
    """Return the binary SHA-256 digest of ``content``, for use as a join key."""
    return F.unhex(F.sha2(content, 256))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _expand_struct(
    df: DataFrame, passthrough_cols: str, struct_col: Column
) -> DataFrame:
    temp_name = f"_{uuid.uuid4().hex}"
    projected = df.select(passthrough_cols, struct_col.alias(temp_name))
    fields = {
        field: F.col(temp_name)[field]
        for field in projected.schema[temp_name].dataType.names
    }
    return projected.withColumns(fields).drop(temp_name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    return _expand_struct(df, "*", struct_col)


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize one row per distinct ``content``, with ``text_id``, ``digest`` and ``copies``.

    Duplicates are counted with map-side partial aggregation, so even a heavily duplicated text is
    shuffled only once per task.
    """
    texts = df.groupBy("content").agg(F.count("*").alias("copies"), *aggregates)
    id_columns = {
        "text_id": F.monotonically_increasing_id(),
        "digest": digest("content"),
    }
    return store(texts.withColumns(id_columns), "texts")


def join_by_content(df: DataFrame, content: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results`` on content digest, returning ``row`` and ``found`` structs.

    ``results`` holds distinct texts with their ``digest`` and ``copies``. The fields of ``found``
    are null for unmatched rows. ``copies`` is used to spread skewed keys across tasks, so
    ``results`` should include every duplicated text.
    """
    keyed = df.select(F.struct("*").alias("row"), digest(content).alias("digest"))
    key_counts = results.select("digest", F.col("copies").alias("n"))
    joined = lookup(keyed, {"digest": results}, {"digest": key_counts})
    return joined.select("row", F.struct(*results.columns).alias("found"))


def unpack(joined: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original rows from the output of ``join_by_content`` and add ``columns``."""
    new_fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return _expand_struct(joined, "row.*", new_fields)
