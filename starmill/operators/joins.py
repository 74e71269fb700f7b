"""Skew-aware joins between a large DataFrame and per-key lookup tables.

Film, user and catalogue tables all grow with the data, so none of them gets a broadcast hint.
Spark automatically broadcasts tables within the session's broadcast threshold. Larger tables use
a shuffle join, with hot keys salted across several tasks. Block-partitioned rows are not shuffled;
instead, each block receives only the lookup rows it needs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from starmill.operators.blocks import (
    BLOCK,
    block_count,
    allows_subset_key_joins,
    store_blocks,
)
from starmill.session import has_small_partitions, is_small, is_tiny, shuffle_partitions
from starmill.storage.scratch import materialize, release

JoinKey = str | tuple[str, ...]

SALT = "_salt"
_SALT_COUNT = "_salts"
# Hashing every column would prevent column pruning, and these columns are nearly always read.
_SALT_SOURCE_COLUMNS = ("user_id", "item_id", "rating")
# Hot keys are split into slices, sized so that this many add up to an average task's load.
_SLICES_PER_TASK = 4


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on columns with the same name, preserving the left side's column order.

    String keys use null-safe equality, because a null title or genres value is a valid category.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if isinstance(left.schema[key].dataType, StringType)
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _id_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the paths of integer columns ending in ``_id``, including nested struct fields."""
    names = [name.lower() for name in schema.names]
    for field in schema:
        if not re.fullmatch(r"\w+", field.name) or names.count(field.name.lower()) > 1:
            continue
        if isinstance(field.dataType, StructType):
            yield from _id_columns(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, IntegralType) and field.name.endswith("_id"):
            yield prefix + field.name


@dataclass(frozen=True)
class Salting:
    """A salting plan that spreads hot keys across tasks; ``hot`` is None if there are none."""

    keys: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], n_tasks: int = 0
    ) -> Salting:
        """Allocate salts to each hot key in proportion to its row count, ``n`` in ``counts``.

        A key is hot if it has more than ``1 / n_slices`` of the rows. There are therefore fewer
        than ``n_slices`` hot keys regardless of data size, so they are safe to broadcast.
        """
        spark = counts.sparkSession
        n_slices = _SLICES_PER_TASK * (n_tasks or shuffle_partitions(spark))
        share = F.col("n") / counts.agg(F.sum("n")).scalar()
        hot_df = counts.select(
            *keys, F.ceil(share * n_slices).alias(_SALT_COUNT)
        ).filter(F.col(_SALT_COUNT) > 1)
        hot_arrow = hot_df.toArrow()
        return cls(
            keys,
            (
                spark.createDataFrame(hot_arrow, hot_df.schema)
                if hot_arrow.num_rows
                else None
            ),
        )

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], n_tasks: int = 0) -> Salting:
        """Count the rows per key in ``df`` and build a salting plan from those counts."""
        return cls.from_counts(
            df.groupBy(*keys).agg(F.count("*").alias("n")), keys, n_tasks
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return list(self.keys) if self.hot is None else [*self.keys, SALT]

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return join_on(df, F.broadcast(self.hot), self.keys).fillna({_SALT_COUNT: 1})

    def scatter(
        self, df: DataFrame, source_cols: Sequence[str] = _SALT_SOURCE_COLUMNS
    ) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt hashes the row's values and input partition id, so even exact duplicates can be
        spread out. Unlike a random salt, it is deterministic across task retries. If ``df`` has
        none of the ``source_cols``, its id columns are hashed instead.
        """
        if self.hot is None:
            return df
        hash_cols = [name for name in source_cols if name in df.columns]
        row_hash = F.hash(
            F.spark_partition_id(), *(hash_cols or _id_columns(df.schema))
        )
        salt = F.pmod(row_hash, F.col(_SALT_COUNT))
        return self._with_salt_count(df).withColumn(SALT, salt).drop(_SALT_COUNT)

    def _replicate(self, table: DataFrame) -> DataFrame:
        if self.hot is None:
            return table
        return (
            self._with_salt_count(table)
            .withColumn(SALT, _explode_salts())
            .drop(_SALT_COUNT)
        )

    def join(self, salted_df: DataFrame, *tables: DataFrame) -> DataFrame:
        """Left-join ``salted_df`` to ``tables``, replicating their hot-key rows for every salt."""
        for table in tables:
            replicated_df = self._replicate(table)
            # Otherwise a table already partitioned by the key would send all its salts to one task.
            if self.hot is not None and allows_subset_key_joins(table.sparkSession):
                replicated_df = replicated_df.repartition(*self.join_keys)
            # A shuffle hash join avoids sorting when each partition of the table fits in memory.
            if has_small_partitions(table):
                replicated_df = replicated_df.hint("shuffle_hash")
            salted_df = join_on(salted_df, replicated_df, self.join_keys)
        return salted_df.drop(SALT)

    def join_onto(self, df: DataFrame, table: DataFrame) -> DataFrame:
        """Left-join ``df`` to the skewed ``table`` that this plan was built from.

        ``table`` is salted, and each row of ``df`` is replicated for every salt of its key. Hot
        keys in ``df`` are then salted as usual.
        """
        salted_df = self.scatter(table, table.columns).withColumnRenamed(SALT, "_part")
        replicated_df = self._with_salt_count(df).withColumn("_part", _explode_salts())
        joined_df = lookup(
            replicated_df.withColumnRenamed(_SALT_COUNT, "_parts"),
            {(*self.keys, "_part"): salted_df.withColumn("_matched", F.lit(True))},
        )
        # A hot key always matches on some salt, so its unmatched replicas must not add null rows.
        return joined_df.filter("_matched OR _parts = 1").drop(
            "_part", "_parts", "_matched"
        )


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(_SALT_COUNT) - 1))


def lookup_by_block(
    df: DataFrame, keys: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Left-join each block's distinct keys to ``tables`` and repartition the result by block."""
    lookup_df = Salting(keys, None).join(df.select(BLOCK, *keys).distinct(), *tables)
    if string_cols := [name for name, dtype in lookup_df.dtypes if dtype == "string"]:
        # Sorted strings compress better. The observation stops Spark from optimizing the sort away.
        lookup_df = lookup_df.sortWithinPartitions(*string_cols).observe(
            uuid.uuid4().hex, F.count("*")
        )
    return lookup_df.repartition(block_count(df), BLOCK).toDF(*lookup_df.columns)


def skewed_left_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``df`` to a table that may have many rows per key. Both sides may be skewed."""
    if (
        not is_small(table)
        and (salting := Salting.measure(table, keys)).hot is not None
    ):
        return salting.join_onto(df, table)
    return lookup(df, {tuple(keys): table})


def lookup(
    df: DataFrame,
    tables: Mapping[JoinKey, DataFrame | Sequence[DataFrame]],
    counts: Mapping[JoinKey, DataFrame] | None = None,
    likely_small: bool = False,
    keep_until: ExitStack | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``tables``, which maps each join key to one or more lookup tables.

    A join key may come from an earlier table. ``df`` is shuffled at most once per join key.
    Detecting hot keys takes a pass over ``df``, unless ``counts`` provides the row counts ``n``.

    Spark overestimates the size of aggregates. With ``likely_small``, tables estimated to be large
    are materialized first, so that their actual size determines the join strategy.

    With ``keep_until``, the per-block lookup results are stored alongside the blocks until that
    stack is closed. Until then, the result can be read repeatedly without shuffling them again.
    """
    joined_df = df
    is_tiny_input = is_tiny(df)
    for key, key_tables in tables.items():
        keys = [key] if isinstance(key, str) else list(key)
        large_tables = []
        for table in [key_tables] if isinstance(key_tables, DataFrame) else key_tables:
            if likely_small and not (is_tiny_input or is_small(table)):
                table = materialize(table, "lookup")
            if is_tiny_input or is_small(table):
                joined_df = join_on(joined_df, table, keys)
            else:
                large_tables.append(table)
        if not large_tables:
            continue
        key_source_df = df if set(keys) <= set(df.columns) else joined_df
        if block_count(df):
            lookup_df = lookup_by_block(key_source_df, keys, *large_tables)
            if keep_until is not None:
                lookup_df = store_blocks(lookup_df, "block-values")
                keep_until.callback(release, lookup_df)
            joined_df = join_on(
                joined_df, lookup_df.hint("shuffle_hash"), [BLOCK, *keys]
            )
            continue
        if counts and key in counts:
            salting = Salting.from_counts(counts[key], keys)
        else:
            salting = Salting.measure(key_source_df, keys)
        joined_df = salting.join(salting.scatter(joined_df), *large_tables)
    return joined_df
