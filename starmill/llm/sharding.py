"""Sharding by extendible hashing (Fagin et al., 1979).

A document's shard is identified by a prefix of its key's hash. All documents start in one bucket,
and only buckets over the byte limit are split, on the next bit. As the corpus grows, some shards
split while the rest are unchanged, and looking up a key's shard needs only the directory.

The directory is stored in levels of ``_LEVEL_BITS`` bits. One aggregation computes the size of
every bucket in a level, and deeper levels cover only buckets that are still too large. Two levels
support 16 million shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import store, unpack, text_or_empty
from starmill.operators.joins import lookup
from starmill.storage import folders
from starmill.storage.scratch import release

HASH_BITS = 60
SHARD_BYTES = 64 << 20
_LEVEL_BITS = 12
# The leading underscore makes Parquet readers skip this folder when loading the shards.
_DIRECTORY = "_directory"


def key_hash() -> Column:
    """Return the ``HASH_BITS``-bit sharding hash of ``doc_id``, or of the text if the id is null."""
    full_hash = F.when(F.isnull("doc_id"), F.xxhash64(text_or_empty())).otherwise(
        F.xxhash64("doc_id")
    )
    return F.shiftrightunsigned(full_hash, 64 - HASH_BITS)


def _text_byte_length() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _build_directory_level(
    doc_sizes: DataFrame, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``depth``-bit ``slot`` to its ``shard``, or null if it must split further."""
    aggs = {"n_bytes": F.sum("n_bytes"), "low": F.min("low"), "high": F.max("high")}
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]

    def needs_no_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes <= max_bytes) | (min_hash == max_hash)

    hashes = doc_sizes.withColumns({"low": F.col("hash"), "high": F.col("hash")})
    slots = store(
        hashes.groupBy(_hash_prefix(depth).alias("slot")).agg(*agg_exprs), "slots"
    )
    # A leading 1 bit distinguishes prefixes of different lengths.
    prefixes = [
        F.shiftright(F.col("slot") + (1 << depth), bits)
        for bits in range(_LEVEL_BITS + 1)
    ]
    slot_prefixes = slots.withColumn("shard_id", F.explode(F.array(*prefixes)))

    sibling_window = Window.partitionBy(F.shiftright("shard_id", 1))
    is_parent_unsplit = needs_no_split(
        *(expr.over(sibling_window) for expr in aggs.values())
    )
    is_shard = needs_no_split(*map(F.col, aggs)) & (
        ~is_parent_unsplit | (F.col("shard_id") == 1)
    )
    buckets = (
        slot_prefixes.groupBy("shard_id")
        .agg(*agg_exprs)
        .withColumn("is_shard", is_shard)
    )
    shard = F.struct("shard_id", F.col("n_bytes").alias("shard_bytes")).alias("shard")
    shards = store(buckets.filter("is_shard").select("shard_id", shard), "shards")
    joined = lookup(slot_prefixes, {"shard_id": shards})
    level = store(
        joined.groupBy("slot").agg(F.max("shard").alias("shard")), "directory"
    )
    release(slots, shards)
    return level


@dataclass(frozen=True)
class ShardDirectory:
    """A mapping from hash prefixes to shards: one DataFrame of ``slot`` and ``shard`` per depth."""

    levels: dict[int, DataFrame]

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int) -> ShardDirectory:
        """Split buckets until each has at most ``max_bytes`` of text, or a single key."""
        doc_sizes = store(
            docs.select(key_hash().alias("hash"), _text_byte_length().alias("n_bytes")),
            "sizes",
        )
        levels, unassigned = {}, doc_sizes
        for depth in range(_LEVEL_BITS, HASH_BITS + 1, _LEVEL_BITS):
            level = levels[depth] = _build_directory_level(unassigned, depth, max_bytes)
            if level.filter(F.isnull("shard")).isEmpty():
                break
            joined = lookup(
                unassigned.withColumn("slot", _hash_prefix(depth)), {"slot": level}
            )
            unassigned = joined.filter(F.isnull("shard")).select("hash", "n_bytes")
        release(doc_sizes)
        return cls(levels)

    def find(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` for each ``hash``, which must come from a document passed to ``build``."""
        for depth, level in self.levels.items():
            entries = level.withColumnRenamed("shard", f"shard_{depth}")
            df = lookup(df.withColumn("slot", _hash_prefix(depth)), {"slot": entries})
        return df.withColumn(
            "shard", F.coalesce(*(f"shard_{depth}" for depth in self.levels))
        )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard_id``, ``prefix``, ``shard_bytes`` and ``oversized`` to documents.

    ``prefix`` is the shard's hash prefix, and ``shard_id`` is that prefix with a leading 1 bit.
    Sizes are UTF-8 text bytes, with null text counting as zero. Rows with the same ``doc_id`` share
    a shard and all count toward its size. Rows with a null id are assigned by their text. A single
    key that exceeds the limit cannot be split, so it gets its own shard, flagged ``oversized``.
    Existing columns with these names are overwritten, and empty input yields no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, not {max_bytes}")
    hashed = docs.select(
        F.struct("*").alias("row"),
        key_hash().alias("hash"),
        _text_byte_length().alias("n_bytes"),
    )
    return unpack(
        ShardDirectory.build(docs, max_bytes).find(hashed),
        n_bytes=F.col("n_bytes"),
        shard_id=F.col("shard.shard_id"),
        prefix=F.substr(F.bin("shard.shard_id"), F.lit(2)),
        shard_bytes=F.col("shard.shard_bytes"),
        oversized=F.col("shard.shard_bytes") > max_bytes,
    )


def _add_empty_buckets(shards: DataFrame) -> DataFrame:
    """Return the non-empty ``shards`` plus the empty sibling buckets created by splits."""
    ancestor_ids = F.expr(
        "transform(sequence(1, length(bin(shard_id))), n -> shard_id >> (n - 1))"
    )
    prefixes = (
        shards.select(F.explode(ancestor_ids).alias("shard_id"))
        .filter("shard_id > 1")
        .distinct()
    )
    empty_buckets = prefixes.selectExpr("shard_id ^ 1 AS shard_id").subtract(prefixes)
    return shards.union(empty_buckets.withColumn("shard_bytes", F.lit(0)))


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the output of ``assign_shards`` to a new folder and return the written data.

    Each shard is one Parquet file in the partition ``shard_id=N``. Only oversized shards may span
    several files, so that a skewed key is not written by a single task. The directory of all
    buckets is written to the same folder for ``locate_shards``.
    """
    spark = docs.sparkSession
    assigned = assign_shards(docs, max_bytes)
    salt = F.when(F.col("oversized"), F.spark_partition_id())
    with folders.publishing(spark, path) as staging_path:
        partitioned = assigned.repartition("shard_id", salt)
        partitioned = partitioned.sortWithinPartitions("shard_id", "doc_id")
        partitioned.write.partitionBy("shard_id").parquet(staging_path)
        written = spark.read.schema(assigned.schema).parquet(staging_path)
        shards = store(written.select("shard_id", "shard_bytes").distinct(), "shards")
        _add_empty_buckets(shards).write.parquet(f"{staging_path}/{_DIRECTORY}")
        release(shards)
    return spark.read.schema(assigned.schema).parquet(path)


def locate_shards(docs: DataFrame, path: str) -> DataFrame:
    """Add the ``shard_id`` that ``write_shards`` assigned, or would have assigned, to each document.

    Only the stored shard directory is read. It covers the whole hash space, so a new key also maps
    to a bucket, which may have no file yet. An existing ``shard_id`` column is overwritten.
    """
    directory = docs.sparkSession.read.parquet(f"{path}/{_DIRECTORY}")
    depths = directory.agg(F.collect_set(F.length(F.bin("shard_id")) - 1)).first()[0]
    if not depths:
        return docs.withColumn("shard_id", F.lit(1).cast("long"))
    hashed = docs.select(F.struct("*").alias("row"), key_hash().alias("hash"))
    prefixes = F.array(*(_hash_prefix(depth) + (1 << depth) for depth in depths))
    joined = lookup(
        hashed.withColumn("shard_id", F.explode(prefixes)), {"shard_id": directory}
    )
    return unpack(joined.dropna(subset="shard_bytes"), shard_id=F.col("shard_id"))
