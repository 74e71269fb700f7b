"""Bloom filtering ahead of the shuffle for semi joins against tables too large to broadcast.

A Bloom filter of the join keys is small enough to broadcast and drops nearly all non-matching rows
map-side. This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few
bits in one 64-bit word, so building it is a bitwise aggregation and probing it is a single lookup.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import join_on, lookup
from starmill.session import is_small
from starmill.storage.scratch import materialize

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_SET = 6
# Cap the broadcast size. Beyond 8 million keys false positives increase, but no match is dropped.
MAX_WORDS = 1 << 21


def _word(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bloom_mask(key: str) -> Column:
    key_hash = F.xxhash64(key, F.lit("bits"))
    positions = (
        F.shiftright(key_hash, 6 * k).bitwiseAND(63).cast("int")
        for k in range(_BITS_SET)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in the materialized ``keys_df``, plus false positives."""
    n_words = min(MAX_WORDS, max(1, math.ceil(keys_df.count() / _KEYS_PER_WORD)))
    keys = keys_df.select(F.col(key).cast(rows.schema[key].dataType))
    words = keys.groupBy(_word(key, n_words).alias("_word"))
    bloom = words.agg(F.bit_or(_bloom_mask(key)).alias("_bits"))
    missing_bits = _bloom_mask(key).bitwiseAND(F.bitwise_not("_bits"))
    might_contain = (_word(key, n_words) == F.col("_word")) & (missing_bits == 0)
    return rows.join(F.broadcast(bloom), might_contain, "left_semi")


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``keys_df``. String matching is null-safe.

    If the keys are small enough to broadcast, ``rows`` is not shuffled. Otherwise only rows that
    pass the Bloom filter are shuffled, with hot keys spread across tasks.
    """
    keys = materialize(keys_df.select(key).distinct(), "wanted")
    if is_small(keys):
        return join_on(rows, keys, [key], "left_semi")
    candidates = materialize(apply_bloom_filter(rows, keys, key), "likely")
    joined = lookup(candidates, {key: keys.withColumn("_wanted", F.lit(True))})
    return joined.filter("_wanted").drop("_wanted")
