"""Exact counts of the frequent phrases in a corpus, without shuffling rare phrases as text.

1. Tokenize the texts once and store them as blocks.
2. Fingerprint all n-grams in each block. Shuffle each distinct fingerprint to a bin, with its count
   and the id of its source block: about five bytes in total.
3. Sum the counts in each bin, and send the frequent fingerprints back to their source blocks.
4. In each block, group the matching n-grams by their words, and only then decode them to text.
5. Sum the counts by phrase text, which removes false positives caused by hash collisions.

Counts are pre-aggregated to one entry per phrase per block, so common phrases cause no skew.
Nothing is broadcast, and each task holds one block or one bin at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    python_values,
    use_small_batches,
)
from starmill.llm.corpus import store, text_bytes
from starmill.llm.hashing import run_start_mask
from starmill.llm.rabin_karp import TextBlock, iter_text_blocks, join_lines, split_lines
from starmill.session import shuffle_partitions
from starmill.storage.scratch import release

BLOCK_BYTES = 4 << 20
UNKNOWN_LANGUAGE = "und"
_NGRAMS_PER_BIN = 1 << 21
_PACKED_COLUMNS = ("lang", "lead", "vocabulary", "codes")
_BLOCK_SCHEMA = pa.schema(
    [
        *zip(_PACKED_COLUMNS, (pa.string(), pa.int32(), pa.binary(), pa.binary())),
        ("n", pa.int64()),
    ]
)
_PACKED_PHRASES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "bin": pa.int64(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)
_PHRASE_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.binary(), "count": pa.int64()}
)


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized DataFrames of the frequent ``phrases`` and the word ``totals`` per language.

    ``phrases`` has ``lang``, ``phrase``, ``n_words`` and ``count``. ``totals`` has ``lang`` and
    ``n``.
    """

    phrases: DataFrame
    totals: DataFrame


def _make_blocks(
    batches: Iterator[pa.RecordBatch], size: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    texts = (
        row for batch in batches for row in zip(*map(python_values, batch.columns))
    )
    for block in iter_text_blocks(texts, size, max_words):
        if n_words := len(block.words) - block.lead:
            yield pa.record_batch(
                [[value] for value in (*block.pack(), n_words)], schema=_BLOCK_SCHEMA
            )


def _unpack_block(rows: pa.RecordBatch | pa.Table, index: int) -> TextBlock:
    return TextBlock.unpack(*(rows[name][index].as_py() for name in _PACKED_COLUMNS))


def _unpacked(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of ``dtype`` values and its row offsets."""
    data, offsets = flatten_binary_array(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_binary_array(values, offsets * values.itemsize)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


@dataclass(frozen=True)
class _NgramCounter:
    """Executor-side counting steps. Rows hold packed arrays to avoid the cost of a row per n-gram.

    Each fingerprint is reduced to a *key*: its bin in the upper 32 bits, and ``key_bits`` bits of
    the fingerprint in the lower 32.
    """

    max_words: int
    min_count: int
    n_bins: int
    key_bits: int

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        bins = (fingerprints >> 32) * np.uint64(self.n_bins) >> 32
        return (bins << 32 | fingerprints & np.uint64((1 << self.key_bits) - 1)).view(
            np.int64
        )

    def deal_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct keys and their counts, grouped by bin.

        Counts are capped at ``min_count``, which is enough to mark a key as frequent.
        """
        for batch in batches:
            for index, block_id in enumerate(batch["block_id"].to_pylist()):
                ngrams = _unpack_block(batch, index).fingerprints(self.max_words)
                keys = np.concatenate(
                    [self._keys(fingerprints) for _, fingerprints in ngrams]
                )
                keys.sort()
                key_offsets = _run_offsets(keys)
                keys = keys[key_offsets[:-1]]
                counts = np.minimum(np.diff(key_offsets), self.min_count)
                bin_offsets = _run_offsets(keys >> 32)
                columns = {
                    "bin": keys[bin_offsets[:-1]] >> 32,
                    "block_id": np.full(len(bin_offsets) - 1, block_id),
                    "keys": _packed(keys.astype(np.uint32), bin_offsets),
                    "counts": _packed(
                        counts.astype(np.min_scalar_type(self.min_count)), bin_offsets
                    ),
                }
                yield pa.record_batch(columns)

    def keep_frequent(self, rows: pa.Table) -> pa.Table:
        """Filter one bin's rows to the keys with a total count of at least ``min_count``."""
        keys, offsets = _unpacked(rows["keys"], np.uint32)
        counts, _ = _unpacked(rows["counts"], np.min_scalar_type(self.min_count))
        # Sorting keys packed with their indices is several times faster than ``argsort``.
        indexed_keys = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        indices = indexed_keys.astype(np.uint32)
        key_offsets = _run_offsets(indexed_keys >> 32)
        totals = np.diff(
            np.append(0, np.cumsum(counts[indices], dtype=np.int64))[key_offsets]
        )
        frequent_indices = np.sort(
            indices[np.repeat(totals >= self.min_count, np.diff(key_offsets))]
        )
        offsets = frequent_indices.searchsorted(offsets)
        filtered = rows.select(["bin", "block_id"]).append_column(
            "keys", _packed(keys[frequent_indices], offsets)
        )
        return filtered.filter(np.diff(offsets) > 0)

    def spell_out(self, block_rows: pa.Table, key_rows: pa.Table) -> pa.Table:
        """Decode one block's phrases that have a frequent key, with exact counts, grouped by bin."""
        if not key_rows.num_rows:
            return _PACKED_PHRASES_SCHEMA.empty_table()
        low_bits, offsets = _unpacked(key_rows["keys"], np.uint32)
        high_bits = np.repeat(key_rows["bin"].to_numpy(), np.diff(offsets))
        frequent_keys = pa.array(high_bits << 32 | low_bits)
        block, results = _unpack_block(block_rows, 0), []
        for n, (starts, fingerprints) in enumerate(
            block.fingerprints(self.max_words), 1
        ):
            keys = self._keys(fingerprints)
            matches = np.flatnonzero(python_values(pc.is_in(keys, frequent_keys)))
            unique_indices, phrases, counts = block.count_phrases(starts[matches], n)
            results.append((keys[matches[unique_indices]] >> 32, phrases, counts))
        bins, phrases, counts = zip(*results)
        bins = np.concatenate(bins)
        counts = np.concatenate(counts).astype(np.uint32)
        order = bins.argsort()
        bin_offsets = _run_offsets(bins[order])
        lines, offsets = join_lines(pa.concat_arrays(phrases).take(order))
        columns = {
            "lang": pa.repeat(block.lang, len(bin_offsets) - 1),
            "bin": bins[order[bin_offsets[:-1]]],
            "phrases": build_binary_array(lines, offsets[bin_offsets]),
            "counts": _packed(counts[order], bin_offsets),
        }
        return pa.table(columns)

    def add_up(self, rows: pa.Table) -> pa.Table:
        """Sum the partial counts for one bin and language, and return the frequent phrases."""
        phrases = split_lines(b"".join(rows["phrases"].to_pylist()))
        partial_counts = pa.table(
            {"phrase": phrases, "part": _unpacked(rows["counts"], np.uint32)[0]}
        )
        sums = partial_counts.group_by("phrase", use_threads=False).aggregate(
            [("part", "sum")]
        )
        sums = sums.filter(pc.greater_equal(sums["part_sum"], self.min_count))
        lang = pa.repeat(rows["lang"][0], len(sums))
        return pa.table(
            [lang, sums["phrase"], sums["part_sum"].cast("int64")],
            schema=_PHRASE_COUNT_SCHEMA,
        )


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    block_bytes: int = BLOCK_BYTES,
    key_bits: int = 32,
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a line
    break or any of ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. Null
    text is treated as empty and a null language as ``und``. Texts longer than ``block_bytes`` are
    split into overlapping blocks. Other columns, including ids, are ignored, and empty input yields
    no phrases. ``block_bytes`` and ``key_bits`` (at most 32) affect performance but not the result.
    """
    if min(max_words, min_count, block_bytes, key_bits) < 1 or key_bits > 32:
        raise ValueError("all parameters must be positive, and key_bits at most 32")
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)), text_bytes())
    to_blocks = partial(_make_blocks, size=block_bytes, max_words=max_words)
    blocks = texts.toDF("lang", "content").mapInArrow(
        to_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks = store(
        blocks.withColumn("block_id", F.monotonically_increasing_id()), "word-blocks"
    )
    totals = store(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")

    n_partitions = shuffle_partitions(docs.sparkSession)
    max_ngrams = max_words * (totals.agg(F.sum("n")).first()[0] or 0)
    n_bins = max(n_partitions, math.ceil(max_ngrams / _NGRAMS_PER_BIN))
    counter = _NgramCounter(max_words, min_count, n_bins, key_bits)
    key_schema = "bin long, block_id long, keys binary"
    key_counts = blocks.mapInArrow(counter.deal_keys, f"{key_schema}, counts binary")
    frequent_keys = key_counts.groupBy("bin").applyInArrow(
        lambda rows: counter.keep_frequent(rows), key_schema
    )
    frequent_keys = store(frequent_keys, "frequent-keys")

    by_block = blocks.groupBy("block_id").cogroup(frequent_keys.groupBy("block_id"))
    partial_counts = by_block.applyInArrow(
        lambda block, keys: counter.spell_out(block, keys),
        from_arrow_schema(_PACKED_PHRASES_SCHEMA),
    )
    counts = partial_counts.groupBy("lang", "bin").applyInArrow(
        lambda rows: counter.add_up(rows), from_arrow_schema(_PHRASE_COUNT_SCHEMA)
    )
    phrase = F.col("phrase").cast("string")
    n_words = F.regexp_count(phrase, F.lit(" ")) + 1
    phrases = store(
        counts.select("lang", phrase, n_words.alias("n_words"), "count"), "phrases"
    )
    release(blocks, frequent_keys)
    return PhraseCounts(phrases, totals)
