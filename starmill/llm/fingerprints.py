"""Document fingerprinting based on locally consistent parsing.

A text's bytes are grouped into short phrases, and each phrase is assigned a content hash, called its
*name*. The names are grouped recursively until a single root remains. Phrase boundaries come from
deterministic coin tossing (Cole and Vishkin, 1986), which depends on only a few neighbouring
symbols. Except at its edges, a passage therefore parses into the same phrases at every level,
regardless of its position.

A fingerprint is the root hash followed by the smallest phrase hashes, each as eight hexadecimal
digits. These form a bottom-k sketch: a uniform sample that is consistent across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import build_binary_array, flatten_binary_array, map_batches
from starmill.llm.corpus import evaluate_once, text_bytes
from starmill.llm.hashing import run_start_mask, mix64

SIGNATURES = 64
# Shorter phrases are syllables and common words, which unrelated texts share.
MIN_PHRASE_BYTES = 8
# Four rounds reduce 32-bit names to 64, 12, 8 and then 6 possible labels.
_COIN_TOSS_ROUNDS = 4
# Number of symbols per window when parsing a long text.
_WINDOW_SIZE = 1 << 20
# A window boundary affects fewer than this many phrases on either side.
_WINDOW_OVERLAP = 8
# Arbitrary odd constants that mix run length and symbol position into a phrase hash.
_RUN_SALT = np.uint32(0x2C1B3C6D)
_PLACE_SALT = np.uint32(0x297A2D39)


def _apply_deterministic_coin_tossing(
    symbols: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its predecessor.

    Labels are reduced to the range 0..5, and distinct neighbours remain distinct.
    """
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    return labels


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start offsets: text starts and local label minima, at least two apart."""
    labels = _apply_deterministic_coin_tossing(symbols, text_starts)
    is_start = np.zeros(len(labels) + 1, bool)
    is_start[1:-2] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    is_start[text_starts - 1] = is_start[text_starts + 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _parse_level(
    names: np.ndarray, lengths: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group one level into phrases and return their start offsets, names and byte lengths."""
    # Coin tossing requires distinct neighbours, so run-length encode repeated symbols.
    is_run_start = run_start_mask(names)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    symbols = (
        names[run_starts]
        + np.diff(run_starts, append=len(names)).astype(np.uint32) * _RUN_SALT
    )

    starts = _find_phrase_starts(symbols, np.searchsorted(run_starts, text_starts))
    positions = np.arange(len(symbols), dtype=np.uint32)
    positions -= np.repeat(positions[starts], np.diff(starts, append=len(symbols)))
    names = np.add.reduceat(
        mix64(symbols + positions * _PLACE_SALT), starts, dtype=np.uint32
    )
    return (
        run_starts[starts],
        names,
        np.add.reduceat(lengths, run_starts[starts], dtype=np.int32),
    )


def _parse_level_in_windows(
    names: np.ndarray, lengths: np.ndarray, text_starts: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run ``_parse_level`` on each window, yielding phrase counts per text, names and lengths.

    Parsing is local, so windows that overlap by a few phrases give the same result as parsing the
    whole level at once.
    """
    begin, cursor, end = 0, 0, window
    while cursor < len(names):
        local_starts = text_starts[(text_starts > begin) & (text_starts < end)] - begin
        starts, *phrases = _parse_level(
            names[begin:end], lengths[begin:end], np.append(0, local_starts)
        )
        starts = np.append(starts + begin, len(names))
        first = starts.searchsorted(cursor)
        last = len(starts) - 1 - _WINDOW_OVERLAP * (end < len(names))
        if end < len(names) and last < first + _WINDOW_OVERLAP:
            end += end - begin
            continue
        phrase_counts = np.diff(
            starts[first:last].searchsorted(text_starts), append=last - first
        )
        yield phrase_counts, *(values[first:last] for values in phrases)
        begin = starts[max(last - _WINDOW_OVERLAP, 0)]
        cursor = starts[last]
        end = starts[last] + window


def parse_levels(
    data: np.ndarray, offsets: np.ndarray, window: int = _WINDOW_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parse a batch of texts, yielding the phrases' text indices, names and byte lengths per level.

    A text is included up to the level at which it becomes a single phrase. ``window`` bounds the
    working memory and does not affect the result.
    """
    text_indices = np.flatnonzero(np.diff(offsets))
    text_starts = offsets[text_indices]
    names = data
    lengths = np.broadcast_to(np.int32(1), len(data))
    while len(text_indices):
        window_counts, names, lengths = zip(
            *_parse_level_in_windows(names, lengths, text_starts, window)
        )
        counts = sum(window_counts)
        names = np.concatenate(names)
        lengths = np.concatenate(lengths)
        yield np.repeat(text_indices, counts), names, lengths

        is_active = np.repeat(counts > 1, counts)
        names = names[is_active]
        lengths = lengths[is_active]
        text_indices = text_indices[counts > 1]
        counts = counts[counts > 1]
        text_starts = np.cumsum(counts) - counts


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_binary_array(texts)
    root_hashes = np.zeros(len(texts), np.uint32)
    phrase_keys = []
    for text_indices, names, lengths in parse_levels(data, offsets):
        is_first = run_start_mask(text_indices)
        root_hashes[text_indices[is_first]] = names[is_first]
        is_long_enough = lengths >= MIN_PHRASE_BYTES
        phrase_keys.append(text_indices[is_long_enough] << 32 | names[is_long_enough])
    prefixes = np.arange(len(texts) + 1) << 32
    keys = np.sort(np.concatenate([prefixes[:-1] | root_hashes, *phrase_keys]))
    keys = keys[run_start_mask(keys)]
    keys = keys[
        np.arange(len(keys)) - np.searchsorted(keys, prefixes)[keys >> 32] < SIGNATURES
    ]
    bounds = np.searchsorted(keys, prefixes)
    hashes = np.insert(keys.astype(np.uint32), bounds[:-1], root_hashes).astype(">u4")
    return build_binary_array(hashes, 4 * (bounds + np.arange(len(bounds))))


def fingerprint_bytes(text: Column | str) -> Column:
    """Compute a text's binary fingerprint, which is half the size of hex to store or shuffle."""
    return map_batches(text_bytes(text), _fingerprints, "binary", size=1 << 17)


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a binary fingerprint as a lowercase hex string."""
    return F.lower(F.hex(fingerprint))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, without a shuffle.

    The fingerprint depends only on the full text, so identical texts and duplicate rows get the
    same fingerprint. Null text is treated as empty.
    """
    return docs.withColumn("fingerprint", format_fingerprint(fingerprint_bytes("text")))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, near 0 for unrelated texts, and null if either input is null.
    """
    sketches = (F.substr(fingerprint, F.lit(9)) for fingerprint in (left, right))
    hashes = [F.regexp_extract_all(sketch, F.lit(".{8}"), 0) for sketch in sketches]

    # Shared hashes appear twice in the merged array, so the sample spans a prefix whose duplicates
    # are the intersection.
    def estimate_jaccard(merged: Column) -> Column:
        def compute_shared_fraction(sample: Column) -> Column:
            prefix_len = (
                F.size(merged)
                + 1
                - F.array_position(F.reverse(merged), F.array_max(sample))
            )
            return prefix_len / F.size(sample) - 1

        return evaluate_once(
            F.slice(F.array_distinct(merged), 1, SIGNATURES), compute_shared_fraction
        )

    return evaluate_once(F.sort_array(F.concat(*hashes)), estimate_jaccard)
