"""Word and sliding-window hashes that are deterministic across machines."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# Odd multipliers with well-mixed bits: 2^64 divided by the golden ratio, and one from SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_WHITE_SPACE = re.compile(rb"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned integers bijectively so that each output bit depends on every input bit."""
    bits = 8 * values.itemsize
    for multiplier in (_BASE, _MIX_MULTIPLIER):
        values = (values ^ (values >> (bits // 2))) * values.dtype.type(
            multiplier % (1 << bits)
        )
    return values ^ (values >> (bits // 2))


def stretches(content: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about ``size`` bytes, to limit tokenization memory."""
    start = 0
    while separator := _WHITE_SPACE.search(content, start + size):
        yield content[start : separator.end()]
        start = separator.end()
    yield content[start:]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of size ``width``, in about log2(width) passes."""
    hashes = values.astype(np.uint64)
    current_width = 1
    multiplier = _BASE
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        current_width += step
        multiplier = (multiplier * _MIX_MULTIPLIER + 2) % (1 << 64)
    return mix64(hashes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
