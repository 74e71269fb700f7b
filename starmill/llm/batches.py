"""Running NumPy code on Arrow batches of texts or token lists, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few megabytes at a time, unless it is told otherwise.

    Working arrays are many times the size of their input, and every core's worker holds them beside
    the executor's heap, so Spark's default batches are too large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "2m")


def _offsets(values: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_binary(values.type) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(values.buffers()[1], np.int64 if wide else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1]


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values end to end, and the offsets at which the values meet."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of list values end to end, and the offsets at which the lists meet."""
    offsets = _offsets(lists)
    return lists.values[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_items``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def python_values(values: pa.Array) -> np.ndarray:
    """Binary or string values as Python objects; far quicker than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def _iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    cuts = np.flatnonzero(np.diff(_offsets(values)[:-1] // size)) + 1
    return (values[start:end] for start, end in pairwise([0, *cuts, len(values)]))


def map_batches(
    values: Column,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = 1 << 22,
) -> Column:
    """Apply ``compute`` to a binary or array column, about ``size`` bytes or items at a time.

    ``compute`` is unpickled once for each task, so what it remembers serves all later batches.
    """
    use_small_batches(SparkSession.active())

    def in_slices(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays([compute(part) for part in _iter_slices(batch, size)])
        # Workers outlive their tasks, and Arrow would keep its working memory for all that time.
        pa.default_memory_pool().release_unused()
        return result

    in_slices.__name__ = compute.__name__.lstrip("_")
    return F.arrow_udf(in_slices, result_type)(values)


class WordMemo(dict):
    """The results of a function on short words, up to a bound. Common words come early and stay."""

    MAX_WORDS = 400_000
    MAX_LENGTH = 48

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word: Hashable) -> object:
        result = self._compute(word)
        if len(self) < self.MAX_WORDS and len(word) <= self.MAX_LENGTH:
            self[word] = result
        return result
