"""Executor-side steps of a grouped regression, run on record batches sorted by group key.

Key columns come first in each batch. Groups are streamed, so they do not have to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from starmill.kernels.polynomial import build_coefficient_table
from starmill.kernels.triangles import QRFactor

QR_FACTOR_COLUMNS = (
    "_n bigint, _low double, _high double, _r array<double>, _distinct array<double>"
)
_MERGE_BATCH_SIZE = 64
_ROWS_PER_BATCH = 5000

Batches = Iterator[pa.RecordBatch]
KeyedFactors = Iterable[tuple[tuple, QRFactor]]


def _merge_by_key(factors: KeyedFactors) -> KeyedFactors:
    for key, group in groupby(factors, itemgetter(0)):
        merged = []
        while chunk := [factor for _, factor in islice(group, _MERGE_BATCH_SIZE)]:
            merged = [QRFactor.merge(merged + chunk)]
        yield key, merged[0]


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


@dataclass(frozen=True)
class GroupedFit:
    """A grouped fit of ``degree``, with keyed schemas for QR factors (``triangles``) and summaries."""

    degree: int
    triangles: pa.Schema
    summaries: pa.Schema

    def _of_points(self, batches: Batches) -> KeyedFactors:
        for batch in batches:
            *key_cols, x, y = batch.columns
            x = x.to_numpy()
            y = y.to_numpy()
            key_changed = np.zeros(len(batch) - 1, bool)
            for key_col in key_cols:
                key_changed |= np.diff(key_col.dictionary_encode("encode").indices) != 0
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                factor = QRFactor.of_points(x[start:end], y[start:end], self.degree)
                yield tuple(key_col[start].as_py() for key_col in key_cols), factor

    def _unpacked(self, batches: Batches) -> KeyedFactors:
        for batch in batches:
            for *key, n, low, high, r, distinct in zip(*batch.to_pydict().values()):
                r = np.reshape(r, (-1, self.degree + 2))
                yield tuple(key), QRFactor(n, low, high, r, np.array(distinct))

    def _packed(self, factors: KeyedFactors) -> Batches:
        rows = (
            (*key, factor.n, factor.low, factor.high, factor.r.ravel(), factor.distinct)
            for key, factor in _merge_by_key(factors)
        )
        return _to_record_batches(rows, self.triangles)

    def factor(self, batches: Batches) -> Batches:
        """Compute one QR factor per group from (x, y) rows."""
        return self._packed(self._of_points(batches))

    def merge(self, batches: Batches) -> Batches:
        """Merge partial QR factors into one per group."""
        return self._packed(self._unpacked(batches))

    def solve(self, batches: Batches) -> Batches:
        """Compute regression summaries. The input must include all QR factors for its groups."""
        rows = (
            (*key, *term)
            for key, factor in _merge_by_key(self._unpacked(batches))
            if factor.is_testable
            for term in zip(*build_coefficient_table(factor).values())
        )
        return _to_record_batches(rows, self.summaries)
