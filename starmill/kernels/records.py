"""Convert rows of integers and strings to an Arrow record batch for Spark.

Arrow's built-in conversion of Python values imports pandas. On a new worker, that import takes
longer than decompressing a thousand small archives, so the column buffers are built directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa


def _to_arrow_array(values: Sequence[int | str | None], dtype: pa.DataType) -> pa.Array:
    validity = np.packbits(
        np.array([v is not None for v in values], bool), bitorder="little"
    )
    if dtype == pa.int64():
        buffers = [np.array([v or 0 for v in values], np.int64)]
    elif dtype == pa.string():
        encoded = [(v or "").encode() for v in values]
        offsets = np.cumsum([0, *map(len, encoded)])
        if offsets[-1] > np.iinfo(np.int32).max:
            raise OverflowError("the texts of one batch must be under 2 GB")
        buffers = [offsets.astype(np.int32), b"".join(encoded)]
    else:
        raise TypeError(f"a column must hold 64-bit integers or texts, not {dtype}")
    return pa.Array.from_buffers(
        dtype, len(values), list(map(pa.py_buffer, [validity, *buffers]))
    )


def record_batch(rows: Sequence[Mapping], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from ``rows``, filling missing fields with null."""
    columns = [
        _to_arrow_array([row.get(field.name) for row in rows], field.type)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
