"""Manually built record batches match PyArrow's and do not require importing pandas."""

import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from starmill.kernels.records import record_batch

SCHEMA = pa.schema({"number": pa.int64(), "text": pa.string()})
FIELD_STRATEGIES = {
    "number": st.none() | st.integers(-(2**63), 2**63 - 1),
    "text": st.none() | st.text(),
}


@settings(deadline=None, database=None)
@given(st.lists(st.fixed_dictionaries({}, optional=FIELD_STRATEGIES), max_size=20))
def test_record_batch_matches_pyarrow(rows):
    batch = record_batch(rows, SCHEMA)
    batch.validate(full=True)
    assert batch.equals(pa.RecordBatch.from_pylist(rows, SCHEMA))


def test_rejects_unsupported_types():
    with pytest.raises(TypeError, match="double"):
        record_batch([], pa.schema({"share": pa.float64()}))


def test_new_worker_does_not_import_pandas(tmp_path):
    script = (
        "import pickle, sys; make, schema = pickle.load(sys.stdin.buffer);"
        "make([{'number': 1, 'text': 'a'}], schema); assert 'pandas' not in sys.modules"
    )
    payload = cloudpickle.dumps((record_batch, SCHEMA))
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )
