"""Tests that byte-range WARC reads match a sequential read. All archives are synthetic."""

import gzip
import io

import pyarrow as pa
import pytest

from starmill.llm import jobs
from starmill.llm.warc import read_warc
from starmill.llm.warc_ranges import read_warc_by_ranges
from starmill.llm.warc_records import parse_range, parse_records
from tests.support import assert_rows


def _record(record_id, block=b"body"):
    header = f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _compress_as_gzip_members(records, level=6):
    return b"".join(gzip.compress(record, level, mtime=0) for record in records)


RECORDS = [_record(i, b"x" * (i % 7 * 40)) for i in range(30)]
PLAIN = b"".join(RECORDS)
ZIPPED = _compress_as_gzip_members(RECORDS)
ARCHIVES = {
    "plain": PLAIN,
    "members": ZIPPED,
    "one stream": gzip.compress(PLAIN),
    "members cut anywhere": _compress_as_gzip_members(
        PLAIN[start : start + 97] for start in range(0, len(PLAIN), 97)
    ),
    "bare line feeds": PLAIN.replace(b"\r\n", b"\n"),
    "records in a payload": PLAIN + _record(99, PLAIN) + PLAIN,
    "members in a payload": ZIPPED
    + _compress_as_gzip_members([_record(99, ZIPPED)], level=0)
    + ZIPPED,
    "junk": PLAIN + b"junk\r\n" + PLAIN,
    "cut off": ZIPPED[:-20],
    "broken member": ZIPPED[:-20] + ZIPPED,
    "empty": b"",
}


@pytest.mark.parametrize("size", [1, 7, 250, 10**6])
@pytest.mark.parametrize("data", [PLAIN, ZIPPED], ids=["plain", "members"])
def test_ranges_partition_records_of_valid_file(data, size):
    splits = [
        list(parse_range(pa.BufferReader(data), start, min(start + size, len(data))))
        for start in range(0, len(data), size)
    ]
    assert [record for split in splits for record in split] == list(
        parse_records(io.BytesIO(data))
    )
    assert max(map(len, splits)) <= 1 + size // 50


def test_matches_sequential_read_despite_false_boundaries_and_corruption(
    spark, no_broadcasts, tmp_path
):
    for name, data in ARCHIVES.items():
        (tmp_path / f"{name}.warc").write_bytes(data)
    sequential_df = read_warc(spark, str(tmp_path))
    ranged_df = read_warc_by_ranges(spark, str(tmp_path), 300)
    assert ranged_df.dtypes == sequential_df.dtypes
    expected = sorted(sequential_df.collect())
    assert sum(row.error is not None for row in expected) == 3
    assert sorted(ranged_df.collect()) == expected


def test_range_read_inventory_matches_round_trip(spark, sample_dir, tmp_path):
    expected = jobs.warc_round_trip(spark, sample_dir, str(tmp_path))
    assert_rows(
        jobs.warc_inventory(spark, f"{tmp_path}/warc", range_bytes=20_000), expected
    )


def test_empty_directory_and_invalid_range_size(spark, tmp_path):
    assert not read_warc_by_ranges(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="must be positive"):
        read_warc_by_ranges(spark, str(tmp_path), 0)
