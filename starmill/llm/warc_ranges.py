"""Read large WARC files in parallel by splitting them into byte ranges.

Each task starts at the first candidate record boundary in its range and stops where the next task
starts. A candidate can be a false positive, since a payload may contain nested records. In that
case the preceding range ends mid-record and reports an error. All ranges before a file's first
failed range are therefore valid, and the rest of the file is reparsed sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.kernels.files import open_file
from starmill.llm.corpus import store
from starmill.llm.warc import read_warc
from starmill.llm.warc_records import RECORD_SCHEMA, to_arrow_batches, parse_range
from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.storage import folders

RANGE_BYTES = 128 << 20
_RANGE_KEYS = ("file", "start")
# In this schema, ``position`` is the record index within the range beginning at ``start``.
_RANGE_RECORD_SCHEMA = RECORD_SCHEMA.append(pa.field("start", pa.int64()))


def _parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(split["file"]) as file:
                for position, record in enumerate(
                    parse_range(file, split["start"], split["end"])
                ):
                    yield record | split | {"position": position}

    return to_arrow_batches(iter_records(), _RANGE_RECORD_SCHEMA)


def _parse_and_store_ranges(ranges: DataFrame) -> DataFrame:
    repartitioned = ranges.select(*_RANGE_KEYS, "end").repartition(
        shuffle_partitions(ranges.sparkSession)
    )
    return store(
        repartitioned.mapInArrow(
            _parse_ranges, from_arrow_schema(_RANGE_RECORD_SCHEMA)
        ),
        "warc-ranges",
    )


def _reparse_failed_ranges(records: DataFrame, files: DataFrame) -> DataFrame:
    """Reparse each file sequentially from its first failed range, replacing those records."""
    failures = (
        records.dropna(subset="error")
        .groupBy("file")
        .agg(F.min("start").alias("fault"))
    )
    failures = store(failures, "faulty-ranges")
    if failures.isEmpty():
        return records
    valid_records = (
        lookup(records, {"file": failures})
        .where("fault IS NULL OR start < fault")
        .drop("fault")
    )
    retry_ranges = failures.join(files, "file").selectExpr(
        "file", "fault AS start", "length AS end"
    )
    return valid_records.unionByName(_parse_and_store_ranges(retry_ranges))


def _assign_file_positions(records: DataFrame) -> DataFrame:
    counts = records.groupBy(*_RANGE_KEYS).agg(F.count("*").alias("n"))
    running_count = F.sum("n").over(Window.partitionBy("file").orderBy("start"))
    offsets = store(
        counts.withColumn("before", running_count - F.col("n")), "range-counts"
    )
    joined = lookup(records, {_RANGE_KEYS: offsets}, {_RANGE_KEYS: offsets})
    return joined.withColumn("position", F.expr("before + position")).select(
        RECORD_SCHEMA.names
    )


def read_warc_by_ranges(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read files in ranges of ``range_bytes`` and materialize the same rows as ``read_warc``.

    Use this when a few large files make up much of a crawl. Records longer than a range are still
    read in full, and a directory with no records yields no rows. Files that are a single gzip
    stream, or on a filesystem that Python cannot open, are not splittable and get one task each.
    """
    if range_bytes < 1:
        raise ValueError(f"range_bytes must be positive, not {range_bytes}")
    if not folders.opens_in_python(spark, path):
        return store(read_warc(spark, path), "warc-records")
    files = folders.list_visible_files(spark, path).selectExpr("path AS file", "length")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    end = F.least(F.col("start") + range_bytes, "length")
    ranges = files.withColumn("start", starts).withColumn("end", end)
    return _assign_file_positions(
        _reparse_failed_ranges(_parse_and_store_ranges(ranges), files)
    )
