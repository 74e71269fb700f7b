"""A Spark data source that decompresses the members of large zip archives in parallel.

Planning reads only each archive's central directory. Every requested member becomes a partition
that fetches only its own byte range. No task loads a whole archive, so archives can be of any
size.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starmill.kernels import unzip
from starmill.kernels.records import record_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
        "error": pa.string(),
    }
)
# Members that are read only to verify their checksums share partitions of about this size.
_BYTES_TO_VERIFY = 128 << 20
_MAX_CONCURRENT_DIRECTORY_READS = 32


@dataclass
class ZipMembersPartition(InputPartition):
    """A subset of the members of the archive at ``path``, by central directory index."""

    path: str
    places: Sequence[int]


@dataclass(frozen=True)
class _ZipMembersReader(DataSourceReader):
    archives: Sequence[str]
    names: Sequence[str]
    block_bytes: int

    def _plan(self, path: str) -> list[ZipMembersPartition]:
        try:
            with unzip.open_by_ranges(path) as archive:
                entries = archive.infolist()
                extract_mask = [
                    unzip.should_extract(archive, entry, self.names)
                    for entry in entries
                ]
        except unzip.UNREADABLE_ARCHIVE_ERRORS:
            # The read task will hit the same error and report it.
            return [ZipMembersPartition(path, [])]
        verify_indices = [
            index for index, extract in enumerate(extract_mask) if not extract
        ]
        cumulative_sizes = accumulate(
            entries[index].file_size for index in verify_indices
        )
        group_ids = (size // _BYTES_TO_VERIFY for size in cumulative_sizes)
        groups = groupby(zip(group_ids, verify_indices), itemgetter(0))
        extract_partitions = [
            ZipMembersPartition(path, [index])
            for index, extract in enumerate(extract_mask)
            if extract
        ]
        return extract_partitions + [
            ZipMembersPartition(path, [index for _, index in group])
            for _, group in groups
        ]

    def partitions(self) -> list[ZipMembersPartition]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_DIRECTORY_READS) as pool:
            partitions = list(chain.from_iterable(pool.map(self._plan, self.archives)))
        return partitions or [ZipMembersPartition(self.archives[0], [])]

    def read(self, partition: ZipMembersPartition) -> Iterator[pa.RecordBatch]:
        path, indices = partition.path, partition.places
        for block in unzip.stream_archive_blocks(
            path, indices, self.names, self.block_bytes
        ):
            yield record_batch([{"path": path} | block], _SCHEMA)


class ZipMembersDataSource(DataSource):
    """The ``zip_members`` format. Options are the JSON-encoded ``read_zip_members`` arguments."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        options = (self.options[name] for name in ("archives", "names", "block_bytes"))
        return _ZipMembersReader(*map(json.loads, options))


def read_zip_members(
    spark: SparkSession, archives: Sequence[str], names: Sequence[str], block_bytes: int
) -> DataFrame:
    """Read the named members of one or more archives as blocks of complete lines.

    Each row has the archive's ``path`` and either ``member``, ``first_line`` and ``text``, or an
    ``error``. Members are read independently, so a corrupt archive may produce both blocks and
    errors.
    """
    spark.dataSource.register(ZipMembersDataSource)
    options = {
        "archives": list(archives),
        "names": list(names),
        "block_bytes": block_bytes,
    }
    json_options = {name: json.dumps(value) for name, value in options.items()}
    return spark.read.format(ZipMembersDataSource.name()).options(**json_options).load()
