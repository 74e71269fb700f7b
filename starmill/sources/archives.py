"""Read zipped releases, where each archive contains a ratings file and a film catalogue."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.functions import fields
from starmill.kernels.records import record_batch
from starmill.kernels.unzip import read_verified_blocks
from starmill.session import shuffle_partitions
from starmill.sources import text
from starmill.sources.tables import SCHEMAS, create_small_table
from starmill.sources.zip_members import read_zip_members
from starmill.storage import folders
from starmill.storage.scratch import materialize

# Member file names in a release archive.
RATINGS_MEMBER = "ratings.dat"
CATALOGUE_MEMBER = "movies.dat"
_MEMBERS = (RATINGS_MEMBER, CATALOGUE_MEMBER)

# Approximate block size, and how much text a task buffers before emitting a record batch.
BLOCK_BYTES = 1 << 18
_BATCH_CHARACTERS = 1 << 24
# Zip files up to this size are read whole, many per task. Larger ones are read member by member.
MAX_WHOLE_FILE_BYTES = 64 << 20
_PATH_BATCH_SIZE = 100_000
_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
        ("error", pa.string()),
    ]
)


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, keeping a null-line row per unreadable archive."""
    exploded = F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
    lines = blocks.select(
        "archive_id", "file_name", "error", "member", "first_line", exploded
    )
    return lines.selectExpr(
        "archive_id",
        "file_name",
        "error",
        "member",
        "first_line + offset AS line_no",
        "line",
    )


def _select_archive_errors(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("error")).select("archive_id", "file_name", "error")


def _is_member(name: str) -> Column:
    return F.substring_index("member", "/", -1) == name


@dataclass(frozen=True)
class UnpackedArchives:
    """Text extracted from archives, materialized as blocks of complete lines."""

    blocks: DataFrame

    def lines(self) -> DataFrame:
        """Return ``archive_id``, ``member``, ``line_no`` and ``line`` for all members."""
        return _explode_lines(self.blocks.where(F.isnull("error"))).drop(
            "file_name", "error"
        )

    def broken(self) -> DataFrame:
        """Return ``archive_id``, ``file_name`` and ``error`` for each unreadable archive."""
        return _select_archive_errors(self.blocks)


@dataclass(frozen=True)
class ParsedReleases:
    """Lines from release archives, parsed once and materialized."""

    records: DataFrame

    def ratings(self) -> DataFrame:
        """Return the well-formed ratings with their ``archive_id``."""
        return self.records.where(F.isnotnull("as_rating")).select(
            "archive_id", "as_rating.*"
        )

    def films(self) -> DataFrame:
        """Return the films listed in each archive with their ``archive_id``."""
        return self.records.where(F.isnotnull("as_film")).select(
            "archive_id", "as_film.*"
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines that parse as neither a rating nor a film, with a ``reason``."""
        lines = self.records.select("archive_id", "member", "line_no", "line")
        reason = F.when(
            _is_member(RATINGS_MEMBER), fields.get_rating_line_error(F.col("line"))
        )
        return lines.where(F.isnotnull("line")).withColumn(
            "reason", reason.otherwise("item_id")
        )

    def broken(self) -> DataFrame:
        """Return ``archive_id``, ``file_name`` and ``error`` for each unreadable archive."""
        return _select_archive_errors(self.records)


def _read_skipped_zips(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the zip files Spark skips: empty files, and hidden files with null ``content``."""
    files = folders.list_skipped_files(spark, path)
    zips = ((name, length) for name, length in files if name.lower().endswith(".zip"))
    while batch := list(islice(zips, _PATH_BATCH_SIZE)):
        columns = {
            "path": [name for name, _ in batch],
            "content": [None if length else b"" for _, length in batch],
        }
        yield materialize(
            create_small_table(spark, columns, "path string, content binary"), "unread"
        )


def _archive_id_columns() -> list[Column]:
    """Derive ``archive_id`` and ``file_name`` from the ``path`` column."""
    file_name = F.substring_index("path", "/", -1)
    return [F.xxhash64("path").alias("archive_id"), file_name.alias("file_name")]


def read_archives(
    spark: SparkSession, path: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read ``archive_id``, ``file_name`` and ``content`` for every release at ``path``.

    ``path`` is a folder of ``.zip`` files or, if it ends in ``.parquet``, a table of uploads.
    A file's id is a hash of its path. Spark skips files and folders whose names start with an
    underscore or a dot, so those archives are reported as unreadable.

    Files larger than ``whole_bytes`` have a ``location`` instead of content and no size limit.
    If Python cannot access the file system, all files are read whole, up to 2 GB each.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["release_archives"]).parquet(path)
    reader = spark.read.format("binaryFile")
    files = reader.load(path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True)
    is_inline = (F.col("length") <= whole_bytes) | (
        not folders.opens_in_python(spark, path)
    )
    inline = files.where(is_inline).select("path", "content")
    inline = reduce(DataFrame.union, _read_skipped_zips(spark, path), inline)
    large = files.where(~is_inline).select(
        *_archive_id_columns(), F.col("path").alias("location")
    )
    return inline.select(*_archive_id_columns(), "content").unionByName(
        large, allowMissingColumns=True
    )


def _extract_blocks_by_range(
    spark: SparkSession, paths: Sequence[str], names: Sequence[str], block_bytes: int
) -> DataFrame:
    """Extract blocks from large archives. One with a corrupt member yields only one error row."""
    blocks = materialize(
        read_zip_members(spark, paths, names, block_bytes), "large-archives"
    )
    errors = (
        blocks.dropna(subset="error").groupBy("path").agg(F.min("error").alias("error"))
    )
    errors = materialize(errors, "broken-archives")
    result = blocks.join(errors, "path", "left_anti").unionByName(
        errors, allowMissingColumns=True
    )
    return result.select(
        *_archive_id_columns(), "member", "first_line", "text", "error"
    )


def _extract_blocks(
    archives: DataFrame, names: Sequence[str], block_bytes: int
) -> DataFrame:
    """Decompress the members with the given file names, at any depth, from every archive.

    Only decompression has to be serial within a member. The text is emitted in blocks and
    repartitioned, so even a single very large release is parsed in parallel.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for batch in batches:
            for archive_id, file_name, content in zip(*batch.columns):
                metadata = {
                    "archive_id": archive_id.as_py(),
                    "file_name": file_name.as_py(),
                }
                for block in read_verified_blocks(content.as_py(), names, block_bytes):
                    rows.append(metadata | block)
                    buffered_chars += len(block.get("text", ""))
                    if buffered_chars >= _BATCH_CHARACTERS:
                        yield record_batch(rows, _BLOCK_SCHEMA)
                        rows, buffered_chars = [], 0
        yield record_batch(rows, _BLOCK_SCHEMA)

    spark, large_paths = archives.sparkSession, []
    if "location" in archives.columns:
        # Safe to collect: these are a subset of the paths Spark already listed on the driver.
        large_paths = [
            row.location for row in archives.select("location").dropna().collect()
        ]
        archives = archives.where(F.isnull("location"))
    inline = archives.select("archive_id", "file_name", "content")
    blocks = inline.mapInArrow(decompress, from_arrow_schema(_BLOCK_SCHEMA))
    if large_paths:
        blocks = blocks.unionByName(
            _extract_blocks_by_range(spark, large_paths, names, block_bytes)
        )
    return blocks.repartition(
        shuffle_partitions(spark), "archive_id", "member", "first_line"
    )


def unpack(
    archives: DataFrame, names: Sequence[str] = _MEMBERS, block_bytes: int = BLOCK_BYTES
) -> UnpackedArchives:
    """Extract the text of the members with the given file names from every archive."""
    return UnpackedArchives(
        materialize(_extract_blocks(archives, names, block_bytes), "archive-text")
    )


def parse_releases(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> ParsedReleases:
    """Parse ratings and films from every archive, retaining rejected lines and read errors."""
    records = {
        "as_rating": F.when(_is_member(RATINGS_MEMBER), text.rating_record()),
        "as_film": F.when(_is_member(CATALOGUE_MEMBER), text.film_record()),
    }
    return ParsedReleases(
        text.store_records(
            _explode_lines(_extract_blocks(archives, _MEMBERS, block_bytes)), **records
        )
    )
