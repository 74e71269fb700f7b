"""Read and parse headerless ``::``-delimited text files of ratings and films."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import fields
from starmill.storage.scratch import materialize


class ParseResult(NamedTuple):
    """Parsed rows and rejected lines, which together account for every input line.

    Both retain the other input columns. Rejected rows also retain ``line`` and add ``reason``.
    """

    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a folder of them, as rows of ``file_name`` and ``line``.

    Lines end in LF or CRLF; carriage returns within a line are preserved. Invalid UTF-8 bytes are
    replaced with U+FFFD. A single byte-order mark at the start of a file is dropped, and any other
    U+FEFF is preserved.
    """
    text = F.make_valid_utf8("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    raw_lines = spark.read.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return raw_lines.select(
        F.col("_metadata.file_name").alias("file_name"), line.alias("line")
    )


def _other_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def rating_record() -> Column:
    """Parse a rating ``line`` into a struct, or null if the line is malformed."""
    line = F.col("line")
    return F.when(
        fields.is_valid_rating_line(line), F.struct(*fields.parse_rating_fields(line))
    )


def film_record() -> Column:
    """Parse a catalogue ``line`` into a struct, or null if it does not start with an id."""
    line = F.col("line")
    has_valid_id = fields.parse_catalogue_item_id(line).isNotNull()
    return F.when(has_valid_id, F.struct(*fields.parse_catalogue_fields(line)))


def store_records(lines: DataFrame, **records: Column) -> DataFrame:
    """Parse each line once and materialize ``records``, keeping ``line`` only if all are null."""
    is_unparsed = reduce(operator.and_, map(F.isnull, records))
    parsed = lines.withColumns(records).withColumn(
        "line", F.when(is_unparsed, F.col("line"))
    )
    return materialize(parsed, "parsed-lines")


def _parse(lines: DataFrame, record: Column, reason: Column) -> ParseResult:
    parsed = store_records(lines, _record=record)
    return ParseResult(
        rows=parsed.filter(F.isnotnull("_record")).select(
            *_other_columns(lines), "_record.*"
        ),
        rejected=parsed.filter(F.isnotnull("line"))
        .drop("_record")
        .withColumn("reason", reason),
    )


def parse_rating_lines(lines: DataFrame) -> ParseResult:
    """Parse ``user_id``, ``item_id``, ``rating`` and ``ts``; reject invalid lines with a reason."""
    return _parse(lines, rating_record(), fields.get_rating_line_error(F.col("line")))


def bad_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rating_lines`` rejects, without materializing anything."""
    line = F.col("line")
    invalid_lines = lines.filter(~fields.is_valid_rating_line(line))
    return invalid_lines.withColumn("reason", fields.get_rating_line_error(line))


def split_catalogue_fields(lines: DataFrame) -> DataFrame:
    """Split each line into ``item_id``, ``title`` and ``genres``; invalid ids become null."""
    return lines.select(
        *_other_columns(lines), *fields.parse_catalogue_fields(F.col("line"))
    )


def parse_catalogue_lines(lines: DataFrame) -> ParseResult:
    """Parse lines into film records, rejecting those that do not start with an id."""
    return _parse(lines, film_record(), F.lit("item_id"))
