"""Column expressions for parsing and validating delimited rating and catalogue lines.

A rating line is ``user_id::item_id::rating::ts``, where any ``::`` may be replaced by a tab. A
catalogue line is ``item_id::title::genres``. Neither format supports quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Eighteen digits always fit in 64 bits. Possessive quantifiers avoid backtracking on long bad lines.
_INTEGER_PATTERN = "[0-9]{1,18}+"
# (name, data type, regex) for each field of a rating line, in order.
_RATING_FIELDS = (
    ("user_id", "long", _INTEGER_PATTERN),
    ("item_id", "long", _INTEGER_PATTERN),
    ("rating", "double", rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?|NA|"),
    ("ts", "long", f"{_INTEGER_PATTERN}|NA|"),
)


def _allow_padding(pattern: str) -> str:
    return f" *+(?:{pattern}) *+"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _split_rating_line(line: Column) -> Column:
    return F.split(F.replace(line, F.lit(SEPARATOR), F.lit("\t")), "\t")


def is_valid_rating_line(line: Column) -> Column:
    """Check whether a line has exactly four well-formed rating fields."""
    field_patterns = [_allow_padding(pattern) for _, _, pattern in _RATING_FIELDS]
    return _full_match(line, rf"(?:{SEPARATOR}|\t)".join(field_patterns))


def parse_rating_fields(line: Column) -> list[Column]:
    """Parse a valid rating line into typed columns. Empty and ``NA`` fields become null."""
    fields = _split_rating_line(line)
    return [
        F.trim(F.get(fields, position)).try_cast(data_type).alias(name)
        for position, (name, data_type, _) in enumerate(_RATING_FIELDS)
    ]


def get_rating_line_error(line: Column) -> Column:
    """Return a rating line's error: ``field_count``, the first invalid field's name, or null."""
    fields = _split_rating_line(line)
    error = F.when(F.size(fields) != len(_RATING_FIELDS), "field_count")
    for position, (name, _, pattern) in enumerate(_RATING_FIELDS):
        error = error.when(
            ~_full_match(F.get(fields, position), _allow_padding(pattern)), name
        )
    return error


def parse_catalogue_item_id(line: Column) -> Column:
    """Parse the leading film id of a catalogue line; null if it is not an unsigned integer."""
    raw_id = F.substring_index(line, SEPARATOR, 1)
    return F.when(
        _full_match(raw_id, _allow_padding(_INTEGER_PATTERN)),
        F.trim(raw_id).try_cast("long"),
    )


def parse_catalogue_fields(line: Column) -> list[Column]:
    """Parse a catalogue line. ``genres`` takes the remainder; missing text fields are empty."""
    fields = F.split(line, SEPARATOR, 3)
    return [
        parse_catalogue_item_id(line).alias("item_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    ]
