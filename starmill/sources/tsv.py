r"""Read and write tab-separated files that round-trip losslessly.

Each file starts with a header and has one record per line, so large exports can be split across
tasks. Fields are not quoted. As in the text format of common database loaders, ``\N`` is null and
a backslash escapes the characters that would break a line or a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_NULL = r"\N"
_BACKSLASH = "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\000"}
_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(char))
        return segment

    # Split on escaped backslashes first so that "\\n" is not decoded as a newline.
    return F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of tab-separated files."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if string_columns == df.columns:
        raise ValueError(
            "a row of blank texts would be a blank line; add a column such as an id"
        )
    escaped = df.withColumns({name: _escape(F.col(name)) for name in string_columns})
    # The writer quotes lines starting with the comment character, so use one that never starts one.
    escaped.write.options(
        **_OPTIONS, nullValue=_NULL, comment="\r", extension="tsv"
    ).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_tsv``. A header that does not match ``schema`` is an error."""
    target_schema = StructType.fromDDL(schema)
    # Spark reads every empty field as null, so read strings and apply nulls and types afterwards.
    reader = spark.read.schema(
        ", ".join(f"`{name}` string" for name in target_schema.names)
    )
    df = reader.options(**_OPTIONS, mode="FAILFAST", enforceSchema=False).csv(path)
    columns = {}
    for field in target_schema:
        text = F.nullif(F.coalesce(field.name, F.lit("")), F.lit(_NULL))
        is_string = isinstance(field.dataType, StringType)
        columns[field.name] = (
            _unescape(text) if is_string else text.cast(field.dataType)
        )
    return df.withColumns(columns)
