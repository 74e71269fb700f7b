"""Helpers for combining several results into one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union ``tables`` by name, prepending a ``label_col`` column that holds each table's key."""
    labelled_dfs = [
        table.select(F.lit(key).alias(label_col), "*") for key, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
