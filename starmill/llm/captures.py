"""Reassemble WARC records into one nested row per capture.

Records from the same fetch reference each other through ``WARC-Concurrent-To``. The direction of
these references varies by crawler, and the records may be in different files, so a capture is
defined as a connected component of the undirected reference graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.components import connected_components
from starmill.llm.corpus import store, unpack
from starmill.operators.joins import lookup

RECORDS_PER_ROW = 1000
# Record types collected into each array column of a capture. All other types go in ``others``.
_RECORD_TYPES_BY_COLUMN = {
    "requests": ("request",),
    "responses": ("response", "revisit", "resource"),
    "metadata": ("metadata",),
}


def _collect_records(condition: Column) -> Column:
    """Aggregate the records matching ``condition`` into an array sorted by file and position."""

    def compare(left: Column, right: Column) -> Column:
        left_key, right_key = (
            F.struct(x["file"], x["position"]) for x in (left, right)
        )
        return (
            F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
        )

    return F.array_sort(F.collect_list(F.when(condition, F.col("record"))), compare)


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group ``read_warc`` rows by capture into ``requests``, ``responses`` and ``metadata`` arrays.

    Revisit and resource records count as responses, and all other types go in ``others``. Every
    input column is preserved regardless of its name, so drop or shrink ``payload`` first if it is
    not needed. The input is scanned several times and should be materialized.

    ``capture_id`` is the smallest id among a capture's records and their references. No records are
    dropped: a record without links or an id, such as an error row, forms its own capture, records
    that reference the same missing record are grouped together, and duplicates are retained. A
    capture with more than ``records_per_row`` records is split across several rows, identified by a
    zero-based ``part``. Empty input produces empty output.
    """
    node_id = F.coalesce("record_id", F.concat_ws("#", "file", "position")).alias(
        "node"
    )
    components = connected_components(
        records.select(node_id, F.explode("concurrent_to"))
    )

    def with_capture_id(*columns: Column) -> DataFrame:
        joined = lookup(records.select(node_id, *columns), {"node": components})
        return joined.withColumn("capture_id", F.coalesce("root", "node")).drop(
            "root", "node"
        )

    capture_sizes = with_capture_id().groupBy("capture_id").agg(F.count("*").alias("n"))
    oversized = store(
        capture_sizes.filter(F.col("n") > records_per_row), "oversized-captures"
    )
    nested = with_capture_id(F.struct("*").alias("record"))
    with_sizes = lookup(nested, {"capture_id": oversized}, {"capture_id": oversized})
    record_hash = F.xxhash64("record.file", "record.position")
    part = F.coalesce(
        F.pmod(record_hash, F.ceil(F.col("n") / records_per_row)), F.lit(0)
    )
    record_type = F.coalesce("record.record_type", F.lit(""))
    filters = {
        name: record_type.isin(*types)
        for name, types in _RECORD_TYPES_BY_COLUMN.items()
    }
    filters["others"] = ~record_type.isin(
        [t for types in _RECORD_TYPES_BY_COLUMN.values() for t in types]
    )
    return with_sizes.groupBy("capture_id", part.alias("part")).agg(
        *(
            _collect_records(condition).alias(name)
            for name, condition in filters.items()
        )
    )


def resolve_revisits(
    responses: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other records and for revisits whose original is not in ``responses``.
    If several records share an id, the one with the smallest values is used. Skewed keys (originals
    with many revisits) are spread across tasks. An existing ``original`` column is replaced.
    """
    target_ids = responses.select(F.col("refers_to").alias("record_id")).distinct()
    candidates = responses.select("record_id", F.struct(*columns).alias("original"))
    originals = candidates.groupBy("record_id").agg(F.min("original").alias("original"))
    originals = store(
        originals.join(target_ids, "record_id").toDF("target", "original"), "originals"
    )
    # Non-revisit records join on their own id and discard the match, to avoid skew on a null key.
    join_key = F.coalesce("refers_to", "record_id").alias("target")
    joined = lookup(
        responses.select(F.struct("*").alias("row"), join_key), {"target": originals}
    )
    return unpack(
        joined, original=F.when(F.isnotnull("row.refers_to"), F.col("original"))
    )
