"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import store
from starmill.operators.joins import lookup
from starmill.storage.scratch import release


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Direct each edge from ``node`` to a smaller ``root``, dropping self-loops and duplicates."""
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, {"root": _get_min_neighbours(edges, "root")})
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, {"node": _get_min_neighbours(edges, "node")})
    return _orient_edges(joined.select(F.explode(F.array("node", "root")), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("n") > 1)).count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to ``root``, its component's smallest node.

    ``pairs`` is a two-column edge list. Roots have no row of their own. Each pass is materialized,
    so losing an executor recomputes at most one pass. High-degree nodes are spread across tasks to
    limit skew.
    """
    edges = store(_orient_edges(pairs), "links")
    while not _is_star_forest(edges):
        large_star_edges = store(_large_star(edges), "links")
        release(edges)
        edges = store(_small_star(large_star_edges), "links")
        release(large_star_edges)
    return edges
