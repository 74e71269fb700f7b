"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by reusing them.

1. Dictionary-encode the distinct turns, so each conversation becomes a short list of ids.
2. Range-partition conversations into shards by those lists, which keeps subtrees together. Ties
   between duplicates are broken by ``conv_id``, so a common prefix cannot overload a shard.
3. Build a ternary search tree in each shard and aggregate its metrics bottom-up.
4. Merge the few boundary nodes. Only prefixes of the first conversation in a shard, or in the next
   shard, can span two shards. All other nodes are already final.

A conversation longer than a shard is split after a turn that no other conversation has at the same
depth. The remainder, its *tail*, is a linear chain of nodes that needs no tree and is never
collected into one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.batches import python_values
from starmill.llm.corpus import digest, store, text_or_empty
from starmill.llm.ternary_tree import ROOT, Path, TernaryTree
from starmill.operators.joins import lookup
from starmill.operators.ranking import number_rows, running_totals
from starmill.session import shuffle_partitions
from starmill.storage.scratch import release

SHARD_TURNS = 200_000
_WORD = r"[^\x20\x09-\x0D]+"
_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ["conv_id", "depth"]
_DIGESTS_PER_BATCH = 10_000
# ``key`` and ``parent_key`` are null unless the node they refer to is on a shard boundary.
_SHARD_NODES = pa.schema(
    {
        **dict.fromkeys((*_NODE, "parent_conv_id", *_FIGURES), pa.int64()),
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "members": pa.list_(pa.int64()),
    }
)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        for node, node_rows in groupby(rows, itemgetter(0, 1)):
            hasher = hashlib.sha256(next(node_rows)[2].encode())
            for *_, joined_ids in node_rows:
                hasher.update(f",{joined_ids}".encode())
            yield *node, hasher.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), [*_NODE, "ends_sha256"])


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are the first ``depth`` turns of ``conv_id``, the lowest id with that prefix.

    ``nodes`` holds each node's ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    the ``n_leaves`` in its subtree, and the ``saved_tokens`` from processing each turn in its
    subtree once instead of once per conversation. A subtree includes the node itself. ``endings``
    lists the ``members`` that end at each node in ascending order. Long lists span several rows.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-joined ids that end there.

        SHA-256 is sequential, so each node's rows are streamed through it in order.
        """
        ordered = self.endings.repartition(*_NODE).sortWithinPartitions(
            *_NODE, F.col("members")[0]
        )
        joined_ids = ordered.select(
            *_NODE, F.array_join("members", ",").alias("listed")
        )
        digests = joined_ids.mapInArrow(
            _hash_runs, "conv_id long, depth long, ends_sha256 string"
        )
        joined = self.nodes.join(digests, _NODE, "left")
        return joined.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def number_turns(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Return ``conv_id``, ``role`` and ``text``, with ``turn`` renumbered from 1 per conversation.

    Null turn numbers sort first, and ties are broken by role and then text. Null roles and texts
    become empty strings. Rows with a null ``conv_id`` are dropped. Conversations with more than
    ``shard_turns`` turns use a distributed sort.
    """
    message_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *message_cols).dropna(
        subset="conv_id"
    )
    sort_cols = ["turn", "role", "text"]
    turn_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_cols))
        .cast("long")
    )
    long_convs = (
        rows.groupBy("conv_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > shard_turns)
    )
    if long_convs.isEmpty():
        return rows.withColumn("turn", turn_number)
    long_convs, _ = running_totals(long_convs, ["conv_id"], "n", "before")
    with_offsets = lookup(
        rows, {"conv_id": long_convs.drop("n")}, {"conv_id": long_convs}
    )
    long_conv_turns = number_rows(
        with_offsets.dropna(subset="before"), ["conv_id", *sort_cols], "place"
    )
    short_conv_turns = (
        with_offsets.where(F.isnull("before"))
        .drop("before")
        .withColumn("turn", turn_number)
    )
    return short_conv_turns.union(
        long_conv_turns.selectExpr("conv_id", "place - before", "role", "text")
    )


def _encode_turns(turns: DataFrame, shard_turns: int) -> DataFrame:
    """Materialize numbered turns with a ``tokens`` count and a ``turn_id`` per (role, text) pair."""
    turn_hash = digest(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias(
        "said"
    )
    n_tokens = F.regexp_count("text", F.lit(_WORD)).alias("tokens")
    hashed = store(
        number_turns(turns, shard_turns).select("conv_id", "turn", turn_hash, n_tokens),
        "turns",
    )
    turn_counts = hashed.groupBy("said").agg(F.count("*").alias("n"))
    dictionary = store(
        turn_counts.withColumn("turn_id", F.monotonically_increasing_id()), "turn-ids"
    )
    encoded = lookup(hashed, {"said": dictionary.drop("n")}, {"said": dictionary})
    encoded = store(encoded.drop("said"), "turns")
    release(hashed, dictionary)
    return encoded


@dataclass(frozen=True)
class _Tails:
    """Materialized ``cuts``: the split depth ``cut`` and length ``n`` of conversations with a tail."""

    cuts: DataFrame

    @classmethod
    def find(cls, encoded: DataFrame, shard_turns: int) -> _Tails | None:
        """Find tails starting beyond ``shard_turns``. Return None if no conversation is that long."""
        deep_turns = encoded.where(F.col("turn") > shard_turns)
        if deep_turns.isEmpty():
            return None
        turn_counts = deep_turns.groupBy("turn", "turn_id").agg(
            F.count("*").alias("n"), F.min("conv_id").alias("conv_id")
        )
        cuts = (
            turn_counts.where("n = 1")
            .groupBy("conv_id")
            .agg(F.min("turn").alias("cut"))
        )
        lengths = deep_turns.groupBy("conv_id").agg(F.max("turn").alias("n"))
        return cls(store(cuts.join(lengths, "conv_id").where("cut < n"), "tail-cuts"))

    def _marked(self, encoded: DataFrame) -> DataFrame:
        return lookup(encoded, {"conv_id": self.cuts}, {"conv_id": self.cuts})

    def heads(self, encoded: DataFrame) -> DataFrame:
        """Return the turns that are not part of a tail."""
        return (
            self._marked(encoded)
            .where("cut IS NULL OR turn <= cut")
            .select(encoded.columns)
        )

    def graft(self, trie: PrefixTrie, encoded: DataFrame) -> PrefixTrie:
        """Append the tails to the trie built from the heads.

        A linear chain adds no leaves and saves no tokens, so subtree totals are unchanged.
        """
        tail_turns = self._marked(encoded).where("turn > cut")
        tail_nodes = tail_turns.selectExpr(
            "conv_id",
            "turn AS depth",
            "conv_id AS parent_conv_id",
            "1L AS n_convs",
            "bigint(turn < n) AS n_children",
            "1L AS n_leaves",
            "0L AS saved_tokens",
        )
        cuts = self.cuts.withColumnRenamed("cut", "depth")
        nodes, endings = (
            df.join(cuts, _NODE, "left") for df in (trie.nodes, trie.endings)
        )
        head_nodes = nodes.withColumn(
            "n_children", F.expr("IF(n IS NULL, n_children, 1L)")
        )
        return PrefixTrie(
            head_nodes.drop("n").unionByName(store(tail_nodes, "tails")),
            endings.withColumn("depth", F.coalesce("n", "depth")).drop("n"),
        )


def _sharded_paths(
    encoded: DataFrame, conv_ids: DataFrame | None, shard_turns: int
) -> DataFrame:
    """Materialize each conversation's ``turn_ids`` and ``tokens`` with its ``shard`` number."""
    steps = encoded.select(
        "conv_id", F.struct("turn", "turn_id", "tokens").alias("step")
    )
    if conv_ids is not None:
        extra_ids = conv_ids.select(F.col("conv_id").cast("long")).dropna()
        steps = steps.unionByName(extra_ids, allowMissingColumns=True)
    n_shards = max(
        shuffle_partitions(encoded.sparkSession), math.ceil(steps.count() / shard_turns)
    )
    paths = (
        steps.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr("conv_id", "steps.turn_id AS turn_ids", "steps.tokens")
        .repartitionByRange(n_shards, "turn_ids", "conv_id")
    )
    return store(paths.withColumn("shard", F.spark_partition_id()), "paths")


def _get_next_shard_first_paths(paths: DataFrame) -> DataFrame:
    """For each shard except the last, return the first ``turn_ids`` of the next shard."""
    first_paths = paths.groupBy("shard").agg(F.min("turn_ids").alias("turn_ids"))
    # Range boundaries are sampled rows, so only the last partition can be empty.
    return first_paths.select((F.col("shard") - 1).alias("before"), "turn_ids").where(
        "before >= 0"
    )


def _build_shard_nodes(rows: pa.Table, following: pa.Table) -> pa.Table:
    columns = (rows[name].to_pylist() for name in ("turn_ids", "tokens", "conv_id"))
    by_path = groupby(sorted(zip(*columns)), itemgetter(0, 1))
    paths = [
        Path(*path, [conv_id for *_, conv_id in members]) for path, members in by_path
    ]
    tree = TernaryTree(paths)
    next_shard_keys = (
        tree.prefixes_of(following["turn_ids"][0].as_py()) if len(following) else {}
    )
    boundary_keys = tree.prefixes_of(paths[0].turn_ids) | next_shard_keys
    totals = tree.totals(next_shard_keys)
    nodes = range(len(tree))
    parents = totals.parent[ROOT + 1 :]
    node_columns = {
        "conv_id": totals.first_member,
        "depth": totals.depth,
        "parent_conv_id": [None, *(totals.first_member[parent] for parent in parents)],
        **{name: getattr(totals, name) for name in _FIGURES},
        "key": list(map(boundary_keys.get, nodes)),
        "parent_key": [None, *map(boundary_keys.get, parents)],
        "members": list(map(tree.ending_at.get, nodes)),
    }
    return pa.table(node_columns, _SHARD_NODES)


def _merge_boundaries(parts: DataFrame) -> PrefixTrie:
    boundary_nodes = parts.dropna(subset="key")
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _FIGURES),
    ]
    merged = store(
        boundary_nodes.groupBy("key", "parent_key", "depth").agg(*agg_exprs),
        "boundary-nodes",
    )

    local_nodes = parts.where(F.isnull("key"))
    unresolved = (
        local_nodes.dropna(subset="parent_key").select(*merged.columns).union(merged)
    )
    parents = merged.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    columns = [*_NODE, "parent_conv_id", *_FIGURES]
    resolved = lookup(unresolved, {"parent_key": parents}).select(columns)
    nodes = local_nodes.where(F.isnull("parent_key")).select(columns).union(resolved)

    boundary_endings = lookup(
        boundary_nodes.select("key", "members"), {"key": merged.select("key", *_NODE)}
    )
    endings = local_nodes.select(*_NODE, "members").unionByName(
        boundary_endings.drop("key")
    )
    return PrefixTrie(nodes, endings.dropna(subset="members"))


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> PrefixTrie:
    """Build a conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``number_turns`` handles nulls and ties, and duplicate rows count as separate turns. Tokens are
    whitespace-separated words, so empty text has none. Texts of any length are compared in full by
    SHA-256. ``conv_ids`` may list additional conversations, which have no turns and end at the
    root. Other columns are ignored. With no conversations the trie is empty and has no root.

    Each shard holds about ``shard_turns`` turns. A longer conversation exceeds that limit only for
    as long as other conversations have the same turns at the same depths.
    """
    if shard_turns < 1:
        raise ValueError(f"shard_turns must be positive, not {shard_turns}")
    encoded = _encode_turns(turns, shard_turns)
    tails = _Tails.find(encoded, shard_turns)
    paths = _sharded_paths(
        tails.heads(encoded) if tails else encoded, conv_ids, shard_turns
    )
    next_shard_paths = store(_get_next_shard_first_paths(paths), "fences")
    # Shards are small but CPU-heavy, so set the partition count explicitly instead of by data size.
    n_partitions = shuffle_partitions(turns.sparkSession)
    shards = paths.repartition(n_partitions, "shard").groupBy("shard")
    boundaries = next_shard_paths.repartition(n_partitions, "before").groupBy("before")
    shard_nodes = shards.cogroup(boundaries).applyInArrow(
        _build_shard_nodes, from_arrow_schema(_SHARD_NODES)
    )
    trie = _merge_boundaries(store(shard_nodes, "trie"))
    if tails:
        trie = tails.graft(trie, encoded)
    release(encoded, paths, next_shard_paths)
    return trie
