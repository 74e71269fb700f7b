"""Group near duplicates with an exact Jaccard join on word shingles, using parity sketches.

1. Exact duplicates are removed, and each distinct text is sketched in the size bands of its
   possible matches.
2. The sketches are joined with their cells as join keys. A text that shares too few keys has no
   match. The others drop their most frequent keys, as far as the pigeonhole principle allows.
3. Texts that share a key form a *neighbourhood*, which covers all keys with the same minimum text
   id. Any two similar texts share a neighbourhood.
4. Neighbourhoods are screened on bit sketches alone, which splits them into *clusters* of similar
   sketches. Pages that only share a template are in no cluster, so their texts never reach a tile.
5. Clusters are verified on the texts, which yields the edges that connect them, never all pairs.

Steps 4 and 5 both work in tiles of bounded size. A group too large for one is first connected in
overlapping tiles. Only texts outside its largest component are then compared with the whole group,
so near duplicates take linear work and no connection is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_batches,
    python_values,
    use_small_batches,
)
from starmill.llm.components import connected_components
from starmill.llm.corpus import (
    join_by_content,
    deduplicate_texts,
    store,
    text_bytes,
    unpack,
    text_or_empty,
    with_struct_fields,
)
from starmill.llm.hashing import run_start_mask
from starmill.llm.parity import Similarity, Sketcher, build_bit_sketch
from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.storage.scratch import release

TILE_SHINGLES = 250_000
# Each text counts as at least this many shingles, which also bounds the number of texts per tile.
_MIN_WEIGHT = 500
# Tiles smaller by this factor still connect a group of near duplicates, and reduce skew.
_INITIAL_SPLIT_FACTOR = 8
# A tile holds this many times more sketches than it would texts.
_SKETCHES_PER_TEXT = 16
_KEYS_PER_BIN = 1 << 19
_ROWS_PER_BATCH = 10_000
_SKETCH_SCHEMA = pa.schema(
    {
        "sketch_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_keys": pa.int64(),
        "n_shared": pa.int64(),
        "keys": pa.binary(),
    }
)


def _sketch_id_to_text_id(sketch_id: str) -> Column:
    """Return the text id of a sketch, whose id is ``2 * text_id`` or ``2 * text_id + 1``."""
    return F.shiftright(sketch_id, 1)


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text_id, content in zip(
            batch["text_id"].to_numpy(), python_values(batch["content"])
        ):
            hashes = sketcher.shingle_hashes(content)
            for index, (keys, n_shared) in enumerate(sketcher.join_keys(hashes)):
                rows.append(
                    (
                        2 * text_id + index,
                        len(hashes),
                        len(keys),
                        n_shared,
                        keys.tobytes(),
                    )
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_SKETCH_SCHEMA)


def _pack_keys_by_bin(
    batches: Iterator[pa.RecordBatch], n_bins: int
) -> Iterator[pa.RecordBatch]:
    """Pack keys and their sketch ids by bin, to avoid the overhead of one row per key.

    Two occurrences prove that a key is shared, so a batch sends at most two to the key's bin. The
    rest go to a batch-specific negative bin, which prevents a hot key from overloading one task.
    """
    for batch in batches:
        data, offsets = flatten_binary_array(batch["keys"])
        keys = data.view(np.uint64)
        order = keys.argsort()
        keys, ids = (
            keys[order],
            np.repeat(batch["sketch_id"], np.diff(offsets) // 8)[order],
        )
        bins = ((keys >> 1) // np.uint64(2**63 // n_bins + 1)).astype(np.int64)
        bins[2:][keys[2:] == keys[:-2]] = -1 - ids[0]
        order = bins.argsort(kind="stable")
        starts = np.flatnonzero(run_start_mask(bins[order]))
        packed = [
            build_binary_array(arr[order], 8 * np.append(starts, len(keys)))
            for arr in (keys, ids)
        ]
        yield pa.record_batch([bins[order[starts]], *packed], ["bin", "keys", "ids"])


def _filter_shared_keys(rows: pa.Table) -> pa.Table:
    packed = (
        flatten_binary_array(rows[name].combine_chunks())[0] for name in ("keys", "ids")
    )
    keys, ids = (data.view(np.int64) for data in packed)
    if rows["bin"][0].as_py() >= 0:
        order = keys.argsort(kind="stable")
        is_run_start = run_start_mask(keys[order])
        shared_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
        keys = keys[shared_indices]
        ids = ids[shared_indices]
    return pa.table({"key": keys, "sketch_id": ids})


def _find_shared_keys(sketches: DataFrame) -> DataFrame:
    """Return the shared join keys of each sketch that has enough of them for a possible match."""
    n_keys = sketches.agg(F.sum("n_keys")).first()[0] or 0
    n_bins = max(
        shuffle_partitions(sketches.sparkSession), math.ceil(n_keys / _KEYS_PER_BIN)
    )
    postings = (
        sketches.select("sketch_id", "keys")
        .mapInArrow(
            partial(_pack_keys_by_bin, n_bins=n_bins),
            "bin long, keys binary, ids binary",
        )
        .groupBy("bin")
        .applyInArrow(_filter_shared_keys, "key long, sketch_id long")
        .join(sketches.select("sketch_id", "n_shingles", "n_shared"), "sketch_id")
        .withColumn("found", F.count("*").over(Window.partitionBy("sketch_id")))
    )
    return store(
        postings.where(F.col("found") >= F.col("n_shared")).drop("found"), "shared-keys"
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return the ``text_id`` and ``weight`` of the members of each neighbourhood (``hood``).

    This uses prefix filtering: similar sketches share at least ``n_shared`` keys, so the rarest of
    those remains after each sketch drops its ``n_shared - 1`` most frequent keys.
    """
    postings = _find_shared_keys(sketches)
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("n"), F.min(_sketch_id_to_text_id("sketch_id")).alias("hood")
    )
    frequency_window = Window.partitionBy("sketch_id").orderBy(F.desc("n"), "key")
    rare_keys = (
        lookup(postings, {"key": key_stats}, {"key": key_stats})
        .withColumn("place", F.row_number().over(frequency_window))
        .where((F.col("place") >= F.col("n_shared")) & (F.col("n") > 1))
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    members = rare_keys.select(
        "hood",
        _sketch_id_to_text_id("sketch_id").alias("text_id"),
        weight.alias("weight"),
    )
    neighbourhoods = store(members.distinct(), "neighbourhoods")
    release(postings)
    return neighbourhoods


def _materialise_candidates(
    texts: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Store the ``content``, ``n_shingles`` and ``bits`` sketch of each text in ``members``."""

    def build_bit_sketches(contents: pa.Array) -> pa.Array:
        hashes_per_text = map(sketcher.shingle_hashes, python_values(contents))
        rows = [
            (len(hashes), build_bit_sketch(hashes).tobytes())
            for hashes in hashes_per_text
        ]
        return pa.array(
            rows, pa.struct({"n_shingles": pa.int64(), "bits": pa.binary()})
        )

    # A partition's ids are far smaller than its texts, so hash join to avoid sorting the texts.
    candidate_ids = members.select("text_id").distinct().hint("shuffle_hash")
    candidates = texts.select("text_id", "content").join(candidate_ids, "text_id")
    sketch = map_batches(
        F.col("content"), build_bit_sketches, "n_shingles long, bits binary"
    )
    return store(with_struct_fields(candidates, sketch), "candidates")


def _map_tiles(
    seats: DataFrame,
    texts: DataFrame,
    tile_fn: Callable[..., Iterable[tuple]],
    *names: str,
) -> DataFrame:
    """Call ``tile_fn`` with each tile's labels, probe count and ``texts`` columns, probes first.

    ``seats`` assigns texts to tiles, and ``names`` are the output column names.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        tiles = (zip(*tile) for _, tile in groupby(rows, itemgetter(0)))
        results = (
            row
            for _, probes, labels, *columns in tiles
            for row in tile_fn(np.array(labels), sum(probes), *columns)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), list(names))

    return (
        seats.join(texts, "text_id")
        .select("tile", "probe", "label", *texts.columns)
        .repartition(shuffle_partitions(seats.sparkSession), "tile")
        .sortWithinPartitions("tile", F.desc("probe"), "label")
        .mapInArrow(process_partition, ", ".join(f"{name} long" for name in names))
    )


def _screen_candidates(
    seats: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Store each tile's clusters of similar sketches, in the schema of ``_build_neighbourhoods``."""

    def cluster_tile(
        labels: np.ndarray,
        n_probes: int,
        ids: Sequence,
        sizes: Sequence,
        bits: Sequence,
    ) -> Iterator[tuple]:
        sketches = [np.frombuffer(buffer, np.uint64) for buffer in bits]
        for members in sketcher.clusters(sketches, np.array(sizes), labels, n_probes):
            cluster_id = min(ids[i] for i in members)
            yield from (
                (cluster_id, ids[i], max(sizes[i], _MIN_WEIGHT)) for i in members
            )

    sketches = texts.select("text_id", "n_shingles", "bits")
    clusters = _map_tiles(seats, sketches, cluster_tile, "hood", "text_id", "weight")
    return store(clusters.distinct(), "clusters")


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Link the labels of similar texts in each tile, and return their connected components."""

    def find_edges(
        labels: np.ndarray, n_probes: int, _: Sequence, contents: Sequence
    ) -> set[tuple]:
        merged_labels = sketcher.link(contents, labels, n_probes)
        return {pair for pair in zip(labels, merged_labels) if pair[0] != pair[1]}

    edges = _map_tiles(
        seats, texts.select("text_id", "content"), find_edges, "node", "root"
    )
    return connected_components(edges)


def _part(n_parts: Column | str, *salt: Column | str) -> Column:
    return F.pmod(F.xxhash64("text_id", "hood", *salt), n_parts)


def _with_tile_counts(neighbourhoods: DataFrame, tile_shingles: int) -> DataFrame:
    """Store the non-singleton ``neighbourhoods`` with their ``n_tiles``, and release the input."""
    sizes = neighbourhoods.groupBy("hood").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum("weight") / tile_shingles).alias("n_tiles"),
    )
    with_sizes = lookup(neighbourhoods, {"hood": sizes}, {"hood": sizes})
    members = store(with_sizes.where(F.col("n") > 1).drop("n"), "members")
    release(neighbourhoods)
    return members


def _assign_initial_tiles(members: DataFrame, split_factor: int) -> DataFrame:
    """Assign each small neighbourhood one tile; partition large ones twice so that tiles overlap."""
    is_large = F.col("n_tiles") > 1
    salts = F.when(is_large, F.lit([1, 2])).otherwise(F.lit([1]))
    n_parts = F.when(is_large, split_factor * F.col("n_tiles")).otherwise(1)
    return members.withColumn("cut", F.explode(salts)).select(
        "text_id",
        F.xxhash64("hood", "cut", _part(n_parts, "cut")).alias("tile"),
        F.lit(True).alias("probe"),
        F.col("text_id").alias("label"),
    )


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``, the smallest ``text_id`` in each row's component."""
    joined = rows.join(
        components.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return joined.withColumn("label", F.coalesce("root", "text_id")).drop("root")


def _assign_remaining_tiles(labelled: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles that compare texts outside the largest component to their whole neighbourhood."""
    component_weights = labelled.groupBy("hood", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("hood").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_outside"),
    )
    unresolved = lookup(labelled, {"hood": largest_components}).where(
        F.col("n_outside") > 0
    )

    def assign_tiles(
        is_probe: bool, n_parts: str, tile_id: Callable[[Column], Column]
    ) -> Column:
        part_ids = F.sequence(F.lit(0), F.col(n_parts) - 1)
        return F.transform(
            part_ids,
            lambda i: F.struct(
                tile_id(i).alias("tile"), F.lit(is_probe).alias("probe")
            ),
        )

    probes = assign_tiles(
        True, "n_tiles", lambda i: F.xxhash64("hood", _part("n_outside"), i)
    )
    targets = assign_tiles(
        False, "n_outside", lambda i: F.xxhash64("hood", i, _part("n_tiles"))
    )
    tiles = F.when(F.col("label") == F.col("main"), targets).otherwise(
        F.concat(probes, targets)
    )
    return unresolved.select("text_id", "label", F.inline(tiles))


def _find_neighbourhood_components(
    members: DataFrame,
    tile_shingles: int,
    split_factor: int,
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find each neighbourhood's connected components; ``resolve`` finds those within tiles."""
    components = resolve(_assign_initial_tiles(members, split_factor))
    multi_tile_members = members.where(F.col("n_tiles") > 1)
    if not multi_tile_members.isEmpty():
        labelled = store(
            _with_component_label(multi_tile_members, components), "members"
        )
        assignments = store(_assign_remaining_tiles(labelled, tile_shingles), "seats")
        if not assignments.isEmpty():
            new_edges = resolve(assignments)
            if not new_edges.isEmpty():
                previous = components
                components = connected_components(components.union(new_edges))
                release(previous)
            release(new_edges)
        release(labelled, assignments)
    release(members)
    return components


def _find_similarity_components(
    texts: DataFrame, sketches: DataFrame, sketcher: Sketcher, tile_shingles: int
) -> DataFrame:
    screen_capacity = _SKETCHES_PER_TEXT * tile_shingles
    members = _with_tile_counts(_build_neighbourhoods(sketches), screen_capacity)
    candidates = _materialise_candidates(texts, members, sketcher)
    verify = partial(_verify_candidates, texts=candidates, sketcher=sketcher)

    def screen_and_verify(seats: DataFrame) -> DataFrame:
        clusters = _with_tile_counts(
            _screen_candidates(seats, candidates, sketcher), tile_shingles
        )
        return _find_neighbourhood_components(
            clusters, tile_shingles, _INITIAL_SPLIT_FACTOR, verify
        )

    split_factor = _SKETCHES_PER_TEXT * _INITIAL_SPLIT_FACTOR
    components = _find_neighbourhood_components(
        members, screen_capacity, split_factor, screen_and_verify
    )
    release(candidates)
    return components


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return documents with ``n_shingles`` and their group's ``leader``, if they have words."""
    use_small_batches(docs.sparkSession)
    sketcher = Sketcher(similarity)
    contents = docs.select("doc_id", text_bytes().alias("content"))
    texts = deduplicate_texts(contents, F.min("doc_id").alias("doc_id"))
    sketch_fn = partial(_sketch_texts, sketcher=sketcher)
    sketched = texts.select("text_id", "content").mapInArrow(
        sketch_fn, from_arrow_schema(_SKETCH_SCHEMA)
    )
    sketches = store(sketched, "sketches")
    components = _find_similarity_components(texts, sketches, sketcher, tile_shingles)

    primary_sketches = sketches.where(F.col("sketch_id") % 2 == 0)
    sizes = primary_sketches.select(
        _sketch_id_to_text_id("sketch_id").alias("text_id"), "n_shingles"
    )
    with_sizes = texts.drop("content").join(sizes, "text_id", "left")
    labelled = store(_with_component_label(with_sizes, components), "labels")
    leader_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    with_words = labelled.dropna(subset="n_shingles")
    leaders = with_words.groupBy("label").agg(F.min(leader_key).alias("leader"))
    with_leaders = lookup(labelled, {"label": leaders})
    groups = store(
        with_leaders.select("digest", "copies", "n_shingles", "leader"), "groups"
    )
    release(texts, sketches, components, labelled)
    return join_by_content(docs, text_bytes(), groups)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the near-duplicate group.

    Pairs exactly at the threshold are linked, and so are duplicate rows. A text that is null or has
    no words is never linked and keeps its own id. A row with a null id is matched like any other;
    a group with only such rows has a null ``component_id``. Existing columns with these names are
    replaced. ``tile_shingles`` bounds verification memory and does not affect the result.
    """
    own_id = F.when(F.isnull("found.leader"), F.col("row.doc_id"))
    return unpack(
        _assign_duplicate_groups(docs, similarity, tile_shingles),
        n_shingles=F.coalesce("found.n_shingles", F.lit(0)),
        component_id=own_id.otherwise(F.col("found.leader.doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the ``near_duplicate_groups``.

    All rows without words are kept. The result has the same columns as ``docs``.
    """
    leaders = _assign_duplicate_groups(docs, similarity, tile_shingles).where(
        "found.leader.digest = found.digest AND found.leader.doc_id <=> row.doc_id"
    )
    # Only texts that occur more than once can have duplicate rows, so the rest skip the shuffle.
    unique = leaders.where("found.copies = 1")
    duplicates = leaders.where("found.copies > 1").select("row", "found.digest")
    deduped = unique.select("row.*").union(
        duplicates.dropDuplicates(["digest"]).select("row.*")
    )
    return deduped.union(docs.where(~text_or_empty().rlike(r"[^\x20\x09-\x0D]")))
