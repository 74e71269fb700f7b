"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A *window* is a fixed-length byte string. All occurrences of a window are adjacent in a suffix
array, so a window repeats if its suffix has a longest common prefix (LCP) of at least that length
with an adjacent suffix. See Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022).

A corpus is too large to sort on one machine, so windows are sharded by content. A window's *anchor*
(its minimizer) is the minimum hash of its n-grams. Identical windows have the same anchor and land
in the same shard. Adjacent windows usually share an anchor and are shuffled as one *piece* of text.
Text whose anchor occurs only once cannot repeat and is never shuffled to a shard. Hashes are only
used for partitioning: each shard's suffix array detects repeats on the actual bytes.

A passage shared by many texts produces many identical pieces. These are known to repeat in full, so
only one representative is sorted, for other pieces to match against, and its results do not need to
be joined back to the duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.batches import python_values, use_small_batches
from starmill.llm.corpus import (
    join_by_content,
    deduplicate_texts,
    evaluate_once,
    store,
    text_bytes,
    unpack,
)
from starmill.llm.hashing import run_start_mask, hash_windows
from starmill.llm.induced_sort import build_suffix_array
from starmill.llm.spill import Workspace
from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.storage import folders
from starmill.storage.scratch import release, create_scratch_folder

SHARD_BYTES = 4 << 20
# Anchors are computed in chunks of this many windows. Pieces never cross a chunk boundary.
_CHUNK_SIZE = 8192
# An anchor covering more bytes than this is partitioned independently of its neighbours.
_HOT_ANCHOR_BYTES = 16 << 10
# Below this shard size, task startup overhead outweighs the extra parallelism.
_MIN_SHARD_BYTES = 256 << 10
# Shard alphabet: the end-of-shard sentinel, the piece separator, then the byte values.
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SPAN_SCHEMA = "text_id long, start int, end int"
# Sentinel text id for a piece that represents several identical pieces.
_NO_OWNER = -1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_runs(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return runs of same-anchor windows: start, end, anchor, and whether it recurs in ``data``."""
    hashes = hash_windows(data, gram).view(np.int64)
    minima = _sliding_minimum(hashes, window - gram + 1)
    starts = run_start_mask(minima).nonzero()[0]
    anchors = minima[starts]
    candidates = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors) > 1
    )
    return starts, np.concatenate((starts[1:], [len(minima)])), anchors, recurs


def _compute_text_anchors(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = []
        for text_id, content in zip(
            batch["text_id"].to_numpy(), python_values(batch["content"])
        ):
            data = np.frombuffer(content, np.uint8)
            for offset in range(0, len(data) - window + 1, _CHUNK_SIZE):
                chunk = data[offset : offset + _CHUNK_SIZE + window - 1]
                starts, ends, *rest = _find_anchor_runs(chunk, window, gram)
                runs.append(
                    (
                        np.full(len(starts), text_id),
                        starts + offset,
                        ends + offset,
                        *rest,
                    )
                )
        if runs:
            yield _build_span_batch(runs, "anchor", "recurs")


def _build_span_batch(
    parts: Sequence[tuple[np.ndarray, ...]], *extra_names: str
) -> pa.RecordBatch:
    text_ids, starts, ends, *rest = map(np.concatenate, zip(*parts))
    columns = [text_ids, starts.astype(np.int32), ends.astype(np.int32), *rest]
    return pa.record_batch(columns, ["text_id", "start", "end", *extra_names])


def _assemble_shard(
    batches: Iterator[pa.RecordBatch], space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's symbols and each piece's (text id, text offset, shard offset, size).

    Pieces must be sorted by content. Identical pieces are stored once and share a shard offset.
    """
    with space.file() as symbols, space.file() as index:
        previous, offset, length = None, 0, 0
        for batch in batches:
            contents, offsets = python_values(batch["content"]), []
            for content in contents:
                if content != previous:
                    piece = np.full(len(content) + 1, _SEPARATOR, np.uint16)
                    np.add(
                        np.frombuffer(content, np.uint8),
                        np.uint16(_FIRST_BYTE),
                        out=piece[:-1],
                    )
                    symbols.write(piece.tobytes())
                    previous, offset, length = content, length, length + len(piece)
                offsets.append(offset)
            columns = [
                batch["text_id"],
                batch["start"],
                offsets,
                list(map(len, contents)),
            ]
            index.write(np.column_stack(columns).astype(np.int64).tobytes())
        symbols.write(np.uint16(_END).tobytes())
        return space.contents(symbols, np.uint16), space.contents(
            index, np.int64
        ).reshape(-1, 4)


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    text, piece_index = _assemble_shard(batches, space)
    suffix_array, lcps = build_suffix_array(text, _FIRST_BYTE + 256, space)
    repeats = space.zeros(len(text), bool)
    for block in space.blocks(len(text)):
        ranks = np.flatnonzero(lcps[block] >= window) + block.start
        repeats[suffix_array[ranks]] = repeats[suffix_array[ranks - 1]] = True
    for block in space.blocks(len(piece_index) - 1):
        is_duplicate = piece_index[block, 2] == piece_index[1:][block, 2]
        for offset, size in np.unique(piece_index[block][is_duplicate, 2:], axis=0):
            repeats[offset : offset + size] = True

    for block in space.blocks(len(piece_index)):
        spans = []
        for text_id, start, offset, size in piece_index[block].tolist():
            mask = np.concatenate(
                ([False], repeats[offset : offset + size - window + 1], [False])
            )
            edges = (mask[1:] != mask[:-1]).nonzero()[0] + start
            spans.append(
                (
                    np.full(len(edges) // 2, text_id),
                    edges[::2],
                    edges[1::2] + window - 1,
                )
            )
        yield _build_span_batch(spans)


def _merge_ranges_by_text(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ranges with equal ``keys`` into sorted ``spans`` per text."""
    window_spec = Window.partitionBy("text_id", *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("opens").over(window_spec)
    return (
        ranges.repartition("text_id")
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy("text_id", *keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", *keys))).alias("spans")
        )
    )


def _deduplicate_hot_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate and store ``crowded`` pieces. ``owner`` and ``at`` locate each singleton."""
    return deduplicate_texts(
        pieces.filter("crowded"),
        F.min("text_id").alias("owner"),
        F.min("start").alias("at"),
        *(F.min(name).alias(name) for name in ("group", "hot", "n_bytes")),
    )


def _find_duplicate_ranges(pieces: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the ranges of ``crowded`` pieces that occur more than once."""
    ranges = pieces.filter("crowded").selectExpr(
        "text_id", "start", "start + n_bytes AS end"
    )
    singletons = deduped.filter("copies = 1").selectExpr("owner", "at", "at + n_bytes")
    # Start offsets are unique within a text, so only singletons appear twice in the union.
    range_counts = ranges.union(singletons).groupBy(ranges.columns).count()
    return range_counts.filter("count = 1").drop("count")


@dataclass(frozen=True)
class _RepeatSearch:
    """A search for repeated windows in the stored output of ``deduplicate_texts``."""

    window: int
    shard_bytes: int
    space: Workspace

    def _cut_pieces(self, texts: DataFrame, gram: int) -> DataFrame:
        """Extract the pieces of text that may repeat, each with its partition key ``group``.

        A rare anchor takes the key of one chunk that contains it, so a passage shared by a few
        texts stays in one piece. A frequent (``crowded``) anchor is its own key, and is flagged
        ``hot`` if it covers more than half a shard.
        """
        anchor_fn = partial(_compute_text_anchors, window=self.window, gram=gram)
        schema = f"{_SPAN_SCHEMA}, anchor long, recurs boolean"
        runs = store(
            texts.select("text_id", "content").mapInArrow(anchor_fn, schema),
            "anchor-runs",
        )
        chunk_id = F.xxhash64("text_id", F.floor(F.col("start") / _CHUNK_SIZE))
        n_bytes = F.col("end") - F.col("start") + (self.window - 1)
        anchor_stats = runs.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("n"),
            F.sum(n_bytes).alias("n_bytes"),
            F.min(chunk_id).alias("home"),
        )
        is_hot = F.col("n_bytes") > self.shard_bytes // 2
        is_frequent = is_hot | (F.col("n_bytes") > _HOT_ANCHOR_BYTES)
        partition_key = F.when(is_frequent, F.col("anchor")).otherwise(F.col("home"))
        route_cols = {"group": partition_key, "crowded": is_frequent, "hot": is_hot}
        repeated_anchors = anchor_stats.filter(F.col("n") > 1).withColumns(route_cols)
        routes = store(repeated_anchors.select("anchor", "n", *route_cols), "routes")

        routed = lookup(runs, {"anchor": routes.drop("n")}, counts={"anchor": routes})
        routed = routed.dropna(subset="group")
        candidates = _merge_ranges_by_text(
            routed.withColumn("stretch", chunk_id), "stretch", *route_cols
        )

        def build_piece(content: Column, run: Column) -> Column:
            size = run["end"] - run["start"] + (self.window - 1)
            substring = F.substring(content, run["start"] + 1, size).alias("content")
            fields = (run[name].alias(name) for name in ("start", *route_cols))
            return F.struct(*fields, size.alias("n_bytes"), substring)

        structs = evaluate_once(
            F.col("content"),
            lambda text: F.transform("spans", partial(build_piece, text)),
        )
        pieces = store(
            texts.join(candidates, "text_id").select("text_id", F.inline(structs)),
            "pieces",
        )
        release(runs, routes)
        return pieces

    def _sort_pieces(self, pieces: DataFrame, n_bytes: int) -> DataFrame:
        n_tasks = shuffle_partitions(pieces.sparkSession)
        min_parallelism = min(n_tasks, n_bytes // _MIN_SHARD_BYTES)
        n_shards = max(1, min_parallelism, math.ceil(n_bytes / self.shard_bytes))
        shards = pieces.repartition(n_shards, "group").sortWithinPartitions("content")
        search_fn = partial(
            _find_repeats_in_shard, window=self.window, space=self.space
        )
        return shards.select("text_id", "start", "content").mapInArrow(
            search_fn, _SPAN_SCHEMA
        )

    def _refine(self, hot_pieces: DataFrame, gram: int) -> DataFrame:
        """Recurse on hot pieces with longer n-grams; map singletons' spans back to their texts."""
        results = self.spans(
            hot_pieces, (gram + self.window + 1) // 2, last=gram == self.window
        )
        spans = results.filter(F.col("copies") == 1).select(
            "owner", "at", F.inline("spans")
        )
        return spans.selectExpr(
            "owner AS text_id", "at + start AS start", "at + end AS end"
        )

    def _repeats(
        self, pieces: DataFrame, deduped: DataFrame, gram: int, last: bool
    ) -> DataFrame:
        """Find repeated ranges in ``pieces``. ``deduped`` holds the distinct ``crowded`` pieces."""
        # After a pass that hashes whole windows, only a few pieces can still share an anchor.
        is_hot = F.lit(False) if last else F.col("hot")
        owner_id = F.when(F.col("copies") == 1, F.col("owner")).otherwise(_NO_OWNER)
        representatives = deduped.withColumns(
            {"text_id": owner_id, "start": F.col("at")}
        )
        rare_pieces = pieces.filter(~F.col("crowded")).drop("crowded")
        candidates = rare_pieces.union(representatives.select(rare_pieces.columns))
        sizes = dict(candidates.groupBy(is_hot).agg(F.sum("n_bytes")).collect())
        ranges = self._sort_pieces(candidates.filter(~is_hot), sizes.get(False, 0))
        ranges = ranges.filter(F.col("text_id") != _NO_OWNER).union(
            _find_duplicate_ranges(pieces, deduped)
        )
        return (
            ranges.union(self._refine(deduped.filter(is_hot), gram))
            if True in sizes
            else ranges
        )

    def spans(self, texts: DataFrame, gram: int, last: bool = False) -> DataFrame:
        """Return texts with multiple ``copies`` or repeated ``spans``, without their content."""
        pieces = self._cut_pieces(texts, gram)
        deduped = _deduplicate_hot_pieces(pieces)
        ranges = self._repeats(pieces, deduped, gram, last)
        size = F.length("content")
        duplicate_texts = texts.filter((F.col("copies") > 1) & (size >= self.window))
        merged = _merge_ranges_by_text(
            ranges.union(duplicate_texts.select("text_id", F.lit(0), size))
        )
        with_repeats = texts.join(merged, "text_id", "left").filter(
            "spans IS NOT NULL OR copies > 1"
        )
        results = store(with_repeats.drop("text_id", "content"), "repeats")
        release(pieces, deduped)
        return results


def _with_spans(
    docs: DataFrame, window: int, shard_bytes: int, space: Workspace | None
) -> DataFrame:
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs.sparkSession
    use_small_batches(spark)
    space = space or Workspace(
        folders.mounted_path(spark, create_scratch_folder(spark, "spill"))
    )
    texts = deduplicate_texts(docs.select(text_bytes().alias("content")))
    results = _RepeatSearch(window, shard_bytes, space).spans(
        texts, gram=(window + 1) // 2
    )
    release(texts)
    return join_by_content(docs, text_bytes(), results)


def find_repeats(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = SHARD_BYTES,
    space: Workspace | None = None,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges covered by repeated windows.

    Each span has a ``start`` and an ``end``. A window repeats if it also occurs at another offset
    or in another document, including overlapping occurrences. All occurrences are reported, and
    windows never cross document boundaries. Null texts and texts shorter than ``window`` have no
    spans. Ids are ignored, so duplicate rows also count as repeats. An existing ``repeated_spans``
    column is overwritten.

    Shards hold about ``shard_bytes`` of text. By default, suffix sorting spills to the shared
    scratch folder if it is on a mounted file system. Otherwise it runs in memory, using about 40
    bytes per byte of text. For larger shards in that case, pass a ``space`` with a spill folder.
    """
    spans = F.coalesce(
        "found.spans", F.array().cast("array<struct<start: int, end: int>>")
    )
    return unpack(_with_spans(docs, window, shard_bytes, space), repeated_spans=spans)


def _slices_outside_spans(content: Column, spans: Column) -> Column:
    """Return the slices of ``content`` before, between and after ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(content)))
    return F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )


def bytes_outside_spans(
    text: Column | str = "text", spans: str = "repeated_spans"
) -> Column:
    """Return the exact bytes of a text outside its spans, even if a span ends mid-character."""
    parts = evaluate_once(
        text_bytes(text), lambda content: _slices_outside_spans(content, F.col(spans))
    )
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _decode_complete_characters(part: Column) -> Column:
    """Decode UTF-8 bytes, dropping incomplete multi-byte characters at either end."""
    size = F.length(part)
    head = F.regexp_extract(F.hex(F.substring(part, 1, 3)), "^(?:[89AB].)*", 0)
    suffix_hex = F.hex(F.substring(part, F.greatest(size - 2, F.lit(1)), 3))
    tail = F.regexp_extract(suffix_hex, "(?:[C-F].|[EF].[89AB].|F.[89AB].[89AB].)$", 0)
    head_len = F.shiftright(F.length(head), 1)
    tail_len = F.shiftright(F.length(tail), 1)
    return F.substring(part, head_len + 1, size - head_len - tail_len).cast("string")


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = SHARD_BYTES,
    space: Workspace | None = None,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each ``text``. No column is added.

    A character is removed if any of its bytes is in a span, and a document is dropped if only
    whitespace remains. The ``n_chars`` column, if present, is updated to the new length. Rows
    without spans are unchanged, even if their text is null or empty.
    """
    spans = F.col("found.spans")
    parts = evaluate_once(
        text_bytes("row.text"), lambda content: _slices_outside_spans(content, spans)
    )
    remaining = F.when(
        spans.isNotNull(),
        F.array_join(F.transform(parts, _decode_complete_characters), ""),
    )
    # Drop rows by exploding a 0- or 1-element array; a row filter would evaluate the removal twice.
    retained = F.filter(
        F.array(remaining), lambda text: text.isNull() | text.rlike(r"\S")
    )
    cleaned = _with_spans(docs, window, shard_bytes, space).withColumn(
        "rest", F.explode(retained)
    )
    columns = {"text": F.coalesce("rest", "row.text")}
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "row.n_chars")
    return unpack(cleaned, **columns)
