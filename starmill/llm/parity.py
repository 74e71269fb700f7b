"""Parity sketches of shingle sets: the executor-side logic of the Jaccard similarity join.

Each shingle is XORed into one cell of a sketch. A shingle shared by two sets affects both sketches
identically, so their Hamming distance (the number of differing cells) is at most the size of the
sets' symmetric difference.

Candidates come from joining sketches with 64-bit cells: a sketch has more cells than can differ
between similar sets, so by the pigeonhole principle they share a cell. Sketches with 1-bit cells
then prune most dissimilar candidates with a popcount, before the sets are compared exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np

from starmill.llm.hashing import (
    run_start_mask,
    mix64,
    stretches,
    hash_windows,
    hash_words,
)

# Minimum ratio between the upper bounds of consecutive size bands.
_BAND_RATIO = Fraction(3, 2)
# Spare cells let a text exclude hot keys caused by boilerplate from the join.
_CELLS_PER_DIFFERENCE = 1.25
_SPARE_CELLS = 4
_BITS_PER_SHINGLE = 4
# Comparing two texts takes one pass per this many bytes of their combined size.
_BYTES_PER_PASS = 2 << 20


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``words`` words forms a single shingle. A text with no words never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )


class Sketcher:
    """Builds and compares sketches for a given ``Similarity`` configuration."""

    def __init__(self, similarity: Similarity) -> None:
        self._words = similarity.words
        threshold = Fraction(str(similarity.threshold))
        self._common, self._whole = threshold.as_integer_ratio()
        # Similar sets always fall in the same size band or in adjacent bands.
        self._band_ends = [1]
        while self._band_ends[-1] * threshold < 2**31:
            self._band_ends.append(
                math.ceil(self._band_ends[-1] * max(_BAND_RATIO, 1 / threshold))
            )

    def _hashes_in_order(self, content: bytes) -> np.ndarray:
        word_hashes = np.concatenate(
            [hash_words(chunk.lower().split()) for chunk in stretches(content)]
        )
        return hash_windows(word_hashes, min(self._words, len(word_hashes)))

    def shingle_hashes(self, content: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
        hashes = np.sort(self._hashes_in_order(content))
        return hashes[run_start_mask(hashes)]

    def _shingles(self, content: bytes) -> set[tuple[bytes, ...]]:
        words = content.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self._words, len(words)))))
        )

    def _shingles_by_pass(self, content: bytes, n_passes: int) -> Iterator[set[bytes]]:
        """Hash-partition a long text's shingles into sets that fit in memory, one per pass."""
        pass_ids = (self._hashes_in_order(content) % n_passes).astype(np.uint16)
        normalised = b"".join(
            b" ".join([*chunk.lower().split(), b""]) for chunk in stretches(content)
        )
        boundaries = np.flatnonzero(
            np.frombuffer(normalised, np.uint8) == ord(" ")
        ).astype(np.uint32)
        boundaries = np.insert(boundaries + 1, 0, 0)
        starts = boundaries[: len(pass_ids)]
        ends = boundaries[-len(pass_ids) :]
        for pass_id in range(n_passes):
            indices = np.flatnonzero(pass_ids == pass_id)
            spans = zip(starts[indices].tolist(), ends[indices].tolist())
            yield {normalised[start:end] for start, end in spans}

    def _max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference for similar sets of the given combined size."""
        return total_size * (self._whole - self._common) // (self._whole + self._common)

    def join_keys(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield a set's join keys and minimum key overlap with a similar set, per size band.

        Two sets are joined in the band of the larger one. The keys are the sketch's non-empty
        cells. If there are too few for the pigeonhole argument, as in some tiny sets, a similar set
        may share none of them. That set then has too few as well, so both add their shingle hashes
        as keys.
        """
        size = len(hashes)
        max_match_size = size * self._whole // self._common
        bands = {
            bisect_left(self._band_ends, set_size)
            for set_size in (size, max_match_size)
            if set_size
        }
        for band_end in (self._band_ends[band] for band in sorted(bands)):
            n_cells = (
                int(self._max_difference(2 * band_end) * _CELLS_PER_DIFFERENCE)
                + _SPARE_CELLS
            )
            cell_starts = run_start_mask(_hashes_to_cells(hashes, n_cells)).nonzero()[0]
            keys = np.bitwise_xor.reduceat(hashes, cell_starts)
            min_overlap = len(keys) - self._max_difference(
                size + min(band_end, max_match_size)
            )
            if min_overlap < 1:
                keys, min_overlap = np.union1d(keys, hashes), 1
            # Rehash the keys: hashes in a cell share their leading bits, which XOR often zeroes.
            yield mix64(keys + np.uint64(band_end)).view(np.int64), min_overlap

    def _close_to(
        self,
        member: int,
        candidates: np.ndarray,
        sketch_matrix: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` within the Hamming distance bound of ``member``."""
        distances = np.bitwise_count(
            sketch_matrix[candidates] ^ sketch_matrix[member]
        ).sum(axis=1)
        max_diff_ratio = (self._whole - self._common) / (self._whole + self._common)
        # Allow for rounding error so that a pair exactly at the threshold is never pruned.
        return distances <= (sizes[candidates] + sizes[member]) * max_diff_ratio + 1e-3

    def clusters(
        self,
        sketches: Sequence[np.ndarray],
        sizes: np.ndarray,
        labels: np.ndarray,
        n_probes: int,
    ) -> Iterator[list[int]]:
        """Yield connected components of close sketches. Any pair ``link`` matches lies within one.

        A sketch is not revisited once assigned to a component, so near-duplicates take linear time.
        """
        sketch_matrix = fold_sketches(sketches)
        unvisited = np.arange(len(sketches))
        while len(unvisited) and unvisited[0] < n_probes:
            cluster, unvisited = [unvisited[0]], unvisited[1:]
            for member in cluster:
                limit = (
                    len(unvisited)
                    if member < n_probes
                    else unvisited.searchsorted(n_probes)
                )
                positions = np.flatnonzero(labels[unvisited[:limit]] != labels[member])
                match_positions = positions[
                    self._close_to(member, unvisited[positions], sketch_matrix, sizes)
                ]
                if len(match_positions):
                    cluster.extend(unvisited[match_positions])
                    unvisited = np.delete(unvisited, match_positions)
                if not len(unvisited):
                    break
            if len(cluster) > 1:
                yield cluster

    def link(
        self, contents: Sequence[bytes], labels: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Compare the first ``n_probes`` texts with all later ones and merge the labels of matches.

        A merged cluster takes its smallest label. Texts that already share a label are skipped, so
        a cluster of near-duplicates costs about one exact comparison per member.
        """
        sizes_and_sketches = (
            (len(hashes), build_bit_sketch(hashes))
            for hashes in map(self.shingle_hashes, contents)
        )
        sizes, sketches = zip(*sizes_and_sketches)
        sizes = np.array(sizes)
        sketch_matrix = fold_sketches(sketches)
        get_shingles = cache(lambda index: self._shingles(contents[index]))

        def are_similar(*pair: int) -> bool:
            n_passes = math.ceil(
                sum(len(contents[index]) for index in pair) / _BYTES_PER_PASS
            )
            if n_passes == 1:
                return self._reach_threshold([map(get_shingles, pair)])
            partitions = (
                self._shingles_by_pass(contents[index], n_passes) for index in pair
            )
            return self._reach_threshold(zip(*partitions))

        labels = labels.copy()
        for probe in range(n_probes):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            for candidate in candidates[
                self._close_to(probe, candidates, sketch_matrix, sizes)
            ]:
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                if min_label != max_label and are_similar(probe, candidate):
                    labels[labels == max_label] = min_label
        return labels

    def _reach_threshold(self, partition_pairs: Iterable[Iterable[set]]) -> bool:
        """Return whether two sets, given as paired partitions, meet the Jaccard threshold."""
        overlap = total_size = 0
        for left, right in partition_pairs:
            overlap = overlap + len(left & right)
            total_size = total_size + len(left) + len(right)
        return overlap * self._whole >= self._common * (total_size - overlap)


def _hashes_to_cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """Map each hash to its cell index, preserving sort order."""
    return hashes // np.uint64(2**64 // n_cells + 1)


def build_bit_sketch(hashes: np.ndarray, n_bits: int | None = None) -> np.ndarray:
    """Return the parity of the shingle count in each of ``n_bits`` cells, packed in 64-bit words.

    ``n_bits`` defaults to a power of two that allows a few bits per shingle.
    """
    n_bits = n_bits or max(64, 1 << (_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    sketch = np.zeros(n_bits // 64, np.uint64)
    np.bitwise_xor.at(
        sketch, (hashes >> 6) % len(sketch), np.uint64(1) << (hashes & 63)
    )
    return sketch


def fold_sketches(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """XOR-fold bit sketches to the length of the shortest and stack them as matrix rows."""
    width = min(map(len, sketches))
    return np.array(
        [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches]
    )
