"""Build the suffix array and LCP (longest common prefix) array of a shard in external memory.

The algorithm is induced sorting (SA-IS). A suffix is *L-type* (``_FALLING``) if it is greater than
the next one, *S-type* (``_RISING``) if it is smaller, and *LMS* (``_VALLEY``) if it is S-type and
follows an L-type suffix. Given the sorted LMS suffixes, an ascending scan places all L-type
suffixes and a descending scan all S-type ones: each suffix popped from the priority queue induces
the one that starts a symbol earlier, along with its LCP value. The LMS suffixes are sorted by
naming the LMS substrings and recursing on the reduced text, until it can be sorted in memory.

See Nong, Zhang and Chan (2009) for induced sorting, Fischer (2011) for inducing the LCP array,
and Bingmann, Fischer and Osipov (2013) for driving both with external queues. Here, queue entries
carry no copy of their preceding symbols: those are looked up in a memory-mapped array instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmill.llm.hashing import run_start_mask
from starmill.llm.spill import SuffixQueue, Workspace

MAX_SYMBOLS = 2**31 - 1
_FALLING, _RISING, _VALLEY = range(3)
# An in-memory sort key packs two ranks and a position, each of this many bits.
_KEY_BITS = 21

Suffixes = tuple[np.ndarray, np.ndarray]


def _allocate_ranks(
    tails: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reserve the next ranks for sorted ``buckets``; return them and each bucket's start index."""
    starts = run_start_mask(buckets).nonzero()[0]
    sizes = np.concatenate((starts[1:], [len(buckets)])) - starts
    unique_buckets = buckets[starts].astype(np.intp)
    next_ranks = tails[unique_buckets]
    tails[unique_buckets] = next_ranks + sizes
    return (next_ranks - starts).repeat(sizes) + np.arange(len(buckets)), starts


class _LcpTracker:
    """Derives the LCP values of induced suffixes from those of the suffixes popped so far.

    The LCP of two suffixes induced consecutively into a bucket is one, for the bucket's symbol,
    plus the LCP of their source suffixes, which is the minimum LCP popped between those sources.
    """

    def __init__(self, n_buckets: int, space: Workspace) -> None:
        self._popped = 0
        self._since = space.zeros(n_buckets)
        # Monotonic stack: the minimum LCP from any rank onwards is the first entry at or after it.
        self._step_ranks = np.empty(0, np.intp)
        self._step_values = np.empty(0, np.int32)

    def induce(
        self,
        lcps: np.ndarray,
        sources: np.ndarray,
        buckets: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP values of the suffixes that a batch's ``sources`` induce in ``buckets``."""
        min_lcps = np.empty(len(sources), np.int32)
        min_lcps[1:] = np.minimum.reduceat(
            np.concatenate((lcps[1:], lcps[:1])), sources
        )[:-1]
        range_starts = self._since[buckets[starts]]
        stack_values = np.concatenate((self._step_values, lcps[:1]))
        prior_mins = stack_values[self._step_ranks.searchsorted(range_starts)]
        prior_mins[range_starts == 0] = -1
        min_lcps[starts] = np.minimum(
            prior_mins, np.minimum.accumulate(lcps)[sources[starts]]
        )
        ends = starts - 1
        self._since[buckets[ends]] = sources[ends] + (self._popped + 1)
        return min_lcps + 1

    def record(self, lcps: np.ndarray, all_pushing_into: int | None = None) -> None:
        """Update the monotonic stack with the LCP values of a popped batch."""
        running_min = np.minimum.accumulate(lcps[::-1])
        steps = run_start_mask(running_min).nonzero()[0][::-1]
        n_retained = self._step_values.searchsorted(running_min[-1])
        self._popped += len(lcps)
        if all_pushing_into is not None:
            self._since[all_pushing_into] = self._popped
        self._step_ranks = np.concatenate(
            (self._step_ranks[:n_retained], self._popped - 1 - steps)
        )
        self._step_values = np.concatenate(
            (self._step_values[:n_retained], running_min[steps])
        )


class _NoOpLcpTracker:
    """Replaces ``_LcpTracker`` when only the suffix order is needed."""

    def induce(
        self, lcps: np.ndarray, sources: np.ndarray, *_: np.ndarray
    ) -> np.ndarray:
        """Return one placeholder value per source suffix."""
        return lcps[: len(sources)]

    def record(self, lcps: np.ndarray, all_pushing_into: int | None = None) -> None:
        """Do nothing."""


class _BucketLayout(NamedTuple):
    """Each bucket's next free ranks for induced suffixes and for seeds, and the number of ranks.

    At the boundary between the two parts of a bucket, one suffix is L-type and the other S-type, so
    their common prefix is only a run of the bucket's symbol. ``seams`` holds these boundary LCPs.
    """

    tails: np.ndarray
    seed_tails: np.ndarray
    seams: np.ndarray
    total: int


class _RecursionLevel:
    """The text at one recursion level, with its suffix types and bucket sizes."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: Workspace) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.space = space
        self.kinds = space.zeros(len(text), np.uint8)
        # By type and first symbol: the number of suffixes, and their longest run of that symbol.
        self.counts = space.zeros(3 * alphabet_size).reshape(3, -1)
        self.longest = space.zeros(3 * alphabet_size).reshape(3, -1)
        self._classify()
        self.valleys = space.zeros(self.counts[_VALLEY].sum())
        lms_batches = (
            (np.flatnonzero(self.kinds[block] == _VALLEY) + block.start,)
            for block in space.blocks(len(text))
        )
        _fill_from_batches([self.valleys], lms_batches)

    def _classify(self) -> None:
        """Classify suffixes right to left: a run of a symbol is S-type if a greater one follows."""
        text = self.text[::-1]
        suffix_types = self.kinds[::-1]
        last_symbol = self.alphabet
        last_is_s_type = True
        last_run = 0
        for block in self.space.blocks(len(text)):
            symbols = np.concatenate(([last_symbol], text[block]))
            indices = np.arange(len(symbols))
            run_ends = np.maximum.accumulate(indices * run_start_mask(symbols))[1:]
            is_s_type = np.concatenate(([last_is_s_type], symbols[1:] < symbols[:-1]))[
                run_ends
            ]
            runs = (indices[1:] - run_ends + np.where(run_ends, 1, last_run)).astype(
                np.int32
            )
            symbols = symbols[1:]
            prev = text[block.start + 1 : block.stop + 1]
            block_types = is_s_type.astype(np.uint8)
            block_types[: len(prev)] += is_s_type[: len(prev)] & (
                prev > symbols[: len(prev)]
            )
            suffix_types[block] = block_types
            flat_indices = symbols + self.alphabet * block_types.astype(np.intp)
            np.add.at(self.counts.ravel(), flat_indices, np.int32(1))
            np.maximum.at(self.longest.ravel(), flat_indices, runs)
            last_symbol = symbols[-1]
            last_is_s_type = is_s_type[-1]
            last_run = runs[-1]

    def _buckets(self, symbols: np.ndarray, ascending: bool) -> np.ndarray:
        return symbols if ascending else (self.alphabet - 1) - symbols

    def _lay_out(self, ascending: bool) -> _BucketLayout:
        step = 1 if ascending else -1
        counts = self.counts[:, ::step]
        max_runs = self.longest[:, ::step]
        induced, seeded = (
            ([_FALLING], _VALLEY) if ascending else ([_RISING, _VALLEY], _FALLING)
        )
        tails, seed_tails, lcps = (self.space.zeros(self.alphabet) for _ in range(3))
        total = 0
        for block in self.space.blocks(self.alphabet):
            n_induced = counts[induced, block].sum(axis=0)
            n_seeds = counts[seeded, block]
            ends = total + np.cumsum(n_induced + n_seeds)
            tails[block], seed_tails[block] = ends - n_seeds - n_induced, ends - n_seeds
            lcps[block] = np.minimum(
                max_runs[induced, block].max(axis=0), max_runs[seeded, block]
            )
            total = int(ends[-1])
        return _BucketLayout(tails, seed_tails, lcps, total)

    def _targets(self, ascending: bool) -> np.ndarray:
        """Return the bucket each suffix induces into, or the alphabet size if it induces nothing."""
        targets = self.space.zeros(len(self.text), self.text.dtype)
        targets[0] = self.alphabet
        for block in self.space.blocks(len(self.text) - 1):
            is_induced = (self.kinds[block] == _FALLING) == ascending
            buckets = self._buckets(self.text[block], ascending)
            targets[1:][block] = np.where(is_induced, buckets, self.alphabet)
        return targets

    def _seed(
        self,
        queue: SuffixQueue,
        seeds: Suffixes,
        layout: _BucketLayout,
        ascending: bool,
        carry: bool,
    ) -> None:
        for block in self.space.blocks(len(seeds[0])):
            positions, lcps = seeds[0][block], seeds[1][block]
            buckets = self._buckets(self.text.take(positions), ascending)
            if carry:
                lcps = np.where(lcps, lcps, layout.seams.take(buckets))
            else:
                order = buckets.argsort(kind="stable")
                positions = positions[order]
                buckets = buckets[order]
            queue.push(_allocate_ranks(layout.seed_tails, buckets)[0], positions, lcps)
        if not ascending:
            # The last suffix has no successor to induce it.
            queue.push(*np.array([[layout.total - 1], [layout.total - 1], [0]]))

    def _repetitions(self, positions: np.ndarray, limit: int) -> int:
        """Count repeats of the symbol at ``positions`` just before all of them, up to ``limit``."""
        symbol = self.text[positions[0]]
        steps = np.arange(1, min(limit + 1, self.longest[:, symbol].max()))
        matches = (
            self.text.take(positions - steps[:, None], mode="wrap") == symbol
        ).all(axis=1)
        return int(np.logical_and.accumulate(matches).sum())

    def _sweep(
        self, seeds: Suffixes, ascending: bool, carry: bool
    ) -> Iterator[Suffixes]:
        """Yield the seeds and induced suffixes in order. LCP values are valid only if ``carry``."""
        layout = self._lay_out(ascending)
        targets = self._targets(ascending)
        tracker = _LcpTracker(self.alphabet, self.space) if carry else _NoOpLcpTracker()
        with self.space.file() as file:
            queue = SuffixQueue(layout.total, self.space, file)
            self._seed(queue, seeds, layout, ascending, carry)
            while queue.popped < layout.total:
                positions, lcps = queue.pop()
                yield positions, lcps
                buckets = targets.take(positions)
                sources = (buckets != self.alphabet).nonzero()[0]
                if not len(sources):
                    tracker.record(lcps)
                    continue
                sources = sources[buckets[sources].argsort(kind="stable")]
                buckets, induced = buckets[sources], positions[sources] - 1
                ranks, starts = _allocate_ranks(layout.tails, buckets)
                induced_lcps = tracker.induce(lcps, sources, buckets, starts)
                tracker.record(lcps)

                # Bypass the queue within runs of one symbol, where each push is popped immediately.
                if (
                    len(starts) == 1
                    and len(sources) == len(positions)
                    and ranks[0] == queue.popped
                ):
                    if n_repeats := self._repetitions(
                        induced, queue.room() // len(induced)
                    ):
                        steps = np.arange(n_repeats, dtype=np.int32)[:, None]
                        positions, lcps = (induced - steps).ravel(), (
                            induced_lcps + steps
                        ).ravel()
                        yield positions, lcps
                        tracker.record(lcps, all_pushing_into=buckets[0])
                        queue.skip(len(positions))
                        layout.tails[buckets[0]] += len(positions)
                        ranks += len(positions)
                        induced, induced_lcps = (
                            induced - n_repeats,
                            induced_lcps + n_repeats,
                        )
                queue.push(ranks, induced, induced_lcps)

    def _of_kind(
        self, suffix_type: int, batches: Iterator[Suffixes]
    ) -> Iterator[Suffixes]:
        for positions, lcps in batches:
            indices = (self.kinds.take(positions) == suffix_type).nonzero()[0]
            yield positions[indices], lcps[indices]

    def induce(self, lms_suffixes: Suffixes, carry: bool) -> Iterator[Suffixes]:
        """Return batches of all suffixes in descending order, each with its LCP to the previous."""
        n_l_type = self.counts[_FALLING].sum()
        positions = self.space.zeros(n_l_type)
        lcps = self.space.zeros(n_l_type + 1)
        _fill_from_batches(
            [positions, lcps],
            self._of_kind(_FALLING, self._sweep(lms_suffixes, True, carry)),
        )
        return self._sweep((positions[::-1], lcps[:0:-1]), False, carry)

    def _matching(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at its limit."""
        lengths = np.zeros(len(left), np.int32)
        active, depth = np.flatnonzero(limits), 0
        while len(active):
            shifted_text = self.text[depth:]
            active = active[
                shifted_text.take(left[active]) == shifted_text.take(right[active])
            ]
            depth += 1
            lengths[active] = depth
            active = active[limits[active] > depth]
        return lengths

    def reduce(self) -> tuple[np.ndarray, int]:
        """Return the reduced text of LMS substring ranks, and its alphabet size."""
        space, lms_starts = self.space, self.valleys
        sorted_lms = space.zeros(len(lms_starts))
        partially_sorted = self.induce(
            (lms_starts, space.zeros(len(lms_starts))), carry=False
        )
        _fill_from_batches([sorted_lms[::-1]], self._of_kind(_VALLEY, partially_sorted))

        # LMS positions are at least two apart, so position // 2 is a unique index.
        lengths, names = (space.zeros(len(self.text) // 2 + 1) for _ in range(2))
        for block in space.blocks(len(lms_starts) - 1):
            lengths[lms_starts[block] // 2] = (
                lms_starts[1:][block] - lms_starts[block] + 1
            )
        last_name = 0
        for block in space.blocks(len(lms_starts) - 1):
            previous = sorted_lms[block]
            current = sorted_lms[1:][block]
            length = lengths.take(current // 2)
            limits = length * (length == lengths.take(previous // 2))
            ranks = last_name + np.cumsum(
                self._matching(previous, current, limits) < length
            )
            names[current // 2], last_name = ranks, int(ranks[-1])
        reduced = space.zeros(len(lms_starts), np.min_scalar_type(last_name + 1))
        for block in space.blocks(len(lms_starts)):
            reduced[block] = names.take(lms_starts[block] // 2)
        return reduced, last_name + 1

    def expand(self, reduced_sa: np.ndarray, reduced_lcps: np.ndarray) -> Suffixes:
        """Map the reduced text's suffix and LCP arrays to sorted LMS suffixes and their LCPs."""
        positions = self.space.zeros(len(reduced_sa))
        lcps = self.space.zeros(len(reduced_sa))
        positions[0] = len(self.text) - 1
        for block in self.space.blocks(len(reduced_sa) - 1):
            lms_indices = reduced_sa[1:][block]
            positions[1:][block] = current = self.valleys.take(lms_indices)
            base_lcps = (
                self.valleys.take(lms_indices + reduced_lcps[1:][block]) - current
            )
            limits = np.full(len(current), len(self.text), np.int32)
            extensions = self._matching(
                positions[block] + base_lcps, current + base_lcps, limits
            )
            lcps[1:][block] = base_lcps + extensions
        return positions, lcps


def _fill_from_batches(
    arrays: list[np.ndarray], batches: Iterator[tuple[np.ndarray, ...]]
) -> None:
    """Concatenate the leading columns of ``batches`` into the preallocated ``arrays``."""
    offset = 0
    for batch in batches:
        for array, column in zip(arrays, batch):
            array[offset : offset + len(column)] = column
        offset += len(batch[0])


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, space: Workspace
) -> Suffixes:
    """Return the suffix array of ``text`` and the LCP of each suffix with the previous one.

    ``text`` has up to ``MAX_SYMBOLS`` symbols below ``alphabet_size``, in an unsigned type that can
    also hold ``alphabet_size`` itself. It must end with a sentinel 0 that occurs nowhere else.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a shard may have {MAX_SYMBOLS} symbols, not {len(text)}")
    if len(text) == 1:
        return space.zeros(1), space.zeros(1)
    level = _RecursionLevel(text, alphabet_size, space)
    lms_suffixes = level.expand(*_sort_reduced_text(*level.reduce(), space))
    suffix_array = space.zeros(len(text))
    lcps = space.zeros(len(text) + 1)
    _fill_from_batches(
        [suffix_array[::-1], lcps[::-1]], level.induce(lms_suffixes, carry=True)
    )
    return suffix_array, lcps[:-1]


def _sort_by_doubling(names: np.ndarray) -> Suffixes:
    """Sort suffixes by prefix doubling, and derive LCP values from the ranks of earlier rounds."""
    positions = np.arange(len(names))
    rank_history, ranks = [], names.astype(np.int32)
    while ranks.max() < len(names) - 1:
        keys = ranks.astype(np.int64) << _KEY_BITS | np.roll(
            ranks, -(1 << len(rank_history))
        )
        keys = np.sort(keys << _KEY_BITS | positions)
        rank_history.append(ranks)
        ranks = np.empty_like(ranks)
        ranks[keys & ((1 << _KEY_BITS) - 1)] = (
            np.cumsum(run_start_mask(keys >> _KEY_BITS)) - 1
        )
    order = ranks.argsort()
    lcps = np.zeros(len(names), np.intp)
    for power, ranks in reversed(list(enumerate(rank_history))):
        lcps[1:] += (
            ranks[order[:-1] + lcps[1:]] == ranks[order[1:] + lcps[1:]]
        ) << power
    return order, lcps


def _sort_reduced_text(
    names: np.ndarray, alphabet_size: int, space: Workspace
) -> Suffixes:
    if len(names) <= min(space.page // 4, 1 << _KEY_BITS):
        return _sort_by_doubling(names)
    return build_suffix_array(names, alphabet_size, space)
