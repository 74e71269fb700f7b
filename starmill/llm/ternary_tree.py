"""A prefix trie for one shard of conversations, implemented as a ternary search tree.

Each node represents one prefix. Its *lower* and *higher* links point to siblings with other turn
ids, and its *equal* link points to its children. Inserting sorted sequences median-first keeps
every set of siblings balanced (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching
Strings", 1997). All operations are iterative, so a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

ROOT = 0
# The root is never a sibling or child, so its index doubles as the null link.
_NO_LINK = ROOT


class Path(NamedTuple):
    """A turn sequence and the ids, in ascending order, of conversations that match it exactly."""

    turn_ids: Sequence[int]
    tokens: Sequence[int]
    members: Sequence[int]


class NodeTotals(NamedTuple):
    """Statistics indexed by node. Counts are additive across shards; ``first_member`` is not."""

    parent: list[int]
    depth: list[int]
    first_member: list[int]
    n_convs: list[int]
    n_children: list[int]
    n_leaves: list[int]
    saved_tokens: list[int]


def _iter_median_first(count: int) -> Iterator[int]:
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


class TernaryTree:
    """A ternary search tree built from distinct ``paths`` sorted in ascending order."""

    def __init__(self, paths: Sequence[Path]) -> None:
        self.turn_id: list[int | None] = [None]
        self.tokens = [0]
        self.lower = [_NO_LINK]
        self.equal = [_NO_LINK]
        self.higher = [_NO_LINK]
        self.ending_at: dict[int, Sequence[int]] = {}
        for index in _iter_median_first(len(paths)):
            self._insert(paths[index])

    def __len__(self) -> int:
        return len(self.turn_id)

    def _link_to(self, parent: int, turn_id: int) -> tuple[list[int], int]:
        """Return the link list and index for a child of ``parent``, whether or not it exists."""
        links, index = self.equal, parent
        while (node := links[index]) != _NO_LINK and self.turn_id[node] != turn_id:
            links = self.lower if turn_id < self.turn_id[node] else self.higher
            index = node
        return links, index

    def _insert(self, path: Path) -> None:
        node = ROOT
        for turn_id, tokens in zip(path.turn_ids, path.tokens):
            links, index = self._link_to(node, turn_id)
            if links[index] == _NO_LINK:
                links[index] = len(self)
                self.turn_id.append(turn_id)
                self.tokens.append(tokens)
                for link_list in (self.lower, self.equal, self.higher):
                    link_list.append(_NO_LINK)
            node = links[index]
        self.ending_at[node] = path.members

    def prefixes_of(self, turn_ids: Sequence[int]) -> dict[int, bytes]:
        """Map each node that is a prefix of ``turn_ids`` to a key that is stable across shards."""
        hasher, node = hashlib.sha256(), ROOT
        prefix_keys = {ROOT: hasher.digest()}
        for turn_id in turn_ids:
            links, index = self._link_to(node, turn_id)
            if (node := links[index]) == _NO_LINK:
                break
            hasher.update(turn_id.to_bytes(8, signed=True))
            prefix_keys[node] = hasher.digest()
        return prefix_keys

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield (node, trie parent) for every non-root node, parents before children."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_LINK:
                yield node, parent
                stack += [(self.lower[node], parent), (self.higher[node], parent)]
                stack.append((self.equal[node], node))

    def totals(self, continued_nodes: Container[int] = ()) -> NodeTotals:
        """Aggregate conversation counts, leaf counts and token savings bottom-up.

        ``continued_nodes`` also appear in the next shard, which is responsible for counting them as
        children or leaves and for their turn's token cost. This makes per-shard totals additive.
        """
        size, edges = len(self), list(self.walk())
        stats = NodeTotals(*([0] * size for _ in NodeTotals._fields))
        for node, parent in edges:
            stats.parent[node], stats.depth[node] = parent, stats.depth[parent] + 1
        for node, members in self.ending_at.items():
            stats.first_member[node], stats.n_convs[node] = members[0], len(members)
        for node, parent in [*reversed(edges), (ROOT, None)]:
            is_owned = node not in continued_nodes
            stats.saved_tokens[node] += (stats.n_convs[node] - is_owned) * self.tokens[
                node
            ]
            stats.n_leaves[node] += is_owned and self.equal[node] == _NO_LINK
            if parent is None:
                break
            if (
                not stats.n_convs[parent]
                or stats.first_member[node] < stats.first_member[parent]
            ):
                stats.first_member[parent] = stats.first_member[node]
            stats.n_children[parent] += is_owned
            for metric in (stats.n_convs, stats.n_leaves, stats.saved_tokens):
                metric[parent] += metric[node]
        return stats
