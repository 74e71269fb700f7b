"""Iterative node removal (k-core peeling) within a bounded graph partition."""

from __future__ import annotations

import numpy as np


def compute_surviving_edge_mask(endpoints: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Peel nodes that lose more edges than their ``slack`` and return a mask of remaining edges.

    ``endpoints`` is a (2, n_edges) array of node indices. Nodes with negative ``slack`` are removed
    first. Each iteration visits only the removed nodes' edges, so long cascades take linear time.
    """
    slack, n_edges = slack.copy(), endpoints.shape[1]
    edges_by_node = endpoints.ravel().argsort() % n_edges
    degrees = np.bincount(endpoints.ravel(), minlength=len(slack))
    offsets = np.cumsum(degrees) - degrees
    edge_mask = np.ones(n_edges, bool)
    is_removed = slack < 0
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        counts = degrees[frontier]
        shifts = np.repeat(offsets[frontier] - np.cumsum(counts) + counts, counts)
        edges = np.unique(edges_by_node[shifts + np.arange(len(shifts))])
        edges = edges[edge_mask[edges]]
        edge_mask[edges] = False
        affected_nodes, degree_loss = np.unique(endpoints[:, edges], return_counts=True)
        slack[affected_nodes] -= degree_loss
        frontier = affected_nodes[
            (slack[affected_nodes] < 0) & ~is_removed[affected_nodes]
        ]
        is_removed[frontier] = True
    return edge_mask
