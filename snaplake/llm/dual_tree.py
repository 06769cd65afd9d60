"""The assignment step of Lloyd's algorithm for a batch of points, using dual-tree traversal.

Points and centroids (codebook entries) are each indexed in a k-d tree, and node pairs are traversed
level by level (following Kanungo et al., 2002, and Curtin, 2017). A pair is pruned if the minimum
distance between its bounding boxes exceeds the maximum distance from the points' box to some other
centroid. A node with one remaining candidate is assigned to it in bulk, using the node's cached
sum. Per-point distances are computed only in leaves with several candidates, in integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 64
# Distance bounds are floats, so prune a pair only if the margin exceeds their rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class Assignment(NamedTuple):
    """Nearest centroid per point, point sum and count per centroid, and distances computed."""

    nearest: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    distances_computed: int


class _TreeLevel(NamedTuple):
    """Node ``i`` holds ``counts[i]`` points from ``starts[i]``; its children are 2i and 2i + 1."""

    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


class _KDTree:
    """A balanced k-d tree. ``points`` holds the input, permuted into leaf order by ``order``."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.points = points
        self.order = np.arange(len(points))
        self.levels = []
        while True:
            depth = len(self.levels)
            offsets = np.arange(2**depth + 1) * len(points) >> depth
            starts, counts = offsets[:-1], np.diff(offsets)
            low, high, sums = (
                ufunc.reduceat(self.points, starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            self.levels.append(
                _TreeLevel(starts, counts, low.astype(float), high.astype(float), sums)
            )
            if counts.max() <= leaf_points:
                return
            node_ids = np.repeat(np.arange(len(counts)), counts)
            split_dims = (high - low).argmax(axis=1)
            permutation = np.lexsort(
                (self.points[np.arange(len(points)), split_dims[node_ids]], node_ids)
            )
            self.points, self.order = self.points[permutation], self.order[permutation]

    def extent(self, depth: int) -> float:
        """Return a level's mean bounding box side length, or -1 for leaves, which cannot split."""
        level = self.levels[depth]
        return (level.high - level.low).mean() if depth + 1 < len(self.levels) else -1.0


class NearestCentroidAssigner:
    """Assigns each point to the nearest centroid in ``entries``, breaking ties by lowest index."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        unique_centroids, first_indices = np.unique(entries, axis=0, return_index=True)
        self._tree = _KDTree(unique_centroids, leaf_points=1)
        self._indexes = first_indices[self._tree.order]

    def assign(self, points: np.ndarray) -> Assignment:
        tree = _KDTree(points, _LEAF_SIZE)
        nearest = np.full(len(points), -1)
        sums = np.zeros_like(self._entries)
        depth = centroid_depth = 0
        nodes = centroid_nodes = np.zeros(1, np.intp)
        while True:
            level = tree.levels[depth]
            centroid_level = self._tree.levels[centroid_depth]
            is_candidate = self._may_be_nearest(
                level, nodes, centroid_level, centroid_nodes
            )
            nodes = nodes[is_candidate]
            centroid_nodes = centroid_nodes[is_candidate]

            is_resolved = (
                np.bincount(nodes, centroid_level.counts[centroid_nodes])[nodes] == 1
            )
            entries = self._indexes[centroid_level.starts[centroid_nodes]]
            np.add.at(sums, entries[is_resolved], level.sums[nodes[is_resolved]])
            node_labels = np.full(len(level.counts), -1)
            node_labels[nodes[is_resolved]] = entries[is_resolved]
            nearest = np.maximum(nearest, np.repeat(node_labels, level.counts))
            nodes = nodes[~is_resolved]
            centroid_nodes = centroid_nodes[~is_resolved]
            entries = entries[~is_resolved]

            point_extent = tree.extent(depth)
            centroid_extent = self._tree.extent(centroid_depth)
            if not len(nodes) or max(point_extent, centroid_extent) < 0:
                break
            if point_extent > centroid_extent:
                depth = depth + 1
                nodes = _get_child_nodes(nodes)
                centroid_nodes = centroid_nodes.repeat(2)
            else:
                centroid_depth = centroid_depth + 1
                nodes = nodes.repeat(2)
                centroid_nodes = _get_child_nodes(centroid_nodes)

        is_unassigned = nearest < 0
        self._compare_in_leaves(tree, nodes, entries, nearest)
        np.add.at(sums, nearest[is_unassigned], tree.points[is_unassigned])
        counts = np.bincount(nearest, minlength=len(sums))
        return Assignment(
            nearest[np.argsort(tree.order)], sums, counts, level.counts[nodes].sum()
        )

    def _may_be_nearest(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        centroid_level: _TreeLevel,
        centroid_nodes: np.ndarray,
    ) -> np.ndarray:
        low, high = level.low[nodes], level.high[nodes]
        gap = np.maximum(
            low - centroid_level.high[centroid_nodes],
            centroid_level.low[centroid_nodes] - high,
        )
        node_pivots = self._tree.points[
            centroid_level.starts + centroid_level.counts // 2
        ].astype(float)
        pivots = node_pivots[centroid_nodes]
        upper_bounds = np.full(len(level.counts), np.inf)
        np.minimum.at(
            upper_bounds, nodes, squared_norms(np.maximum(high - pivots, pivots - low))
        )
        is_within_bound = (
            squared_norms(gap.clip(min=0)) <= upper_bounds[nodes] * _TOLERANCE_FACTOR
        )
        return is_within_bound & (centroid_level.counts[centroid_nodes] > 0)

    def _compare_in_leaves(
        self,
        tree: _KDTree,
        leaves: np.ndarray,
        entries: np.ndarray,
        nearest: np.ndarray,
    ) -> None:
        order = np.lexsort((entries, leaves))
        level = tree.levels[-1]
        unique_leaves, group_starts = np.unique(leaves[order], return_index=True)
        centroid_sq_norms = squared_norms(self._entries)
        # No dot product exceeds the largest squared norm, and narrower integer types are faster.
        max_sq_norm = max(centroid_sq_norms.max(), squared_norms(tree.points).max())
        dtype = np.int32 if max_sq_norm < 2**30 else np.int64
        points = tree.points.astype(dtype)
        centroids_t = self._entries.T.astype(dtype, order="C")
        for leaf, candidates in zip(
            unique_leaves, np.split(entries[order], group_starts[1:])
        ):
            rows = slice(level.starts[leaf], level.starts[leaf] + level.counts[leaf])
            # Omit the point's squared norm, since it is the same for every centroid.
            dot_products = np.einsum(
                "pd,de->pe", points[rows], centroids_t.take(candidates, axis=1)
            )
            distances = centroid_sq_norms[candidates] - 2 * dot_products
            nearest[rows] = candidates[distances.argmin(axis=1)]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _get_child_nodes(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + [0, 1]).ravel()
