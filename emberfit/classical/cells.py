"""A k-d tree that partitions a vector space into cells with roughly equal point counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]

_MAX_OPEN_VALUES = 1 << 19


@dataclass(frozen=True)
class KDTree:
    """A k-d tree stored as arrays indexed by node. Internal nodes split an axis; leaves are cells.

    ``lower`` holds the left child's index, or 0 for a leaf. The right child is at ``lower + 1``.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, most: int, fewest: int) -> KDTree:
        """Build a tree, splitting cells over ``most`` points if each side gets at least ``fewest``."""
        queue, nodes = [points], []
        while len(nodes) < len(queue):
            node_points, queue[len(nodes)] = queue[len(nodes)], None
            split = (
                _find_median_split(node_points, fewest)
                if len(node_points) > most
                else None
            )
            nodes.append((*split, len(queue)) if split else (0, 0.0, 0))
            if split:
                is_right = node_points[:, split[0]] >= split[1]
                queue += [node_points[~is_right], node_points[is_right]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home cell, i.e. the index of the leaf that contains it."""
        nodes = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.lower[nodes])):
            parents = nodes[active]
            nodes[active] = self.lower[parents] + (
                points[active, self.axis[parents]] >= self.cut[parents]
            )
        return nodes

    def others_within(self, points: np.ndarray, radii: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of (point index, cell) pairs for non-home cells within each point's radius."""
        sq_radii = radii**2 * (1 + 1e-9)
        home_cells = self.home(points)
        # ``gaps`` holds the per-axis distance from each point to its current node's bounding box.
        stack = [
            (np.arange(len(points)), np.zeros_like(home_cells), np.zeros_like(points))
        ]
        while stack:
            point_idx, nodes, gaps = stack.pop()
            if gaps.size > _MAX_OPEN_VALUES and len(point_idx) > 1:
                stack += zip(
                    *(np.array_split(array, 2) for array in (point_idx, nodes, gaps))
                )
                continue
            is_internal = self.lower[nodes] > 0
            if (is_other_leaf := ~is_internal & (nodes != home_cells[point_idx])).any():
                yield point_idx[is_other_leaf], nodes[is_other_leaf]
            if is_internal.any():
                frontier = point_idx[is_internal], nodes[is_internal], gaps[is_internal]
                stack.append(self._descend(points, sq_radii, *frontier))

    def _descend(self, points, sq_radii, point_idx, nodes, gaps):
        """Descend to each point's near child, and also to the far child if it is within the radius."""
        offsets = points[point_idx, self.axis[nodes]] - self.cut[nodes]
        far_gaps = gaps.copy()
        far_gaps[np.arange(len(point_idx)), self.axis[nodes]] = offsets
        crosses_split = (far_gaps**2).sum(axis=1) <= sq_radii[point_idx]
        near_child = self.lower[nodes] + (offsets >= 0)
        far_child = self.lower[nodes] + (offsets < 0)
        return (
            np.concatenate([point_idx, point_idx[crosses_split]]),
            np.concatenate([near_child, far_child[crosses_split]]),
            np.concatenate([gaps, far_gaps[crosses_split]]),
        )


def _find_median_split(points: np.ndarray, fewest: int) -> tuple[int, float] | None:
    """Find a near-median split on the highest-variance axis that leaves enough points per side."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= fewest) & (candidates <= len(values) - fewest)
        ]
        if len(candidates):
            split_idx = candidates[np.abs(2 * candidates - len(values)).argmin()]
            return int(axis), (values[split_idx - 1] + values[split_idx]) / 2
    return None
