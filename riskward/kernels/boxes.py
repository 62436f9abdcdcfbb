"""A k-d tree whose bounding boxes give a lower bound on the distance from a query to each node's points.

The same structure partitions a table into cells for Spark, and a cell into leaves within a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from riskward.kernels.points import NO_SLOT, Points

# Indicator slots are bucketed modulo this value, so a box's memory use does not grow with the number of categories.
SLOT_BUCKETS = 1_024

_SPLIT_SAMPLE_SIZE = 256


def slot_buckets(points: Points) -> np.ndarray:
    return np.where(points.slots == NO_SLOT, SLOT_BUCKETS, points.slots % SLOT_BUCKETS)


@dataclass(frozen=True)
class BoundingBox:
    """Bounds of a set of points: numeric feature ranges, occupied slot buckets and minimum active slot count."""

    low: np.ndarray
    high: np.ndarray
    seen: np.ndarray
    fewest_active: int

    @classmethod
    def of(cls, low, high, buckets, min_active: int) -> BoundingBox:
        seen = np.zeros(SLOT_BUCKETS + 1, np.uint8)
        seen[np.asarray(buckets, int)] = 1
        seen[SLOT_BUCKETS] = 0
        return cls(np.asarray(low, float), np.asarray(high, float), seen, min_active)

    @classmethod
    def around(cls, points: Points) -> BoundingBox:
        low = points.numbers.min(axis=0)
        high = points.numbers.max(axis=0)
        return cls.of(low, high, slot_buckets(points), points.active().min())

    def __or__(self, other: BoundingBox) -> BoundingBox:
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return BoundingBox(
            low,
            high,
            self.seen | other.seen,
            min(self.fewest_active, other.fewest_active),
        )

    def least_squared_distances(
        self, numeric_values: np.ndarray, buckets: np.ndarray, num_active: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the squared distance from each query (one per column) to any point in the box."""
        deltas = numeric_values - np.minimum(
            np.maximum(numeric_values, self.low[:, None]), self.high[:, None]
        )
        bounds = np.einsum("ij,ij->j", deltas, deltas)
        if len(buckets):
            num_shared = self.seen.take(buckets).sum(axis=0, dtype=np.int32)
            bounds += (
                num_active - num_shared + np.maximum(self.fewest_active - num_shared, 0)
            )
        return bounds


@dataclass(frozen=True)
class SplitTree:
    """A k-d tree stored in breadth-first order. A point goes to ``left + 1`` if its ``axis`` value exceeds ``cut``."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def build(
        cls, points: Points, leaf_size: float
    ) -> tuple[SplitTree, dict[int, np.ndarray]]:
        """Return a tree and each leaf's row indices. Leaves hold at most ``leaf_size`` points, unless all are equal."""
        coordinates = points.coordinates()
        num_slots = points.slots.shape[1]
        nodes = []
        leaves = {}
        queue = [np.arange(len(points))]
        for node, rows in enumerate(queue):
            split = None
            if len(rows) > leaf_size:
                sampled_rows = rows[:: max(1, len(rows) // _SPLIT_SAMPLE_SIZE)]
                split = _find_best_split(
                    coordinates[sampled_rows], num_slots
                ) or _find_best_split(coordinates[rows], num_slots)
            if split is None:
                nodes.append((0, 0.0, -1))
                leaves[node] = rows
            else:
                goes_right = coordinates[rows, split[0]] > split[1]
                nodes.append((*split, len(queue)))
                queue += [rows[~goes_right], rows[goes_right]]
        return cls(*map(np.array, zip(*nodes))), leaves

    def locate(self, points: Points) -> np.ndarray:
        """Return the leaf node for each point."""
        coordinates = points.coordinates()
        nodes = np.zeros(len(points), int)
        rows = np.flatnonzero(self.left[nodes] >= 0)
        while len(rows):
            parents = nodes[rows]
            nodes[rows] = self.left[parents] + (
                coordinates[rows, self.axis[parents]] > self.cut[parents]
            )
            rows = rows[self.left[nodes[rows]] >= 0]
        return nodes

    def enclose(self, leaf_boxes: Mapping[int, BoundingBox]) -> dict[int, BoundingBox]:
        """Compute every node's bounding box by merging the leaf boxes bottom-up."""
        boxes = dict(leaf_boxes)
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            boxes[node] = boxes[self.left[node]] | boxes[self.left[node] + 1]
        return boxes

    def within(
        self, boxes: Mapping[int, BoundingBox], queries: Points, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose squared distance to it may be within their limit.

        The caller can lower ``limits`` in place during iteration to prune the rest of the traversal.
        """
        numeric_values = np.ascontiguousarray(queries.numbers.T)
        buckets = np.ascontiguousarray(slot_buckets(queries).T, int)
        num_active = queries.active()
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            bounds = boxes[node].least_squared_distances(
                numeric_values.take(rows, 1), buckets.take(rows, 1), num_active[rows]
            )
            rows = rows[bounds <= limits[rows]]
            if len(rows) and self.left[node] < 0:
                yield node, rows
            elif len(rows):
                stack += [(self.left[node] + 1, rows), (self.left[node], rows)]


def _find_best_split(
    coordinates: np.ndarray, num_slots: int
) -> tuple[int, float] | None:
    """Find the median split with the greatest separation between its halves, weighted by how balanced they are."""
    sorted_coords = np.sort(coordinates, axis=0)
    count = len(sorted_coords)
    axes = np.arange(sorted_coords.shape[1])
    median = sorted_coords[count // 2]
    count_lt = (sorted_coords < median).sum(axis=0)
    count_le = (sorted_coords <= median).sum(axis=0)
    left_count = np.where(
        count_lt * (count - count_lt) >= count_le * (count - count_le),
        count_lt,
        count_le,
    )
    left_max = sorted_coords[left_count - 1, axes]
    right_min = sorted_coords[left_count % count, axes]
    # Use a quantile of the distances rather than the mean, so that a few outliers cannot determine the axis.
    separation = np.square(
        np.sort(
            np.maximum(right_min - sorted_coords, sorted_coords - left_max), axis=0
        )[2 * count // 3]
    )
    # Points in different categories differ in exactly two indicators, regardless of their slot indices.
    separation[:num_slots] = 2.0
    scores = separation * left_count * (count - left_count)
    if not scores.any():
        return None
    return int(scores.argmax()), float(left_max[scores.argmax()])
