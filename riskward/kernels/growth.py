"""Level-wise training of classification trees from class histograms.

Histograms are additive across blocks of rows, so the same algorithm runs on a whole table, with Spark aggregating
the per-block histograms, and on a single cell within a task.
"""

import copy
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskward.kernels.bitsets import PackedRows, Sample, get_set_bit_indices, pack_bits
from riskward.kernels.points import hash_keys
from riskward.kernels.trees import LEAF, Features, Trees

# Target number of (tree, row) pairs per batch of trees. This keeps NumPy arrays large enough to vectorise well
# and small enough to fit in the CPU cache.
ENTRIES_PER_BATCH = 131_072

# Number of (candidate feature, sample entry) pairs counted per batch.
_HISTOGRAM_BATCH_SIZE = 32_768

# Splits fragment a node's rows across bitset words. Repack once that saves one entry per this many rows.
_ROWS_PER_SAVED_ENTRY = 8


def tree_batches(n_trees: int, n_rows: int) -> list[slice]:
    """Return slices that group the trees into training batches sized for ``n_rows`` rows."""
    batch_size = max(1, ENTRIES_PER_BATCH // n_rows)
    return [slice(start, start + batch_size) for start in range(0, n_trees, batch_size)]


class _LevelSplits(NamedTuple):
    """The splits of one level: each open node's feature, threshold and children (an open node index or ``LEAF``)."""

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray

    def descend(self, features: Features, rows: PackedRows, sample: Sample) -> Sample:
        """Route the sample to the next level's open nodes, with all left children before all right children."""
        is_split = self.feature != LEAF
        planes = features.planes[self.feature] * is_split
        right = rows.planes.take(
            (planes * rows.words).take(sample.nodes) + sample.words
        )
        if (needs_bins := is_split & (planes == 0)).any():
            entries = np.flatnonzero(needs_bins.take(sample.nodes))
            nodes = sample.nodes[entries]
            bins = rows.bins(features.take(self.feature[nodes]), sample.words[entries])
            right[entries] = pack_bits(
                (bins > self.cut[nodes].astype(bins.dtype)[:, None]).reshape(1, -1)
            )[0]
        right &= sample.masks
        masks = np.array([sample.masks ^ right, right])
        children = self.children.take(sample.nodes, axis=1)
        active = np.flatnonzero((masks != 0) & (children != LEAF))
        return Sample(
            children.take(active),
            masks.take(active),
            *(col.take(active, mode="wrap") for col in sample[2:]),
        )


def _score_splits(left: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum ``trees.purity`` over both children of each split, or score 0 if one is empty. Classes are on axis 0."""
    right = totals - left
    left_size = left.sum(axis=0)
    right_size = right.sum(axis=0)
    with np.errstate(invalid="ignore"):
        return np.fmax(
            np.square(left).sum(axis=0) / left_size
            + np.square(right).sum(axis=0) / right_size,
            0,
        )


class Growth:
    """Training state for a batch of trees, one per seed, split by Gini impurity.

    Each node evaluates sqrt(n_features) candidate features, taken in its own random order. If all of them are
    constant, it stays open and retries with the next ones. The order depends only on the tree's seed and the path to
    the node, so a tree is the same regardless of how trees are batched or rows are partitioned.
    Given a ``path`` of branches from the root, only the subtree at that node is grown.
    """

    def __init__(
        self,
        features: Features,
        n_classes: int,
        seeds: Sequence,
        max_depths,
        min_rows: float,
        path=(),
    ):
        self.features = features
        self.classes = int(n_classes)
        self.min_rows = min_rows
        self.roots = self._nodes = len(seeds)
        self._tries = math.isqrt(len(features))
        rngs = [np.random.default_rng(seed) for seed in seeds]
        self._orders = np.array([rng.permutation(len(features)) for rng in rngs])
        self._strides = np.flatnonzero(
            np.gcd(np.arange(len(features)), len(features)) == 1
        )
        self._levels = []
        self._splits = []
        self._counts = []
        roots = np.arange(self.roots)
        node_seeds = np.array([rng.integers(1 << 62) for rng in rngs])
        for side in path:
            node_seeds = hash_keys(node_seeds ^ side).view(np.int64)
        self._set_open(
            np.stack(
                np.broadcast_arrays(
                    roots, roots, np.subtract(max_depths, len(path)), node_seeds, 0
                )
            )
        )

    def _set_open(self, state: np.ndarray) -> None:
        """Set the open nodes from ``state``: node ID, tree, remaining depth, seed and number of features tried."""
        self._open = _, trees, _, seeds, n_tried = state
        strides = self._strides[(seeds >> 32) % len(self._strides)]
        steps = n_tried + np.arange(self._tries)[:, None]
        positions = (seeds & 0xFFFFFFFF) + strides * steps
        n_features = len(self.features)
        self._trying = self._orders.take(
            positions + (trees - positions // n_features) * n_features
        )
        # Histogram layout per class: the node totals, the upper bin of each (candidate, node) pair, then a segment
        # with all bins for each candidate whose feature has more than two.
        self._binned = np.flatnonzero((self.features.top > 1).take(self._trying))
        lengths = self.features.top[self._trying.take(self._binned)] + 1
        self._runs = np.concatenate(
            [[len(trees) + self._trying.size], lengths]
        ).cumsum()

    @property
    def is_finished(self) -> bool:
        return not self._open.size

    def histogram(
        self, rows: PackedRows, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum a block's weights by class and bin for the open nodes. ``weights`` holds whole numbers for each tree."""
        sample = Sample.at_roots(self.roots, rows.words)
        for level in self._levels:
            sample = level.descend(self.features, rows, sample)
        return self._count(
            rows, sample.weighted(self._open[1], self.classes, labels, weights)
        )

    def finish(
        self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Trees:
        """Train the trees to completion on a block that contains all their rows."""
        rows = PackedRows.of(self.features, codes)
        sample = Sample.at_roots(self.roots, rows.words).weighted(
            self._open[1], self.classes, labels, weights
        )
        self.split(self._count(rows, sample))
        while not self.is_finished:
            sample = self._levels[-1].descend(self.features, rows, sample)
            # Even after repacking, a node needs about two entries per class.
            entries_saved = len(sample.masks) - 2 * self.classes * self._open.shape[1]
            if (
                entries_saved * _ROWS_PER_SAVED_ENTRY
                > np.bitwise_count(sample.masks).sum()
            ):
                rows, sample = sample.repacked(self.features, rows)
            self.split(self._count(rows, sample))
        return self.trees()

    def _count(self, rows: PackedRows, sample: Sample) -> np.ndarray:
        n_open = self._open.shape[1]
        width = self._runs[-1]
        batch_size = max(1, _HISTOGRAM_BATCH_SIZE // self._tries)
        hist = np.zeros(self.classes * width)
        planes = (self.features.planes * rows.words).take(self._trying)
        segment_starts = np.zeros(self._trying.size, int)
        segment_starts[self._binned] = self._runs[:-1]
        for start in range(0, len(sample.masks), batch_size):
            nodes, masks, words, labels, weights = (
                col[start : start + batch_size] for col in sample
            )
            row_counts = np.bitwise_count(masks)
            offsets = labels * width
            np.add.at(hist, offsets + nodes, row_counts * weights)

            candidates = nodes + n_open * np.arange(self._tries)[:, None]
            plane_offsets = planes.take(candidates)
            right = rows.planes.take(plane_offsets + words)
            pairs = np.flatnonzero(plane_offsets == 0)
            has_segment = segment_starts[candidates.take(pairs)] > 0
            if len(no_plane := pairs[~has_segment]):
                bins = self._bins(
                    rows, candidates.take(no_plane), words[no_plane % len(nodes)]
                )
                right.put(no_plane, pack_bits(bins.reshape(1, -1)))
            np.add.at(
                hist,
                (offsets + n_open + candidates).ravel(),
                (np.bitwise_count(right & masks) * weights).ravel(),
            )

            candidates = candidates.take(pairs[has_segment])
            entries = pairs[has_segment] % len(nodes)
            bins = self._bins(rows, candidates, words[entries])
            row_counts = row_counts[entries]
            hist_idx = (offsets[entries] + segment_starts[candidates]).repeat(
                row_counts
            )
            hist_idx += bins.take(get_set_bit_indices(masks[entries]))
            np.add.at(hist, hist_idx, weights[entries].repeat(row_counts))
        return hist.reshape(self.classes, width)

    def _bins(
        self, rows: PackedRows, candidates: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        return rows.bins(self.features.take(self._trying.take(candidates)), words)

    def after_split(self, histogram: np.ndarray) -> "Growth":
        """Return a copy with ``split`` applied."""
        updated = copy.deepcopy(self)
        updated.split(histogram)
        return updated

    def split(self, histogram: np.ndarray) -> None:
        """Apply the best split to each open node, given the histogram aggregated over all rows."""
        nodes, trees, remaining_depths, seeds, n_tried = self._open
        totals = histogram[:, : len(nodes)]
        feature, threshold, left_counts = self._best_cuts(histogram, totals)
        if not self._counts:
            self._counts.append(totals.T.copy())
        can_split = self._may_split(totals, remaining_depths)
        is_split = can_split & (feature != LEAF)
        needs_retry = (
            can_split & ~is_split & (n_tried + self._tries < len(self.features))
        )

        internal = np.flatnonzero(is_split)
        child_counts = np.stack([left_counts, totals - left_counts], axis=1)
        left = self._nodes + 2 * (is_split.cumsum() - 1)
        self._splits.append(
            (nodes[internal], feature[internal], threshold[internal], left[internal])
        )
        self._counts.append(
            child_counts.take(internal, axis=2).T.reshape(-1, self.classes)
        )
        self._nodes += len(self._counts[-1])

        # A node that retries with more features takes the position of its left child.
        stays_open = is_split & self._may_split(child_counts, remaining_depths - 1)
        stays_open[0] |= needs_retry
        children = np.where(stays_open, stays_open.cumsum().reshape(2, -1) - 1, LEAF)
        self._levels.append(
            _LevelSplits(np.where(is_split, feature, LEAF), threshold, children)
        )
        side, parents = np.divmod(np.flatnonzero(stays_open), len(nodes))
        nodes, trees, remaining_depths, seeds, n_tried = self._open.take(
            parents, axis=1
        )
        is_new = is_split[parents]
        child_seeds = hash_keys(seeds ^ side).view(np.int64)
        nodes = np.where(is_new, left[parents] + side, nodes)
        seeds = np.where(is_new, child_seeds, seeds)
        self._set_open(
            np.array(
                [
                    nodes,
                    trees,
                    remaining_depths - is_new,
                    seeds,
                    (n_tried + self._tries) * ~is_new,
                ]
            )
        )

    def _may_split(
        self, counts: np.ndarray, remaining_depths: np.ndarray
    ) -> np.ndarray:
        sizes = counts.sum(axis=0)
        return (
            (remaining_depths > 0)
            & (sizes >= self.min_rows)
            & (counts.max(axis=0) < sizes)
        )

    def _best_cuts(
        self, histogram: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each open node's first best feature (``LEAF`` if none), threshold and left-child class counts."""
        n_open = totals.shape[1]
        thresholds = np.zeros(self._trying.size, int)
        left = np.tile(totals, self._tries) - histogram[:, n_open : self._runs[0]]
        if len(binned := self._binned):
            thresholds[binned], left[:, binned] = self._best_bins(
                histogram, totals.take(binned % n_open, axis=1)
            )
        scores = _score_splits(
            left.reshape(self.classes, self._tries, n_open), totals[:, None]
        )
        best = scores.argmax(axis=0) * n_open + np.arange(n_open)
        return (
            np.where(scores.take(best) > 0, self._trying.take(best), LEAF),
            thresholds[best],
            left.take(best, axis=1),
        )

    def _best_bins(
        self, histogram: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's first best threshold, midway to the next non-empty bin, and its left-child counts."""
        starts = self._runs[:-1]
        occupied = (histogram[:, self._runs[0] :] > 0).any(axis=0)
        occupied[starts - starts[0]] = True
        bins = np.flatnonzero(occupied) + starts[0]
        bounds = bins.searchsorted(self._runs)
        offsets, lengths = bounds[:-1], np.diff(bounds)

        # Subtract each segment's total at the start of the next, so a single cumulative sum resets per segment.
        counts = histogram.take(bins, axis=1)
        counts[:, offsets[1:]] -= totals[:, :-1]
        left_counts = counts.cumsum(axis=1)
        scores = _score_splits(left_counts, totals.repeat(lengths, axis=1))
        maxima = np.flatnonzero(
            scores == np.maximum.reduceat(scores, offsets).repeat(lengths)
        )
        best = maxima[maxima.searchsorted(offsets)]
        return (
            bins[best] + bins.take(best + 1, mode="clip") - 1
        ) // 2 - starts, left_counts.take(best, axis=1)

    def trees(self) -> Trees:
        feature = np.zeros(self._nodes, int)
        threshold = np.zeros(self._nodes, int)
        left = np.full(self._nodes, LEAF)
        for nodes, *split in self._splits:
            feature[nodes], threshold[nodes], left[nodes] = split
        return Trees(self.roots, feature, threshold, left, np.vstack(self._counts))
