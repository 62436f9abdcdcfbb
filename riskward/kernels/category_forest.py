"""NumPy kernels for the shallow random forests that impute one categorical column from the others.

A block consists of a ``codes`` matrix, with one row per column, and ``copies``, the training count of each combination.
A missing value is stored as the bitwise complement of its current imputed code. Counts are sparse, covering only the
(value, class) pairs that occur, so categories are never merged, even in high-cardinality columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from riskward.kernels.bagging import bootstrap_weights

# A sparse histogram of sorted keys and their weights. Each key encodes a node, a candidate column, a class and a value.
Cells = tuple[np.ndarray, np.ndarray]

_NO_SPLIT = np.iinfo(np.int32).max
_CLASS_BATCH_SIZES = (16, 1_024)
_VOTE_BATCH_SIZE = 65_536


def get_current_codes(codes: np.ndarray) -> np.ndarray:
    return np.maximum(codes, ~codes)


def merge_cells(some: list[Cells], others: list[Cells]) -> list[Cells]:
    """Merge partial histograms, summing only once the rest outgrow the first to keep the total cost linear."""
    partials = some + others
    return (
        [_sum_by_key(partials)]
        if sum(len(keys) for keys, _ in partials) > 2 * len(partials[0][0]) + 100_000
        else partials
    )


def _sum_by_key(partials: list[Cells]) -> Cells:
    keys, weights = map(np.concatenate, zip(*partials))
    order = keys.argsort(kind="stable")
    starts = _run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(weights[order], starts, dtype=float)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices. Skips sorting when the key range is small."""
    if not len(keys) or np.ptp(keys) > 8 * len(keys):
        return np.unique(keys, return_inverse=True)
    offsets = keys - (min_key := keys.min())
    unique_offsets = np.flatnonzero((lookup := np.bincount(offsets)) > 0)
    lookup[unique_offsets] = np.arange(len(unique_offsets))
    return unique_offsets + min_key, lookup.take(offsets)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _cumsum_by_run(
    values: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's cumulative sum within its run of equal ``run_ids``, and that run's total."""
    starts = _run_starts(run_ids)
    sums = values.cumsum(axis=-1)
    lengths = np.diff(starts, append=len(run_ids))
    sums -= (sums - values)[..., starts].repeat(lengths, axis=-1)
    return sums, sums[..., starts + lengths - 1].repeat(lengths, axis=-1)


@dataclass(frozen=True)
class CategoryForest:
    """A forest of complete binary trees that predicts column ``target``. ``sizes`` holds each column's cardinality.

    A row moves from node n to 2n, or to 2n + 1 if its code in the split column exceeds the threshold. ``columns`` and
    ``cuts`` have one row per tree, with the root at index 1. ``votes`` holds (leaf, class, probability) in class order.
    """

    target: int
    sizes: np.ndarray
    columns: np.ndarray
    cuts: np.ndarray
    seed: int = 0
    votes: np.ndarray | None = None

    @classmethod
    def seedlings(
        cls, target: int, sizes: np.ndarray, num_trees: int, seed: int
    ) -> CategoryForest:
        return cls(target, sizes, *np.zeros((2, num_trees, 1), np.int32), seed)

    @property
    def breadth(self) -> int:
        """The number of nodes at the deepest level of each tree."""
        return self.cuts.shape[1]

    def count(
        self, codes: np.ndarray, copies: np.ndarray
    ) -> Iterator[tuple[int, list[Cells]]]:
        """Yield each tree's histogram for its deepest nodes, using the block's rows where the target is observed."""
        observed_rows = np.flatnonzero(codes[self.target] >= 0)
        codes = codes.take(observed_rows, axis=1)
        copies = copies[observed_rows]
        # Hash only the observed codes, so that a row's bootstrap weights stay stable as its imputed values change.
        keys = np.random.default_rng(self.seed).integers(
            1 << 62, size=len(codes)
        ) @ np.maximum(codes, -1)
        values, stride = get_current_codes(codes), int(self.sizes[self.target]) * int(
            self.sizes.max()
        )
        class_offsets = values[self.target].astype(np.int64) * self.sizes.max()
        pairs, pair_idx = zip(
            *(_factorize(class_offsets + column) for column in values)
        )
        pair_counts, pairs, pair_idx = (
            np.array([*map(len, pairs)]),
            np.concatenate(pairs),
            [*map(_downcast, pair_idx)],
        )
        pair_offsets, values = pair_counts.cumsum() - pair_counts, _downcast(values)

        for tree, candidates in enumerate(self._tried):
            weights = bootstrap_weights(keys, copies, tree)
            if not len(rows := np.flatnonzero(weights > 0)):
                continue
            nodes = self._descend(tree, values).take(rows)
            lengths = pair_counts[candidates]
            histograms = []
            starts = lengths.cumsum().reshape(candidates.shape) - lengths
            # Sort the rows by node so that each candidate reads a single slice of rows from a single column.
            order = nodes.argsort(kind="stable")
            ends = nodes.searchsorted(
                np.arange(self.breadth, dtype=nodes.dtype), "right", order
            ).tolist()
            weights = weights.take(rows := rows.take(order))
            for columns, start, end in zip(candidates.tolist(), [0, *ends], ends):
                node_rows, node_weights = rows[start:end], weights[start:end]
                histograms += [
                    np.bincount(
                        pair_idx[column].take(node_rows),
                        node_weights,
                        pair_counts[column],
                    )
                    for column in columns
                ]
            sums = np.concatenate(histograms)
            nonzero_idx = np.flatnonzero(sums > 0)
            nonzero_counts = np.diff(
                nonzero_idx.searchsorted(starts.ravel()), append=len(nonzero_idx)
            )
            cell_keys = pairs.take(
                nonzero_idx
                + (pair_offsets[candidates] - starts).ravel().repeat(nonzero_counts)
            )
            cell_keys += (np.arange(candidates.size) * stride).repeat(nonzero_counts)
            key_dtype = np.min_scalar_type(candidates.size * stride)
            sum_dtype = np.min_scalar_type(int(sums.max()))
            yield tree, [
                (cell_keys.astype(key_dtype), sums[nonzero_idx].astype(sum_dtype))
            ]

    def decide(
        self, tree: int, partials: list[Cells], is_last: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Return each deepest node's best column and threshold by Gini impurity, plus leaf votes at the last level."""
        candidates, (cell_keys, weights), max_size = (
            self._tried[tree],
            _sum_by_key(partials),
            int(self.sizes.max()),
        )
        class_keys, values = np.divmod(cell_keys.astype(np.int64), max_size)
        candidate_ids, classes = np.divmod(class_keys, self.sizes[self.target])
        probs = weights / np.bincount(candidate_ids, weights)[candidate_ids]
        # Moving a cell to the left child changes each child's sum of squared class proportions by a per-cell delta.
        cum_probs, class_totals = _cumsum_by_run(probs, class_keys)
        deltas = (
            probs,
            probs * (2 * cum_probs - probs),
            probs * (2 * (class_totals - cum_probs) + probs),
        )
        bin_keys, bin_idx = np.unique(
            candidate_ids * max_size + values, return_inverse=True
        )
        bin_candidates, bin_values = np.divmod(bin_keys, max_size)
        left_sums, totals = _cumsum_by_run(
            np.array([np.bincount(bin_idx, delta) for delta in deltas]), bin_candidates
        )
        split_bins = np.flatnonzero(bin_candidates[1:] == bin_candidates[:-1])
        (left_weight, left_sq, right_sq_delta), purity = (
            left_sums[:, split_bins],
            totals[2, split_bins],
        )
        gains = (
            left_sq / left_weight
            + (purity - right_sq_delta) / (1 - left_weight)
            - purity
        ).round(12)

        nodes = bin_candidates[split_bins] // candidates.shape[1]
        best_gains = np.zeros(self.breadth)
        np.maximum.at(best_gains, nodes, gains)
        best_splits = np.flatnonzero((gains == best_gains[nodes]) & (gains > 0))
        split_nodes, first_idx = np.unique(nodes[best_splits], return_index=True)
        selected_ids = np.arange(self.breadth) * candidates.shape[1]
        best_bins = split_bins[best_splits[first_idx]]
        thresholds = np.full(self.breadth, _NO_SPLIT)
        selected_ids[split_nodes], thresholds[split_nodes] = (
            bin_candidates[best_bins],
            (bin_values[best_bins] + bin_values[best_bins + 1]) // 2,
        )
        if not is_last:
            return candidates.ravel()[selected_ids], thresholds, None

        selected_cells = np.flatnonzero(
            selected_ids[candidate_ids // candidates.shape[1]] == candidate_ids
        )
        parents = candidate_ids[selected_cells] // candidates.shape[1]
        vote_keys = (
            2 * parents + (values[selected_cells] > thresholds[parents])
        ) * max_size + classes[selected_cells]
        unique_keys, counts = _sum_by_key([(vote_keys, weights[selected_cells])])
        leaves, leaf_classes = np.divmod(unique_keys, max_size)
        votes = (
            leaves + 2 * self.breadth * tree,
            leaf_classes,
            counts / np.bincount(leaves, counts)[leaves],
        )
        return (
            candidates.ravel()[selected_ids],
            thresholds,
            np.rec.fromarrays(votes, [("leaf", "i4"), ("code", "i4"), ("share", "f4")]),
        )

    def deepened(self, splits_by_tree: Mapping[int, tuple]) -> CategoryForest:
        """Return the forest grown by one level. A tree with an empty bootstrap sample has no splits and no votes."""
        columns = np.zeros_like(self.columns)
        thresholds = np.full_like(self.cuts, _NO_SPLIT)
        for tree, splits in splits_by_tree.items():
            columns[tree], thresholds[tree], _ = splits
        tree_votes = [
            votes for *_, votes in splits_by_tree.values() if votes is not None
        ]
        votes = (
            (all_votes := np.concatenate(tree_votes)).take(all_votes["code"].argsort())
            if tree_votes
            else None
        )
        return replace(
            self,
            columns=np.hstack([self.columns, columns]),
            cuts=np.hstack([self.cuts, thresholds]),
            votes=votes,
        )

    def refill(self, codes: np.ndarray) -> np.ndarray:
        """Return the codes with missing targets imputed by highest mean probability. Ties go to the lowest class."""
        missing_rows = np.flatnonzero(codes[self.target] < 0)
        codes = codes.copy()
        if not len(missing_rows) or self.votes is None:
            return codes
        values = _downcast(get_current_codes(codes.take(missing_rows, axis=1)))
        leaf_type = np.min_scalar_type(self.cuts.size).type
        leaves_by_tree = [
            self._descend(tree, values) + leaf_type(tree * self.breadth)
            for tree in range(len(self.cuts))
        ]
        # Score classes in descending order of upper bound, skipping a row once no later class can match its best score.
        classes, offset = (-self._ceilings).argsort(), 0
        predictions = np.zeros(len(missing_rows), int)
        best_scores = np.zeros(len(missing_rows), np.float32)
        while offset < len(classes) and len(
            rows := np.flatnonzero(best_scores < self._ceilings[classes[offset]])
        ):
            class_batch = np.sort(
                classes[offset : offset + np.clip(3 * offset, *_CLASS_BATCH_SIZES)]
            )
            top_classes, scores = self._winners(
                [leaves.take(rows) for leaves in leaves_by_tree], class_batch
            )
            is_better = (scores > best_scores[rows]) | (
                (scores == best_scores[rows]) & (top_classes < predictions[rows])
            )
            predictions[rows[is_better]], best_scores[rows[is_better]] = (
                top_classes[is_better],
                scores[is_better],
            )
            offset += len(class_batch)
        codes[self.target, missing_rows] = ~predictions
        return codes

    def _winners(
        self, leaves_by_tree: list[np.ndarray], classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's best class among ``classes`` (sorted ascending) and its probability summed over trees."""
        votes = self.votes[np.isin(self.votes["code"], classes)]
        probs = np.zeros((self.cuts.size, len(classes)), np.float32)
        probs[votes["leaf"], classes.searchsorted(votes["code"])] = votes["share"]
        predictions = np.zeros(len(leaves_by_tree[0]), int)
        best_scores = np.zeros(len(leaves_by_tree[0]), np.float32)
        for start in range(
            0, len(best_scores), batch_size := _VOTE_BATCH_SIZE // len(classes)
        ):
            batch = slice(start, start + batch_size)
            scores = probs.take(leaves_by_tree[0][batch], axis=0)
            for leaves in leaves_by_tree[1:]:
                scores += probs.take(leaves[batch], axis=0)
            predictions[batch], best_scores[batch] = classes[
                scores.argmax(axis=1)
            ], scores.max(axis=1)
        return predictions, best_scores

    @cached_property
    def _ceilings(self) -> np.ndarray:
        """An upper bound on each class's summed probability for any row, with a margin for rounding error."""
        max_probs = np.zeros((len(self.cuts), self.sizes[self.target]))
        trees = self.votes["leaf"] // self.breadth
        flat_idx = np.ravel_multi_index((trees, self.votes["code"]), max_probs.shape)
        np.maximum.at(max_probs.ravel(), flat_idx, self.votes["share"].astype(float))
        return 1.001 * max_probs.sum(axis=0)

    @cached_property
    def _tried(self) -> np.ndarray:
        """Candidate split columns for each tree's deepest nodes: a random sqrt(n) of the n non-target columns."""
        feature_cols = np.delete(np.arange(len(self.sizes)), self.target)
        draws = np.random.default_rng([self.seed, self.target, self.breadth]).random(
            (*self.cuts.shape, len(feature_cols))
        )
        return feature_cols[draws.argsort()[..., : math.isqrt(len(feature_cols))]]

    def _descend(self, tree: int, values: np.ndarray) -> np.ndarray:
        """Return each row's deepest node. With so few nodes, comparing whole columns is faster than per-row lookups."""
        nodes = np.zeros(values.shape[1], np.min_scalar_type(self.breadth))
        columns = self.columns[tree].tolist()
        thresholds = self.cuts[tree].tolist()
        for level in range(self.breadth.bit_length() - 1):
            goes_right = np.zeros(len(nodes), bool)
            for offset, node in enumerate(range(1 << level, 2 << level)):
                if thresholds[node] != _NO_SPLIT:
                    goes_right |= (nodes == offset) & (
                        values[columns[node]] > thresholds[node]
                    )
            nodes += nodes + goes_right.view(np.uint8)
        return nodes
