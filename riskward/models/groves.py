"""Partition the training of deep trees across tasks. The partitioning never affects the resulting trees.

Every tree has its own bootstrap sample, and a node's random choices are determined by the tree and the node's path.
Nodes with too many rows for one task are split using distributed histograms, without shuffling the rows.
These nodes form the top tree. Each smaller node below it is a cell: the bin codes of its rows are shuffled to one
task, which trains the remaining subtree. See Panda et al., "PLANET" (2009).

Trees with the same cells form a tree group and share that shuffle. Only trees without a top tree can be grouped.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskward.kernels.bagging import Binning, bootstrap_weights
from riskward.kernels.bitsets import PackedRows
from riskward.kernels.growth import Growth
from riskward.kernels.points import VectorLayout
from riskward.kernels.trees import LEAF, Trees
from riskward.runtime.blocks import to_block_rdd, aggregate_by_tree

NUM_TREE_GROUPS = 8

# Nodes with at least this many sampled rows are split using distributed histograms.
CELL_ROWS = 262_144

# Maximum tree groups per shuffle in a hyperparameter search, so disk usage does not grow with the number of trees.
TREE_GROUPS_PER_PASS = 64

NO_FOLD = -1


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split minimises Gini impurity over ``sqrt(n)`` of the ``n`` vector slots."""

    trees: int = 100
    bootstrap: bool = True
    min_samples_split: int = 2
    max_depth: int = 50


@dataclass(frozen=True)
class TreeGroup:
    """A subset of a forest's ``trees``, by ID, with their stopping criteria. Trained on all folds but ``left_out``."""

    trees: Sequence[int]
    max_depths: Sequence[int]
    min_rows: int
    bootstrap: bool
    left_out: int = NO_FOLD

    def weights(self, block: pa.Table, tree: int) -> np.ndarray:
        """Return each row's sample weight for one tree, using the precomputed ``weight`` column if present."""
        if "weight" in block.column_names:
            return block["weight"].to_numpy().astype(float)
        copies = block["copies"].to_numpy() * (
            block["fold"].to_numpy() != self.left_out
        )
        return (
            bootstrap_weights(block["key"].to_numpy(), copies, tree)
            if self.bootstrap
            else copies.astype(float)
        )

    def one_by_one(self) -> Iterator[TreeGroup]:
        for tree_id, depth in zip(self.trees, self.max_depths):
            yield TreeGroup(
                [tree_id], [depth], self.min_rows, self.bootstrap, self.left_out
            )


def plan_tree_groups(
    candidates: Sequence[ForestSettings],
    left_out: int = NO_FOLD,
    num_groups: int = NUM_TREE_GROUPS,
) -> list[TreeGroup]:
    """Build tree groups that cover all candidates. A smaller or shallower forest is a subset of a larger, deeper one."""
    groups = []
    for bootstrap in sorted({candidate.bootstrap for candidate in candidates}):
        matching = [
            candidate for candidate in candidates if candidate.bootstrap == bootstrap
        ]
        num_trees = max(c.trees for c in matching)
        min_rows = min(c.min_samples_split for c in matching)
        for group_index in range(min(num_groups, num_trees)):
            tree_ids = list(range(group_index, num_trees, num_groups))
            depths = [
                max(c.max_depth for c in matching if tree_id < c.trees)
                for tree_id in tree_ids
            ]
            groups.append(TreeGroup(tree_ids, depths, min_rows, bootstrap, left_out))
    return groups


@dataclass(frozen=True)
class ForestPartitioner:
    """Assigns rows to cells using each group's top tree (``crowns``). Cell IDs index the concatenated top-tree nodes.

    A top-tree leaf that still has at least ``cell_rows`` rows cannot be split, so it is also a leaf of the full tree.
    """

    binning: Binning
    groves: Sequence[TreeGroup]
    crowns: Sequence[Trees]
    cell_rows: int = CELL_ROWS

    @classmethod
    def flat(cls, binning: Binning, groves: Sequence[TreeGroup]) -> ForestPartitioner:
        """Create a partitioner with no distributed splits, where each tree group is a single cell."""
        root_only_tree = Trees(
            1, np.zeros(1, int), np.zeros(1, int), np.full(1, LEAF), np.zeros((1, 2))
        )
        return cls(binning, groves, [root_only_tree] * len(groves))

    @classmethod
    def grow(
        cls, rows: DataFrame, binning: Binning, groves: Sequence[TreeGroup], seed: int
    ) -> ForestPartitioner:
        """Train the top trees on distinct ``rows`` with ``codes``, ``label``, ``fold``, ``copies`` and a random ``key``."""
        if (num_rows := rows.count()) < CELL_ROWS:
            return cls.flat(binning, groves)
        groves = [
            single_tree_group
            for group in groves
            for single_tree_group in group.one_by_one()
        ]
        growths = {
            group_index: Growth(
                binning.features,
                2,
                [(seed, *g.trees)],
                g.max_depths,
                max(CELL_ROWS, g.min_rows),
            )
            for group_index, g in enumerate(groves)
        }
        # Similar rows reach the same nodes, so sorting them together leaves fewer bitset words to count.
        sort_keys = [(name, "ascending") for name in ("fold", "label", "codes")]
        blocks = to_block_rdd(rows, lambda block: block.sort_by(sort_keys), num_rows)
        while unfinished := {
            group_index: growth
            for group_index, growth in growths.items()
            if not growth.is_finished
        }:
            growths_bc = blocks.context.broadcast(unfinished)
            compute_histograms = partial(
                _compute_histograms, binning, groves, growths_bc
            )
            growths |= aggregate_by_tree(
                blocks,
                len(unfinished),
                compute_histograms,
                operator.add,
                partial(_apply_split, growths_bc),
            )
            growths_bc.unpersist()
        blocks.unpersist()
        return cls(
            binning, groves, [growth.trees() for growth in growths.values()], CELL_ROWS
        )

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return np.cumsum([0, *(len(top_tree.left) for top_tree in self.crowns)])

    @property
    def cell_count(self) -> int:
        return sum(int((top_tree.left == LEAF).sum()) for top_tree in self.crowns)

    def waves(self) -> Iterator[ForestPartitioner]:
        """Yield partitioners for roughly equal batches of tree groups, each with its own cell numbering."""
        batch_size = math.ceil(
            len(self.groves) / math.ceil(len(self.groves) / TREE_GROUPS_PER_PASS)
        )
        for start in range(0, len(self.groves), batch_size):
            yield replace(
                self,
                groves=self.groves[start : start + batch_size],
                crowns=self.crowns[start : start + batch_size],
            )

    def owner(self, cell: int) -> tuple[TreeGroup, Trees, int]:
        """Return a cell's tree group, top tree and leaf index within that top tree."""
        group_index = self._first_cells.searchsorted(cell, "right") - 1
        return (
            self.groves[group_index],
            self.crowns[group_index],
            cell - self._first_cells[group_index],
        )

    def cells_of(self, block: pa.Table) -> Iterator[np.ndarray]:
        """Yield each row's cell ID per tree group, encoded as ``~cell`` if the cell is a leaf of the full tree."""
        codes, extra = self.binning.unpack(block["codes"])
        for top_tree, offset in zip(self.crowns, self._first_cells):
            cells = offset + np.arange(len(top_tree.left))
            leaves = top_tree.leaves(self.binning.features, codes, extra)[0]
            yield np.where(top_tree.sizes < self.cell_rows, cells, ~cells).take(leaves)

    def to_dict(self) -> dict:
        return {
            "layout": asdict(self.binning.layout),
            "edges": [edges.tolist() for edges in self.binning.edges],
            "groves": [asdict(group) for group in self.groves],
            "crowns": [top_tree.to_bytes().hex() for top_tree in self.crowns],
            "cell_rows": self.cell_rows,
        }

    @classmethod
    def from_dict(cls, data: dict) -> ForestPartitioner:
        return cls(
            Binning(
                VectorLayout.from_dict(data["layout"]),
                [np.array(edges) for edges in data["edges"]],
            ),
            [TreeGroup(**group) for group in data["groves"]],
            [Trees.from_bytes(bytes.fromhex(top_tree)) for top_tree in data["crowns"]],
            data["cell_rows"],
        )


def _compute_histograms(
    binning: Binning, groves: Sequence[TreeGroup], growths: Broadcast, block: pa.Table
) -> Iterator[tuple]:
    rows = PackedRows.of(binning.features, binning.unpack(block["codes"])[0])
    labels = block["label"].to_numpy()
    for group_index, growth in growths.value.items():
        yield group_index, growth.histogram(
            rows,
            labels,
            groves[group_index].weights(block, *groves[group_index].trees)[None],
        )


def _apply_split(growths: Broadcast, number: int, histogram: np.ndarray) -> Growth:
    return growths.value[number].after_split(histogram)
