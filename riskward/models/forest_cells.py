"""Task-level operations on a single forest cell: train its subtrees and compute their votes."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from riskward.kernels.growth import Growth, tree_batches
from riskward.kernels.points import to_list_array, to_records, with_columns
from riskward.kernels.trees import Trees
from riskward.models.groves import ForestPartitioner, ForestSettings

# Votes are summed as fixed-point integers with this scale, so the result does not depend on summation order.
VOTE_SCALE = 1 << 40

# Number of (case, tree) pairs traversed per batch.
_TRAVERSAL_BATCH_SIZE = 32_768


def _grow_subtrees(
    block: pa.Table, canopy: ForestPartitioner, seed: int
) -> Iterator[tuple[np.ndarray, Trees]]:
    """Train a cell's subtrees in batches, yielding ``(tree_ids, subtrees)`` for each batch."""
    group, top_tree, leaf = canopy.owner(block["cell"][0].as_py())
    train_rows = block.filter(block["fold"].to_numpy() != group.left_out).sort_by(
        "label"
    )
    path = top_tree.path_to(leaf)
    (codes, _), labels = canopy.binning.unpack(train_rows["codes"]), train_rows[
        "label"
    ].to_numpy().astype(int)
    for batch in tree_batches(len(group.trees), len(labels)):
        tree_ids, depths = np.array(group.trees[batch]), np.array(
            group.max_depths[batch]
        )
        weights = np.array([group.weights(train_rows, tree_id) for tree_id in tree_ids])
        # A bootstrap sample of a very small table can be empty; fall back to all rows for that tree.
        if (is_empty := ~weights.any(axis=1)).any():
            weights[is_empty] = train_rows["copies"].to_numpy()
        growth = Growth(
            canopy.binning.features,
            2,
            [(seed, tree_id) for tree_id in tree_ids],
            depths,
            group.min_rows,
            path,
        )
        yield tree_ids, growth.finish(codes, labels, weights)


def _node_votes(trees: Trees) -> np.ndarray:
    return np.rint(trees.shares()[:, 1] * VOTE_SCALE).astype(np.int64)


def grow_cell(block: pa.Table, canopy: ForestPartitioner, seed: int) -> pa.Table:
    cell = block["cell"][0].as_py()
    batches = _grow_subtrees(block, canopy, seed)
    return pa.Table.from_pylist(
        [
            {"cell": cell, "trees": tree_ids, "nodes": t.to_bytes()}
            for tree_ids, t in batches
        ]
    )


def _cell_votes(
    cases: pa.Table, cell: int, subtrees: pa.Table, canopy: ForestPartitioner
) -> np.ndarray:
    if cell < 0:
        _, top_tree, leaf = canopy.owner(~cell)
        return np.full(cases.num_rows, _node_votes(top_tree)[leaf])
    forest = [
        (trees, _node_votes(trees))
        for trees in map(Trees.from_bytes, subtrees["nodes"].to_pylist())
    ]
    batch_size = max(1, _TRAVERSAL_BATCH_SIZE // max(t.roots for t, _ in forest))
    features = canopy.binning.features
    votes = []
    for start in range(0, cases.num_rows, batch_size):
        codes, extra = canopy.binning.unpack(cases["codes"][start : start + batch_size])
        votes.append(
            sum(
                node_votes[trees.leaves(features, codes, extra)].sum(axis=0)
                for trees, node_votes in forest
            )
        )
    return np.concatenate(votes)


def add_cell_votes(
    cases: pa.Table, subtrees: pa.Table, canopy: ForestPartitioner
) -> pa.Table:
    """Add a ``votes`` column summed over one cell's subtrees. All cases must belong to that cell."""
    return with_columns(
        cases, votes=_cell_votes(cases, cases["cell"][0].as_py(), subtrees, canopy)
    )


def add_forest_votes(
    cases: pa.Table, subtrees: pa.Table, canopy: ForestPartitioner
) -> pa.Table:
    """Add a ``votes`` column summed over the whole forest."""
    votes = np.zeros(cases.num_rows, np.int64)
    subtree_cells = subtrees["cell"].to_numpy()
    for cells in canopy.cells_of(cases):
        for cell in np.unique(cells):
            indices = np.flatnonzero(cells == cell)
            votes[indices] += _cell_votes(
                cases.select(["codes"]).take(indices),
                cell,
                subtrees.filter(subtree_cells == cell),
                canopy,
            )
    return with_columns(cases, votes=votes)


def subtree_falls(blocks: Iterable[pa.Table]) -> Iterator[pa.Table]:
    for record in (record for block in blocks for record in to_records(block)):
        roots, slots, impurity_decreases = Trees.from_bytes(
            record["nodes"]
        ).impurity_falls()
        splits = pa.table(
            {"tree": record["trees"][roots], "slot": slots, "fall": impurity_decreases}
        )
        yield splits.group_by(["tree", "slot"]).aggregate(
            [("fall", "sum")]
        ).rename_columns({"fall_sum": "fall"})


def evaluate_candidates(
    block: pa.Table,
    canopy: ForestPartitioner,
    candidates: Sequence[ForestSettings],
    score_training: bool,
    seed: int,
) -> pa.Table:
    """Train a cell's subtrees and compute their votes on its rows for every hyperparameter candidate."""
    cell = block["cell"][0].as_py()
    group, top_tree, leaf = canopy.owner(max(cell, ~cell))
    is_training = block["fold"].to_numpy() != group.left_out
    eval_rows = with_columns(
        block, fitted=is_training, left_out=np.full(len(is_training), group.left_out)
    )
    eval_rows = eval_rows if score_training else eval_rows.filter(~is_training)
    votes = np.zeros((len(candidates), eval_rows.num_rows), np.int64)
    subtree_candidates = []
    for candidate_votes, candidate in zip(votes, candidates):
        if candidate.bootstrap == group.bootstrap:
            terminal_node = top_tree.stops(
                candidate.max_depth, candidate.min_samples_split
            )[leaf]
            if terminal_node == leaf and cell >= 0:
                subtree_candidates.append((candidate_votes, candidate))
            else:
                candidate_votes += _node_votes(top_tree)[terminal_node] * sum(
                    tree_id < candidate.trees for tree_id in group.trees
                )
    if subtree_candidates and eval_rows.num_rows:
        codes, _ = canopy.binning.unpack(eval_rows["codes"])
        for tree_ids, trees in _grow_subtrees(block, canopy, seed):
            leaves = trees.leaves(canopy.binning.features, codes)
            node_votes = _node_votes(trees)
            for candidate_votes, candidate in subtree_candidates:
                if tree_ids[0] < candidate.trees:
                    terminal_nodes = trees.stops(
                        candidate.max_depth - top_tree.ancestry[1][leaf],
                        candidate.min_samples_split,
                    )
                    candidate_votes += node_votes[terminal_nodes][
                        leaves[tree_ids < candidate.trees]
                    ].sum(axis=0)
    return with_columns(eval_rows, votes=to_list_array(votes.T))
