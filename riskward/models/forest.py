"""Random forests of fully grown trees.

MLlib's random forest is limited to depth 30, has no minimum row count for a split, and collects all trees on the
driver, even though deep trees grow with the data. Here the trees are stored in a DataFrame, with each row holding
subtrees trained in one cell. Scoring broadcasts that DataFrame if it is small enough, and otherwise cogroups cases
and subtrees by cell. See ``groves`` for how data is partitioned into cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    rint,
    sqrt,
    xxhash64,
)

from riskward.kernels.bagging import Binning
from riskward.kernels.points import VectorLayout, Points, with_columns
from riskward.kernels.trees import UNPACKED_RATIO
from riskward.models.classifier import with_scores
from riskward.models.forest_cells import VOTE_SCALE, subtree_falls, add_forest_votes
from riskward.models.forest_parcels import (
    grow_from,
    route_cases,
    route_training_rows,
    try_on,
    vote_on,
)
from riskward.models.groves import ForestPartitioner, ForestSettings, plan_tree_groups
from riskward.operators.joins import union_all
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.operators.ranking import add_running_totals
from riskward.operators.sampling import fold_of
from riskward.runtime.cells import SHARD_ROWS, cogroup_by_cell
from riskward.runtime.parallel import rebalance_if_small, task_count
from riskward.runtime.parcels import (
    PACKET_SCHEMA,
    ROW_SERIAL,
    sum_packets_by_row,
    pre_aggregate_packets,
    with_row_serials,
)
from riskward.runtime.scratch import checkpoint, checkpoint_and_release
from riskward.runtime.small import fits_broadcast, create_local_df
from riskward.runtime.tasks import extend_schema, map_blocks, map_groups, map_partitions
from riskward.schema import CASE_ID
from riskward.sources.workspace import Workspace

# Numeric features with more distinct values than this are split only at quantile bin boundaries; others at any value.
MAX_BINS = 128

SUBTREE_SCHEMA = "cell bigint, trees array<int>, nodes binary"
_IMPURITY_DECREASE_SCHEMA = "tree int, slot int, fall double"


def deduplicate_with_counts(
    vectors: DataFrame, fold: Column, seed: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collapse identical cases into one row with a ``copies`` count, so duplicates cannot skew cell sizes."""
    grouped = vectors.groupBy(*group_cols, *VECTOR_COLUMNS, "label", fold.alias("fold"))
    deduplicated = grouped.agg(
        count("*").alias("copies"), F.min(CASE_ID).cast("long").alias("row")
    )
    return deduplicated.withColumn("key", xxhash64(lit(seed), "row"))


def compute_bin_bounds(
    vectors: DataFrame, max_bins: int = MAX_BINS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the adjacent values, ``lower`` and ``upper``, around each candidate split of each feature (``number``).

    Bounds are exact quantiles over all rows, so they do not depend on sampling or partitioning. Values that differ
    only by floating-point error, such as a repeated value and its computed mean, are treated as equal.
    """
    values = vectors.select(*group_cols, posexplode("numbers").alias("number", "value"))
    values = values.groupBy(
        *group_cols, "number", (rint(col("value") * 1e9) / 1e9).alias("value")
    )
    counts = checkpoint(values.agg(count("*").alias("rows"), lit(1).alias("step")))
    ranked = add_running_totals(
        counts, [*group_cols, "number"], ["value"], ["rows", "step", "value"]
    )
    is_bin_boundary = f"rows_through * {max_bins} div rows_total > (rows_through - rows) * {max_bins} div rows_total"
    bounds = ranked.filter(
        f"value_next IS NOT NULL AND (step_total <= {max_bins} OR {is_bin_boundary})"
    )
    return bounds.selectExpr(
        *group_cols, "number", "value AS lower", "value_next AS upper"
    )


def with_codes(binning: Binning, block: pa.Table) -> pa.Table:
    return with_columns(block, codes=binning.pack(Points.of(block)))


def _bin_vectors(vectors: DataFrame, binning: Binning, row_count: int) -> DataFrame:
    """Materialise the rows (at most ``row_count``) with serial ids, replacing their vectors with binned ``codes``.

    Rows are sorted across partitions, so the rows in a block become more similar as the data grows. Each block
    therefore still shuffles only a few well-compressed packets even as the number of cells increases.
    """
    binned = map_blocks(
        vectors,
        partial(with_codes, binning),
        extend_schema(vectors.drop(*VECTOR_COLUMNS).schema, "codes binary"),
    )
    num_partitions = task_count(vectors.sparkSession, row_count, *SHARD_ROWS)
    # Include the serial id in the range key to spread rows with identical codes across tasks.
    partitioned = with_row_serials(binned).repartitionByRange(
        num_partitions, "codes", ROW_SERIAL
    )
    return with_row_serials(partitioned.sortWithinPartitions("codes"))


def _prepare_training_rows(
    vectors: DataFrame, layout: VectorLayout, fold: Column, seed: int, max_bins: int
):
    binning = Binning.between(layout, compute_bin_bounds(vectors, max_bins).collect())
    return (
        _bin_vectors(
            deduplicate_with_counts(vectors, fold, seed).drop("row"),
            binning,
            vectors.count(),
        ),
        binning,
    )


@dataclass(frozen=True)
class ForestModel:
    """Random forest that predicts mortality as the death rate in a case's leaf, averaged over all trees."""

    canopy: ForestPartitioner
    subtrees: DataFrame

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        layout: VectorLayout,
        settings: ForestSettings = ForestSettings(),
        seed: int = 0,
        max_bins: int = MAX_BINS,
    ) -> ForestModel:
        """Fit the forest. The result is deterministic for given cases and seed, regardless of order or partitioning."""
        rows, binning = _prepare_training_rows(vectors, layout, lit(0), seed, max_bins)
        partitioner = ForestPartitioner.grow(
            rows, binning, plan_tree_groups([settings]), seed
        )
        routed = route_training_rows(rows, partitioner)
        grow_subtrees = partial(grow_from, canopy=partitioner, seed=seed)
        return cls(
            partitioner,
            checkpoint_and_release(
                map_groups(
                    routed,
                    ["cell"],
                    partitioner.cell_count,
                    grow_subtrees,
                    SUBTREE_SCHEMA,
                )
            ),
        )

    def score(self, vectors: DataFrame) -> DataFrame:
        partitioner = self.canopy
        passthrough = vectors.drop(*VECTOR_COLUMNS)
        row_count = vectors.count()
        cases = rebalance_if_small(vectors, row_count, *SHARD_ROWS)
        schema = extend_schema(passthrough.schema, "votes bigint")
        if fits_broadcast(self.subtrees, UNPACKED_RATIO):
            broadcast_subtrees = vectors.sparkSession.sparkContext.broadcast(
                self.subtrees.toArrow().combine_chunks()
            )
            totals = map_blocks(
                cases,
                lambda block: add_forest_votes(
                    with_codes(partitioner.binning, block),
                    broadcast_subtrees.value,
                    partitioner,
                ),
                schema,
            )
        else:
            binned = _bin_vectors(vectors, partitioner.binning, row_count)
            vote_packets = cogroup_by_cell(
                route_cases(binned, partitioner),
                self.subtrees,
                partial(vote_on, canopy=partitioner),
                PACKET_SCHEMA,
                "rows",
            )
            votes = sum_packets_by_row(vote_packets, 1).selectExpr(
                ROW_SERIAL, "sums[0] AS votes"
            )
            totals = (
                binned.drop("codes")
                .join(votes.hint("merge"), ROW_SERIAL)
                .drop(ROW_SERIAL)
            )
        num_trees = sum(len(tree_group.trees) for tree_group in partitioner.groves)
        return with_scores(totals, col("votes") / (num_trees * VOTE_SCALE)).drop(
            "votes"
        )

    def importances(self) -> DataFrame:
        """Return each used ``slot``'s normalised impurity decrease: mean and standard deviation over trees that split."""
        top_level_decreases = []
        for tree_group, top_tree in zip(self.canopy.groves, self.canopy.crowns):
            decrease_by_slot = np.bincount(*top_tree.impurity_falls()[1:])
            top_level_decreases += [
                (tree, slot, decrease_by_slot[slot])
                for slot in np.flatnonzero(decrease_by_slot)
                for tree in tree_group.trees
            ]
        decreases = map_partitions(
            self.subtrees, subtree_falls, _IMPURITY_DECREASE_SCHEMA, block_rows=None
        )
        decreases = decreases.unionByName(
            create_local_df(
                decreases.sparkSession, top_level_decreases, _IMPURITY_DECREASE_SCHEMA
            )
        ).filter("fall > 0")
        share = F.sum("fall") / F.sum(F.sum("fall")).over(Window.partitionBy("tree"))
        shares = checkpoint(decreases.groupBy("tree", "slot").agg(share.alias("share")))

        num_trees = max(1, shares.select("tree").distinct().count())
        mean = F.sum("share") / num_trees
        mean_square = F.sum(F.pow("share", 2)) / num_trees
        stddev = sqrt(greatest(mean_square - mean * mean, lit(0.0)))
        return shares.groupBy("slot").agg(
            F.round(mean, 14).alias("importance"),
            F.round(stddev, 12).alias("importance_std"),
        )

    def save(self, folder: Workspace) -> None:
        folder.write("subtrees", self.subtrees)
        folder.write_json("canopy", self.canopy.to_dict())

    @classmethod
    def load(cls, folder: Workspace) -> ForestModel:
        return cls(
            ForestPartitioner.from_dict(folder.read_json("canopy")),
            folder.read("subtrees"),
        )


def cross_validate(
    vectors: DataFrame,
    layout: VectorLayout,
    candidates: Sequence[ForestSettings],
    folds: int,
    score_training: bool = True,
    seed: int = 0,
    max_bins: int = MAX_BINS,
) -> np.ndarray:
    """Return each candidate's mean validation accuracy, and optionally training accuracy, across the folds.

    Candidates share one forest per fold and bootstrap setting: each uses the first ``trees`` trees, pruned to its own
    limits. Trees are processed in batches and evaluated in the task that trains them, so only vote totals are stored.
    """
    rows, binning = _prepare_training_rows(
        vectors, layout, fold_of(folds), seed, max_bins
    )
    tree_groups = [
        tree_group
        for holdout_fold in range(folds)
        for tree_group in plan_tree_groups(candidates, holdout_fold)
    ]

    def compute_votes(partitioner: ForestPartitioner) -> DataFrame:
        evaluate_candidates = partial(
            try_on,
            canopy=partitioner,
            candidates=candidates,
            score_training=score_training,
            seed=seed,
        )
        # Large leaves are not split further, so their rows need not be co-located and are salted to avoid skew.
        salted_key = f"IF(cell < 0, xxhash64(cell, batch) | {-1 << 62}, cell) AS lane"
        routed = route_training_rows(rows, partitioner, score_training).selectExpr(
            "*", salted_key
        )
        vote_packets = map_groups(
            routed, ["lane"], partitioner.cell_count, evaluate_candidates, PACKET_SCHEMA
        )
        return checkpoint_and_release(
            pre_aggregate_packets(vote_packets, len(candidates))
        )

    batch_partitioners = ForestPartitioner.grow(
        rows, binning, tree_groups, seed
    ).waves()
    votes = sum_packets_by_row(
        union_all(map(compute_votes, batch_partitioners)), len(candidates)
    )
    prediction_exprs = [
        f"int(2 * sums[{index}] > {candidate.trees * VOTE_SCALE}) AS call_{index}"
        for index, candidate in enumerate(candidates)
    ]
    accuracies = [
        expr(f"sum(IF(call_{index} = label, copies, 0)) / sum(copies)")
        for index in range(len(prediction_exprs))
    ]
    predictions = votes.selectExpr(
        ROW_SERIAL, "cell AS left_out", *prediction_exprs
    ).join(rows.hint("merge"), ROW_SERIAL)
    predictions = predictions.withColumn("fitted", expr("fold != left_out"))
    fold_accuracies = sorted(
        predictions.groupBy("left_out", "fitted").agg(*accuracies).collect()
    )
    return (
        np.array([row[2:] for row in fold_accuracies])
        .reshape(folds, -1, len(candidates))
        .mean(axis=0)
        .T
    )
