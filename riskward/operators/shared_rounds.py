"""Chained imputation rounds that shard the neighbour searches of one bounded-size group of rows across tasks.

Each shard caches a replica of the group's values and imputes the missing values in its own slice. After each feature,
the shards exchange the imputed values that changed. This costs one small shuffle per feature, whereas a neighbour join
costs several large ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskward.kernels.chaining import ImputationChain
from riskward.kernels.points import Points, to_list_array, to_matrix, with_columns
from riskward.runtime.scratch import IterativeCheckpointer
from riskward.runtime.tasks import map_blocks, map_partitions, freeze_worker_gc
from riskward.schema import CASE_ID

# Checkpoint the values and rebuild the shards after this many feature imputation steps. This truncates the lineage
# without checkpointing the replicas.
VISITS_PER_DEAL = 40

# Features with at most this many missing values are imputed redundantly on every shard, which is faster than a shuffle.
UNSHARED_GAPS = 2_000


class ShardedRoundRunner:
    """Runs chained imputation rounds across ``lanes`` shards.

    ``state`` holds each row's duplicate index (``copy``), training flag (``trains``), ``observed`` features and
    current ``values``.
    """

    def __init__(
        self,
        state: DataFrame,
        order: Sequence[int],
        missing_counts: Sequence[int],
        k: int,
        lanes: int,
    ):
        self.order = order
        self.gaps = missing_counts
        self.k = k
        self.lanes = lanes
        self._stored = state
        self._versions = IterativeCheckpointer()
        self._held = None
        self._visits = 0

    def state(self) -> DataFrame:
        if self._held is not None:
            serialized = self._held.values().map(
                lambda shard: (pickle.dumps(shard.filled()),)
            )
            serialized = self._stored.sparkSession.createDataFrame(
                serialized, "block binary"
            )
            self._stored = self._versions.store(
                map_partitions(
                    serialized,
                    _deserialize_blocks,
                    self._stored.schema,
                    block_rows=None,
                )
            )
            self._held.unpersist()
            self._held, self._visits = None, 0
        return self._stored

    def run_round(self) -> float:
        """Impute every feature once and return the maximum change in any training row."""
        shards = (
            self._deal(self.state())
            if self._held is None or self._visits >= VISITS_PER_DEAL
            else self._held
        )
        to_unpersist = [shards]
        for feature in self.order:
            if self.gaps[feature] <= UNSHARED_GAPS:
                shards = shards.mapValues(partial(_Shard.visit_alone, feature=feature))
                continue
            to_unpersist.append(
                shards.mapValues(partial(_Shard.predict, feature=feature)).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            )
            updates = self._to_all(
                to_unpersist[-1].values().map(lambda shard: shard.changes)
            )
            # Both RDDs share a partitioner, so the union co-locates each shard with its updates.
            shards = (
                to_unpersist[-1]
                .union(updates)
                .mapPartitions(
                    partial(_apply_shard_updates, feature), preservesPartitioning=True
                )
            )
        self._held = shards.mapValues(_Shard.end_round).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._visits += len(self.order)
        max_delta = self._held.values().map(lambda shard: shard.peak).max()
        for rdd in to_unpersist:
            rdd.unpersist()
        return max_delta

    def _to_all(self, items: RDD) -> RDD:
        shard_ids = range(self.lanes)
        return items.flatMap(
            lambda item: ((shard_id, item) for shard_id in shard_ids)
        ).partitionBy(self.lanes, int)

    def _deal(self, state: DataFrame) -> RDD:
        serialized = map_blocks(
            state,
            lambda block: pa.table({"block": [pickle.dumps(block)]}),
            "block binary",
        )
        blocks = self._to_all(serialized.rdd.map(lambda row: row.block))
        return blocks.mapPartitionsWithIndex(
            partial(_init_shard, self.k, self.lanes), preservesPartitioning=True
        )


class _Shard:
    """A slice of rows, split along the feature with the largest IQR and balanced by missing-value count."""

    def __init__(self, rows: pa.Table, k: int, number: int, lanes: int):
        # Shards address rows by index, so all must use the same sort order regardless of block arrival order.
        rows = with_columns(
            rows, fingerprint=Points.numeric(to_matrix(rows["observed"])).fingerprints()
        )
        rows = rows.combine_chunks().sort_by(
            [(key, "ascending") for key in (CASE_ID, "trains", "fingerprint", "copy")]
        )
        values = to_matrix(rows["values"]).copy()
        missing_mask = np.isnan(to_matrix(rows["observed"]))
        sorted_indices = values[
            :, np.subtract(*np.quantile(values, [0.75, 0.25], axis=0)).argmax()
        ].argsort(kind="stable")
        cumulative_missing = missing_mask.sum(axis=1)[sorted_indices].cumsum()
        owned_indices = np.sort(
            sorted_indices[
                cumulative_missing * lanes // (cumulative_missing[-1] + 1) == number
            ]
        )
        self.chain = ImputationChain(values, missing_mask, rows["trains"].to_numpy(), k)
        self.own = owned_indices
        self.rows = rows.drop_columns("values").take(owned_indices)
        self.before = values[owned_indices]
        self.changes = None
        self.peak = 0.0

    def predict(self, feature: int) -> _Shard:
        freeze_worker_gc()
        self.changes = self.chain.predict(feature, self.own)
        return self

    def visit_alone(self, feature: int) -> _Shard:
        self.chain.accept(
            feature, *self.chain.predict(feature, np.arange(len(self.chain.values)))
        )
        return self

    def end_round(self) -> _Shard:
        current_values = self.chain.values[self.own]
        deltas = np.abs(current_values - self.before).sum(axis=1)[
            self.chain.trains[self.own]
        ]
        self.before, self.peak = current_values, float(deltas.max(initial=0.0))
        return self

    def filled(self) -> pa.Table:
        return with_columns(
            self.rows, values=to_list_array(self.chain.values[self.own])
        )


def _init_shard(
    k: int, lanes: int, number: int, arriving: Iterator[tuple[int, bytes]]
) -> Iterator[tuple[int, _Shard]]:
    yield number, _Shard(
        pa.concat_tables(pickle.loads(block) for _, block in arriving), k, number, lanes
    )


def _apply_shard_updates(
    feature: int, arriving: Iterator[tuple]
) -> Iterator[tuple[int, _Shard]]:
    (shard_id, shard), *update_records = arriving
    for _, updates in update_records:
        shard.chain.accept(feature, *updates)
    yield shard_id, shard


def _deserialize_blocks(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
    return (
        pickle.loads(block) for batch in batches for block in batch["block"].to_pylist()
    )
