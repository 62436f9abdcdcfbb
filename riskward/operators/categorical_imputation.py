"""Categorical imputation that predicts each column from the others with a shallow random forest.

Training runs on the distinct value combinations, weighted by case count, which stay on the executors. For each level
of a forest, tasks count the non-empty cells, the counts are aggregated by tree, and only the chosen splits and leaf
votes are collected to the driver. The algorithm is the same at every data size, and categories are never merged.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from riskward.kernels.category_forest import CategoryForest, merge_cells
from riskward.kernels.points import to_list_array, to_matrix, with_columns
from riskward.operators.categories import CategoryDictionary
from riskward.operators.joins import lookup_join
from riskward.operators.preparation import holdout_part, training_part
from riskward.runtime.blocks import to_block_rdd, aggregate_by_tree, map_with_gc_freeze
from riskward.runtime.scratch import checkpoint
from riskward.runtime.tasks import map_blocks, map_partitions
from riskward.schema import CASE_ID, SPLIT
from riskward.sources.workspace import Workspace

NUM_TREES = 100
MAX_DEPTH = 5
MAX_ROUNDS = 10


@dataclass(frozen=True)
class CategoryImputer:
    """A fitted imputer: the training category dictionary and each column's final forest, in imputation order."""

    dictionary: CategoryDictionary
    forests: Sequence[CategoryForest]
    max_rounds: int = MAX_ROUNDS

    @classmethod
    def fit_transform(
        cls,
        cases: DataFrame,
        columns: Sequence[str],
        max_rounds: int = MAX_ROUNDS,
        seed: int = 0,
    ) -> tuple[CategoryImputer, DataFrame]:
        """Fit on the training cases while imputing their string ``columns``; other cases go through ``transform``.

        Nulls are initialised to the mode. Each round predicts them again, column by column in ascending order of null
        count, until a round changes nothing. All-null columns stay null.
        """
        train_df = training_part(cases)
        dictionary = CategoryDictionary.fit(train_df, columns).without_empty_columns()
        encoded_df = _with_codes(train_df, dictionary)
        column_categories = list(dictionary.columns.values())
        distinct_df = checkpoint(
            encoded_df.groupBy("codes").agg(count("*").alias("copies"))
        )
        null_count_exprs = (
            f"sum(IF(codes[{i}] < 0, copies, 0))" for i in range(len(column_categories))
        )
        num_distinct, *null_counts = distinct_df.selectExpr(
            "count(*)", *null_count_exprs
        ).first()
        order = sorted(
            (i for i in range(len(column_categories)) if null_counts[i]),
            key=null_counts.__getitem__,
        )
        if len(column_categories) < 2 or not order:
            return cls(dictionary, []), dictionary.fill_gaps(cases)

        cardinalities = np.array([categories.size for categories in column_categories])
        initial_forests = [
            CategoryForest.seedlings(target, cardinalities, NUM_TREES, seed)
            for target in order
        ]
        forests, results = _run_imputation_rounds(
            distinct_df, num_distinct, initial_forests, max_rounds
        )
        initial = ", ".join(
            f"IF(codes[{i}] < 0, {~c.mode_code}, codes[{i}])"
            for i, c in enumerate(column_categories)
        )
        results = results.selectExpr(f"array({initial}) AS start", "codes")
        imputer = cls(dictionary, forests, max_rounds)
        filled = imputer._decoded(
            lookup_join(
                encoded_df.withColumnRenamed("codes", "start"),
                results,
                ["start"],
                CASE_ID,
            )
        )
        filled = filled.select(*cases.columns)
        return imputer, (
            filled.unionByName(imputer.transform(holdout_part(cases)))
            if SPLIT in cases.columns
            else filled
        )

    def transform(self, cases: DataFrame) -> DataFrame:
        """Impute each case independently, without a shuffle, applying the forests in order until its values converge.

        Unseen values are preserved. A column that had no nulls in training has no forest and falls back to its mode.
        """
        if not self.forests:
            return self.dictionary.fill_gaps(cases)
        forests = cases.sparkSession.sparkContext.broadcast(self.forests)
        max_rounds = self.max_rounds

        def apply_forests(block: pa.Table) -> pa.Table:
            codes = to_matrix(block["codes"]).T.copy()
            active = np.arange(block.num_rows)
            for _ in range(max_rounds):
                before = after = codes.take(active, axis=1)
                for forest in forests.value:
                    after = forest.refill(after)
                codes[:, active], active = after, active[(after != before).any(axis=0)]
            return with_columns(block, codes=to_list_array(codes.T))

        encoded_df = _with_codes(cases, self.dictionary)
        return self._decoded(
            map_blocks(encoded_df, apply_forests, encoded_df.schema)
        ).select(*cases.columns)

    def _decoded(self, encoded_df: DataFrame) -> DataFrame:
        imputed_codes = {
            name: expr(f"~codes[{i}]") for i, name in enumerate(self.dictionary.columns)
        }
        return self.dictionary.fill_from_codes(encoded_df, imputed_codes)

    def save(self, workspace: Workspace) -> None:
        self.dictionary.save(workspace)
        for i, forest in enumerate(self.forests):
            np.savez_compressed(buffer := io.BytesIO(), **vars(forest))
            workspace.write_bytes(f"forest-{i}.npz", buffer.getvalue())
        workspace.write_json(
            "chain", {"forests": len(self.forests), "max_rounds": self.max_rounds}
        )

    @classmethod
    def load(cls, workspace: Workspace) -> CategoryImputer:
        metadata = workspace.read_json("chain")
        archives = (
            np.load(io.BytesIO(workspace.read_bytes(f"forest-{i}.npz")))
            for i in range(metadata["forests"])
        )
        forests = [
            CategoryForest(**{name: array[()] for name, array in arrays.items()})
            for arrays in archives
        ]
        return cls(CategoryDictionary.load(workspace), forests, metadata["max_rounds"])


def _with_codes(cases: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Add ``codes``, encoding nulls as ``~mode_code`` and unseen values as one past the last known code."""
    codes = (
        f"IF(`{n}` IS NULL, {~c.mode_code}, nvl(`{n}_code`, {c.size}))"
        for n, c in dictionary.columns.items()
    )
    encoded_df = dictionary.encode(cases).withColumn(
        "codes", F.array(*map(expr, codes)).cast("array<int>")
    )
    return encoded_df.select(*cases.columns, "codes")


class _Block(NamedTuple):
    """A block of value combinations, with their case counts and the last step that changed an imputed value."""

    codes: np.ndarray
    copies: np.ndarray
    last_change: int = 0

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        return cls(to_matrix(rows["codes"]).T.copy(), rows["copies"].to_numpy())


def _block_sort_columns(cardinalities: np.ndarray) -> list[Column]:
    """Return sort keys that reduce shuffle size by clustering on the highest-cardinality column, which has most cells.

    That column's nulls are spread across all blocks to balance the imputation work.
    """
    code = f"codes[{cardinalities.argmax()}]"
    return [
        expr(f"xxhash64(IF({code} < 0, xxhash64(codes), {code}))"),
        xxhash64("codes"),
    ]


def _run_imputation_rounds(
    distinct_df: DataFrame,
    num_distinct: int,
    initial_forests: Sequence[CategoryForest],
    max_rounds: int,
) -> tuple[list[CategoryForest], DataFrame]:
    """Return each column's final forest and the final ``codes`` of the combinations that have missing values."""
    blocks = previous = to_block_rdd(
        distinct_df,
        _Block.of,
        num_distinct,
        _block_sort_columns(initial_forests[0].sizes),
    )
    forests = {}
    last_visits = {}
    visit = 0
    last_change = 0
    for initial_forest in list(initial_forests) * max_rounds:
        # Training is deterministic, so imputation has converged if nothing changed since this column's last visit.
        # Scan the blocks only if no such change is known yet.
        since = last_visits.get(initial_forest.target, -1)
        if (
            last_change <= since
            and (
                last_change := map_with_gc_freeze(
                    blocks, attrgetter("last_change")
                ).max()
            )
            <= since
        ):
            break
        forest = forests[initial_forest.target] = _grow(blocks, initial_forest)
        visit = last_visits[initial_forest.target] = visit + 1
        if previous is not blocks:
            previous.unpersist()
        # Missing values are predicted lazily, by the next action that reads the blocks.
        previous = blocks
        blocks = blocks.map(partial(_impute_block, forest, visit)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if visit % len(initial_forests) == 0:
            blocks.checkpoint()

    def unpack_codes(packed: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(packed["codes"].to_pylist()), np.int32).reshape(
            -1, len(initial_forests[0].sizes)
        )
        return pa.table({"codes": to_list_array(codes[(codes < 0).any(axis=1)])})

    packed_df = distinct_df.sparkSession.createDataFrame(
        blocks.map(lambda b: (b.codes.T.tobytes(),)), "codes binary"
    )
    results = checkpoint(
        map_partitions(
            packed_df, partial(map, unpack_codes), "codes array<int>", block_rows=None
        )
    )
    previous.unpersist()
    blocks.unpersist()
    return list(forests.values()), results


def _grow(blocks: RDD, forest: CategoryForest) -> CategoryForest:
    for level in range(1, MAX_DEPTH + 1):
        count_cells = partial(_count, forest)
        choose_splits = partial(forest.decide, is_last=level == MAX_DEPTH)
        forest = forest.deepened(
            aggregate_by_tree(
                blocks, NUM_TREES, count_cells, merge_cells, choose_splits
            )
        )
    return forest


def _count(forest: CategoryForest, block: _Block):
    return forest.count(block.codes, block.copies)


def _impute_block(forest: CategoryForest, visit: int, block: _Block) -> _Block:
    codes = forest.refill(block.codes)
    return (
        block
        if np.array_equal(codes, block.codes)
        else _Block(codes, block.copies, visit)
    )
