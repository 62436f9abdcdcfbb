"""K-nearest neighbours classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from riskward.models.classifier import with_scores
from riskward.operators.joins import union_all
from riskward.operators.neighbors import NEIGHBORS, NeighborIndex, mean_neighbor_value
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.operators.sampling import fold_of
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import checkpoint, checkpoint_and_release
from riskward.runtime.small import with_join_hint
from riskward.schema import CASE_ID
from riskward.sources.workspace import Workspace


def _as_donors(vectors: DataFrame, value: Column) -> DataFrame:
    return vectors.select(
        col(CASE_ID).alias("id"), value.alias("value"), *VECTOR_COLUMNS
    )


@dataclass(frozen=True)
class KnnModel:
    """Predicts the probability of death as the mean label of the ``k`` nearest training cases (``voters``).

    A training case counts as its own neighbour, and distance ties are broken by the lower ``case_id``. For a ``recall``
    below 1, see ``NeighborIndex.approximate``.
    """

    voters: DataFrame
    k: int = NEIGHBORS
    recall: float = 1.0

    @cached_property
    def _index(self) -> NeighborIndex:
        index = NeighborIndex.build(_as_donors(self.voters, col("label")), self.k)
        return index.approximate(self.recall) if self.recall < 1 else index

    def neighbors(self, vectors: DataFrame) -> DataFrame:
        """Replace each row's vector with its ``neighbors``, whose ``value`` field holds their label."""
        return self._index.search(vectors)

    def score(self, vectors: DataFrame) -> DataFrame:
        return with_scores(self.neighbors(vectors), mean_neighbor_value()).drop(
            "neighbors"
        )

    def save(self, folder: Workspace) -> None:
        folder.write("voters", self.voters.select(CASE_ID, "label", *VECTOR_COLUMNS))
        folder.write_json("knn", {"k": self.k, "recall": self.recall})

    @classmethod
    def load(cls, folder: Workspace) -> KnnModel:
        return cls(folder.read("voters"), **folder.read_json("knn"))


def _rank_neighbours(
    cases: DataFrame, fold_sizes: Mapping[int, int], k: int
) -> DataFrame:
    """Find enough neighbours per case to retain the nearest ``k`` when any one fold is held out.

    The ``ranked`` column lists them by distance, encoded as ``2 * fold + label``. The nearest ``2 * k`` are enough
    unless one fold holds most of them. Only those few cases fall back to a per-fold search.
    """
    keys = [CASE_ID, "label", "fold"]
    encoded_label = expr("2 * fold + label")
    num_cases = sum(fold_sizes.values())
    neighbors = NeighborIndex.build(
        _as_donors(cases, encoded_label), 2 * k, num_cases
    ).search(cases, num_cases)
    neighbors = neighbors.selectExpr(
        *keys, "CAST(sort_array(neighbors).value AS array<int>) AS ranked"
    )
    neighbors = checkpoint_and_release(neighbors)
    has_k_neighbors = expr(
        " AND ".join(
            f"size(filter(ranked, value -> value div 2 != {fold})) >= {k}"
            for fold in fold_sizes
        )
    )
    fallback_cases = checkpoint(
        cases.join(
            with_join_hint(neighbors.filter(~has_k_neighbors).select(*keys)),
            keys,
            "left_semi",
        )
    )
    if not (num_fallback_cases := fallback_cases.count()):
        return neighbors

    def search_fold(fold: int) -> DataFrame:
        donors = _as_donors(cases.filter(col("fold") == fold), encoded_label)
        return NeighborIndex.build(donors, k, fold_sizes[fold]).search(
            fallback_cases, num_fallback_cases
        )

    fold_neighbors = union_all(
        run_in_parallel(
            cases.sparkSession, *(partial(search_fold, fold) for fold in fold_sizes)
        )
    )
    ranked = expr(
        "CAST(sort_array(flatten(collect_list(neighbors))).value AS array<int>) AS ranked"
    )
    return neighbors.filter(has_k_neighbors).unionByName(
        fold_neighbors.groupBy(*keys).agg(ranked)
    )


def cross_validate(vectors: DataFrame, grid: Sequence[int], folds: int) -> np.ndarray:
    """Return the mean validation and training accuracy for each ``k``, with folds derived from the ``turn`` column.

    One ranked neighbour list per case covers every combination of ``k`` and held-out fold, so evaluating
    the whole grid costs little more than a single search.
    """
    cases = vectors.select(
        CASE_ID, "label", fold_of(folds).alias("fold"), *VECTOR_COLUMNS
    )
    fold_sizes = dict(cases.groupBy("fold").count().collect())
    ranked = _rank_neighbours(cases, fold_sizes, max(grid))
    eval_rows = ranked.withColumn("left_out", explode(lit(sorted(fold_sizes))))
    eval_rows = eval_rows.withColumn(
        "votes", expr("filter(ranked, value -> value div 2 != left_out)")
    )

    def accuracy(k: int) -> Column:
        death_count_sql = " + ".join(
            f"coalesce(get(votes, {i}) % 2, 0)" for i in range(k)
        )
        return expr(
            f"avg(int(int(2 * ({death_count_sql}) > least({k}, size(votes))) = label))"
        )

    accuracies = (
        eval_rows.groupBy("left_out", expr("fold != left_out"))
        .agg(*map(accuracy, grid))
        .collect()
    )
    return (
        np.array([row[2:] for row in sorted(accuracies)])
        .reshape(len(fold_sizes), 2, len(grid))
        .mean(axis=0)
        .T
    )
