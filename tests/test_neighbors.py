"""Tests for nearest-neighbour search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskward.kernels import nearest as kernel
from riskward.kernels.points import NO_SLOT, Points, to_list_array
from riskward.models import knn
from riskward.operators import neighbors
from riskward.operators.neighbors import NeighborIndex
from riskward.plans import training
from tests.support import to_sorted_pandas


def random_points(count: int, seed: int, extra_slot: bool = False) -> Points:
    """Generate points with many ties, unseen categories and extreme outliers. A third of them are identical."""
    rng = np.random.default_rng(seed)
    slots = np.where(
        rng.random((count, 3)) < 0.1,
        NO_SLOT,
        rng.integers(3, size=(count, 3)) + [0, 3, 6],
    )
    numbers = rng.integers(6, size=(count, 2)) * [0.1, 1] + [2020, 0]
    numbers[1::50] *= 100
    slots[::3], numbers[::3] = slots[0], numbers[0]
    if extra_slot:
        extra = rng.integers(9, size=(count, 1))
        slots = np.hstack(
            [
                slots,
                np.where((slots == extra).any(axis=1, keepdims=True), NO_SLOT, extra),
            ]
        )
    return Points(slots.astype(np.int32), numbers)


def brute_force_knn(queries: Points, donors: Points, k: int) -> np.ndarray:
    query_vecs, donor_vecs = (
        np.hstack([(p.slots[:, :, None] == range(9)).any(axis=1), p.numbers])
        for p in (queries, donors)
    )
    return (
        np.square(query_vecs[:, None] - donor_vecs)
        .sum(axis=2)
        .round(6)
        .argsort(axis=1, kind="stable")[:, :k]
    )


def points_to_df(spark, points: Points):
    vectors = {
        "slots": to_list_array(points.slots),
        "numbers": to_list_array(points.numbers),
    }
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(points)), "value": np.ones(len(points)), **vectors}
        )
    )


@pytest.mark.parametrize("pairs_without_tree", [0, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_search_within_cell_matches_brute_force(monkeypatch, pairs_without_tree, seed):
    monkeypatch.setattr(kernel, "PAIRS_WITHOUT_TREE", pairs_without_tree)
    monkeypatch.setattr(kernel, "LEAF_ROWS", 12)
    queries = random_points(300, seed, extra_slot=True)
    donors = random_points(900, seed // 2)
    assert (
        kernel.nearest(queries, donors, 5)[0] == brute_force_knn(queries, donors, 5)
    ).all()


def test_memory_per_additional_query_stays_close_to_output_size():
    rng = np.random.default_rng(0)

    def make_points(count: int) -> Points:
        return Points(
            rng.integers(4, size=(count, 2), dtype=np.int32) + [0, 4],
            rng.random((count, 10)),
        )

    def measure_peak_memory(queries: Points) -> int:
        tracemalloc.start()
        try:
            indices, _ = kernel.nearest(queries, donors, 6)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        sample = np.arange(0, len(queries), 500)
        assert (
            indices[sample] == kernel.nearest(queries.take(sample), donors, 6)[0]
        ).all()
        return peak_bytes

    donors = make_points(1_000)
    assert (
        measure_peak_memory(make_points(120_000))
        - measure_peak_memory(make_points(60_000))
    ) / 60_000 < 300


@pytest.mark.parametrize("cell_rows", [neighbors.CELL_ROWS, 300])
def test_cross_validation_searches_most_cases_once_and_matches_brute_force(
    spark, monkeypatch, cell_rows
):
    query_counts = []
    original_search = NeighborIndex.search

    def spy_search(index, queries, rows):
        query_counts.append(queries.count())
        return original_search(index, queries, rows)

    monkeypatch.setattr(NeighborIndex, "search", spy_search)
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    points = random_points(900, 3)
    hash_exprs = ("pmod(hash(id), 5) AS turn", "pmod(hash(id, 1), 2) AS label")
    vectors = points_to_df(spark, points).selectExpr(
        "id AS case_id", *hash_exprs, "slots", "numbers"
    )
    cases = to_sorted_pandas(vectors, "case_id")
    expected = np.zeros((3, 2))
    for fold in range(5):
        is_train = (cases.turn != fold).to_numpy()
        labels = cases.label.to_numpy()[is_train][
            brute_force_knn(points, points.take(np.flatnonzero(is_train)), 6)
        ]
        for accuracies, k in zip(expected, (4, 5, 6)):
            correct = (2 * labels[:, :k].sum(axis=1) > k) == cases.label
            accuracies += [correct[~is_train].mean() / 5, correct[is_train].mean() / 5]
    assert knn.cross_validate(vectors, (4, 5, 6), 5) == pytest.approx(
        expected, abs=1e-12
    )
    assert 900 < sum(query_counts) < 1.5 * 900


def test_memory_per_additional_neighbor_stays_close_to_output_size():
    rng = np.random.default_rng(0)
    queries, donors = (
        Points.numeric(rng.random((count, 10))) for count in (30_000, 1_000)
    )

    def measure_peak_memory(k: int) -> int:
        tracemalloc.start()
        try:
            kernel.nearest(queries, donors, k)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert (measure_peak_memory(15) - measure_peak_memory(5)) / (10 * 30_000) < 40
