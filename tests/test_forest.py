"""Check decision trees against exhaustive search, and random forest accuracy on held-out cases."""

import io
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskward.kernels.bagging import bootstrap_weights
from riskward.kernels.bitsets import PackedRows
from riskward.kernels.growth import Growth
from riskward.kernels.points import VectorLayout, hash_keys
from riskward.kernels.trees import LEAF, Features, Trees
from riskward.models import forest, groves
from riskward.plans import training
from tests.support import to_sorted_pandas, roc_area, measure_shuffle_bytes


def random_rows(
    bins: list[int], num_classes: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    codes = np.array([rng.integers(num_bins, size=400) for num_bins in bins], np.uint8)
    return (
        Features.ordered(bins),
        codes,
        (codes[0] // 4 + rng.integers(2, size=400)) % num_classes,
    )


def grow(
    features, codes, labels, trees: int = 3, max_depth: int = 60, min_rows: int = 2
):
    builder = Growth(features, labels.max() + 1, range(trees), max_depth, min_rows)
    return builder.finish(codes, labels, np.ones((trees, len(labels))))


def impurity(labels: np.ndarray) -> float:
    return len(labels) - np.square(np.bincount(labels)).sum() / len(labels)


@pytest.mark.parametrize("classes", [2, 3])
def test_root_split_maximizes_impurity_decrease(classes):
    features, codes, labels = random_rows([12], classes)
    gains = [
        impurity(labels)
        - impurity(labels[codes[0] <= c])
        - impurity(labels[codes[0] > c])
        for c in range(11)
    ]
    stump = grow(features, codes, labels, trees=1, max_depth=1)
    assert stump.cut[0] == np.argmax(gains) and stump.impurity_falls()[
        2
    ] == pytest.approx([max(gains)])


def test_fully_grown_trees_predict_label_mean_per_feature_vector():
    features, codes, labels = random_rows([12, 2, 3, *[1] * 12], 2)
    trees = grow(features, codes, labels)
    _, group_ids = np.unique(codes, axis=1, return_inverse=True)
    expected = (np.bincount(group_ids, labels) / np.bincount(group_ids))[group_ids]
    assert (trees.shares()[trees.leaves(features, codes), 1] == expected).all()
    assert trees.sizes[trees.left == LEAF].sum() == 3 * len(labels)


@pytest.mark.parametrize("max_depth, min_rows", [(0, 2), (3, 2), (60, 25), (5, 40)])
def test_pruned_tree_matches_tree_grown_with_same_limits(max_depth, min_rows):
    features, codes, labels = random_rows([12, 2, 3, 7, 5], 2)
    full = grow(features, codes, labels)
    limited = grow(features, codes, labels, 3, max_depth, min_rows)
    pruned_probs = full.shares()[full.stops(max_depth, min_rows)][
        full.leaves(features, codes)
    ]
    assert (pruned_probs == limited.shares()[limited.leaves(features, codes)]).all()


def one_hot_rows(num_rows: int) -> tuple[Features, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    binning = forest.Binning(VectorLayout((12, 20), 1), [np.arange(9) + 0.5])
    codes = np.array(
        [rng.integers(*bounds, num_rows) for bounds in ((0, 12), (12, 32), (0, 10))],
        np.uint8,
    )
    return (
        binning.features,
        codes,
        (codes[0] % 3 + codes[2] + rng.integers(4, size=num_rows) > 8).astype(int),
    )


def test_tree_growth_counts_rows_in_batches(monkeypatch):
    sample_sizes, original_count = [], Growth._count

    def count_spy(builder, rows, sample):
        sample_sizes.append(len(sample.labels))
        return original_count(builder, rows, sample)

    monkeypatch.setattr(Growth, "_count", count_spy)
    trees = grow(*one_hot_rows(40_000))
    assert sum(sample_sizes) < trees.sizes[trees.left != LEAF].sum() / 4


@pytest.mark.parametrize("max_planes", [0, 7, 1_024])
@pytest.mark.parametrize("count", [64, 1_001])
def test_weighted_blocks_produce_same_tree_as_repeated_rows(
    max_planes, count, monkeypatch
):
    (features, codes, labels), weights = one_hot_rows(count), np.arange(count) ** 2 % 7
    weights[5] = 3_000
    expected = grow(
        features, codes.repeat(weights, axis=1), labels.repeat(weights), trees=1
    )
    leaf_counts = np.zeros_like(expected.counts)
    np.add.at(leaf_counts, (expected.leaves(features, codes)[0], labels), weights)
    assert np.array_equal(
        leaf_counts, expected.counts * (expected.left == LEAF)[:, None]
    )

    monkeypatch.setattr("riskward.kernels.trees.MAX_PLANES", max_planes)
    features, block_slices = one_hot_rows(count)[0], [
        slice(1),
        slice(1, 40),
        slice(40, None),
    ]
    full_builder, block_builder = (Growth(features, 2, [0], 60, 2) for _ in range(2))
    blocks = [
        (PackedRows.of(features, codes[:, rows]), labels[rows], weights[None, rows])
        for rows in block_slices
    ]
    while not block_builder.is_finished:
        block_builder.split(sum(block_builder.histogram(*block) for block in blocks))
    assert_same_trees(block_builder.trees(), expected)
    assert_same_trees(full_builder.finish(codes, labels, weights[None]), expected)


@pytest.mark.parametrize("copies", [0, 1, 7, 10**6])
def test_bootstrap_weights_are_poisson(copies):
    sample = partial(
        bootstrap_weights, hash_keys(np.arange(50_000)), np.full(50_000, copies)
    )
    assert [
        sample(0).mean(),
        sample(0).var(),
        (sample(0) - sample(1)).var() / 2,
    ] == pytest.approx([copies] * 3, rel=0.03)


def test_bins_are_exact_quantiles_of_all_rows(spark):
    vectors_df = spark.range(1_000).selectExpr(
        "array(double(id), double(id % 3)) AS numbers"
    )
    expected = [(0, 249, 250), (0, 499, 500), (0, 749, 750), (1, 0, 1), (1, 1, 2)]
    assert (
        sorted(forest.compute_bin_bounds(vectors_df, max_bins=4).collect()) == expected
    )


def test_grid_and_random_search_accuracy_is_near_logistic_baseline(spark, sample_dir):
    baseline_accuracy = to_sorted_pandas(
        training.logistic_grid_search(spark, sample_dir), "c"
    ).validation_accuracy.max()
    grid_scores = to_sorted_pandas(
        training.forest_grid_search(spark, sample_dir), "max_depth", "trees"
    )
    random_scores = to_sorted_pandas(
        training.forest_random_search(spark, sample_dir), "candidate"
    )
    assert (
        len(grid_scores) == 9
        and (grid_scores.train_accuracy > grid_scores.validation_accuracy).all()
    )
    assert (
        len(
            random_scores.drop_duplicates(
                ["trees", "bootstrap", "min_samples_split", "max_depth"]
            )
        )
        == 10
    )
    for scores in (grid_scores, random_scores):
        assert scores.validation_accuracy.min() > baseline_accuracy - 0.04
        assert scores.index[scores.is_best].tolist() == [
            scores.validation_accuracy.idxmax()
        ]


@pytest.fixture
def bytes_per_case_and_tree(spark, monkeypatch):
    """Return a function measuring the shuffle bytes per case that each extra tree adds to a training run.

    It calls ``run(vectors_df, layout, num_trees)``. ``CELL_ROWS`` is lowered so that the top levels of every tree
    use distributed training.
    """
    monkeypatch.setattr(groves, "CELL_ROWS", 20_000)
    numbers_expr = (
        "transform(sequence(1, 4), n -> double(pmod(xxhash64(id, n), 30))) AS numbers"
    )
    vectors_df = spark.range(30_000).selectExpr(
        "id AS case_id", "id AS turn", "array(int(id % 5)) AS slots", numbers_expr
    )
    vectors_df = vectors_df.withColumn(
        "label", expr("int(numbers[0] + numbers[1] + pmod(xxhash64(case_id), 5) > 35)")
    )

    def measure(run) -> float:
        two_tree_bytes, six_tree_bytes = (
            measure_shuffle_bytes(
                spark, partial(run, vectors_df, VectorLayout((5,), 4), trees)
            )
            for trees in (2, 6)
        )
        return (six_tree_bytes - two_tree_bytes) / (4 * 30_000)

    return measure


def assert_same_trees(actual: Trees, expected: Trees) -> None:
    for name in ("roots", "feature", "cut", "left", "counts"):
        assert np.array_equal(getattr(actual, name), getattr(expected, name))


@pytest.mark.parametrize("max_depth", [0, 60])
def test_tree_serialization_round_trips_and_is_compact(max_depth):
    trees = grow(*random_rows([12, 2, 3, 7, 5], 2), trees=50, max_depth=max_depth)
    assert_same_trees(Trees.from_bytes(trees.to_bytes()), trees)
    assert len(trees.to_bytes()) < 400 + 4 * len(trees.left)


def test_loads_trees_saved_in_legacy_unpacked_format():
    trees = grow(*random_rows([12, 2, 3, 7, 5], 2))
    stream = io.BytesIO()
    for array in (
        trees.roots,
        np.array([trees.feature, trees.cut, trees.left], np.int32),
        trees.counts.astype("u2"),
    ):
        np.save(stream, array)
    assert_same_trees(Trees.from_bytes(stream.getvalue()), trees)


def test_training_rows_are_range_partitioned_by_bin_codes(spark):
    numbers_expr = (
        "transform(sequence(1, 4), n -> double(pmod(xxhash64(id, n), 30))) AS numbers"
    )
    vectors_df = spark.range(0, 4_000, 1, 4).selectExpr(
        "array(int(id % 5)) AS slots", numbers_expr
    )
    binning = forest.Binning(VectorLayout((5,), 4), [np.arange(29) + 0.5] * 4)
    codes = to_sorted_pandas(
        forest._bin_vectors(vectors_df, binning, 4_000), forest.ROW_SERIAL
    ).codes.tolist()
    assert len(codes) == 4_000 and codes == sorted(codes)
