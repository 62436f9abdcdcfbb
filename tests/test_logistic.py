"""Tests for logistic regression models against a dense reference solver."""

import numpy as np
import pandas as pd
import pytest

from riskward.kernels import newton
from riskward.kernels.points import VectorLayout, Points
from riskward.models import logistic
from riskward.plans import training, triage
from tests.support import (
    dense_matrix,
    to_sorted_pandas,
    logistic_probs,
    logistic_weights,
    roc_area,
    run_sql,
)


def encode_features(
    cases: pd.DataFrame, is_train: np.ndarray, numeric_cols: list[str]
) -> np.ndarray:
    indicators = [
        cases[name] == value
        for name in ("age", "sex")
        for value in cases[name][is_train].unique()
    ]
    numeric = cases[numeric_cols].astype(float)
    numeric = numeric.fillna(numeric[is_train].mean())
    scaled = (numeric - numeric[is_train].mean()) / numeric[is_train].std(
        ddof=0
    ).replace(0, 1)
    return np.column_stack([*indicators, scaled])


def derived_cohort(data_dir) -> pd.DataFrame:
    cleaned = run_sql("clean_case_cohort", data_dir).select(
        ["case_id", "age", "sex", "latitude", "longitude"]
    )
    return cleaned.to_pandas().merge(
        run_sql("derive_case_features", data_dir).to_pandas(), on="case_id", sort=True
    )


def test_fit_matches_hand_checked_weights():
    points = Points.numeric(np.arange(1.0, 7.0)[:, None])
    weights = newton.fit_single_model(
        points, np.array([0, 0, 1, 0, 1, 1]), VectorLayout((), 1), 4
    )
    assert weights == pytest.approx([1.028792, -3.600773], abs=1e-6)


def test_fit_converges_on_separable_classes_with_outlier():
    features = np.array([[-1.0], [-0.5], [0.5], [1e4]])
    labels = np.array([0, 0, 1, 1])
    weights = newton.fit_single_model(
        Points.numeric(features), labels, VectorLayout((), 1), 4
    )
    assert weights == pytest.approx(logistic_weights(features, labels), abs=1e-5)


@pytest.mark.parametrize(
    "curvature_cells", [logistic.CURVATURE_CELLS, 0], ids=["newton", "wide"]
)
def test_weights_match_dense_solver_and_are_ranked(
    spark, tiny_dir, monkeypatch, curvature_cells
):
    monkeypatch.setattr(logistic, "CURVATURE_CELLS", curvature_cells)
    cases, vectors = dense_matrix(tiny_dir)
    expected = np.roll(
        logistic_weights(
            vectors[cases.split == "train"], cases.label[cases.split == "train"]
        ),
        1,
    )
    actual = to_sorted_pandas(training.logistic_fit_weights(spark, tiny_dir), "slot")
    assert (
        actual.weight.tolist() == pytest.approx(expected, abs=5e-3)
        and actual.name[0] == "intercept"
    )
    assert (
        actual.sort_values("position").weight.abs().is_monotonic_decreasing
        and actual.in_top.sum() == 40
    )


def test_grid_search_matches_separate_fits(spark, either_dir, tmp_path):
    cases, vectors = dense_matrix(either_dir)
    vectors, cases = vectors[cases.split == "train"], cases[cases.split == "train"]
    folds = cases.groupby("label").cumcount().to_numpy() % 7
    labels = cases.label.to_numpy()
    actual = to_sorted_pandas(
        training.logistic_grid_search(spark, either_dir, tmp_path), "c"
    )
    for row in actual.itertuples():
        fits = (
            logistic_weights(vectors[folds != fold], labels[folds != fold], row.c)
            for fold in range(7)
        )
        correct = [
            (logistic_probs(vectors, weights) > 0.5) == labels for weights in fits
        ]
        means = np.mean(
            [
                (hits[folds == f].mean(), hits[folds != f].mean())
                for f, hits in enumerate(correct)
            ],
            axis=0,
        )
        assert [row.validation_accuracy, row.train_accuracy] == pytest.approx(
            means, abs=1e-9
        )
    assert actual.index[actual.is_best].tolist() == [
        actual.validation_accuracy.idxmax()
    ]
    assert (tmp_path / "logistic" / "logistic.json").exists()


def test_leak_check_matches_dense_fits(spark, either_dir):
    cases = derived_cohort(either_dir)
    screen = run_sql("sparse_column_screen", either_dir).to_pandas()
    feature_cols = screen.query(
        "kept and kind == 'numeric' and column_name != 'deceased_binary'"
    ).column_name
    is_train = (cases.groupby("deceased_binary").cumcount() % 5 > 0).to_numpy()
    actual = {
        variant: metrics
        for variant, *metrics in triage.outcome_date_leak_check(
            spark, either_dir
        ).collect()
    }
    for variant, numeric_cols in {
        "all": feature_cols,
        "at_triage": feature_cols[~feature_cols.str.contains("death")],
    }.items():
        vectors = encode_features(cases, is_train, list(numeric_cols))
        probs = logistic_probs(
            vectors,
            logistic_weights(vectors[is_train], cases.deceased_binary[is_train]),
        )
        auc = roc_area(
            pd.DataFrame({"label": cases.deceased_binary, "prob": probs})[~is_train]
        )
        assert actual[variant] == pytest.approx(
            [2 + len(numeric_cols), (~is_train).sum(), auc], abs=1e-5
        )


def test_holdout_triage_table_bins_model_scores(spark, sample_dir, tmp_path):
    table = to_sorted_pandas(
        triage.holdout_triage_table(spark, sample_dir, tmp_path), "bin"
    )
    scores = (
        pd.read_parquet(tmp_path / "scores")
        .query("split == 'test'")
        .sort_values(["prob", "case_id"])
    )
    assert table.num_pos_instances.tolist() == [
        part.sum() for part in np.array_split(scores.label.to_numpy(), 5)
    ]
    assert table.tpr.is_monotonic_decreasing and (table.tpr > table.fpr)[:4].all()


@pytest.fixture
def largest_block(spark, monkeypatch):
    """Measure the largest block, in rows, that ``fit(vectors, layout)`` uses for a single 40,000-row partition."""
    sizes = []
    original_sum_blocks = logistic.sum_blocks

    def spy_sum_blocks(blocks, *args):
        sizes.extend([] if sizes else blocks.map(lambda block: len(block[0])).collect())
        return original_sum_blocks(blocks, *args)

    def measure(fit, num_features: int) -> int:
        features_expr = f"transform(sequence(1, {num_features}), n -> pmod(xxhash64(id, n), 100) / 100) AS numbers"
        vectors = spark.range(40_000).selectExpr(
            "id AS turn", "int(id % 2) AS label", "array(0) AS slots", features_expr
        )
        fit(vectors, VectorLayout((1,), num_features))
        assert sum(sizes) == 40_000
        return max(sizes)

    monkeypatch.setattr(logistic, "sum_blocks", spy_sum_blocks)
    monkeypatch.setattr("riskward.runtime.blocks.PARTITION_ROWS", (40_000, 40_000))
    return measure


def test_fit_bounds_block_memory_for_wide_vectors(largest_block):
    assert largest_block(logistic.LogisticModel.fit, num_features=60) * 60 * 8 < 5e6


def test_grid_search_bounds_margin_memory_per_block(largest_block):
    def run_grid_search(vectors, layout):
        logistic.cross_validate(vectors, layout, [2, 3, 4, 5, 6, 7], folds=7)

    assert largest_block(run_grid_search, num_features=2) * 42 * 8 < 5e6
