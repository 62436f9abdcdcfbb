"""Check evaluation metrics against hand-computed values, and sketches against their error bounds."""

import pytest

from riskward.operators import metrics
from riskward.plans import evaluation
from riskward.runtime.small import create_local_df
from tests.support import to_sorted_pandas, read_input


@pytest.fixture
def ten_scores(spark):
    probs = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    labels = [0, 0, 0, 1, 0, 0, 1, 0, 1, 1]
    rows = [
        (case_id, label, int(prob > 0.5), prob)
        for case_id, (label, prob) in enumerate(zip(labels, probs))
    ]
    return create_local_df(
        spark, rows, "case_id bigint, label int, prediction int, prob double"
    )


def test_error_summary(ten_scores):
    summary = metrics.error_summary(metrics.confusion_counts(ten_scores)).first()
    assert [*summary] == pytest.approx(
        [10, 3, 1, 1, 5, 0.8, 0.791667, 0.2, None, 0.679212], abs=1e-6
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "long"])
def score_log(request, spark, tmp_path) -> str:
    """Return the directory of a score log: sample data, edge-case data, or one large enough to make sketches lossy."""
    if request.param != "long":
        return request.getfixturevalue(request.param)
    scores_df = spark.range(400_000).selectExpr(
        "'m' AS model", "'test' AS split", "IF(id % 3 = 0, 0.3D, rand(1)) AS prob"
    )
    scores_df.selectExpr("*", "int(rand(2) < prob) AS label").write.parquet(
        f"{tmp_path}/model_scores.parquet"
    )
    return str(tmp_path)


def test_approx_bin_edges_are_within_error_bounds(spark, score_log):
    runs = (
        read_input(score_log, "model_scores")
        .to_pandas()
        .groupby(["model", "split"])
        .prob
    )
    edges = evaluation.approx_risk_bin_edges(spark, score_log).collect()
    assert len(edges) == 4 * runs.ngroups
    for model, split, bin_index, n, edge in edges:
        probs = runs.get_group((model, split))
        target_rank = n * (bin_index + 1) / 5
        tolerance = n / 1000 + 1
        assert n == len(probs) and edge in probs.values
        assert (
            (probs < edge).sum() - tolerance
            <= target_rank
            <= (probs <= edge).sum() + tolerance
        )


def test_approx_roc_curve_is_within_error_bounds(spark, score_log):
    scores = read_input(score_log, "model_scores").to_pandas().dropna(subset="label")
    curves = (
        to_sorted_pandas(evaluation.approx_roc_curve(spark, score_log), "fpr_percent")
        .groupby(["model", "split"])
        .tpr
    )
    runs = {
        run: rows
        for run, rows in scores.groupby(["model", "split"])
        if rows.label.nunique() == 2
    }
    assert curves.groups.keys() == runs.keys()
    for run, rows in runs.items():
        cumulative_counts = (
            rows.assign(other=1 - rows.label)
            .groupby("prob")[["label", "other"]]
            .sum()[::-1]
            .cumsum()
        )
        tpr, fpr = (cumulative_counts / cumulative_counts.iloc[-1]).to_numpy().T
        lower, upper = (
            [tpr[fpr <= x / 100 + eps].max(initial=0) + eps for x in range(101)]
            for eps in (-2e-3, 2e-3)
        )
        actual_tpr = curves.get_group(run)
        assert (
            actual_tpr.between(lower, upper).all()
            and actual_tpr.is_monotonic_increasing
            and actual_tpr.iloc[-1] == 1
        )
