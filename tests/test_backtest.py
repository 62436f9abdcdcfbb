"""Check the monthly backtest against reference models fitted independently for each month."""

import numpy as np
import pandas as pd
import pytest

from riskward.plans.triage import ARRIVAL_FEATURES, backtest_by_month
from tests.support import (
    to_sorted_pandas,
    logistic_probs,
    logistic_weights,
    roc_area,
    run_sql,
)


def build_design_matrix(cases: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    means = train[list(ARRIVAL_FEATURES)].astype(float).mean()
    imputed_cases, imputed_train = (
        pdf[means.index].astype(float).fillna(means) for pdf in (cases, train)
    )
    standardized = (imputed_cases - means) / imputed_train.std(ddof=0).where(
        imputed_train.nunique() > 1, 1
    )
    indicators = [
        cases[name] == value
        for name in ("age", "sex")
        for value in train[name].unique()
    ]
    return np.column_stack([*indicators, standardized.fillna(0)])


def test_each_month_is_scored_by_model_trained_on_prior_months_only(spark, either_dir):
    jobs = "clean_case_cohort", "derive_case_features"
    cleaned, derived = (
        run_sql(job, either_dir).sort_by("case_id").to_pandas() for job in jobs
    )
    cases = cleaned.assign(**derived, label=cleaned.deceased_binary).dropna(
        subset="date_confirmation"
    )
    months = cases.date_confirmation.map(lambda day: day.replace(day=1))
    actual = to_sorted_pandas(backtest_by_month(spark, either_dir), "month")
    assert actual.month.tolist() == sorted(set(months)) and actual.roc_area.count() > 3
    for row in actual.itertuples():
        train = cases[months < row.month]
        test = cases[months == row.month]
        assert (row.train_rows, row.test_rows, row.deaths) == (
            len(train),
            len(test),
            test.label.sum(),
        )
        expected = np.nan, np.nan
        if train.label.nunique() == 2:
            test = test.assign(
                prob=logistic_probs(
                    build_design_matrix(test, train),
                    logistic_weights(build_design_matrix(train, train), train.label),
                )
            )
            expected = test.prob.sum(), (
                roc_area(test.round({"prob": 13}))
                if test.label.nunique() == 2
                else np.nan
            )
        assert (row.expected_deaths, row.roc_area) == pytest.approx(
            expected, abs=1e-3, nan_ok=True
        )
