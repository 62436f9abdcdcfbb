"""Build the feature table from cleaned cases and derived features, fitting every step on training cases only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskward.operators import selection
from riskward.operators.categorical_imputation import CategoryImputer
from riskward.operators.categories import CategoryDictionary
from riskward.operators.columns import CATEGORICAL, NUMERIC, columns_of_kind
from riskward.operators.correlation import pair_correlations
from riskward.operators.preparation import training_part
from riskward.operators.profile import screen_sparse_columns
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import checkpoint
from riskward.schema import CASE_ID, COORDINATES, LABEL, SPLIT
from riskward.sources.workspace import Workspace

CATEGORY_IMPUTER = "category_imputer"


def drop_leaky_features(columns: Sequence[str]) -> list[str]:
    """Exclude columns derived from the date of death or discharge to prevent target leakage."""
    return [name for name in columns if "death" not in name]


def compute_numeric_correlations(cases: DataFrame) -> DataFrame:
    """Compute pairwise correlations of all numeric columns and the label in one scan, for feature selection."""
    return checkpoint(
        pair_correlations(cases, columns_of_kind(cases, NUMERIC, [CASE_ID]))
    )


def filter_feature_pairs(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    return pairs.filter(
        col("feature_a").isin(*features) & col("feature_b").isin(*features)
    )


def _get_retained_columns(sparsity_df: DataFrame) -> list[str]:
    return [row.column_name for row in sparsity_df.filter("kept").collect()]


def _get_selected_features(scores: DataFrame) -> list[str]:
    return [
        feature
        for _, feature in sorted(
            scores.select("position", "feature").dropna().collect()
        )
    ]


@dataclass(frozen=True)
class FeatureTable:
    """The ``cases`` with their selected features, categoricals first, and the feature selection diagnostics."""

    cases: DataFrame
    categorical: list[str]
    numeric: list[str]
    imputer: CategoryImputer
    screen: DataFrame
    pairs: DataFrame
    categorical_scores: DataFrame
    numeric_scores: DataFrame

    @classmethod
    def build(cls, cases: DataFrame) -> FeatureTable:
        """Drop sparse columns, impute categorical nulls with chained random forests, and select features."""
        train_df = training_part(cases).drop(SPLIT)

        def select_categorical_features() -> tuple:
            sparsity_df = checkpoint(screen_sparse_columns(train_df))
            retained_cols = _get_retained_columns(sparsity_df)
            candidates = [
                name
                for name in columns_of_kind(train_df, CATEGORICAL)
                if name in retained_cols
            ]
            imputer, imputed_df = CategoryImputer.fit_transform(cases, candidates)
            scores = selection.categorical_scores(training_part(imputed_df), candidates)
            return (
                sparsity_df,
                imputer,
                imputed_df,
                checkpoint(selection.choose_categorical(scores)),
            )

        def select_numeric_features() -> tuple[DataFrame, DataFrame]:
            return (pairs := compute_numeric_correlations(train_df)), checkpoint(
                selection.choose_numeric(pairs)
            )

        results = run_in_parallel(
            cases.sparkSession, select_categorical_features, select_numeric_features
        )
        (sparsity_df, imputer, imputed_df, categorical_scores), (
            pairs,
            numeric_scores,
        ) = results
        categorical = _get_selected_features(categorical_scores)
        numeric = _get_selected_features(numeric_scores)
        passthrough_cols = [
            name for name in (SPLIT, CASE_ID, LABEL) if name in cases.columns
        ]
        table = imputed_df.select(
            *passthrough_cols,
            *categorical,
            *(col(name).cast("double") for name in numeric),
        )
        return cls(
            table,
            categorical,
            numeric,
            imputer,
            sparsity_df,
            pairs,
            categorical_scores,
            numeric_scores,
        )

    def save_evidence(self, workspace: Workspace) -> None:
        """Write both score tables, the sparse columns, and correlations of candidate and selected numeric features."""
        candidates = [
            name
            for name in _get_retained_columns(self.screen)
            if name not in COORDINATES
        ]
        workspace.write_all(
            categorical_scores=self.categorical_scores,
            numeric_scores=self.numeric_scores,
            sparse_columns=self.screen.filter("NOT kept").drop("kept"),
            correlations=filter_feature_pairs(self.pairs, candidates),
            chosen_correlations=filter_feature_pairs(
                self.pairs, [LABEL, *self.numeric]
            ),
        )

    def save(self, workspace: Workspace) -> None:
        """Write the table with its category dictionary, the fitted imputer and the feature selection diagnostics."""
        saved_df, *_ = run_in_parallel(
            workspace.spark,
            lambda: workspace.write("feature_table", self.cases),
            lambda: workspace.stage(CATEGORY_IMPUTER, self.imputer.save),
            lambda: self.save_evidence(workspace),
        )
        dictionary = CategoryDictionary.fit(training_part(saved_df), self.categorical)
        workspace.write("category_dictionary", dictionary.table(workspace.spark))
