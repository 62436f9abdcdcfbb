"""Preprocessed cases for training, and fitted classifiers bundled with their preprocessing steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskward.kernels.points import VectorLayout
from riskward.models.classifier import Classifier
from riskward.models.forest import ForestModel
from riskward.models.grouped_logistic import GroupedLogisticModel
from riskward.models.knn import KnnModel
from riskward.models.logistic import LogisticModel
from riskward.operators.categorical_imputation import CategoryImputer
from riskward.operators.feature_table import CATEGORY_IMPUTER
from riskward.operators.joins import union_all
from riskward.operators.numeric_imputation import ChainedImputer
from riskward.operators.preparation import (
    FeaturePreprocessor,
    holdout_part,
    training_part,
)
from riskward.operators.profile import class_sizes
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import checkpoint
from riskward.sources.workspace import Workspace

# Classifier classes, keyed by the name of the folder each is saved in.
CLASSIFIERS = {
    "logistic": LogisticModel,
    "knn": KnnModel,
    "forest": ForestModel,
    "grouped_logistic": GroupedLogisticModel,
}

# Classifier types compared in a study.
KINDS = ("logistic", "knn", "forest")

_CATEGORY_IMPUTER_PATH = f"features/{CATEGORY_IMPUTER}"


@dataclass(frozen=True)
class PreparedCases:
    """Feature ``vectors`` for all cases, and the size of the minority class in the training set (``rarer_class``)."""

    preparation: FeaturePreprocessor
    vectors: DataFrame
    rarer_class: int

    @classmethod
    def of(
        cls,
        cases: DataFrame,
        categorical: Sequence[str] | None = None,
        numeric: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> PreparedCases:
        preprocessor, class_counts = run_in_parallel(
            cases.sparkSession,
            lambda: FeaturePreprocessor.fit(cases, categorical, numeric),
            lambda: class_sizes(training_part(cases)),
        )
        return cls(
            preprocessor,
            checkpoint(preprocessor.transform(cases, keep)),
            min(class_counts),
        )

    @property
    def layout(self) -> VectorLayout:
        return self.preparation.layout

    @property
    def training(self) -> DataFrame:
        return training_part(self.vectors)

    @property
    def holdout(self) -> DataFrame:
        return holdout_part(self.vectors)

    @property
    def slot_names(self) -> DataFrame:
        return self.preparation.slot_names(self.vectors.sparkSession)


def score_with_models(
    models: Mapping[str, Classifier], vectors: DataFrame
) -> DataFrame:
    """Score ``vectors`` with each classifier and union the results, identified by a ``model`` column."""
    scores = run_in_parallel(
        vectors.sparkSession,
        *(partial(model.score, vectors) for model in models.values()),
    )
    return union_all(
        df.select(lit(name).alias("model"), "*") for name, df in zip(models, scores)
    )


def _apply_imputers(
    cases: DataFrame,
    category_imputer: CategoryImputer | None,
    imputer: ChainedImputer | None,
) -> DataFrame:
    for step in filter(None, (category_imputer, imputer)):
        cases = checkpoint(step.transform(cases))
    return cases


@dataclass(frozen=True)
class SavedArtifacts:
    """Lazily loads the fitted preprocessor, imputers and classifiers from a job's output folder."""

    output: Workspace

    @cached_property
    def preparation(self) -> FeaturePreprocessor:
        return FeaturePreprocessor.load(self.output.child("preparation"))

    @cached_property
    def imputer(self) -> ChainedImputer | None:
        folder = self.output.child("preparation")
        return ChainedImputer.load(folder) if folder.has("imputer.json") else None

    @cached_property
    def category_imputer(self) -> CategoryImputer | None:
        folder = self.output.child(_CATEGORY_IMPUTER_PATH)
        return (
            CategoryImputer.load(folder)
            if self.output.has(_CATEGORY_IMPUTER_PATH)
            else None
        )

    @cached_property
    def classifiers(self) -> dict[str, Classifier]:
        return {kind: CLASSIFIERS[kind].load(self.output.child(kind)) for kind in KINDS}

    def fill(self, cases: DataFrame) -> DataFrame:
        """Impute missing values exactly as for the study's test set. Expects cleaned cases with derived features."""
        return _apply_imputers(cases, self.category_imputer, self.imputer)

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        return score_with_models(self.classifiers, vectors)


@dataclass(frozen=True)
class RiskModel:
    """End-to-end pipeline that predicts the probability of death from feature columns that may have missing values."""

    preparation: FeaturePreprocessor
    classifier: Classifier
    imputer: ChainedImputer | None = None
    category_imputer: CategoryImputer | None = None

    def fill(self, cases: DataFrame) -> DataFrame:
        return _apply_imputers(cases, self.category_imputer, self.imputer)

    def score(self, cases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``prediction`` and ``prob`` for each case, along with its ID columns and the columns in ``keep``."""
        return self.classifier.score(self.preparation.transform(self.fill(cases), keep))

    def save(self, output: Workspace) -> None:
        """Save the preprocessor to ``preparation`` and the classifier to a sibling folder named after its type."""

        def save_preprocessing(folder: Workspace) -> None:
            for step in filter(None, (self.imputer, self.preparation)):
                step.save(folder)

        if self.category_imputer:
            output.stage(_CATEGORY_IMPUTER_PATH, self.category_imputer.save)
        output.stage("preparation", save_preprocessing)
        kind = next(
            name
            for name, model_class in CLASSIFIERS.items()
            if isinstance(self.classifier, model_class)
        )
        output.stage(kind, self.classifier.save)

    @classmethod
    def load(cls, output: Workspace, kind: str) -> RiskModel:
        """Load a model from a job's output folder. ``kind`` must be a key of ``CLASSIFIERS``."""
        artifacts = SavedArtifacts(output)
        return cls(
            artifacts.preparation,
            CLASSIFIERS[kind].load(output.child(kind)),
            artifacts.imputer,
            artifacts.category_imputer,
        )
