"""Shared classifier interface and scoring helper."""

from typing import Protocol

from pyspark.sql import Column, DataFrame

from riskward.functions.numbers import predicted_class
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.sources.workspace import Workspace


class Classifier(Protocol):
    """A model fitted on feature vectors produced by a ``FeaturePreprocessor``."""

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace the vector columns with ``prediction`` and ``prob``. The other columns must identify the row."""

    def save(self, folder: Workspace) -> None:
        """Save the model to a folder so that ``load`` can restore it."""


def with_scores(df: DataFrame, prob: Column) -> DataFrame:
    """Drop the vector columns and add ``prob`` and the ``prediction`` derived from it."""
    passthrough_cols = [name for name in df.columns if name not in VECTOR_COLUMNS]
    return df.withColumn("prob", prob).select(
        *passthrough_cols, predicted_class().alias("prediction"), "prob"
    )
