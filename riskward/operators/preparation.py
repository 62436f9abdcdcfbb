"""Converts feature columns to feature vectors, with all preprocessing fitted on training cases only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from riskward.kernels.points import (
    NO_SLOT,
    VectorLayout,
    Points,
    to_list_array,
    with_columns,
)
from riskward.operators.categories import CategoryDictionary
from riskward.operators.columns import CATEGORICAL, NUMERIC, columns_of_kind
from riskward.operators.scaling import Scaler
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.small import array_literal, create_local_df
from riskward.runtime.tasks import extend_schema, map_blocks
from riskward.schema import CASE_ID, LABEL, SPLIT, TRAIN
from riskward.sources.workspace import Workspace

VECTOR_COLUMNS = ("slots", "numbers")

_DENSE_CELLS_PER_BLOCK = 1_000_000


def feature_columns(cases: DataFrame) -> tuple[list[str], list[str]]:
    """Return the categorical and numeric feature names of a modelling table."""
    excluded_cols = (CASE_ID, LABEL, SPLIT)
    return columns_of_kind(cases, CATEGORICAL, excluded_cols), columns_of_kind(
        cases, NUMERIC, excluded_cols
    )


def is_training(cases: DataFrame) -> Column:
    """Return a predicate that matches training cases, or all cases if there is no ``split`` column."""
    return col(SPLIT) == TRAIN if SPLIT in cases.columns else lit(True)


def training_part(cases: DataFrame) -> DataFrame:
    return cases.filter(is_training(cases))


def holdout_part(cases: DataFrame) -> DataFrame:
    return cases.filter(~is_training(cases))


def _get_slot_offsets(dictionary: CategoryDictionary) -> dict[str, int]:
    return dict(
        zip(
            dictionary.columns,
            accumulate(
                (categories.size for categories in dictionary.columns.values()),
                initial=0,
            ),
        )
    )


def one_hot(df: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Add ``slots``: each column's active one-hot index, or ``NO_SLOT`` for a missing or unseen value."""
    slot_exprs = [
        f"coalesce(int(`{name}_code` + {offset}), {NO_SLOT})"
        for name, offset in _get_slot_offsets(dictionary).items()
    ]
    encoded_df = dictionary.encode(df).withColumn(
        "slots", expr(f"CAST(array({', '.join(slot_exprs)}) AS array<int>)")
    )
    return encoded_df.drop(*(f"{name}_code" for name in dictionary.columns))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Mode-imputes and one-hot encodes categorical features, and mean-imputes and standardises numeric ones.

    A vector is stored sparsely as ``slots`` (the active one-hot indices) and ``numbers``. Its memory and shuffle size
    therefore depends on the number of columns, not on the number of categories.
    """

    dictionary: CategoryDictionary
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        categorical: Sequence[str] | None = None,
        numeric: Sequence[str] | None = None,
    ) -> FeaturePreprocessor:
        """Fit on the training cases. By default all feature columns are used, in table order."""
        all_categorical, all_numeric = feature_columns(cases)
        train_df = training_part(cases)
        dictionary, scaler = run_in_parallel(
            cases.sparkSession,
            lambda: CategoryDictionary.fit(
                train_df, all_categorical if categorical is None else categorical
            ),
            lambda: Scaler.fit(train_df, all_numeric if numeric is None else numeric),
        )
        return cls(dictionary, scaler.after_mean_fill())

    @property
    def layout(self) -> VectorLayout:
        return VectorLayout(
            tuple(categories.size for categories in self.dictionary.columns.values()),
            len(self.scaler.columns),
        )

    def transform(self, cases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Vectorise each case, retaining any ``split``, ``case_id`` and ``label``, and the unimputed ``keep`` columns."""
        scaled_values = array(*self.scaler.scaled(gap=0.0).values())
        passthrough_cols = [
            *(name for name in (SPLIT, CASE_ID, LABEL) if name in cases.columns),
            *keep,
        ]
        imputed_df = self.dictionary.fill_gaps(
            cases.withColumn("_carried", struct(*passthrough_cols))
        )
        encoded_df = one_hot(imputed_df, self.dictionary)
        vectors_df = encoded_df.select(
            "_carried.*", "slots", scaled_values.cast("array<double>").alias("numbers")
        )
        return vectors_df.withColumnRenamed(LABEL, "label")

    def densify(self, vectors_df: DataFrame) -> DataFrame:
        """Replace each sparse vector with a dense ``features`` array."""
        layout = self.layout

        def densify_block(block: pa.Table) -> pa.Table:
            return with_columns(
                block, features=to_list_array(Points.of(block).dense(layout))
            )

        schema = extend_schema(
            vectors_df.drop(*VECTOR_COLUMNS).schema, "features array<double>"
        )
        return map_blocks(
            vectors_df,
            densify_block,
            schema,
            block_rows=max(1, _DENSE_CELLS_PER_BLOCK // layout.width),
        )

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature``, ``category``, ``code`` and readable ``name`` of each vector ``slot``."""
        offsets = _get_slot_offsets(self.dictionary)
        offset_map = map_from_arrays(
            array_literal(offsets, "string"), array_literal(offsets.values(), "int")
        )
        indicators_df = self.dictionary.table(spark).select(
            (offset_map[col("feature")] + col("code")).cast("int").alias("slot"),
            "feature",
            col("value").alias("category"),
            col("code").cast("int"),
            concat_ws("_", "feature", "value").alias("name"),
        )
        numeric_slots = enumerate(self.scaler.columns, self.layout.indicators)
        schema = "slot int, feature string, category string, code int, name string"
        return indicators_df.unionByName(
            create_local_df(
                spark,
                ((i, name, None, None, name) for i, name in numeric_slots),
                schema,
            )
        )

    def save(self, workspace: Workspace) -> None:
        self.dictionary.save(workspace)
        self.scaler.save(workspace)

    @classmethod
    def load(cls, workspace: Workspace) -> FeaturePreprocessor:
        return cls(CategoryDictionary.load(workspace), Scaler.load(workspace))
