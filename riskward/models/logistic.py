"""L2-regularised logistic regression. Minimises half the sum of squared weights plus ``C`` times the summed log loss.

Newton's method needs under ten passes over the data where L-BFGS needs about a hundred, and all models in a grid
search or per-region fit share those passes. The Hessian grows quadratically with the vector width, so wide
vectors fall back to MLlib's L-BFGS, which makes separate passes for each model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    transform,
)
from pyspark.sql.types import StructType

from riskward.functions.numbers import sigmoid
from riskward.kernels import newton
from riskward.kernels.points import NO_SLOT, VectorLayout, Points
from riskward.models.classifier import with_scores
from riskward.operators.categories import CategoryDictionary
from riskward.operators.joins import lookup_join
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.operators.sampling import fold_of
from riskward.runtime.blocks import to_block_rdd, sum_blocks
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import array_literal, create_local_df
from riskward.runtime.tasks import BLOCK_ROWS
from riskward.schema import CASE_ID
from riskward.sources.workspace import Workspace

DEFAULT_C = 4

# Maximum total number of Hessian entries in one pass.
CURVATURE_CELLS = 16_000_000

# Approximate number of values per block, counting each case's vector and its margin under every model.
BLOCK_CELLS = 524_288

# Maximum number of weights inlined as a literal in the query plan. Larger models use a lookup join.
INLINE_WEIGHTS = 20_000


def log_odds(get_weight: Callable[[Column], Column], layout: VectorLayout) -> Column:
    """Compute a vector's log odds. Missing indicator weights count as 0; slot ``layout.width`` is the intercept."""
    zero = lit(0.0)
    indicator_sum = aggregate(
        "slots", zero, lambda acc, slot: acc + coalesce(get_weight(slot), zero)
    )
    products = transform(
        "numbers", lambda value, i: value * get_weight(i + layout.indicators)
    )
    return aggregate(
        products,
        get_weight(lit(layout.width)) + indicator_sum,
        lambda acc, product: acc + product,
    )


def parts_per_pass(layout: VectorLayout) -> int:
    """Return the maximum number of parts per Newton pass, or 0 if the vectors are too wide for the method."""
    return CURVATURE_CELLS // (layout.width + 1) ** 2


def _unpack_block(block: pa.Table) -> tuple[Points, np.ndarray, np.ndarray]:
    return Points.of(block), block["label"].to_numpy(), block["part"].to_numpy()


def _to_block_rdd(
    rows: DataFrame, layout: VectorLayout, num_parts: int, num_models: int = 1
) -> RDD:
    """Split rows into memory-bounded blocks, sized to be no smaller than the per-part Hessians each one produces."""
    values_per_block = max(
        BLOCK_CELLS, min(num_parts * (layout.width + 1) ** 2, CURVATURE_CELLS)
    )
    block_rows = max(
        1,
        values_per_block // (len(layout.category_sizes) + layout.numbers + num_models),
    )
    return to_block_rdd(rows, _unpack_block, block_rows=min(block_rows, BLOCK_ROWS))


def _fit_narrow(
    blocks: RDD, layout: VectorLayout, train_masks: np.ndarray, c_values: np.ndarray
) -> np.ndarray:
    def compute_derivatives(weights: np.ndarray):
        hessian_size = train_masks.shape[1] * (layout.width + 1) ** 2
        return sum_blocks(
            blocks,
            lambda block: newton.derivatives(*block, layout, train_masks, weights),
            hessian_size,
        )

    return newton.minimise(compute_derivatives, layout, train_masks, c_values)


def _to_mllib_vector(layout: VectorLayout) -> Column:
    active_slots = f"array_remove(slots, {NO_SLOT})"
    numeric_slots = (
        f"transform(numbers, (number, place) -> {layout.indicators} + place)"
    )
    sparse_vector = f"""struct(0 AS type, {layout.width} AS size, concat({active_slots}, {numeric_slots}) AS indices,
        concat(array_repeat(1D, size({active_slots})), numbers) AS values)"""
    # A JSON round trip builds sparse vectors without leaving the JVM.
    return from_json(
        expr(f"to_json(struct({sparse_vector} AS vector))"),
        StructType().add("vector", VectorUDT()),
    ).vector


def _fit_wide(
    rows: DataFrame, layout: VectorLayout, train_masks: np.ndarray, c_values: np.ndarray
) -> np.ndarray:
    mllib_rows = checkpoint(
        rows.select("part", "label", _to_mllib_vector(layout).alias("features"))
    )

    def fit_model(train_mask: np.ndarray, c: float) -> np.ndarray:
        train_rows = mllib_rows.filter(
            col("part").isin(np.flatnonzero(train_mask).tolist())
        )
        solver_params = {"maxIter": newton.MAX_ITERATIONS, "tol": newton.TOLERANCE}
        model = LogisticRegression(
            regParam=1 / (c * train_rows.count()),
            standardization=False,
            **solver_params,
        ).fit(train_rows)
        return np.append(model.coefficients.toArray(), model.intercept)

    return np.array(
        run_in_parallel(
            rows.sparkSession,
            *(partial(fit_model, *fit_args) for fit_args in zip(train_masks, c_values)),
        )
    )


def fit_each_part(
    vectors: DataFrame,
    layout: VectorLayout,
    part_id: Column,
    num_parts: int,
    c: float = DEFAULT_C,
) -> np.ndarray:
    """Fit one model per zero-based ``part_id`` and return one row of weights for each."""
    rows = vectors.select(*VECTOR_COLUMNS, "label", part_id.alias("part"))
    fit_args = layout, np.eye(num_parts, dtype=bool), np.full(num_parts, float(c))
    if num_parts > parts_per_pass(layout):
        return _fit_wide(rows, *fit_args)
    weights = _fit_narrow(blocks := _to_block_rdd(rows, layout, num_parts), *fit_args)
    blocks.unpersist()
    return weights


def cross_validate(
    vectors: DataFrame, layout: VectorLayout, grid: Sequence[float], folds: int
) -> np.ndarray:
    """Return the mean validation and training accuracy for each ``C``, with folds derived from the ``turn`` column."""
    rows = vectors.select(*VECTOR_COLUMNS, "label", fold_of(folds).alias("part"))
    cv_grid = newton.CrossValidationGrid(grid, folds)
    blocks = _to_block_rdd(rows, layout, folds, len(cv_grid.costs))
    fit_args = (layout, cv_grid.learns, cv_grid.costs)
    weights = (
        _fit_narrow(blocks, *fit_args)
        if folds <= parts_per_pass(layout)
        else _fit_wide(rows, *fit_args)
    )
    counts = sum_blocks(
        blocks,
        lambda block: cv_grid.count_right(*block, layout, weights),
        cv_grid.learns.size,
    )
    blocks.unpersist()
    return cv_grid.accuracies(*counts)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. ``weights`` holds one coefficient per vector slot, followed by the intercept."""

    layout: VectorLayout
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, vectors: DataFrame, layout: VectorLayout, c: float = DEFAULT_C
    ) -> LogisticModel:
        """Fit a model on ``vectors``, which must contain both classes. A larger ``c`` means weaker regularisation."""
        return cls(layout, fit_each_part(vectors, layout, lit(0), 1, c)[0].tolist())

    def relative_to_modes(self, dictionary: CategoryDictionary) -> LogisticModel:
        """Return a model with each column's mode as the reference category, its weight absorbed into the intercept.

        Scores for known values are unchanged. A column with no active slot now represents the mode, so missing values
        need no imputation and unseen values are treated as the mode.
        """
        weights, offset = np.array(self.weights), 0
        for categories in dictionary.without_empty_columns().columns.values():
            weights[-1] += (baseline := weights[offset + categories.mode_code])
            weights[offset : (offset := offset + categories.size)] -= baseline
        return LogisticModel(self.layout, weights.tolist())

    def score(self, vectors: DataFrame) -> DataFrame:
        if len(self.weights) <= INLINE_WEIGHTS:
            get_weight = partial(get, array_literal(self.weights, "double"))
            return with_scores(vectors, sigmoid(log_odds(get_weight, self.layout)))
        passthrough_columns = vectors.drop(*VECTOR_COLUMNS).columns
        weight_table = self._table(vectors.sparkSession).toDF("_slot", "_weight")
        products = (
            col("numbers")[i] * w
            for i, w in enumerate(self.weights[self.layout.indicators : -1])
        )
        base_margin = sum(products, lit(self.weights[-1])).alias("_base")
        slot = explode("slots").alias("_slot")
        weighted = lookup_join(
            vectors.select(*passthrough_columns, base_margin, slot),
            checkpoint(weight_table),
            ["_slot"],
            CASE_ID,
        )
        # Sort for a deterministic summation order, so identical vectors get exactly the same score.
        margin = expr(
            "aggregate(sort_array(collect_list(_weight)), _base, (total, weight) -> total + weight) AS _sum"
        )
        return with_scores(
            weighted.groupBy(*passthrough_columns, "_base").agg(margin),
            sigmoid(col("_sum")),
        ).drop("_base", "_sum")

    def _table(self, spark: SparkSession) -> DataFrame:
        slots = np.arange(self.layout.width, dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"slot": slots, "weight": np.array(self.weights[:-1], float)})
        )

    def named_weights(self, slot_names: DataFrame) -> DataFrame:
        """Join each slot's ``weight`` to ``FeaturePreprocessor.slot_names`` and append the intercept as slot -1."""
        weighted = slot_names.join(self._table(slot_names.sparkSession), "slot")
        intercept = [(-1, "intercept", "intercept", self.weights[-1])]
        schema = "slot int, feature string, name string, weight double"
        return weighted.unionByName(
            create_local_df(slot_names.sparkSession, intercept, schema),
            allowMissingColumns=True,
        )

    def save(self, folder: Workspace) -> None:
        folder.write_json("logistic", asdict(self))

    @classmethod
    def load(cls, folder: Workspace) -> LogisticModel:
        data = folder.read_json("logistic")
        return cls(VectorLayout.from_dict(data["layout"]), data["weights"])
