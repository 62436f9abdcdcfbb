"""Walk-forward backtesting: one logistic model per period, trained on earlier periods in shared passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskward.functions.numbers import observed
from riskward.kernels import newton
from riskward.kernels.points import VectorLayout, Points, with_columns
from riskward.models.logistic import DEFAULT_C, parts_per_pass
from riskward.operators.categories import CategoryDictionary
from riskward.operators.preparation import VECTOR_COLUMNS, one_hot
from riskward.operators.scaling import value_statistics
from riskward.runtime.blocks import to_block_rdd, sum_blocks
from riskward.runtime.scratch import checkpoint
from riskward.runtime.tasks import extend_schema, map_blocks
from riskward.schema import LABEL

MODELS_PER_PASS = 64


@dataclass(frozen=True)
class _HistoryStats:
    """Standardisation statistics from the cases before ``period``. Features never observed in them scale to zero."""

    period: int
    means: np.ndarray
    deviations: np.ndarray

    def scaled(self, points: Points) -> Points:
        return Points(
            points.slots, np.nan_to_num((points.numbers - self.means) / self.deviations)
        )


def score_walk_forward(
    cases: DataFrame,
    period_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    c: float = DEFAULT_C,
) -> DataFrame:
    """Return each case's integer ``period``, ``label`` and ``prob`` from a model trained on all earlier periods.

    Periods whose history lacks either class are skipped. Periods and categories must have low cardinality (e.g. months
    and age bands), and categories must have no missing values. A category unseen in a period's history gets zero
    weight, as it would in a separately fitted model.
    """
    dictionary = CategoryDictionary.fit(cases, categorical_cols)
    layout = VectorLayout(
        tuple(categories.size for categories in dictionary.columns.values()),
        len(numeric_cols),
    )
    vectors = one_hot(cases, dictionary).select(
        period_col, LABEL, "slots", array(*map(observed, numeric_cols))
    )
    vectors = checkpoint(vectors.toDF("period", "label", *VECTOR_COLUMNS))
    history_stats = _compute_history_stats(vectors)
    weights = []
    batch_size = min(MODELS_PER_PASS, max(1, parts_per_pass(layout)))
    blocks = to_block_rdd(
        vectors,
        lambda block: (
            Points.of(block),
            block["label"].to_numpy(),
            block["period"].to_numpy(),
        ),
    )
    for start in range(0, len(history_stats), batch_size):
        weights.extend(
            _fit(blocks, history_stats[start : start + batch_size], layout, c)
        )
    blocks.unpersist()

    def score_block(block: pa.Table) -> pa.Table:
        points = Points.of(block)
        probs = np.full(block.num_rows, np.nan)
        for stats, model_weights in zip(history_stats, weights):
            test_indices = np.flatnonzero(block["period"].to_numpy() == stats.period)
            probs[test_indices] = newton.probabilities(
                stats.scaled(points.take(test_indices)), layout, model_weights
            ).round(13)
        return with_columns(block, prob=probs).filter(~np.isnan(probs))

    return map_blocks(
        vectors,
        score_block,
        extend_schema(vectors.drop(*VECTOR_COLUMNS).schema, "prob double"),
    )


def _compute_history_stats(vectors: DataFrame) -> list[_HistoryStats]:
    """Compute each period's feature statistics over all earlier periods, assuming mean imputation of missing values."""
    values = vectors.select(
        "period", "label", posexplode("numbers").alias("place", "value")
    )
    agg_exprs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("label").alias("deaths"),
    ]
    period_stats = values.groupBy("period", "place").agg(
        *value_statistics(), *agg_exprs
    )
    history_window = (
        Window.partitionBy("place")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_cases, num_deaths, num_observed, total, sum_squares = (
        F.sum(expr(term)).over(history_window)
        for term in (
            "present + missing",
            "deaths",
            "present",
            "present * mean",
            "present * (std * std + mean * mean)",
        )
    )
    mean = try_divide(total, num_observed)
    has_variance = F.min("low").over(history_window) < F.max("high").over(
        history_window
    )
    stddev = when(
        has_variance, sqrt((sum_squares - total * mean) / num_cases)
    ).otherwise(1.0)
    cumulative_stats = period_stats.withColumns(
        {
            "scale": struct("place", mean, stddev),
            "fits": num_deaths.between(1, num_cases - 1),
        }
    )
    scales = (
        cumulative_stats.filter("fits")
        .groupBy("period")
        .agg(sort_array(collect_list("scale")))
        .collect()
    )
    return [
        _HistoryStats(period, *np.array(scale, float).T[1:])
        for period, scale in sorted(scales)
    ]


def _fit(
    blocks: RDD, pasts: Sequence[_HistoryStats], layout: VectorLayout, c: float
) -> np.ndarray:
    def sum_derivatives(weights: np.ndarray):
        return sum_blocks(
            blocks,
            partial(_derivatives, pasts, layout, weights),
            len(pasts) * (layout.width + 1) ** 2,
        )

    return newton.minimise(
        sum_derivatives,
        layout,
        np.eye(len(pasts), dtype=bool),
        np.full(len(pasts), float(c)),
    )


def _derivatives(
    pasts: Sequence[_HistoryStats],
    layout: VectorLayout,
    weights: np.ndarray,
    block: tuple,
) -> list[np.ndarray]:
    (points, labels, periods), single_model_mask, model_derivatives = (
        block,
        np.ones((1, 1), bool),
        [],
    )
    for stats, model_weights in zip(pasts, weights):
        train_points = stats.scaled(
            points.take(train_indices := np.flatnonzero(periods < stats.period))
        )
        model_derivatives.append(
            newton.derivatives(
                train_points,
                labels[train_indices],
                0 * train_indices,
                layout,
                single_model_mask,
                model_weights[None],
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*model_derivatives)]
