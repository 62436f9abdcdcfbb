"""L2-regularised logistic regression using Newton's method, fitting many models in each pass over the data.

Rows are grouped into parts, such as folds or regions, and each model is trained on a subset of the parts. A weight
vector holds the indicator coefficients, then the numeric coefficients, then the intercept.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from riskward.kernels.points import VectorLayout, Points

MAX_ITERATIONS = 500

# A model has converged when a full Newton step is predicted to reduce its objective by less than this fraction.
TOLERANCE = 1e-8

DerivativesFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def margins(points: Points, layout: VectorLayout, weights: np.ndarray) -> np.ndarray:
    """Return the log odds of each point (rows) under each model (columns)."""
    slot_weights = np.vstack(
        [weights[:, : layout.indicators].T, np.zeros(len(weights))]
    )
    logits = points.numbers @ weights[:, layout.indicators : -1].T + weights[:, -1]
    for slots in points.slots.T:
        logits += slot_weights.take(slots, axis=0)
    return logits


def derivatives(
    points: Points,
    labels: np.ndarray,
    parts: np.ndarray,
    layout: VectorLayout,
    learns: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss and gradient per model, and the Hessian per part. All are additive across blocks.

    ``learns`` marks which models (rows) train on which parts (columns). The models of a part share their mean
    Hessian, so the expensive term is computed only once per row. This changes the steps but not the optimum.
    """
    n_weights = layout.width + 1
    loss = np.zeros(len(weights))
    gradient = np.zeros(weights.shape)
    hessians = np.zeros((learns.shape[1], n_weights, n_weights))
    for part in np.unique(parts):
        rows = np.flatnonzero(parts == part)
        models = np.flatnonzero(learns[:, part])
        part_points = points.take(rows)
        part_labels = labels[rows, None]
        margin = margins(part_points, layout, weights[models])
        softplus = np.maximum(margin, 0.0) + np.log1p(np.exp(-np.abs(margin)))
        prob = np.exp(margin - softplus)
        loss[models] += (softplus - part_labels * margin).sum(axis=0)
        design = _DesignMatrix(part_points, layout.indicators)
        gradient[models] += design.weighted_sums(prob - part_labels)
        hessians[part] = design.weighted_gram((prob * (1 - prob)).mean(axis=1))
    return loss, gradient, hessians


class _DesignMatrix:
    """A design matrix that computes products without materialising its indicator columns."""

    def __init__(self, points: Points, n_indicators: int):
        self.indicators = n_indicators
        self.slots = np.ascontiguousarray(points.slots.T, int) % (n_indicators + 1)
        self.dense = np.column_stack([points.numbers, np.ones(len(points))])

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the design matrix rows for each column of ``row_weights``."""
        sums = np.zeros((row_weights.shape[1], self.indicators + 1))
        for total, column in zip(sums, np.ascontiguousarray(row_weights.T)):
            total += np.bincount(
                self.slots.ravel(), np.tile(column, len(self.slots)), len(total)
            )
        return np.hstack([sums[:, :-1], row_weights.T @ self.dense])

    def weighted_gram(self, row_weights: np.ndarray) -> np.ndarray:
        dim = self.indicators + 1
        pair_sums = np.zeros((self.indicators + 1) ** 2)
        for slots in self.slots:
            np.add.at(
                pair_sums,
                (slots * dim + self.slots).ravel(),
                np.tile(row_weights, len(self.slots)),
            )
        lower = self.weighted_sums(self.dense * row_weights[:, None])
        return np.block(
            [
                [pair_sums.reshape(dim, dim)[:-1, :-1], lower[:, : self.indicators].T],
                [lower],
            ]
        )


def minimise(
    derivatives_fn: DerivativesFn,
    layout: VectorLayout,
    learns: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise ``costs`` times the log loss plus half their squared norm (intercept excluded).

    ``derivatives_fn`` returns the ``derivatives`` over all rows. A step that increases a model's objective is halved.
    """
    ridge = np.append(np.ones(layout.width), 0.0)
    weights, steps = np.zeros((2, len(costs), layout.width + 1))
    best_objective = np.full(len(costs), np.inf)
    active = np.ones(len(costs), bool)
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights - steps
        loss, gradient, part_hessians = derivatives_fn(trial_weights)
        for model in np.flatnonzero(active):
            objective = (
                costs[model] * loss[model] + ridge @ np.square(trial_weights[model]) / 2
            )
            if objective > best_objective[model] * (1 + TOLERANCE):
                steps[model] /= 2
                continue
            objective_gradient = (
                costs[model] * gradient[model] + ridge * trial_weights[model]
            )
            hessian = np.tensordot(
                costs[model] * learns[model], part_hessians, 1
            ) + np.diag(ridge + 1e-10)
            weights[model], best_objective[model] = trial_weights[model], objective
            steps[model] = np.linalg.solve(hessian, objective_gradient)
            active[model] = objective_gradient @ steps[model] > TOLERANCE * objective
        if not active.any():
            break
    return weights - steps * ~active[:, None]


def fit_single_model(
    points: Points, labels: np.ndarray, layout: VectorLayout, cost: float
) -> np.ndarray:
    """Fit a single model on in-memory rows and return its weights."""
    learns = np.ones((1, 1), bool)
    derivatives_fn = partial(
        derivatives, points, labels, np.zeros(len(points), int), layout, learns
    )
    return minimise(derivatives_fn, layout, learns, np.array([cost], float))[0]


def probabilities(
    points: Points, layout: VectorLayout, weights: np.ndarray
) -> np.ndarray:
    """Return each point's positive-class probability under a single model."""
    return (1 + np.tanh(margins(points, layout, weights[None])[:, 0] / 2)) / 2


class CrossValidationGrid:
    """A cross-validation grid with one model per combination of cost and held-out fold."""

    def __init__(self, cost_grid: Sequence[float], folds: int):
        self.folds = folds
        self.learns = np.tile(~np.eye(folds, dtype=bool), (len(cost_grid), 1))
        self.costs = np.repeat(cost_grid, folds).astype(float)

    def count_right(
        self, points: Points, labels, parts, layout: VectorLayout, weights
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count correct predictions per model and fold, and rows per fold. Both are additive across blocks."""
        in_fold = np.eye(self.folds)[parts]
        return (
            (margins(points, layout, weights) > 0) == labels[:, None]
        ).T @ in_fold, in_fold.sum(axis=0)

    def accuracies(self, n_correct: np.ndarray, fold_sizes: np.ndarray) -> np.ndarray:
        """Return the mean validation accuracy and mean training accuracy for each cost."""
        by_model = [
            (n_correct * mask).sum(axis=1) / (mask @ fold_sizes)
            for mask in (~self.learns, self.learns)
        ]
        return np.column_stack(by_model).reshape(-1, self.folds, 2).mean(axis=1)
