"""Iterative (chained) k-nearest-neighbour imputation within one independent partition of rows."""

from collections.abc import Sequence
from hashlib import sha256

import numpy as np

from riskward.kernels.nearest import TIE_MARGIN, nearest
from riskward.kernels.points import Points


class ImputationChain:
    """Iterative KNN imputer that updates ``values`` in place.

    Entries flagged by ``missing_mask`` must already hold initial estimates. Row order breaks distance ties, and only
    rows flagged by ``trains`` act as donors. ``widest`` is the largest squared distance that any search has needed.
    Chains that share a partition each call ``predict`` on their own rows and ``accept`` on every chain's updates.
    """

    def __init__(
        self, values: np.ndarray, missing_mask: np.ndarray, trains: np.ndarray, k: int
    ):
        self.values = values
        self.gaps = missing_mask
        self.trains = trains
        self.k = k
        self.widest = 0.0
        self._found = {}
        self._moved_since_visit = np.zeros(values.shape, bool)

    def run(
        self, feature_order: Sequence[int], max_iter: int, tolerance: float = 0.0
    ) -> list[float]:
        """Impute the features in order repeatedly, and return each iteration's largest L1 change in a training row.

        Stops early once that change is below ``tolerance``. If the values return to an earlier state, full repeats
        of the cycle are skipped without affecting the result.
        """
        deltas, seen = [], {}
        while len(deltas) < max_iter and not (deltas and deltas[-1] < tolerance):
            cycle = deltas[
                seen.setdefault(sha256(self.values[self.gaps]).digest(), len(deltas)) :
            ]
            if cycle and len(deltas) + len(cycle) <= max_iter:
                deltas += cycle * ((max_iter - len(deltas)) // len(cycle))
                continue
            previous_values = self.values.copy()
            for feature in feature_order:
                self.accept(
                    feature, *self.predict(feature, np.arange(len(self.values)))
                )
            deltas.append(
                np.abs(self.values - previous_values)
                .sum(axis=1)[self.trains]
                .max(initial=0.0)
            )
        return deltas

    def predict(self, feature: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset of ``rows`` whose imputed value for ``feature`` changes, and their new values.

        Neighbours are cached, so every call for a given feature must pass the same rows.
        """
        query_rows = rows[self.gaps[rows, feature]]
        donors = np.flatnonzero(self.trains & ~self.gaps[:, feature])
        if len(query_rows) and not len(donors):
            self.widest = np.inf
        if not len(query_rows) or not len(donors):
            return query_rows[:0], np.empty(0)
        points = Points.numeric(np.delete(self.values, feature, axis=1))
        if feature in self._found:
            # A cached result is stale only if its row or a neighbour changed, or an updated donor is now in range.
            neighbours, sq_dists = self._found[feature]
            updated = self._moved_since_visit[:, feature]
            stale = updated[query_rows] | updated[donors[neighbours]].any(axis=1)
            unchanged = np.flatnonzero(~stale)
            candidates, _ = _nearest_within_radii(
                points.take(query_rows[unchanged]),
                points.take(donors[updated[donors]]),
                1,
                sq_dists[unchanged, -1],
            )
            stale[unchanged] = candidates[:, 0] >= 0
            # The current distances to the old neighbours bound the search radius, which prunes most donors.
            queries = points.take(query_rows[stale])
            donor_points = points.take(donors)
            radii = np.max(
                [
                    queries.squared_distances(donor_points.take(idx))
                    for idx in neighbours[stale].T
                ],
                axis=0,
            )
            neighbours[stale], sq_dists[stale] = _nearest_within_radii(
                queries, donor_points, self.k, radii
            )
        else:
            neighbours, sq_dists = self._found[feature] = nearest(
                points.take(query_rows), points.take(donors), self.k
            )

        imputed = np.where(
            neighbours >= 0, self.values[donors[neighbours], feature], 0.0
        ).sum(axis=1) / min(self.k, len(donors))
        self._moved_since_visit[:, feature] = False
        self.widest = max(self.widest, sq_dists[:, -1].max())
        changed = imputed != self.values[query_rows, feature]
        return query_rows[changed], imputed[changed]

    def accept(self, feature: int, rows: np.ndarray, imputed: np.ndarray) -> None:
        self._moved_since_visit[rows] = np.arange(self.values.shape[1]) != feature
        self.values[rows, feature] = imputed


def _nearest_within_radii(
    queries: Points, donors: Points, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``nearest`` on only the donors inside the bounding box of all search radii. ``radii`` are squared."""
    padding = np.sqrt(1.001 * (radii + TIE_MARGIN))[:, None]
    low = (queries.numbers - padding).min(axis=0, initial=np.inf)
    high = (queries.numbers + padding).max(axis=0, initial=-np.inf)
    candidates = np.flatnonzero(
        ((donors.numbers >= low) & (donors.numbers <= high)).all(axis=1)
    )
    neighbours, sq_dists = nearest(queries, donors.take(candidates), k, radii)
    return np.append(candidates, -1)[neighbours], sq_dists
