"""K-nearest-neighbour search over the donors within one cell."""

from collections.abc import Callable

import numpy as np

from riskward.kernels.boxes import BoundingBox, SplitTree, slot_buckets
from riskward.kernels.points import NO_SLOT, Points

# Squared distances that match to this many decimals are tied. Ties are broken by the lowest donor index.
TIE_DECIMALS = 6
TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS

LEAF_ROWS = 768
PAIRS_WITHOUT_TREE = 2_000_000
TRIAL_QUERIES = 512

# These batch sizes bound a search's working memory regardless of the number of queries or the value of k.
_QUERY_BATCH_SIZE = 32_768
_NEIGHBOR_BATCH_SIZE = 163_840
_EXACT_PAIR_BATCH_SIZE = 16_384
_PAIRS_PER_PRODUCT = 262_144

_SINGLE_PRECISION_NORM = 1_000.0
_RARE_SLOT_FRACTION = 0.02
_MAX_COARSENESS = 16


def rounded(squared: np.ndarray) -> np.ndarray:
    return np.round(squared, TIE_DECIMALS)


def nearest(
    queries: Points,
    donors: Points,
    k: int,
    radii: np.ndarray | None = None,
    reach: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest donors, padded with -1 and infinity.

    ``radii`` gives each query's squared search radius. With ``reach`` below 1 the search is approximate: it prunes
    leaves whose distance lower bound exceeds that fraction of the current squared search radius.
    """
    rows = np.full((len(queries), k), -1)
    squared = np.full((len(queries), k), np.inf)
    if not len(queries) or not len(donors):
        return rows, squared

    radii = np.full(len(queries), np.inf) if radii is None else radii
    use_brute_force = reach == 1 and len(queries) * len(donors) <= PAIRS_WITHOUT_TREE
    # A deep tree is not worth building for few queries. A reach below 1 is calibrated on the default leaf size,
    # so approximate search keeps that size.
    coarseness = (
        np.clip(np.sqrt(len(donors) / len(queries)), 1, _MAX_COARSENESS)
        if reach == 1
        else 1
    )
    search = (
        _build_brute_force_search(donors)
        if use_brute_force
        else _build_tree_search(donors, k, coarseness)
    )
    batch_size = np.clip(_NEIGHBOR_BATCH_SIZE // k, 1, _QUERY_BATCH_SIZE)
    for batch in np.array_split(
        np.arange(len(queries)), -(-len(queries) // batch_size)
    ):
        search(top_k := _Best(queries.take(batch), donors, k, radii[batch], reach))
        top_k.settle()
        rows[batch], squared[batch] = top_k.rows, top_k.squared
    return rows, squared


def _build_brute_force_search(donors: Points) -> Callable[["_Best"], None]:
    leaf = _Leaf(donors, np.arange(len(donors)))
    return lambda top_k: top_k.compare(np.arange(len(top_k.queries)), leaf)


def _build_tree_search(
    donors: Points, k: int, coarseness: float
) -> Callable[["_Best"], None]:
    eligible_rows = _limit_duplicates(donors, k)
    tree, rows_by_leaf = _build_split_tree(donors.take(eligible_rows), coarseness)
    leaves = {
        node: _Leaf(donors, eligible_rows[rows]) for node, rows in rows_by_leaf.items()
    }
    boxes = tree.enclose(
        {
            node: BoundingBox.around(donors.take(leaf.rows))
            for node, leaf in leaves.items()
        }
    )

    def search(top_k: _Best) -> None:
        query_leaves = tree.locate(top_k.queries)
        for node, leaf in leaves.items():
            top_k.compare(np.flatnonzero(query_leaves == node), leaf)
        top_k.settle()
        for node, query_idx in tree.within(boxes, top_k.queries, top_k.limits):
            top_k.compare(query_idx[query_leaves[query_idx] != node], leaves[node])

    return search


def calibrate_reach(donors: Points, k: int, recall: float) -> float:
    """Estimate the smallest ``reach`` that achieves the target ``recall``, using a sample of donors as queries."""
    donors = donors.take(_limit_duplicates(donors, k))
    if len(donors) <= max(LEAF_ROWS, k):
        return 1.0
    sample = donors.take(
        np.arange(0, len(donors), max(1, len(donors) // TRIAL_QUERIES))
    )
    (neighbours, squared), required_reaches = nearest(sample, donors, k + 1), []
    for rows in _build_split_tree(donors)[1].values():
        queries = sample.take(
            query_idx := np.nonzero(np.isin(neighbours[:, 1:], rows))[0]
        )
        box = BoundingBox.around(donors.take(rows))
        bounds = box.least_squared_distances(
            queries.numbers.T, slot_buckets(queries).T, queries.active()
        )
        required_reaches.append(
            (bounds + TIE_MARGIN) / (squared[query_idx, -1] + TIE_MARGIN)
        )
    return min(1.0, float(np.quantile(np.concatenate(required_reaches), recall)))


def _build_split_tree(
    donors: Points, coarseness: float = 1
) -> tuple[SplitTree, dict[int, np.ndarray]]:
    """Build the search tree. Without indicators, bounding boxes are tight enough to justify smaller leaves."""
    return SplitTree.build(
        donors, coarseness * (LEAF_ROWS if donors.slots.shape[1] else LEAF_ROWS / 3)
    )


def _limit_duplicates(donors: Points, k: int) -> np.ndarray:
    """Return the donor indices without duplicates beyond the first ``k``, which can never be among the nearest."""
    hashes = donors.fingerprints()
    order = np.argsort(hashes, kind="stable")
    excess = k + np.flatnonzero(hashes[order[k:]] == hashes[order[:-k]])
    for lag in range(1, k + 1):
        excess = excess[
            donors.take(order[excess]).squared_distances(
                donors.take(order[excess - lag])
            )
            == 0
        ]
    return np.delete(np.arange(len(donors)), order[excess])


class _Leaf:
    """A subset of donors, stored so that one matrix product gives their distances to a batch of queries.

    Only common slots get a column in the product. The few pairs that share a rare slot are corrected afterwards.
    """

    def __init__(self, donors: Points, rows: np.ndarray):
        points = donors.take(rows)
        self.rows = rows
        self.centre = points.numbers.mean(axis=0)
        slots, counts = np.unique(
            points.slots[points.slots != NO_SLOT], return_counts=True
        )
        is_rare = counts < _RARE_SLOT_FRACTION * len(rows)
        self.common = slots[~is_rare]
        self.rare = slots[is_rare]
        donor_idx, col_idx = np.nonzero(np.isin(points.slots, self.rare))
        self.rare_holders = donor_idx[points.slots[donor_idx, col_idx].argsort()]
        self.rare_counts = counts[is_rare]
        self.rare_ends = counts[is_rare].cumsum()

        centred = points.numbers - self.centre
        self.norms = points.active() + np.einsum("ij,ij->i", centred, centred)
        self.factors = -2.0 * self._expand(self._kinds(points), centred, np.float64).T
        self.factors[-1] = self.norms

    def _kinds(self, points: Points) -> np.ndarray:
        """Map slots to leaf-local IDs: common slots from 0, then one ID for all unseen slots, then rare slots."""
        max_slot = max(self.common.max(initial=0), self.rare.max(initial=0))
        lookup = np.full(max_slot + 3, len(self.common))
        lookup[self.common - NO_SLOT] = np.arange(len(self.common))
        lookup[self.rare - NO_SLOT] = len(self.common) + 1 + np.arange(len(self.rare))
        return lookup.take(points.slots - NO_SLOT, mode="clip")

    def _expand(self, slot_ids: np.ndarray, centred: np.ndarray, dtype) -> np.ndarray:
        """Build dense vectors of the common indicators, the centred numeric features and a constant 1."""
        vectors = np.zeros(
            (len(centred), len(self.common) + centred.shape[1] + 1), dtype
        )
        # All other slots map to the column after the common ones, which is overwritten below.
        vectors.put(
            np.arange(0, vectors.size, vectors.shape[1])[:, None]
            + np.minimum(slot_ids, len(self.common)),
            1.0,
        )
        vectors[:, len(self.common) : -1] = centred
        vectors[:, -1] = 1.0
        return vectors

    def measure(
        self, queries: Points, active_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return squared donor distances minus each query's squared norm, those norms, and per-query error bounds."""
        centred = queries.numbers - self.centre
        slot_ids = self._kinds(queries)
        norms = active_counts + np.einsum("ij,ij->i", centred, centred)
        scale = norms + self.norms.max()
        # Single precision is enough, and twice as fast, unless the norms are large.
        dtype = np.float32 if scale.max() < _SINGLE_PRECISION_NORM else np.float64
        product = self._expand(slot_ids, centred, dtype) @ self.factors.astype(dtype)

        query_idx, col_idx = np.nonzero(slot_ids > len(self.common))
        rare = slot_ids[query_idx, col_idx] - len(self.common) - 1
        counts = self.rare_counts[rare]
        donor_idx = self.rare_holders[
            np.arange(counts.sum())
            + (self.rare_ends[rare] - counts.cumsum()).repeat(counts)
        ]
        np.subtract.at(
            product.ravel(),
            (query_idx * len(self.rows)).repeat(counts) + donor_idx,
            dtype(2),
        )
        return (
            product,
            norms,
            (slot_ids.shape[1] + centred.shape[1] + 8) * np.finfo(dtype).eps * scale,
        )


class _Best:
    """Running top-k donors per query. Matrix products generate candidates, which are reranked by exact distance."""

    def __init__(
        self, queries: Points, donors: Points, k: int, radii: np.ndarray, reach: float
    ):
        self.queries = queries
        self.donors = donors
        self.k = k
        self.reach = reach
        self.rows = np.full((len(queries), k), -1)
        self.squared = np.full((len(queries), k), np.inf)
        self.radii = radii + TIE_MARGIN
        self.limits = self.radii * reach
        self._active = queries.active()
        self._candidates = []
        self._waiting = 0

    def compare(self, query_idx: np.ndarray, leaf: _Leaf) -> None:
        batch_size = max(1, _PAIRS_PER_PRODUCT // len(leaf.rows))
        for start in range(0, len(query_idx), batch_size):
            batch = query_idx[start : start + batch_size]
            query_pos, donor_pos = self._propose(
                batch, *leaf.measure(self.queries.take(batch), self._active[batch])
            )
            self._candidates.append((batch[query_pos], leaf.rows[donor_pos]))
            self._waiting += len(query_pos)
            if self._waiting > 3 * self.rows.size:
                self.settle()

    def _propose(
        self,
        batch: np.ndarray,
        product: np.ndarray,
        norms: np.ndarray,
        error: np.ndarray,
    ):
        """Return the row and column indices of the ``product`` entries that may be within their query's radius."""

        def tighten_radii(rows: np.ndarray) -> None:
            if product.shape[1] >= self.k:
                kth = np.partition(product[rows], self.k - 1, axis=1)[:, self.k - 1]
                self._lower_radii(batch[rows], kth + norms[rows] + error[rows])

        def get_cutoffs() -> np.ndarray:
            return (self.radii[batch] - norms + error).astype(product.dtype)

        tighten_radii(np.flatnonzero(np.isinf(self.radii[batch])))
        candidates = np.flatnonzero(product <= get_cutoffs()[:, None])
        rows = candidates // product.shape[1]
        tighten_radii(np.flatnonzero(np.bincount(rows) > 2 * self.k))
        return np.divmod(
            candidates[product.take(candidates) <= get_cutoffs()[rows]],
            product.shape[1],
        )

    def _lower_radii(self, query_idx: np.ndarray, kth_squared: np.ndarray) -> None:
        self.radii[query_idx] = np.minimum(
            self.radii[query_idx], kth_squared + TIE_MARGIN
        )
        self.limits[query_idx] = self.radii[query_idx] * self.reach

    def settle(self) -> None:
        """Compute exact distances for the buffered candidates and merge them into the top-k results."""
        if not self._waiting:
            return
        query_idx, donor_idx = map(np.concatenate, zip(*self._candidates))
        self._candidates, self._waiting = [], 0
        squared = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _EXACT_PAIR_BATCH_SIZE):
            batch = slice(start, start + _EXACT_PAIR_BATCH_SIZE)
            squared[batch] = self.queries.take(query_idx[batch]).squared_distances(
                self.donors.take(donor_idx[batch])
            )
        affected = np.flatnonzero(np.bincount(query_idx))
        query_idx = np.concatenate([affected.repeat(self.k), query_idx])
        donor_idx = np.concatenate([self.rows[affected].ravel(), donor_idx])
        squared = np.concatenate([self.squared[affected].ravel(), squared])
        # One composite integer key sorts several times faster than three separate keys.
        distances, rank = np.unique(rounded(squared), return_inverse=True)
        key_dims = (len(self.queries), len(distances), len(self.donors) + 1)
        order = np.argsort(
            np.ravel_multi_index((query_idx, rank, donor_idx + 1), key_dims)
        )
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(self.k)
        ]
        self.rows[affected], self.squared[affected] = (
            donor_idx[top_k_idx],
            squared[top_k_idx],
        )
        self._lower_radii(affected, self.squared[affected, -1])
