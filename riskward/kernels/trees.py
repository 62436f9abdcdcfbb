"""Classification trees stored as flat arrays."""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

LEAF = -1

# Approximate ratio of the trees' in-memory size to their serialised size.
UNPACKED_RATIO = 8

# Maximum number of features stored as bit planes (one bit per row). Bounds memory for high-cardinality columns.
MAX_PLANES = 1_024

_TRAVERSAL_STEPS_PER_PASS = 5


@dataclass(frozen=True)
class Features:
    """The mapping from ``codes``, an unsigned matrix with one row per data column, to feature bins.

    The bin is ``min(code XOR match, top)``. An ordinal feature has ``match`` 0, so its bin is its code. An indicator
    has ``top`` 1, so its bin is 0 exactly when the code equals ``match``; one-hot columns are never materialised.
    """

    column: np.ndarray
    match: np.ndarray
    top: np.ndarray

    @classmethod
    def ordered(cls, n_bins: np.ndarray) -> Features:
        return cls(
            np.arange(len(n_bins)), np.zeros(len(n_bins), int), np.asarray(n_bins) - 1
        )

    def __len__(self) -> int:
        return len(self.column)

    @cached_property
    def planes(self) -> np.ndarray:
        """The 1-based bit plane ID of the first ``MAX_PLANES`` features with up to two bins, and 0 for all others."""
        plane_ids = np.cumsum(self.top <= 1)
        return np.where((self.top <= 1) & (plane_ids <= MAX_PLANES), plane_ids, 0)

    def take(self, indices: np.ndarray) -> Features:
        return Features(self.column[indices], self.match[indices], self.top[indices])


@dataclass(frozen=True)
class Trees:
    """The nodes of several trees with their weighted class ``counts``. The first ``roots`` nodes are the roots.

    A row is routed to child ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds the threshold ``cut``.
    """

    roots: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> Trees:
        """Deserialise trees. Also supports the legacy uncompressed format: root count, split arrays, class counts."""
        stream = io.BytesIO(data)
        if not (header := np.load(stream)).ndim:
            return cls(int(header), *np.load(stream).astype(int), np.load(stream))
        (n_roots, n_nodes, n_splits, *widths), columns = header.tolist(), []
        lengths = [n_splits, n_splits, n_splits, *[n_nodes] * (len(widths) - 3)]
        for length, width in zip(lengths, widths):
            decompressed = pa.decompress(
                stream.read(int.from_bytes(stream.read(4))), length * width, "zstd"
            )
            columns.append(
                np.frombuffer(decompressed, np.uint8)
                .reshape(width, length)
                .T.flatten()
                .view(f"<u{width}")
            )
        features, thresholds, deltas, is_internal, *counts = columns
        feature = np.zeros(n_nodes, int)
        cut = np.zeros(n_nodes, int)
        left = np.full(n_nodes, LEAF)
        idx = np.flatnonzero(is_internal)
        feature[idx], cut[idx], left[idx] = (
            features,
            thresholds,
            _delta_decode_children(deltas, idx, n_nodes),
        )
        return cls(n_roots, feature, cut, left, np.column_stack(counts))

    def to_bytes(self) -> bytes:
        """Serialise as a header followed by each column in its narrowest dtype, byte-shuffled and compressed.

        Leaves store only class counts.
        """
        stream = io.BytesIO()
        internal = np.flatnonzero(self.left != LEAF)
        n_nodes = len(self.left)
        splits = (
            self.feature[internal],
            self.cut[internal],
            _delta_encode_children(self.left[internal], internal, n_nodes),
        )
        columns = [*splits, self.left != LEAF, *self.counts.T]
        widths = [
            np.min_scalar_type(int(column.max(initial=0))).itemsize
            for column in columns
        ]
        np.save(stream, np.array([self.roots, n_nodes, len(internal), *widths]))
        for column, width in zip(columns, widths):
            byte_planes = (
                column.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
            )
            compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
            stream.write(len(compressed).to_bytes(4) + compressed)
        return stream.getvalue()

    @cached_property
    def sizes(self) -> np.ndarray:
        return row_sums(self.counts)

    @cached_property
    def parents(self) -> np.ndarray:
        """Each node's parent index. A root is its own parent."""
        parents = np.arange(len(self.left))
        internal = np.flatnonzero(self.left != LEAF)
        parents[self.left[internal]] = parents[self.left[internal] + 1] = internal
        return parents

    @cached_property
    def ancestry(self) -> tuple[np.ndarray, np.ndarray]:
        """Each node's root and depth."""
        ancestors = self.parents
        depths = (np.arange(len(self.left)) >= self.roots).astype(int)
        while (ancestors >= self.roots).any():
            ancestors, depths = ancestors[ancestors], depths + depths[ancestors]
        return ancestors, depths

    def path_to(self, node: int) -> list[int]:
        """Return the branch (0 for left, 1 for right) taken at each split from the root to ``node``."""
        parent = self.parents[node]
        return (
            []
            if parent == node
            else [*self.path_to(parent), int(node - self.left[parent])]
        )

    def shares(self) -> np.ndarray:
        """Return the class proportions of each node."""
        return self.counts / np.maximum(self.sizes, 1)[:, None]

    def stops(self, max_depth: int, min_rows: int) -> np.ndarray:
        """Map each node to itself or, if the stricter limits would prune it, to its nearest remaining ancestor."""
        is_retained = (self.ancestry[1] <= max_depth) & (
            self.sizes[self.parents] >= min_rows
        )
        targets = np.where(is_retained, np.arange(len(self.left)), self.parents)
        while ((next_targets := targets[targets]) != targets).any():
            targets = next_targets
        return targets

    def impurity_falls(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the root, feature and row-weighted Gini impurity decrease of each split."""
        internal = np.flatnonzero(self.left != LEAF)
        purities = purity(self.counts, self.sizes)
        gains = (
            purities[self.left[internal]]
            + purities[self.left[internal] + 1]
            - purities[internal]
        )
        return (
            self.ancestry[0][internal],
            self.feature[internal],
            np.maximum(gains, 0.0),
        )

    def leaves(
        self,
        features: Features,
        codes: np.ndarray,
        extra_indicators: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each row's leaf in each tree. ``extra_indicators`` gives one more indicator per row to treat as 1."""
        n_rows = codes.shape[1]
        split_features = features.take(self.feature)
        is_leaf = self.left == LEAF
        # Leaves point to themselves, so finished rows only need to be filtered out every few steps.
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.left)
        thresholds = np.where(is_leaf, np.iinfo(codes.dtype).max, self.cut).astype(
            codes.dtype
        )
        offsets = split_features.column * n_rows
        matches = split_features.match.astype(codes.dtype)
        leaves = np.arange(self.roots).repeat(n_rows)
        rows = np.tile(np.arange(n_rows), self.roots)
        nodes, entries = leaves, np.arange(len(leaves))
        while len(entries):
            extra = None if extra_indicators is None else extra_indicators.take(rows)
            for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                go_right = codes.take(offsets.take(nodes) + rows) ^ matches.take(
                    nodes
                ) > thresholds.take(nodes)
                if extra is not None:
                    go_right &= extra != self.feature.take(nodes)
                nodes = left.take(nodes) + go_right
            leaves[entries] = nodes
            active = np.flatnonzero(~is_leaf.take(nodes))
            entries = entries.take(active)
            nodes = nodes.take(active)
            rows = rows.take(active)
        return leaves.reshape(self.roots, n_rows)


def _delta_encode_children(
    left: np.ndarray, internal: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Delta-encode child indices, separately for even and odd nodes. Growth order keeps nearly all deltas small."""
    deltas = np.empty_like(left)
    for parity_mask in (internal % 2 == 0, internal % 2 == 1):
        deltas[parity_mask] = np.diff(left[parity_mask], prepend=0) % n_nodes
    return deltas


def _delta_decode_children(
    deltas: np.ndarray, internal: np.ndarray, n_nodes: int
) -> np.ndarray:
    left = np.empty(len(deltas), int)
    for parity_mask in (internal % 2 == 0, internal % 2 == 1):
        left[parity_mask] = deltas[parity_mask].cumsum(dtype=int) % n_nodes
    return left


def row_sums(counts: np.ndarray) -> np.ndarray:
    return counts @ np.ones(counts.shape[1])


def purity(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return ``row count * (1 - Gini impurity)``, the score that splits maximise."""
    return row_sums(np.square(counts, dtype=float)) / np.maximum(sizes, 1)
