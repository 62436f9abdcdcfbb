"""Random forest utilities: deterministic bootstrap weights and feature binning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from riskward.kernels.points import NO_SLOT, VectorLayout, Points, hash_keys
from riskward.kernels.trees import Features

_DRAW_BITS = 12
_MAX_TABULATED_MEAN = 32


@cache
def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table of evenly spaced Poisson quantiles for each mean up to ``_MAX_TABULATED_MEAN``."""
    probabilities = (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    outcomes = np.arange(1, 4 * _MAX_TABULATED_MEAN)
    pmfs = (
        np.exp(-mean) * np.cumprod([1.0, *(mean / outcomes)])
        for mean in range(_MAX_TABULATED_MEAN + 1)
    )
    return np.array(
        [np.searchsorted(pmf.cumsum(), probabilities) for pmf in pmfs], float
    )


def bootstrap_weights(keys: np.ndarray, copies: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, where a row represents ``copies`` identical records.

    The Poisson draws are derived from the rows' 64-bit keys, so every pass and task retry sees the same sample
    regardless of partitioning.
    """
    table_idx = hash_keys(
        keys.view(np.uint64) ^ hash_keys(np.array([tree])), _DRAW_BITS
    ).view(np.int64)
    overflow_rows = np.flatnonzero(copies > _MAX_TABULATED_MEAN)
    table_idx += copies << _DRAW_BITS
    table_idx[overflow_rows] -= (
        copies[overflow_rows] - _MAX_TABULATED_MEAN
    ) << _DRAW_BITS
    draws = _poisson_quantiles().take(table_idx)
    scale = np.sqrt(copies[overflow_rows] / _MAX_TABULATED_MEAN)
    draws[overflow_rows] = np.rint(
        copies[overflow_rows] + (draws[overflow_rows] - _MAX_TABULATED_MEAN) * scale
    )
    return draws


@dataclass(frozen=True)
class Binning:
    """Encodes feature vectors for trees: categorical slots are kept and numeric features are binned by ``edges``."""

    layout: VectorLayout
    edges: Sequence[np.ndarray]

    @classmethod
    def between(
        cls, layout: VectorLayout, adjacent_values: Iterable[tuple[int, float, float]]
    ) -> Binning:
        """Place a bin edge between each pair of adjacent values, given as (numeric feature index, lower, upper)."""
        edges = [[] for _ in range(layout.numbers)]
        for feature_idx, lower, upper in sorted(adjacent_values):
            # Offset the edge slightly so that rounding cannot determine the bin of a new value at the exact midpoint.
            edges[feature_idx].append(lower + (upper - lower) * 0.499999)
        return cls(layout, [np.array(feature_edges) for feature_edges in edges])

    @cached_property
    def features(self) -> Features:
        sizes = np.array(self.layout.category_sizes, int)
        num_indicators = self.layout.indicators
        return Features(
            column=np.concatenate(
                [
                    np.arange(len(sizes)).repeat(sizes),
                    len(sizes) + np.arange(len(self.edges)),
                ]
            ),
            match=np.concatenate(
                [np.arange(num_indicators), np.zeros(len(self.edges), int)]
            ),
            top=np.array([1] * num_indicators + [len(edges) for edges in self.edges]),
        )

    @property
    def _code_type(self) -> np.dtype:
        return np.min_scalar_type(1 + max([self.layout.width, *map(len, self.edges)]))

    @property
    def row_type(self) -> pa.DataType:
        """The fixed-size binary type that holds one point's packed codes."""
        return pa.binary(
            (len(self.layout.category_sizes) + len(self.edges) + 1)
            * self._code_type.itemsize
        )

    def pack(self, points: Points) -> pa.Array:
        """Serialize each point's codes to bytes. The last code holds the point's extra active indicator, if any."""
        num_categorical = len(self.layout.category_sizes)
        slots = np.vstack([points.slots.T, np.full(len(points), NO_SLOT)])[
            : num_categorical + 1
        ]
        slots = np.where(slots == NO_SLOT, self.layout.width, slots)
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, points.numbers.T)
        ]
        codes = np.column_stack(
            [*slots[:num_categorical], *bins, slots[num_categorical]]
        ).astype(self._code_type, order="C")
        return pa.Array.from_buffers(
            self.row_type, len(codes), [None, pa.py_buffer(codes)]
        ).cast(pa.binary())

    def unpack(self, packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the codes as a (columns, points) matrix, and the extra indicators (None if no point has one)."""
        num_cols = len(self.layout.category_sizes) + len(self.edges) + 1
        rows = packed.combine_chunks().cast(self.row_type)
        codes = np.frombuffer(rows.buffers()[1], self._code_type)[
            rows.offset * num_cols :
        ][: len(rows) * num_cols]
        *feature_codes, extra_slots = codes.reshape(-1, num_cols).T
        return np.array(feature_codes), (
            extra_slots.astype(int)
            if (extra_slots != self.layout.width).any()
            else None
        )
