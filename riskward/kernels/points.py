"""Sparse feature vectors and conversions to and from Arrow."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SLOT = -1


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Null elements become NaN."""
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_records(block: pa.Table) -> list[dict]:
    """Convert a block to row dictionaries, with lists as NumPy arrays. Intended for a few large rows."""
    return block.to_pandas().to_dict("records")


def with_columns(block: pa.Table, **columns) -> pa.Table:
    """Return the block with the given columns added or replaced."""
    return pa.table({**dict(zip(block.column_names, block.columns)), **columns})


def hash_keys(keys: np.ndarray, bits: int = 64) -> np.ndarray:
    """Hash 64-bit keys with the SplitMix64 finaliser (Steele, Lea and Flood, 2014) and keep the top ``bits``."""
    keys = keys.astype(np.uint64)
    keys += np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    # The final xorshift does not affect the top 31 bits.
    if bits > 31:
        keys ^= keys >> np.uint64(31)
    keys >>= np.uint64(64 - bits)
    return keys


@dataclass(frozen=True)
class VectorLayout:
    """The layout of a feature vector: one indicator slot per category of each column, then the numeric features."""

    category_sizes: tuple[int, ...]
    numbers: int

    @classmethod
    def from_dict(cls, data: dict) -> VectorLayout:
        return cls(tuple(data["category_sizes"]), data["numbers"])

    @property
    def indicators(self) -> int:
        return sum(self.category_sizes)

    @property
    def width(self) -> int:
        return self.indicators + self.numbers


@dataclass(frozen=True)
class Points:
    """Sparse feature vectors: ``slots`` holds the indices of active indicators, ``numbers`` the numeric features."""

    slots: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Points:
        return cls(to_matrix(block["slots"]), to_matrix(block["numbers"]))

    @classmethod
    def numeric(cls, values: np.ndarray) -> Points:
        return cls(np.empty((len(values), 0), np.int32), values)

    def __len__(self) -> int:
        return len(self.numbers)

    def take(self, rows: np.ndarray) -> Points:
        return Points(self.slots.take(rows, axis=0), self.numbers.take(rows, axis=0))

    def coordinates(self) -> np.ndarray:
        return np.hstack([self.slots, self.numbers])

    def dense(self, layout: VectorLayout) -> np.ndarray:
        """Return the vectors as a dense matrix."""
        indicators = np.zeros((len(self), layout.indicators + 1))
        np.put_along_axis(indicators, self.slots, 1.0, axis=1)
        return np.hstack([indicators[:, :NO_SLOT], self.numbers])

    def active(self) -> np.ndarray:
        """Count the non-zero indicators of each point."""
        return np.count_nonzero(self.slots != NO_SLOT, axis=1)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each point. Equal points have equal hashes."""
        hashes = (hash_keys(self.slots) * (self.slots != NO_SLOT)).sum(
            axis=1, dtype=np.uint64
        )
        for column in self.numbers.T:
            hashes = hash_keys(hashes ^ (column + 0.0).view(np.uint64))
        return hashes

    def squared_distances(self, other: Points) -> np.ndarray:
        """Return the squared Euclidean distance from each point to the point in the same row of ``other``."""
        diffs = self.numbers - other.numbers
        slots = np.ascontiguousarray(self.slots.T)
        other_slots = np.ascontiguousarray(other.slots.T)
        mismatches = (slots != NO_SLOT).sum(axis=0) + (other_slots != NO_SLOT).sum(
            axis=0
        )
        for slot in slots:
            mismatches -= 2 * ((other_slots == slot).any(axis=0) & (slot != NO_SLOT))
        return mismatches + np.einsum("ij,ij->i", diffs, diffs)
