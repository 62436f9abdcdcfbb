"""Bitsets of the rows in each tree node, so that one instruction can count or split up to 64 rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskward.kernels.trees import Features

WORD_BITS = 64

_COMPARISON_BATCH_SIZE = 1 << 19


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    pad_width = -values.shape[1] % multiple
    return (
        np.hstack([values, np.zeros((len(values), pad_width), values.dtype)])
        if pad_width
        else values
    )


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each matrix row into 64-bit words, setting a bit for each nonzero value."""
    return np.ascontiguousarray(
        _pad_to_multiple(np.packbits(flags, axis=1, bitorder="little"), WORD_BITS // 8)
    ).view("<u8")


def get_set_bit_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits, treating the words as one contiguous bitset."""
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )


class PackedRows(NamedTuple):
    """Row ``codes`` padded to a word boundary, with a bitset of the upper-bin rows for each of ``Features.planes``."""

    codes: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, features: Features, codes: np.ndarray) -> PackedRows:
        codes = _pad_to_multiple(codes, WORD_BITS)
        binary_features = features.take(np.flatnonzero(features.planes))
        planes = np.zeros(
            (1 + len(binary_features), codes.shape[1] // WORD_BITS), np.uint64
        )
        match_codes = binary_features.match.astype(codes.dtype)
        batch_size = max(1, _COMPARISON_BATCH_SIZE // codes.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(binary_features), batch_size)
        ):
            planes[1:][batch] = pack_bits(
                codes[binary_features.column[batch]] != match_codes[batch, None]
            )
        return cls(codes, planes)

    @property
    def words(self) -> int:
        return self.planes.shape[1]

    def bins(self, features: Features, word_idx: np.ndarray) -> np.ndarray:
        """For each (feature, word) pair, return that feature's bin for every row in the word."""
        bins = self.codes.reshape(-1, WORD_BITS).take(
            features.column * self.words + word_idx, axis=0
        )
        if (features.top <= 1).any():
            bins ^= features.match.astype(bins.dtype)[:, None]
            np.minimum(bins, features.top.astype(bins.dtype)[:, None], out=bins)
        return bins


class Sample(NamedTuple):
    """A weighted sample in which each entry is a bitmask of rows that share a word, node, label and weight.

    A row's total weight is the sum of the weights of the entries that contain it.
    """

    nodes: np.ndarray
    masks: np.ndarray
    words: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def at_roots(cls, num_roots: int, num_words: int) -> Sample:
        """Assign every row to every root node. Labels and weights are applied later by ``weighted``."""
        nodes, word_idx = np.indices((num_roots, num_words)).reshape(2, -1)
        return cls(
            nodes,
            np.full(len(nodes), ~np.uint64(0)),
            word_idx,
            np.zeros(len(nodes), int),
            np.ones(len(nodes)),
        )

    def weighted(
        self,
        node_trees: np.ndarray,
        num_classes: int,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Sample:
        """Split the entries by label and by each bit of the integer ``weights`` for the node's tree."""
        max_weight = max(1, int(weights.max()))
        weights, bit_values = weights.astype(np.min_scalar_type(max_weight)), [
            1 << bit for bit in range(max_weight.bit_length())
        ]
        class_masks = pack_bits(
            np.array([labels == label for label in range(num_classes)])
        )
        flat_idx = node_trees.take(self.nodes) * class_masks.shape[1] + self.words
        masks = np.array(
            [pack_bits(weights & bit_value).take(flat_idx) for bit_value in bit_values]
        )
        masks = masks & (class_masks.take(self.words, axis=1) & self.masks)[:, None]
        nonzero_idx = np.flatnonzero(masks != 0)
        label, bit, entry = np.unravel_index(nonzero_idx, masks.shape)
        return Sample(
            self.nodes[entry],
            masks.take(nonzero_idx),
            self.words[entry],
            label,
            np.array(bit_values, float)[bit],
        )

    def repacked(
        self, features: Features, rows: PackedRows
    ) -> tuple[PackedRows, Sample]:
        """Compact the sample into the fewest words by making rows with the same node, label and weight contiguous."""
        sizes = np.bitwise_count(self.masks).astype(int)
        row_idx = get_set_bit_indices(self.masks) + (
            (self.words - np.arange(len(sizes))) * WORD_BITS
        ).repeat(sizes)
        key_changed = (
            (np.diff(self.nodes) != 0)
            | (np.diff(self.labels) != 0)
            | (np.diff(self.weights) != 0)
        )
        run_starts = np.flatnonzero(np.append(True, key_changed))
        is_run_start = np.zeros(len(row_idx), bool)
        is_run_start[(sizes.cumsum() - sizes)[run_starts]] = True
        is_entry_start = is_run_start.copy()
        is_entry_start[::WORD_BITS] = True
        entry_starts = np.flatnonzero(is_entry_start)
        unused_bits = WORD_BITS - np.diff(entry_starts, append=len(row_idx))
        shifts = entry_starts % WORD_BITS
        masks = (
            ~np.uint64(0) >> unused_bits.astype(np.uint64) << shifts.astype(np.uint64)
        )
        entry = run_starts[is_run_start[entry_starts].cumsum() - 1]
        sample = Sample(
            self.nodes[entry],
            masks,
            entry_starts // WORD_BITS,
            self.labels[entry],
            self.weights[entry],
        )
        return (
            PackedRows.of(features, rows.codes.take(row_idx, axis=1, mode="clip")),
            sample,
        )
