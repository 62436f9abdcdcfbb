"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskward.llm.texts import splitmix64, split_words

# Size of the permutation domain. Shingle collisions can only make sets appear more similar.
PERMUTATION_SIZE = 1 << 21

_SHINGLE_BATCH_SIZE = 512


@cache
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a view of the second whose column k is its circular shift by k."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(PERMUTATION_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets, MinHash signatures and LSH buckets.

    Two sets with Jaccard similarity J share no bucket with probability about ``(1 - J ** rows) ** bands``. With the
    defaults, that is one in a million at J = 0.75 and two in a billion at J = 0.8.
    """

    shingle_words: int = 5
    bands: int = 51
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.LargeBinaryArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words = split_words(texts, lower=True)
        width = self.shingle_words
        # Zero-pad between texts so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * width] = words.hashes[
            words.codes
        ]
        shingles = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingles = splitmix64(shingles + padded[offset : offset - width])
        starts = words.bounds[:-1] + np.arange(len(texts)) * width
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(shingles[start:end].view(np.int64))
            for start, end in zip(starts, ends)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures, where coordinate k is the permuted set's minimum in the k-shifted second permutation."""
        initial_permutation, shifted = _build_permutations(
            self.seed, self.bands * self.rows
        )
        signatures = np.full(
            (len(shingle_sets), self.bands * self.rows), PERMUTATION_SIZE, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            indices = initial_permutation[shingles & (PERMUTATION_SIZE - 1)]
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each set and band, a hash of the band number and its signature values."""
        banded = (
            self.signatures(shingle_sets)
            .reshape(len(shingle_sets), self.bands, self.rows)
            .astype(np.uint64)
        )
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = splitmix64(keys + banded[:, :, row])
        return keys.view(np.int64)
