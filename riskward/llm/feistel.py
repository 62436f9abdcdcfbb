"""A keyed permutation of the integers in [0, n) that needs no lookup table or sort."""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from riskward.llm.texts import splitmix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over all integers of an even bit width, a domain smaller than four times ``size``.

    Cycle-walking reapplies the network until the result is below ``size`` (Black and Rogaway, 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        pending = np.arange(len(indices))
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right + round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
