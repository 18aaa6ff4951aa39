"""SetSketch registers and their joint estimator (Ertl, VLDB 2021).

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized on a negative log scale with base ``BASE``. The sketch of a union is therefore
the register-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

import numpy as np

from fourmill.llm.tokens import Ragged, mix64, odd_constants
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# The paper's parameters for two-byte registers, which cover sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = 65_535

_ELEMENTS_PER_CHUNK = 1 << 16
_GRID = np.linspace(0, 1, 41)


def sketch(sets: Ragged, n_registers: int) -> np.ndarray:
    """Compute a sketch for each row of hashes. Long rows are sketched in chunks and merged."""
    registers = np.zeros((len(sets.lengths), n_registers), np.uint16)
    rows = sets.rows
    for start in range(0, len(rows), _ELEMENTS_PER_CHUNK):
        chunk = slice(start, start + _ELEMENTS_PER_CHUNK)
        minima = _compute_register_minima(
            sets.values[chunk], rows[chunk] - rows[start], n_registers
        )
        quantized = np.clip(
            1 - np.log(minima) / np.log(BASE), 0, _MAX_REGISTER_VALUE
        ).astype(np.uint16)
        merged = registers[rows[start] : rows[start] + len(quantized)]
        np.maximum(merged, quantized, out=merged)
    return registers


def _compute_register_minima(
    elements: np.ndarray, rows: np.ndarray, n_registers: int
) -> np.ndarray:
    """Draw each element's values in ascending order, stopping once they cannot lower any register.

    Using exponential gaps and assigning each value to a random register keeps the registers
    independent. A set then needs about its cardinality plus ``n_registers * log(n_registers)``
    draws, rather than their product.
    """
    minima = np.full((rows[-1] + 1, n_registers), np.inf)
    last_values, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        batch_size = max(1, n_drawn // 3)
        bits = mix64(elements + odd_constants(batch_size, seed=n_drawn)[:, None])
        values = np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32) * (
            -1 / (RATE * n_registers)
        )
        values[0] += last_values
        np.cumsum(values, axis=0, out=values)
        register_indices = ((bits & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (register_indices + rows * n_registers).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1, active]
        n_drawn += batch_size
    return minima


class JointEstimate:
    """A Jaccard similarity estimator for pairs of sketches with known set sizes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray):
        self._above = (left > right).sum(axis=1, keepdims=True)
        self._below = (left < right).sum(axis=1, keepdims=True)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = sizes[:, :1] / sizes.sum(axis=1, keepdims=True)
        self.ceiling = sizes.min(axis=1) / sizes.max(axis=1)

    def log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the observed counts of greater, smaller and equal registers.

        ``jaccard`` holds one row of candidate similarities per pair.
        """
        left = self._left_share
        right = 1 - self._left_share
        p_above = _greater_register_probability(left - right * jaccard)
        p_below = _greater_register_probability(right - left * jaccard)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log1p(-p_above - p_below)
        )

    def most_likely(self) -> np.ndarray:
        """Grid-search each pair's maximum-likelihood similarity, in steps of 1/40 of its range."""
        best_indices = self.log_likelihood(self.ceiling[:, None] * _GRID).argmax(axis=1)
        return self.ceiling * _GRID[best_indices]


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to this set.
    """
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
