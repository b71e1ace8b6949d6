"""Sums of squared differences between blocks and windows, using the number-theoretic transform.

All arithmetic is on integers modulo `PRIME`, so there is no rounding error. Matrices hold one
sequence per column, which lets NumPy transform many short sequences at once.
"""

from __future__ import annotations

import numpy as np

# 15 * 2**27 + 1, and a primitive root of it. Sums of a few products of residues fit in 64 bits.
PRIME = 2_013_265_921
_PRIMITIVE_ROOT = 31


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo `PRIME`, starting at exponent 0."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        multiplier = pow(base, len(powers), PRIME)
        powers = np.append(powers, powers[: count - len(powers)] * multiplier % PRIME)
    return powers


class BlockMatcher:
    """Compares blocks against windows at every offset. The window `size` must be a power of two."""

    def __init__(self, size: int):
        if size & (size - 1) or (PRIME - 1) % size:
            raise ValueError(f"there is no transform of size {size}")
        root = pow(_PRIMITIVE_ROOT, (PRIME - 1) // size, PRIME)
        self._size = size
        self._halves = [size >> stage for stage in range(1, size.bit_length())]
        self._roots = modular_powers(root, size // 2)[:, None]
        self._inverse_roots = modular_powers(pow(root, -1, PRIME), size // 2)[:, None]

    def squared_differences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return a matrix where [d, i] is the sum over j of (blocks[j, i] - windows[d + j, i]) ** 2.

        This is computed as the two sums of squares minus twice the cross-correlation, which takes
        one pointwise product of spectra.
        """
        length = len(blocks)
        kernel = np.zeros_like(windows)
        kernel[:length] = (
            blocks[::-1] * (-2 * pow(self._size, -1, PRIME) % PRIME) % PRIME
        )
        spectrum = self._forward(kernel) * self._forward(windows.copy()) % PRIME
        sums = self._backward(spectrum)[length - 1 :]

        cumulative_squares = np.cumsum(windows * windows % PRIME, axis=0)
        sums += cumulative_squares[length - 1 :] + (blocks * blocks % PRIME).sum(axis=0)
        sums[1:] -= cumulative_squares[:-length]
        return sums % PRIME

    def _forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the forward NTT in place, producing the bit-reversed order `_backward` expects."""
        for half in self._halves:
            low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
            difference = low + PRIME - high
            _reduce_mod_prime(low + high, into=low)
            if half == 1:
                _reduce_mod_prime(difference, into=high)
            else:
                difference *= self._roots[:: self._size // (2 * half)]
                np.remainder(difference, PRIME, out=high)
        return values

    def _backward(self, values: np.ndarray) -> np.ndarray:
        """Invert `_forward` in place, without normalizing by the transform size."""
        for half in reversed(self._halves):
            low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
            roots = self._inverse_roots[:: self._size // (2 * half)]
            twiddled = high.copy() if half == 1 else high * roots % PRIME
            _reduce_mod_prime(low + PRIME - twiddled, into=high)
            _reduce_mod_prime(low + twiddled, into=low)
        return values


def _reduce_mod_prime(values: np.ndarray, into: np.ndarray) -> None:
    """Write `values % PRIME` to `into`, for values below `2 * PRIME`.

    Unsigned subtraction wraps around to a huge value on underflow, so the minimum is the residue.
    """
    np.minimum(values, values - PRIME, out=into)
