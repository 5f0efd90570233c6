"""Compute indices on the Hilbert curve, a space-filling curve on which consecutive grid cells are always adjacent."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coordinates``.

    Each coordinate has ``bits`` bits, and the total across all dimensions must not exceed 63. This is a vectorised
    implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(coordinates.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the index's Gray code, so decode each by XOR with the previous decoded bit.
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys
