"""Hilbert curve indexing. Consecutive indices always map to adjacent grid cells."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index (Skilling, 2004). Coordinates must be below `2**bits`, at most 63 bits in total."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is the previous key bit XOR the current input bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
