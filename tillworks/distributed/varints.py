"""Vectorized varint encoding for many short integer lists. Small values take a single byte."""

import numpy as np

_LENGTH_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def segmented_arange(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based indices within consecutive segments of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values`` within consecutive segments, whose ``sizes`` must be positive."""
    totals = np.cumsum(values)
    starts = np.cumsum(sizes) - sizes
    return totals - np.repeat(totals[starts] - values[starts], sizes)


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit so that small negative values also encode compactly."""
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(values & 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit ``values`` as varints, seven bits per byte. Return the bytes and each value's encoded length."""
    values = values.view(np.uint64)
    lengths = np.searchsorted(_LENGTH_THRESHOLDS, values, side="right") + 1
    data = (
        np.repeat(values, lengths) >> (7 * segmented_arange(lengths)).view(np.uint64)
    ).astype(np.uint8) | 128
    data[np.cumsum(lengths) - 1] &= 127
    return data, lengths


def decode(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints in ``data``. Return the values and their starting byte offsets."""
    lengths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    starts = np.cumsum(lengths) - lengths
    payloads = (data & 127).astype(np.uint64) << (7 * segmented_arange(lengths)).view(
        np.uint64
    )
    return np.add.reduceat(payloads, starts).view(np.int64), starts
