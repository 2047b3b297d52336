"""Vectorized tokenization and hashing for batches of texts, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a fixed pseudorandom permutation of the 64-bit integers."""
    values = values.astype(np.uint64)
    values += _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_bounds(sizes)[group_idx]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in ``mask``, splitting runs at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def hash_spans(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``units``, reading eight bytes at a time."""
    data = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    byte_lengths = (ends - starts) * units.itemsize
    lane_counts = (byte_lengths + 7) >> 3
    span_idx, lane_idx = expand_groups(lane_counts)
    last_lane = np.cumsum(lane_counts) - 1
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        (starts * units.itemsize)[span_idx] + (lane_idx << 3)
    ]
    lanes[last_lane] <<= ((-byte_lengths & 7) << 3).astype(np.uint64)
    lanes ^= mix(np.arange(lane_counts.max(initial=0)) + (seed << 32))[lane_idx]
    return mix(
        np.diff(np.cumsum(mix(lanes))[last_lane], prepend=np.uint64(0))
        + byte_lengths.astype(np.uint64)
    )


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of ``width`` consecutive ``hashes`` at each position in ``starts``."""
    rolling = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling *= _GOLDEN_RATIO_64
        rolling += hashes[offset : offset + len(rolling)]
    return mix(rolling[starts])


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each of ``values`` in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(keys, values).clip(max=len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


class WordSpans(NamedTuple):
    """A tokenized batch of texts, where word ``i`` is ``units[starts[i]:ends[i]]``.

    Text ``t`` starts at offset ``origins[t]`` in ``units`` and contains the words ``bounds[t]:bounds[t + 1]``.
    """

    units: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.units, self.starts, self.ends, seed)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of one occurrence of each distinct word, and every word's vocabulary index."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        vocab_idx = encoded.indices.to_numpy().astype(np.int64)
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[vocab_idx] = np.arange(len(vocab_idx))
        return self.starts[occurrence_idx], self.ends[occurrence_idx], vocab_idx


def _build_word_spans(
    units: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    starts, ends = find_runs(word_mask, text_offsets)
    return WordSpans(
        units, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalization. The units are bytes."""
    data, text_offsets = text_bytes(texts)
    return _build_word_spans(
        data, text_offsets, (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_letters(texts: pa.Array) -> WordSpans:
    """Split texts into lowercased runs of Unicode letters. The units are code points, with spaces around every word."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    lowercase_table = np.full(max(int(code_points.max()), 0xFF) + 1, SPACE, np.uint32)
    for code_point in [
        *range(0x100),
        *np.unique(code_points[code_points > 0xFF]).tolist(),
    ]:
        if chr(code_point).isalpha():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    units = lowercase_table.take(code_points)
    return _build_word_spans(
        units,
        sizes_to_bounds(np.array([len(text) + 1 for text in strings])) + 1,
        np.append(units != SPACE, False),
    )
