"""Task-local shingling, MinHash LSH bucketing and Jaccard comparison."""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.distributed.components import find_local_components
from tillworks.llm.words import (
    to_list_array,
    sizes_to_bounds,
    expand_groups,
    hash_windows,
    mix,
    tokenize_on_whitespace,
)

ROWS_PER_BAND = 6
SKETCH_SCHEMA = "size long, digest binary, buckets array<long>"

_PROBES_PER_BATCH = 2**18
_SHINGLES_PER_BATCH = 2048


def required_band_count(similarity: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` for pairs at ``similarity``."""
    return (
        math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**ROWS_PER_BAND))
        )
        if similarity < 1
        else 1
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, along with the per-text bounds."""
    words = tokenize_on_whitespace(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words still yields a single shingle.
    padded = np.zeros(len(words.starts) + (width - 1) * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + (width - 1) * words.rows] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    rows, positions = expand_groups(counts)
    shingles = hash_windows(
        padded, words.bounds[rows] + (width - 1) * rows + positions, width
    )
    for start, end in pairwise(sizes_to_bounds(counts).tolist()):
        shingles[start:end].sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], sizes_to_bounds(
        np.bincount(rows[is_first], minlength=len(texts))
    )


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a MinHash signature of ``bins`` values for each set.

    Uses one-permutation hashing with optimal densification (Shrivastava, ICML 2017). The hash range is split into
    bins, and each bin keeps its minimum. An empty bin probes the others in a bin-specific order shared by all sets,
    and copies the first non-empty one. An empty set yields an all-zero signature.
    """
    sizes = np.diff(bounds)
    slots = np.repeat(np.arange(len(sizes)) * bins, sizes) + (
        (shingles >> np.uint64(32)).astype(np.int64) * bins >> 32
    )
    is_min = np.diff(slots, prepend=-1) > 0
    signatures = np.zeros(len(sizes) * bins, np.uint64)
    filled = np.zeros(len(sizes) * bins, bool)
    signatures[slots[is_min]], filled[slots[is_min]] = shingles[is_min], True

    empty_slots = np.flatnonzero(~filled & np.repeat(sizes > 0, bins))
    num_attempts = 0
    while len(empty_slots):
        attempts = num_attempts + np.arange(
            np.clip(_PROBES_PER_BATCH // len(empty_slots), 1, num_attempts + 1)
        )
        probes = (
            mix(np.arange(bins)[:, None] + (attempts << 32)) % np.uint64(bins)
        ).astype(np.int64)
        candidates = (empty_slots - empty_slots % bins)[:, None] + probes[
            empty_slots % bins
        ]
        source_slots = candidates[
            np.arange(len(empty_slots)), filled[candidates].argmax(axis=1)
        ]
        signatures[empty_slots] = signatures[source_slots]
        empty_slots = empty_slots[~filled[source_slots]]
        num_attempts = num_attempts + len(attempts)
    return signatures.reshape(len(sizes), bins)


def sketch(texts: pa.Array, width: int, bands: int) -> dict:
    """Return the size and digest of each text's shingle set, plus one LSH bucket per band."""
    shingles, bounds = build_shingle_sets(texts, width)
    signatures = compute_signatures(shingles, bounds, bands * ROWS_PER_BAND).ravel()
    band_indices = np.arange(len(texts) * bands)
    buckets = hash_windows(
        signatures, band_indices * ROWS_PER_BAND, ROWS_PER_BAND
    ) ^ mix(band_indices % bands)
    return {
        "size": np.diff(bounds),
        "digest": pa.array(
            [
                hashlib.sha256(shingles[start:end]).digest()
                for start, end in pairwise(bounds)
            ]
        ),
        "buckets": to_list_array(
            buckets.view(np.int64), np.arange(len(texts) + 1) * bands
        ),
    }


def full_sets(texts: pa.Array, width: int) -> dict:
    shingles, bounds = build_shingle_sets(texts, width)
    return {"shingles": to_list_array(shingles.view(np.int64), bounds)}


def connect_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Compare a tile's query (``asking``) sets with the rest; return an edge from each merged component to its root."""
    is_query = tile["asking"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(tile)), sizes)
    _, first, inverse = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(),
        return_index=True,
        return_inverse=True,
    )
    is_shared = np.bincount(inverse, labels[rows] != labels[rows[first]][inverse]) > 0
    rows = rows[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]

    intersection = np.zeros((is_query.sum(), (~is_query).sum()), np.int64)
    for batch in range(math.ceil(is_shared.sum() / _SHINGLES_PER_BATCH)):
        matrix = np.zeros((len(tile), _SHINGLES_PER_BATCH), np.float32)
        mask = columns // _SHINGLES_PER_BATCH == batch
        matrix[rows[mask], columns[mask] % _SHINGLES_PER_BATCH] = 1
        intersection += (matrix[is_query] @ matrix[~is_query].T).astype(np.int64)

    union = sizes[is_query, None] + sizes[~is_query] - intersection
    left, right = np.nonzero(
        intersection * similarity.denominator >= union * similarity.numerator
    )
    roots = components[
        find_local_components(
            labels[is_query][left], labels[~is_query][right], len(components)
        )
    ]
    return pa.table(
        {"src": components[roots != components], "dst": roots[roots != components]}
    )
