"""Cache tokenization so each distinct word is encoded once per task instead of once per occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillworks.llm.words import to_binary_array

_CACHE_BYTES = 24 * 2**20
_CHUNKS_PER_CALL = 8192


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory`` or ``$TOKENIZER_DIR``. Tasks get the bytes and need no local file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


class ChunkEncoder:
    """Encode texts chunk by chunk, caching the results. The cache is cleared when it is full.

    ``encode`` maps chunks to lists of 32-bit token ids.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(
        self, data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the texts in ``bounds``. No token may cross a boundary in ``split_mask``."""
        is_boundary = np.append(split_mask, True)
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        num_cached = (
            len(self._chunks)
            if self._chunks.nbytes + self._ids.nbytes < _CACHE_BYTES
            else 0
        )
        # Dictionary encoding orders values by first occurrence, so new chunks come after the cached ones.
        dict_encoded = pa.concat_arrays(
            [self._chunks[:num_cached], to_binary_array(data, chunk_bounds)]
        ).dictionary_encode()
        self._chunks, uncached = dict_encoded.dictionary, dict_encoded.dictionary[
            num_cached:
        ].cast(pa.string())
        batches = (
            uncached[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], *map(self._encode, batches)]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(chunk_bounds, bounds)
        ].astype(np.int64)
