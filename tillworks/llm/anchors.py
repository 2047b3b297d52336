"""Find repeated passages by probing an index of fixed-size word blocks with sliding windows of the same length.

There is one probe per word, too many to shuffle as rows, so probes are batched into packets at about 11 bytes a probe.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillworks.distributed.packets import map_shards
from tillworks.llm.frames import make_slice_mapper
from tillworks.llm.words import (
    WordSpans,
    covered,
    expand_groups,
    hash_windows,
    mix,
    tokenize_on_whitespace,
)
from tillworks.session import estimate_num_partitions

_BYTES_PER_WORD = 6
_HIT_COLUMNS = ["doc", "tie", "start", "source_doc", "source_tie", "source_start"]

# A probe is a row of int64 values: one or more key hashes followed by these fields. The last field holds twice the
# start offset, plus 1 if the probe is also indexed.
_DOC, _TIE, _START = -3, -2, -1


def _find_matching_indices(keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys present in ``target_keys``. A bitmap of low bits prefilters most non-matches."""
    mask = (1 << (16 * len(target_keys)).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[target_keys & mask] = True
    candidates = np.flatnonzero(bitmap.take(keys & mask))
    return candidates[
        pc.is_in(pa.array(keys[candidates]), pa.array(target_keys)).to_numpy(
            zero_copy_only=False
        )
    ]


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once."""
    sorted_keys = np.sort(keys)
    return _find_matching_indices(
        keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    )


def _match_first_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each repeat of a key, and the index of that key's first occurrence."""
    indices = _find_duplicate_indices(keys)
    _, unique_indices, inverse = np.unique(
        keys[indices], return_index=True, return_inverse=True
    )
    first_indices = indices[unique_indices][inverse]
    return indices[indices != first_indices], first_indices[indices != first_indices]


def _salt_duplicate_probes(probes: np.ndarray) -> np.ndarray:
    """Salt a slice's duplicate probes. Only the first keeps its key and represents the others in the index.

    Duplicates match the first occurrence on a salted key, so a passage common to all texts does not skew any shard.
    """
    dup_indices, first_indices = _match_first_occurrences(probes[:, 0].copy())
    is_indexed = probes[dup_indices, _START] & 1 == 1
    probes[first_indices[is_indexed], _START] |= 1
    # Within a repeated span, only the indexed probes and the two endpoints are needed.
    is_interior = (
        np.minimum(probes[dup_indices, _START], probes[first_indices, _START]) > 1
    )
    extends_span = (
        (np.diff(dup_indices, prepend=-2) == 1)
        & (np.diff(first_indices, prepend=-2) == 1)
        & is_interior
    )
    is_needed = is_indexed | ~(extends_span & np.roll(extends_span, -1))
    representatives = np.unique(first_indices[is_needed])
    salted, sources = (
        probes[np.concatenate([representatives, idx[is_needed]])]
        for idx in (dup_indices, first_indices)
    )
    salted[:, 0] ^= mix(sources[:, _DOC] ^ sources[:, _TIE]).view(np.int64)
    salted[:, _START] |= 1
    return np.concatenate(
        [probes.take(np.delete(np.arange(len(probes)), dup_indices), axis=0), salted]
    )


def _probe_shard(columns: np.ndarray) -> pa.Table:
    probes = columns[:, _find_duplicate_indices(columns[0])].T
    matches = probes[
        _find_matching_indices(probes[:, 0], probes[probes[:, _START] & 1 == 1, 0])
    ]
    matches[:, _START] >>= 1
    matches = matches[np.lexsort(matches.T[::-1])]
    is_group_start = (matches[:, :_DOC] != np.roll(matches[:, :_DOC], 1, axis=0)).any(
        axis=1
    )
    earliest = matches[np.maximum.accumulate(np.arange(len(matches)) * is_group_start)]
    is_repeat = (matches != earliest).any(axis=1)
    return pa.table(
        [*matches[is_repeat, _DOC:].T, *earliest[is_repeat, _DOC:].T], _HIT_COLUMNS
    )


def _match_windows(
    texts: DataFrame,
    select_windows: Callable,
    width: int,
    seeds: Sequence[int],
    expected: int,
) -> DataFrame:
    """Match windows of ``width`` words. ``select_windows`` returns their rows, their starts and which to index."""
    spark = texts.sparkSession

    def build_probes(batch: pa.RecordBatch) -> np.ndarray:
        batch = batch.sort_by([("doc", "ascending"), ("tie", "ascending")])
        doc = batch["doc"].to_numpy()
        tie = batch["tie"].to_numpy()
        is_first = np.append(True, (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]))
        batch = batch.filter(is_first)
        doc = doc[is_first]
        tie = tie[is_first]
        words = tokenize_on_whitespace(batch["text"])
        rows, starts, is_indexed = select_windows(batch, words)
        keys = [
            hash_windows(words.hashes(seed), words.bounds[rows] + starts, width).view(
                np.int64
            )
            for seed in seeds
        ]
        return _salt_duplicate_probes(
            np.column_stack([*keys, doc[rows], tie[rows], 2 * starts + is_indexed])
        ).T

    probe_mapper = make_slice_mapper(spark, lambda batches: map(build_probes, batches))
    schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    return map_shards(
        texts,
        probe_mapper,
        _probe_shard,
        schema,
        estimate_num_partitions(spark, expected),
    )


def find_block_hits(texts: DataFrame, block_size: int) -> DataFrame:
    """Find repeated occurrences of indexed blocks and pair each with an earlier occurrence.

    ``texts`` has ``text`` and the integer sort keys ``doc`` and ``tie``. The index holds the blocks of ``block_size``
    words that start at multiples of that size. A hit is ``(doc, tie, start)`` plus the same fields for its source.
    """

    def select_all_windows(
        _: pa.RecordBatch, words: WordSpans
    ) -> tuple[np.ndarray, ...]:
        rows, starts = expand_groups(np.maximum(words.counts - block_size + 1, 0))
        return rows, starts, starts % block_size == 0

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return _match_windows(
        texts,
        select_all_windows,
        block_size,
        seeds=[0],
        expected=total_bytes // _BYTES_PER_WORD,
    )


def find_window_hits(
    texts: DataFrame, window_size: int, windows_per_edge: int, edges: int
) -> DataFrame:
    """Find repeats among the ``windows_per_edge`` windows from each start offset in the ``edges`` column.

    The ``edges`` argument is the total number of offsets. A single hit counts as a duplicate, so hashes are 128-bit.
    """

    def select_edge_windows(
        batch: pa.RecordBatch, words: WordSpans
    ) -> tuple[np.ndarray, ...]:
        starts, rows = (
            batch["edges"].flatten().to_numpy(),
            pc.list_parent_indices(batch["edges"]).to_numpy(),
        )
        num_windows = np.maximum(words.counts - window_size + 1, 0)[rows]
        lower, upper = (
            words.bounds[rows] + np.clip(starts + step, 0, num_windows)
            for step in (0, windows_per_edge)
        )
        indices = np.flatnonzero(covered(lower, upper, len(words.starts)))
        rows = words.rows[indices]
        return rows, indices - words.bounds[rows], np.ones(len(indices), bool)

    return _match_windows(
        texts,
        select_edge_windows,
        window_size,
        seeds=[1, 2],
        expected=edges * windows_per_edge,
    )
