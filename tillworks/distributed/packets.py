"""Group billions of narrow numeric rows by shuffling them in compressed packets.

Each task buffers two million rows before flushing and writes to at most ``FAN_OUT`` partitions. If more shards are
needed, the shuffle runs in multiple stages. This keeps packets large, and the packet count scales with the row count
rather than with mappers times reducers.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.distributed.varints import zigzag_encode, segmented_cumsum, zigzag_decode

FAN_OUT = 4096

_ROWS_PER_SENDING = 2**21
# Minimum number of sorted rows at which it pays to compress each byte plane separately, with its own code table.
_LONG_PLANE = 1024
_PACKET = "shard int, size int, used binary, planes binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Equal-length arrays of 64-bit values. After the shuffle, their bits are reinterpreted as integers.
Columns = Sequence[np.ndarray]
IdColumns = tuple[int, int] | None


class _BytePlanes(NamedTuple):
    """The shard id of each row, and byte planes keyed by byte offset within the row. All-zero planes are omitted."""

    shard: np.ndarray
    planes: dict[int, np.ndarray]
    width: int


def _split_column_bytes(column: np.ndarray, number: int) -> dict[int, np.ndarray]:
    nonzero_bytes = np.flatnonzero(
        np.bitwise_or.reduce(column, keepdims=True).view(np.uint8)
    ).tolist()
    return {
        8 * number + byte: column.view(np.uint8)[byte::8].copy()
        for byte in nonzero_bytes
    }


def _to_byte_planes(columns: Columns, keys: int, shards: int) -> _BytePlanes:
    hashes = np.zeros(len(columns[0]), np.uint64)
    planes = {}
    for col_idx, column in enumerate(columns):
        bits = np.ascontiguousarray(column).view(np.uint64)
        planes |= _split_column_bytes(bits, col_idx)
        if col_idx < keys:
            hashes += bits
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
    hashes *= _ODD_MULTIPLIER
    shard_ids = (hashes >> np.uint64(32)).astype(np.uint32) % shards
    return _BytePlanes(
        shard_ids.astype(np.min_scalar_type(shards)), planes, 8 * len(columns)
    )


def _concat_plane(chunks: list[_BytePlanes], place: int) -> np.ndarray:
    arrays = [
        (
            chunk.planes[place]
            if place in chunk.planes
            else np.zeros(len(chunk.shard), np.uint8)
        )
        for chunk in chunks
    ]
    return np.concatenate(arrays)


def _delta_encode(chunks: list[_BytePlanes], ids: tuple[int, int]) -> _BytePlanes:
    """Sort each shard's rows by the low 32 bits of the two ``ids`` columns, then delta-encode those columns."""
    shard_ids = np.concatenate([chunk.shard for chunk in chunks])
    byte_offsets = sorted({offset for chunk in chunks for offset in chunk.planes})
    columns = {col_idx: np.zeros(len(shard_ids), np.int64) for col_idx in ids}
    for offset in byte_offsets:
        if offset // 8 in ids:
            columns[offset // 8].view(np.uint8)[offset % 8 :: 8] = _concat_plane(
                chunks, offset
            )
    order = np.argsort(columns[ids[0]] << 32 | columns[ids[1]] & 0xFFFFFFFF)
    order = order[np.argsort(shard_ids[order], kind="stable")]
    planes = {
        offset: _concat_plane(chunks, offset)[order]
        for offset in byte_offsets
        if offset // 8 not in ids
    }
    shard_starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    for col_idx, column in columns.items():
        deltas = np.diff(column[order], prepend=0)
        deltas[shard_starts] = column[order[shard_starts]]
        planes |= _split_column_bytes(zigzag_encode(deltas), col_idx)
    return _BytePlanes(shard_ids[order], planes, chunks[0].width)


def _pack(chunks: list[_BytePlanes], ids: IdColumns) -> pa.RecordBatch:
    """Serialize rows into one packet per shard, stored byte plane by byte plane for better compression."""
    chunks = [_delta_encode(chunks, ids)] if ids else chunks
    shard_ids = np.concatenate([chunk.shard for chunk in chunks])
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    plane_mask = np.array(
        [
            any(offset in chunk.planes for chunk in chunks)
            for offset in range(chunks[0].width)
        ]
    )
    planes = np.empty((np.count_nonzero(plane_mask), len(shard_ids)), np.uint8)
    for offset, plane in zip(np.flatnonzero(plane_mask).tolist(), planes):
        _concat_plane(chunks, offset).take(order, out=plane, mode="clip")
    nonempty_shards = np.flatnonzero(sizes)
    codec = pa.Codec("zstd", 1)

    def compress(start: int, end: int) -> bytes:
        packet = planes[:, start:end]
        blocks = packet if ids and end - start >= _LONG_PLANE else [packet]
        return b"".join(
            codec.compress(block.tobytes(), asbytes=True) for block in blocks
        )

    return pa.record_batch(
        {
            "shard": nonempty_shards.astype(np.int32),
            "size": sizes[nonempty_shards].astype(np.int32),
            "used": pa.repeat(plane_mask.tobytes(), len(nonempty_shards)),
            "planes": [
                compress(*bounds)
                for bounds in pairwise([0, *np.cumsum(sizes[nonempty_shards]).tolist()])
            ],
        }
    )


def _emit_packets(
    chunks: Iterable[Columns], keys: int, shards: int, ids: IdColumns = None
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(_to_byte_planes(chunk, keys, shards))
        buffered_rows += len(chunk[0])
        if buffered_rows >= _ROWS_PER_SENDING:
            yield _pack(buffer, ids)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _pack(buffer, ids)


def _unpack(packets: pa.Table | pa.RecordBatch, ids: IdColumns = None) -> np.ndarray:
    bounds = [0, *np.cumsum(packets["size"].to_numpy(), dtype=np.int64).tolist()]
    plane_masks = np.frombuffer(b"".join(packets["used"].to_pylist()), bool).reshape(
        len(packets), -1
    )
    byte_offsets = np.flatnonzero(plane_masks.any(axis=0))
    codec = pa.Codec("zstd")
    planes = np.zeros((len(byte_offsets), bounds[-1]), np.uint8)
    for (start, end), plane_mask, packet in zip(
        pairwise(bounds), plane_masks[:, byte_offsets], packets["planes"]
    ):
        data = codec.decompress(
            packet.as_buffer(), np.count_nonzero(plane_mask) * (end - start)
        )
        planes[plane_mask, start:end] = np.frombuffer(data, np.uint8).reshape(
            -1, end - start
        )
    columns = np.zeros((plane_masks.shape[1] // 8, 8 * bounds[-1]), np.uint8)
    for offset, plane in zip(byte_offsets, planes):
        columns[offset // 8, offset % 8 :: 8] = plane
    columns = columns.view(np.int64)
    for col_idx in ids or ():
        columns[col_idx] = segmented_cumsum(
            zigzag_decode(columns[col_idx]), np.diff(bounds)
        )
    return columns


def _reshard_packets(
    batches: Iterator[pa.RecordBatch], keys: int, shards: int, ids: IdColumns
) -> Iterator[pa.RecordBatch]:
    return _emit_packets((_unpack(batch, ids) for batch in batches), keys, shards, ids)


def _plan_shard_counts(shards: int) -> list[int]:
    """Return the shard count after each shuffle stage. Each divides the next, and the last is at least ``shards``."""
    if shards <= FAN_OUT:
        return [shards]
    prior_counts = _plan_shard_counts(max(math.ceil(shards / FAN_OUT), FAN_OUT // 4))
    return [*prior_counts, prior_counts[-1] * math.ceil(shards / prior_counts[-1])]


def map_shards(
    source_df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
    shards: int,
    keys: int = 1,
    ids: IdColumns = None,
) -> DataFrame:
    """Apply ``map_fn`` to ``source_df``, shard the resulting rows, and apply ``reduce_fn`` to each shard's columns.

    Rows are hash-partitioned on their first ``keys`` columns. Each shard must fit in a single task's memory.
    If ``ids`` gives the indices of two id columns, rows are sorted by them so that the ids delta-encode compactly.
    """
    shard_counts = _plan_shard_counts(shards)

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            yield from reduce_fn(
                _unpack(pa.Table.from_batches(input_batches), ids)
            ).to_batches(2**16)

    packets = source_df.mapInArrow(
        lambda batches: _emit_packets(map_fn(batches), keys, shard_counts[0], ids),
        _PACKET,
    )
    for current_shards, next_shards in pairwise(shard_counts):
        packets = packets.repartitionById(current_shards, "shard")
        packets = packets.mapInArrow(
            partial(_reshard_packets, keys=keys, shards=next_shards, ids=ids), _PACKET
        )
    return packets.repartitionById(shard_counts[-1], "shard").mapInArrow(
        reduce_shard, schema
    )
