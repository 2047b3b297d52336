"""Prune each row of a sparse matrix product to a small set of top-k candidates.

Score bounds do not need exact strengths, so each strength is quantized to a *level*: the leading 16 bits of the double,
accurate to within 3%. A list entry then takes about three bytes in the shuffle. The bounds account for quantization
error, so no top-k item is ever pruned; rows whose scores are too close to separate are left unresolved.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.distributed import varints
from tillworks.distributed.joins import filter_by_keys
from tillworks.distributed.packets import Columns, map_shards
from tillworks.session import estimate_num_partitions
from tillworks.sources.scratch import materialize

# Scores equal to nine decimal places are tied, so a bound must be this far below a score to rule out a tie.
TIE_MARGIN = 2e-9

_SUMMATION_TOLERANCE = 1e-9
_DROPPED_BITS = 47
_SCREENING_SCHEMA = "row long, settled boolean, tail double, vias array<long>, weights array<double>, items array<long>"


def _dequantize_strength(level: np.ndarray) -> np.ndarray:
    return (level << _DROPPED_BITS).view(np.float64)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _quantize_strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        via, item, strength = (column.to_numpy() for column in batch.columns)
        yield via, item, strength.view(np.int64) >> _DROPPED_BITS


def _pack_lists(columns: np.ndarray, depths: Sequence[int]) -> pa.Table:
    """Encode each list as one row, where ``page_n`` holds the entries first read in pass n.

    ``floor_n`` is an exclusive upper bound on the levels of all later entries. Each page is sorted by item, with items
    and levels delta-encoded.
    """
    vias, list_idx, sizes = np.unique(
        columns[0], return_inverse=True, return_counts=True
    )
    ranked, starts = np.argsort((list_idx << 16) - columns[2]), _offsets(sizes)[:-1]
    floors = [
        np.where(
            sizes > depth, columns[2][ranked.take(starts + depth, mode="clip")] + 1, 0
        )
        for depth in depths
    ]

    pass_idx = np.searchsorted(depths, varints.segmented_arange(sizes), side="right")
    ranked, pass_idx = ranked[pass_idx < len(depths)], pass_idx[pass_idx < len(depths)]
    item_idx = np.unique(columns[1][ranked], return_inverse=True)[1]
    order = ranked[
        np.argsort((list_idx[ranked] * len(depths) + pass_idx) << 32 | item_idx)
    ]
    list_idx = list_idx[order]
    entries = columns[1:, order]
    item_deltas, level_deltas = np.where(
        np.diff(list_idx, prepend=-1) > 0, entries, np.diff(entries, prepend=0)
    )
    data, lengths = varints.encode(
        np.column_stack([item_deltas, varints.zigzag_encode(level_deltas)]).ravel()
    )

    packed = {"via": vias}
    lengths = lengths[::2] + lengths[1::2]
    for page_idx, floor in enumerate(floors):
        page_mask = pass_idx == page_idx
        offsets = _offsets(
            np.bincount(list_idx[page_mask], lengths[page_mask], len(vias))
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data[np.repeat(page_mask, lengths)]),
        ]
        packed |= {
            f"floor_{page_idx}": floor,
            f"page_{page_idx}": pa.Array.from_buffers(pa.binary(), len(vias), buffers),
        }
    return pa.table(packed)


def _build_packed_lists(
    lists: DataFrame, num_entries: int, depths: Sequence[int]
) -> DataFrame:
    schema = "via long, " + ", ".join(
        f"floor_{i} long, page_{i} binary" for i in range(len(depths))
    )
    typed_df = lists.selectExpr("bigint(via)", "bigint(item)", "double(strength)")
    num_shards = estimate_num_partitions(lists.sparkSession, num_entries)
    return map_shards(
        typed_df,
        _quantize_strengths,
        partial(_pack_lists, depths=depths),
        schema,
        num_shards,
        ids=(0, 1),
    )


def _unpack_heads(heads: pa.ChunkedArray) -> Columns:
    """Decode packed list heads into the head index, item and level of each entry."""
    values, byte_offsets = varints.decode(
        np.frombuffer(b"".join(heads.to_pylist()), np.uint8)
    )
    sizes = np.diff(
        np.searchsorted(byte_offsets[::2], _offsets(pc.binary_length(heads).to_numpy()))
    )
    item, level = (
        varints.segmented_cumsum(deltas, sizes)
        for deltas in (values[::2], varints.zigzag_decode(values[1::2]))
    )
    return np.repeat(np.arange(len(heads)), sizes), item, level


def _score_thresholds(
    row_idx: np.ndarray, lower_bounds: np.ndarray, num_rows: int, limit: int
) -> np.ndarray:
    """Return a per-row score below which an item can neither beat nor tie the top ``limit`` of ``lower_bounds``."""
    sorted_keys = np.sort(row_idx << 32 | lower_bounds.view(np.int64) >> 32)
    counts = np.bincount(row_idx, minlength=num_rows)
    kth_scores = np.zeros(num_rows)
    kth_scores[counts >= limit] = (
        sorted_keys[np.cumsum(counts)[counts >= limit] - limit] << 32
    ).view(np.float64)
    return kth_scores * (1 - _SUMMATION_TOLERANCE) - TIE_MARGIN


def _screen_partition(
    batches: Iterator[pa.RecordBatch], limit: int, shortlist: int
) -> Iterator[pa.RecordBatch]:
    """Screen each row in a partition using the ``head`` of each of its lists, excluding its ``barred`` items."""
    input_batches = list(batches)
    if all(batch["head"].null_count == len(batch) for batch in input_batches):
        return
    table = pa.Table.from_batches(input_batches)
    row_ids, input_row_idx = np.unique(table["row"].to_numpy(), return_inverse=True)
    is_link = table["head"].is_valid().to_numpy()
    links = table.filter(is_link)
    link_row_idx = input_row_idx[is_link]
    excluded = table["barred"].drop_null().to_numpy()
    weight = links["weight"].to_numpy()
    floor = _dequantize_strength(links["floor"].to_numpy())
    link_idx, item, level = _unpack_heads(links["head"])

    item = np.append(item, excluded)
    exclusion_penalty = np.full(len(excluded), -np.inf)
    cell_keys = (
        np.append(link_row_idx[link_idx], input_row_idx[~is_link]) << 32
        | pa.array(item).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(cell_keys)
    starts = np.flatnonzero(np.diff(cell_keys[order], prepend=-1))
    lower_bounds, lead = (
        np.add.reduceat(
            np.append(weight[link_idx] * strength, exclusion_penalty)[order], starts
        )
        for strength in (
            _dequantize_strength(level),
            _dequantize_strength(level + 1) - floor[link_idx],
        )
    )
    is_allowed = lower_bounds >= 0
    first_idx = order[starts[is_allowed]]
    row_idx = cell_keys[first_idx] >> 32
    item = item[first_idx]

    tail = np.bincount(link_row_idx, weight * floor, len(row_ids))
    thresholds = _score_thresholds(
        row_idx, lower_bounds[is_allowed], len(row_ids), limit
    )
    is_candidate = tail[row_idx] + lead[is_allowed] >= thresholds[row_idx]
    candidate_counts = np.bincount(row_idx[is_candidate], minlength=len(row_ids))
    is_resolved = ((tail == 0) | (tail < thresholds)) & (candidate_counts <= shortlist)

    link_order = np.argsort(link_row_idx)
    link_offsets = _offsets(np.bincount(link_row_idx, minlength=len(row_ids)))
    yield pa.record_batch(
        {
            "row": row_ids,
            "settled": is_resolved,
            "tail": tail,
            "vias": pa.ListArray.from_arrays(
                link_offsets, links["via"].to_numpy()[link_order]
            ),
            "weights": pa.ListArray.from_arrays(link_offsets, weight[link_order]),
            "items": pa.ListArray.from_arrays(
                _offsets(candidate_counts * is_resolved),
                item[is_candidate & is_resolved[row_idx]],
            ),
        }
    )


def _explode_links(screened_df: DataFrame) -> DataFrame:
    return screened_df.selectExpr(
        "row", "inline(arrays_zip(vias, weights)) AS (via, weight)", "items"
    )


def screen_candidates(
    weights: DataFrame,
    lists: DataFrame,
    excluded: DataFrame,
    limit: int,
    depths: Sequence[int],
    max_terms: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row, via, weight, items)`` for the links of resolved rows, and the ids of unresolved rows.

    ``items`` is guaranteed to contain the row's top ``limit`` items. Each pass reads the lists to the next of
    ``depths``, for unresolved rows that need at most ``max_terms`` entries. See ``top_scores`` for the input schemas.
    """
    spark = lists.sparkSession
    packed_lists = materialize(
        _build_packed_lists(lists, lists.count(), depths), compact=True
    )
    wide_rows = materialize(
        weights.groupBy("row")
        .count()
        .filter(f"count > {max_terms // depths[0]}")
        .select("row")
    )
    links, exclusions = (
        df.join(wide_rows, "row", "left_anti") for df in (weights, excluded)
    )
    pass_results = []
    fallback_dfs = [wide_rows]
    active_lists = packed_lists
    num_links = links.count()
    for pass_idx, depth in enumerate(depths):
        page_cols = ", ".join(f"page_{page_idx}" for page_idx in range(pass_idx + 1))
        heads = active_lists.selectExpr(
            "via", f"floor_{pass_idx} AS floor", f"concat({page_cols}) AS head"
        )
        weighted_heads = links.selectExpr(
            "bigint(row)", "bigint(via)", "double(weight)"
        ).join(heads, "via")
        combined_df = weighted_heads.unionByName(
            exclusions.selectExpr("bigint(row)", "bigint(item) AS barred"),
            allowMissingColumns=True,
        )
        partitioned_df = combined_df.repartition(
            estimate_num_partitions(spark, num_links * depth), "row"
        )
        screen_fn = partial(_screen_partition, limit=limit, shortlist=depth)
        pass_results.append(
            materialize(
                partitioned_df.mapInArrow(screen_fn, _SCREENING_SCHEMA), compact=True
            )
        )

        max_links = (
            max_terms // depths[pass_idx + 1] if pass_idx + 1 < len(depths) else 0
        )
        unresolved = pass_results[-1].filter("NOT settled")
        can_continue = expr(f"tail > 0 AND size(vias) <= {max_links}")
        fallback_dfs.append(unresolved.filter(~can_continue).select("row"))
        links = _explode_links(unresolved.filter(can_continue))
        if not (num_links := links.count()):
            break
        active_lists = filter_by_keys(packed_lists, links, "via", num_links)
        exclusions = filter_by_keys(excluded, links, "row", num_links)
    return _explode_links(
        reduce(DataFrame.union, pass_results).filter("settled")
    ), reduce(DataFrame.union, fallback_dfs)
