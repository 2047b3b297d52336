"""Exact top-k inner product search using histogram selection instead of sorting all scores.

Every query is scored against every candidate in tiles of bounded size. Per-tile histograms are summed to find the bin
containing each query's kth score, and each pass subdivides that bin until it is one value wide. A final pass keeps only
the scores at or above that threshold. Neither side is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillworks.distributed.ranking import top_n_per_group
from tillworks.llm.words import expand_groups
from tillworks.session import parallelism
from tillworks.sources.scratch import materialize, materialize_steps

BLOCK_ROWS = 4096

_SCORES_PER_BATCH = 2**19
_TILES_PER_TASK = 32

# Below this squared norm, inner products and their differences fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**60
_NO_SCORE = -(2**62)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Null, non-finite and overflowing components become null."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**62, floor(x)))


def _prepare_vectors(df: DataFrame, block_rows: int) -> tuple[DataFrame, int, float]:
    """Return the valid rows with ``key`` and ``block`` columns, the number of blocks, and the maximum vector norm."""
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = (
        vectors.dropna()
        .withColumn("squared", squared_norm)
        .filter(col("squared") < _MAX_SQUARED_NORM)
    )
    keyed_df = materialize(valid_df.withColumn("key", monotonically_increasing_id()))
    num_rows, max_squared_norm = keyed_df.agg(count("*"), F.max("squared")).first()
    num_blocks = max(math.ceil(num_rows / block_rows), 1)
    return (
        keyed_df.withColumn("block", pmod(xxhash64("key"), lit(num_blocks))),
        num_blocks,
        math.sqrt(max_squared_norm or 0),
    )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[expand_groups(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch of queries with the candidate ids in ascending order and the score matrix."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    right = _to_matrix(candidates["vector"], dtype)
    batch_size = _SCORES_PER_BATCH // (len(ids) + 1) + 1
    for batch in (
        queries.slice(start, batch_size)
        for start in range(0, max(len(queries), 1), batch_size)
    ):
        left = _to_matrix(batch["vector"], dtype)[:, : right.shape[1]]
        scores = (left @ right[:, : left.shape[1]].T).astype(np.int64)
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
        yield batch, ids, scores


def _build_histogram(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, bins: int, shift: int
) -> pa.Table:
    """Count scores in ``bins`` bins starting at each query's ``low``, pruning bins that this tile alone rules out."""
    low = queries["low"].to_numpy()
    remaining_k = queries["wanted"].to_numpy()
    # Extra underflow and overflow bins collect the out-of-range scores.
    flat_idx = ((scores - low[:, None]) >> shift).clip(-1, bins) + (
        1 + (bins + 2) * np.arange(len(low))
    )[:, None]
    counts = np.bincount(flat_idx.ravel(), minlength=len(low) * (bins + 2)).reshape(
        -1, bins + 2
    )[:, 1:-1]
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    row, bin_idx = np.nonzero((counts > 0) & (count_above < remaining_k[:, None]))
    return pa.table(
        {
            "key": queries["key"].take(row),
            "low": low[row] + (bin_idx << shift),
            "count": counts[row, bin_idx],
        }
    )


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Select the candidates above the kth score, plus as many ties as can still fit in the top k."""
    kth_score = queries["low"].to_numpy()[:, None]
    remaining_k = queries["wanted"].to_numpy()[:, None]
    row, column = np.nonzero(
        (scores > kth_score)
        | (
            (scores == kth_score)
            & ((scores == kth_score).cumsum(axis=1) <= remaining_k)
        )
    )
    matches = {"vec_id": ids[column], "score": scores[row, column]}
    return pa.table(
        {
            "key": queries["key"].take(row),
            "query_id": queries["vec_id"].take(row),
            **matches,
        }
    )


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Narrow each query's range to the lowest bin with a top-k result; ``wanted`` counts the results in that bin."""
    totals = (
        counts.groupBy("key", "low")
        .agg(F.sum("count").alias("count"))
        .join(ranges.drop("low"), "key")
    )
    count_above = F.sum("count").over(
        Window.partitionBy("key").orderBy(desc("low"))
    ) - col("count")
    top_bins = totals.withColumn("wanted", col("wanted") - count_above).filter(
        "wanted > 0"
    )
    return top_bins.groupBy("key").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bin_bits: int = 8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Shorter vectors are zero-padded. Duplicate queries and candidates
    are not deduplicated. A row is skipped if its id, its vector or a component is null, or if its norm is large enough
    (2**30) that scores could overflow. Each pass uses ``2**bin_bits`` bins.
    """
    if min(k, bin_bits, block_rows) < 1:
        raise ValueError("k, bin_bits and block_rows must be positive.")
    spark = queries.sparkSession

    def compute_top_k() -> DataFrame:
        query_df, tile_rows, query_norm = _prepare_vectors(queries, block_rows)
        candidate_df, tile_cols, candidate_norm = _prepare_vectors(
            candidates, block_rows
        )
        score_bits = math.ceil(query_norm * candidate_norm * 1.000001).bit_length() + 1
        # Floating-point products are much faster, and exact while every sum stays below 2**53.
        dtype = np.float64 if score_bits <= 53 else np.int64
        num_partitions = min(
            tile_rows * tile_cols,
            max(parallelism(spark), tile_rows * tile_cols // _TILES_PER_TASK),
        )

        def map_tiles(
            ranges: DataFrame, batch_fn: Callable[..., pa.Table], schema: str
        ) -> DataFrame:
            def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
                return pa.concat_tables(
                    batch_fn(*batch)
                    for batch in _iter_score_batches(left, right, dtype)
                )

            query_tiles = sequence(
                col("block") * tile_cols, (col("block") + 1) * tile_cols - 1
            )
            candidate_tiles = sequence(
                "block", lit(tile_rows * tile_cols - 1), lit(tile_cols)
            )
            left = query_df.join(ranges, "key").withColumn("tile", explode(query_tiles))
            right = candidate_df.select(
                "vec_id", "vector", explode(candidate_tiles).alias("tile")
            )
            left, right = (
                side.repartition(num_partitions, "tile").groupBy("tile")
                for side in (left, right)
            )
            return left.cogroup(right).applyInArrow(process_tile, schema)

        ranges = query_df.selectExpr(
            "key", f"{-(2 ** (score_bits - 1))}L AS low", f"{k}L AS wanted"
        )
        for range_bits in range(score_bits, 0, -bin_bits):
            histogram_fn = partial(
                _build_histogram,
                bins=2 ** min(range_bits, bin_bits),
                shift=max(range_bits - bin_bits, 0),
            )
            ranges = materialize(
                _narrow_score_ranges(
                    ranges,
                    map_tiles(ranges, histogram_fn, "key long, low long, count long"),
                )
            )
        top_candidates = map_tiles(
            ranges,
            _select_top_candidates,
            "key long, query_id long, vec_id long, score long",
        )
        ranked = top_n_per_group(top_candidates, ["key"], [desc("score"), "vec_id"], k)
        return ranked.select(
            "query_id", col("rank_no").alias("rank"), "vec_id", "score"
        )

    return materialize_steps(spark, compute_top_k)
