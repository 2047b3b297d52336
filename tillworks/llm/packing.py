"""Training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

Each document is split into pieces according to the binary representation of its token count. Each piece is a separate
sequence, and batches are sampled from buckets of equal-length sequences, so no sequence is padded or spans documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillworks.llm import byte_pairs
from tillworks.llm.frames import map_slices, unused_column_name, text_or_empty
from tillworks.llm.words import to_binary_array, sizes_to_bounds
from tillworks.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 4 * 2**20
_MIN_SHARDS = 1024
_PIECES_PER_SHARD = 100_000


def _split_into_powers_of_two(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, longest first within a document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] &= 1
    rows, length_indices = np.divmod(
        np.repeat(np.arange(piece_counts.size), piece_counts.ravel()), len(lengths)
    )
    return rows, lengths[length_indices]


def decompose(
    docs: DataFrame, tokenizer: bytes, end_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenize and split each text into one ``(doc_id, start, length, doc_tokens, ids)`` row per piece.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. ``ids`` holds little-endian unsigned 32-bit integers.
    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1. A long text yields
    as many ``max_length`` pieces as fit. Rows are processed independently, including those with null or duplicate ids.
    All other columns are dropped.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    merges = byte_pairs.build_merge_table(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or byte_pairs.make_encoder(tokenizer, merges)
            ids, doc_bounds = encode(batch["text"])
            ids = np.insert(ids, doc_bounds[1:], end_id).astype("<u4")
            token_counts = np.diff(doc_bounds) + 1
            rows, lengths = _split_into_powers_of_two(token_counts, max_length)
            piece_bounds = sizes_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": piece_bounds[:-1] - sizes_to_bounds(token_counts)[rows],
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": to_binary_array(ids, piece_bounds),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_slices(texts, tokenize_and_split, _PIECES_SCHEMA, _SLICE_BYTES)


def assign_buckets(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (always 0, since each piece fills its sequence).

    Ids are contiguous from 0 and assigned bucket by bucket, longest first. Within a bucket, pieces are ordered randomly
    by ``seed``, independent of partitioning, so consecutive ids form a batch. Numbering is sharded within each bucket,
    and only the shard counts pass through a single task. Duplicate pieces get distinct ids.
    """
    materialized = materialize(pieces)
    shard_col = unused_column_name(materialized)
    base_col = f"{shard_col}_before"
    num_shards = max(_MIN_SHARDS, materialized.count() // _PIECES_PER_SHARD)
    sort_key = xxhash64(lit(seed), "doc_id", "start", "doc_tokens")
    sharded = materialized.withColumn(
        shard_col, pmod(sort_key, lit(num_shards)) - col("length") * num_shards
    )

    sizes = sharded.groupBy(shard_col).count()
    offsets = sizes.select(
        shard_col,
        (F.sum("count").over(Window.orderBy(shard_col)) - col("count")).alias(base_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard_col).orderBy(sort_key, "doc_id", "start")
    )
    sequence_columns = {
        "sequence_id": col(base_col) + row_number - 1,
        "offset": lit(0).cast("long"),
    }
    return (
        sharded.join(offsets, shard_col)
        .withColumns(sequence_columns)
        .drop(shard_col, base_col)
    )


def pack(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int,
    max_length: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Run ``decompose`` and ``assign_buckets``. Write with ``partitionBy("length")`` for one directory per bucket."""
    return assign_buckets(decompose(docs, tokenizer, end_id, max_length), seed)
