"""Exact substring deduplication using fixed-size blocks as anchors.

A duplicate of ``window`` words always contains a full block of half that length from its source, so probing an index of
those blocks finds every duplicate. Consecutive hits against the same source are merged into chains. Each chain is then
extended word by word at both ends, and overlapping spans are merged into maximal duplicate spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.anchors import find_block_hits, find_window_hits
from tillworks.llm.frames import (
    join_results,
    map_texts,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.words import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    covered,
    find_runs,
    tokenize_on_whitespace,
)
from tillworks.sources.scratch import materialize, materialize_steps

WINDOW_WORDS = 20

_MAX_ID = 2**63 - 1
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"


def _with_sort_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a ``(doc, tie)`` sort key struct. ``tie`` is 0, which compresses well, unless the id is duplicated."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    duplicate_ids = materialize(
        docs.groupBy(doc_id.alias("doc")).count().filter("count > 1")
    )
    with_counts = (
        docs.withColumn(key_col, lit(1))
        if duplicate_ids.isEmpty()
        else join_results(docs, doc_id, duplicate_ids.toDF("doc", key_col))
    )
    tiebreaker = when(col(key_col) > 1, xxhash64(text_or_empty())).otherwise(0)
    return with_counts.withColumn(
        key_col, struct(doc_id.alias("doc"), tiebreaker.alias("tie"))
    )


def _chain_hits(hits: DataFrame, block_size: int) -> DataFrame:
    """Merge consecutive hits into ``[start, end)`` spans that match their source at an offset of ``shift`` words."""
    diagonal_keys = ["doc", "tie", "source_doc", "source_tie", "shift"]
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("start")
    return (
        hits.withColumn("shift", col("source_start") - col("start"))
        .withColumn(
            "after_gap", col("start") - lag("start").over(window_spec) > block_size
        )
        .withColumn("chain", count_if("after_gap").over(window_spec))
        .groupBy(*diagonal_keys, "chain")
        .agg(F.min("start").alias("start"), (F.max("start") + block_size).alias("end"))
    )


def _extend_chains(
    texts: DataFrame, chains: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Find duplicate windows that extend past either end of a chain.

    Windows are matched against the boundaries of all chains and sources, not just their own source: a block can occur
    in many contexts, and any of them may extend the match. Grouping equal windows avoids a pairwise comparison.
    """
    matched_spans = chains.select("doc", "tie", "start", "end").union(
        chains.selectExpr("source_doc", "source_tie", "start + shift", "end + shift")
    )
    edge = explode(array(col("start") - window + block_size, col("end") - window + 1))
    edges = (
        matched_spans.withColumn("edge", edge)
        .groupBy("doc", "tie")
        .agg(collect_set("edge").alias("edges"))
    )
    window_hits = find_window_hits(
        texts.join(edges, ["doc", "tie"]),
        window,
        window - block_size,
        edges=4 * chains.count(),
    )
    return window_hits.select(
        "doc", "tie", "start", (col("start") + window).alias("end")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = tokenize_on_whitespace(texts)
    offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    removed_mask = covered(
        *(offsets + field.to_numpy() for field in spans.flatten().flatten()),
        len(words.starts),
    )
    starts, ends = find_runs(removed_mask, words.bounds)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    repeats = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    span_bounds = np.searchsorted(starts, words.bounds)

    # Remove each duplicate span together with its trailing whitespace.
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.units))[ends], words.origins[rows + 1]
    )
    kept_bytes = np.concatenate(
        np.split(words.units, np.column_stack([byte_starts, byte_ends]).ravel())[::2]
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_bounds(ends - starts)[span_bounds]),
        "repeats": to_list_array(repeats, span_bounds),
        "kept_text": to_binary_array(
            kept_bytes,
            words.origins - sizes_to_bounds(byte_ends - byte_starts)[span_bounds],
        ).view(pa.string()),
    }


def mark_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeats`` (the maximal spans of removed words) and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization, using hashes of at least 64 bits. A word is
    removed if it is part of ``window`` consecutive words that also occur earlier in the input: under a smaller id, or
    at an earlier position in the same text. ``kept_text`` preserves the whitespace between the remaining words.

    Null text is treated as empty, and text shorter than the window is unchanged; there is no maximum length. Null ids
    sort last. Different texts with the same id are ordered by hash. Duplicate rows are treated as one document and get
    the same result.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    spark = docs.sparkSession
    block_size = (window + 1) // 2
    temp_col = unused_column_name(docs)
    keyed_docs = _with_sort_key(docs, temp_col)
    texts = keyed_docs.select(f"{temp_col}.*", text_or_empty().alias("text"))

    def find_duplicate_spans() -> DataFrame:
        chains = materialize_steps(
            spark, lambda: _chain_hits(find_block_hits(texts, block_size), block_size)
        )
        long_chains = chains.filter(col("end") - col("start") >= window).select(
            "doc", "tie", "start", "end"
        )
        spans = long_chains.union(_extend_chains(texts, chains, window, block_size))
        spans_by_doc = spans.groupBy(struct("doc", "tie").alias("place"))
        return spans_by_doc.agg(collect_set(struct("start", "end")).alias("spans"))

    with_spans = join_results(
        keyed_docs,
        col(temp_col),
        materialize_steps(spark, find_duplicate_spans).toDF("place", temp_col),
    )
    return with_struct_fields(
        with_spans, map_texts(lambda: _remove_spans, _RESULT_SCHEMA, temp_col)
    ).drop(temp_col)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop rows that consist entirely of such spans."""
    temp_col = unused_column_name(docs)
    passthrough = struct(col("*")).dropFields("text")
    marked = mark_repeats(
        docs.select("doc_id", "text", passthrough.alias(temp_col)), window
    )
    text = when(col("n_removed") > 0, col("kept_text")).otherwise(col("text"))
    columns = [
        (text if column == "text" else col(temp_col)[column]).alias(column)
        for column in docs.columns
    ]
    return marked.filter("n_removed = 0 OR n_removed < n_words").select(columns)
