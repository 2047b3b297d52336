"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972), in pure Spark SQL.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the ``name`` column).
Adjacent ids are paired and the pairs assigned new ids until each text has one left. Two texts end with the same id at
the same level if and only if they are equal: hashes are used only for partitioning, never to test equality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillworks.distributed.joins import join_aggregate
from tillworks.llm.frames import (
    join_results,
    select_rows_by_key,
    row_key,
    text_or_empty,
)
from tillworks.sources.scratch import materialize, materialize_steps

BLOCK_BYTES = 1024

# Number of independently sorted shards, far more than the number of tasks in a job.
_SHARDS = 2**20

# Handle the most frequent blocks, up to this total size, separately to avoid skew. Any other block accounts for a tiny
# fraction of the rows.
_HOT_BYTES = 16 * 2**20
_HOT_FROM = 100


def _rank_id() -> Column:
    """Return a unique positive id for each distinct ``value``, built from its shard and its rank in that shard."""
    return dense_rank().over(Window.partitionBy("shard").orderBy("value")).cast(
        "long"
    ) * _SHARDS + col("shard")


def _assign_ids_by_sort(rows: DataFrame) -> DataFrame:
    """Assign ids by sorting the rows directly. This shuffles once, but sends all rows with a value to one task."""
    sharded = rows.withColumn("shard", pmod(xxhash64("value"), lit(_SHARDS)))
    return sharded.withColumn("name", _rank_id()).drop("shard")


def _build_id_dictionary(rows: DataFrame) -> DataFrame:
    """Build a value-to-id lookup from the distinct values, so each task shuffles a hot value only once."""
    return _assign_ids_by_sort(rows.select("value").distinct())


def _assign_block_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign an id to each row's blocks, indexed by ``place`` from 0 to ``last``. An empty text is one empty block."""
    texts = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("bytes")
    )
    split_expr = f"transform(sequence(0, last), place -> substring(bytes, place * {block_bytes} + 1, {block_bytes}))"
    blocks = texts.withColumn(
        "last", expr(f"int(greatest(length(bytes) - 1, 0) div {block_bytes})")
    ).selectExpr(
        "row", "last", "1L AS copies", f"posexplode({split_expr}) AS (place, value)"
    )
    counts = (
        blocks.groupBy(xxhash64("value").alias("hash"))
        .count()
        .filter(col("count") >= _HOT_FROM)
    )
    max_hot_blocks = _HOT_BYTES // max(block_bytes, BLOCK_BYTES)
    hot_hashes = [
        row.hash
        for row in counts.orderBy(desc("count"), "hash").limit(max_hot_blocks).collect()
    ]
    if not hot_hashes:
        return _assign_ids_by_sort(blocks).drop("value")
    is_hot = expr(
        f"xxhash64(value) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    hot_blocks = blocks.filter(is_hot)
    hot_ids = hot_blocks.join(
        broadcast(_build_id_dictionary(hot_blocks).withColumn("name", -col("name"))),
        "value",
    )
    return (
        _assign_ids_by_sort(blocks.filter(~is_hot)).unionByName(hot_ids).drop("value")
    )


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Build the next level by assigning ids to adjacent pairs. An unpaired last id is padded with the unused id 0."""
    is_left = col("place") % 2 == 0
    child_ids = [F.max(when(side, col("name"))) for side in (is_left, ~is_left)]
    pairs = names.groupBy(
        "row",
        shiftright("last", 1).alias("last"),
        shiftright("place", 1).alias("place"),
    ).agg(
        F.sum(when(is_left, col("copies"))).alias("copies"),
        struct(
            child_ids[0].alias("left"), coalesce(child_ids[1], lit(0)).alias("right")
        ).alias("value"),
    )
    # Adaptive query execution (AQE) handles skew from hot pairs in this join.
    return pairs.join(_build_id_dictionary(pairs), "value").drop("value")


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(row, copies, keep_id, group_size, kept)`` for each distinct ``row_key``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")

    def build_groups() -> DataFrame:
        levels = [materialize(_assign_block_ids(docs, block_bytes))]
        for _ in range((levels[0].agg(F.max("last")).first()[0] or 0).bit_length()):
            levels.append(materialize(_assign_pair_ids(levels[-1].filter("last > 0"))))
        root_ids_by_level = (
            level_ids.filter("last = 0").select(
                "row", "copies", lit(level).alias("level"), "name"
            )
            for level, level_ids in enumerate(levels)
        )
        root_ids = reduce(DataFrame.unionByName, root_ids_by_level)
        groups = root_ids.groupBy("level", "name").agg(
            F.max("row.doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
        )
        row_counts = root_ids.groupBy("row", "level", "name").agg(
            F.sum("copies").alias("copies")
        )
        members = join_aggregate(row_counts, groups, ["level", "name"])
        return members.selectExpr(
            "row", "copies", "keep_id", "group_size", "row.doc_id <=> keep_id AS kept"
        )

    return materialize_steps(docs.sparkSession, build_groups)


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id`` (the largest id among rows with the same text), ``group_size`` (their count) and ``kept``.

    Full texts of any length are compared byte for byte, with null treated as empty. Identical rows are all counted and
    get the same result. A null id has the lowest priority and is kept only if the text has no non-null id.
    """
    return join_results(
        docs, row_key(), _find_duplicate_groups(docs, block_bytes).drop("copies")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per distinct text, chosen from those ``mark_exact_duplicates`` keeps. The schema is unchanged."""
    return select_rows_by_key(
        docs, _find_duplicate_groups(docs, block_bytes).filter("kept")
    )
