"""Near-duplicate detection using MinHash LSH and star graphs of candidate pairs.

Identical shingle sets collapse into one node. Each bucket has a centre node that is compared with the other members
(its leaves), so a bucket of n nodes needs n - 1 full-set comparisons. A star can miss a match between two leaves, so
leaves that remain in different components are compared in bounded-size tiles, unless a similarity bound prunes them.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from tillworks.distributed.components import connected_components
from tillworks.distributed.joins import join_aggregate
from tillworks.llm import minhash
from tillworks.llm.frames import join_results, select_rows_by_key, map_texts, row_key
from tillworks.sources.scratch import materialize, materialize_steps

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Probability that two sets exactly at the threshold share no bucket. It is far lower for more similar pairs.
MISS_CHANCE = 1e-6

# Approximate maximum number of shingles and sets on each side of a tile.
_SIDE_SHINGLES = 2**18
_SIDE_SETS = 1024


def _is_similar(overlap: Column, size_sum: Column, similarity: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap.cast("long") * similarity.denominator
        >= (size_sum - overlap).cast("long") * similarity.numerator
    )


def _build_stars(nodes: DataFrame) -> DataFrame:
    """Return candidate edges ``(centre, node, size)``, deduplicated across buckets with the same centre.

    A bucket's centre is the member with the most collisions across all bands, i.e. the most representative duplicate.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    members = materialize(
        join_aggregate(
            entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    centres = (
        members.groupBy("node")
        .agg(expr("sum(count - 1) AS company"), expr("collect_list(bucket) AS buckets"))
        .withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(max_by("node", struct("company", "node")).alias("centre"))
    )
    return (
        join_aggregate(members, centres, "bucket")
        .filter("node <> centre")
        .select("centre", "node", "size")
        .distinct()
    )


def _confirmed(stars: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    # Join the centre last: a skewed star's partition is only large enough to be split once the leaf sets are attached.
    pairs = stars.join(sets, "node").join(sets.toDF("centre", "hub"), "centre")
    is_match = _is_similar(
        size(array_intersect("shingles", "hub")), col("size") + size("hub"), similarity
    )
    return pairs.filter(is_match).selectExpr("node AS src", "centre AS dst")


def _find_unresolved_leaves(tips: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the leaves of multi-component stars whose similarity upper bound still meets the threshold."""
    spans_components = F.min("component") != F.max("component")
    stars = tips.groupBy("centre").agg(
        spans_components.alias("mixed"), F.min("own").alias("least_own")
    )
    max_overlap = col("size") - col("own")
    can_match = _is_similar(
        max_overlap, col("size") + max_overlap + col("least_own"), similarity
    )
    return materialize(
        join_aggregate(tips, stars.filter("mixed"), "centre")
        .filter(can_match)
        .select(tips.columns)
    )


def _count_exclusive_shingles(tips: DataFrame, sets: DataFrame) -> DataFrame:
    """Set ``own`` to the number of a node's shingles that appear in no leaf of another component.

    This lets a large star of texts that share only a template or passage be pruned without pairwise comparisons.
    """
    leaf_sets = sets.join(tips.select("node", "component").distinct(), "node")
    shingles = leaf_sets.selectExpr("node", "component", "explode(shingles) AS shingle")
    flags = shingles.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("alone")
    )
    counts = (
        join_aggregate(shingles, flags.filter("alone"), "shingle")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    return materialize(tips.drop("own").join(counts, "node", "left").fillna({"own": 0}))


def _links_between_tips(
    tips: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Find cross-component edges by comparing leaves outside a star's main component with all its leaves, in tiles."""
    load = F.sum(greatest(col("size") / _SIDE_SHINGLES, lit(1 / _SIDE_SETS)))
    component_loads = tips.groupBy("centre", "component").agg(load.alias("load"))
    grids = component_loads.groupBy("centre").agg(
        expr("max_by(component, struct(load, component)) AS main"),
        expr("ceil(sum(load) - max(load)) AS height"),
        expr("ceil(sum(load)) AS width"),
    )
    queries = "transform(sequence(1, width), x -> struct(true AS asking, pmod(xxhash64(node), height) + 1 AS y, x))"
    targets = "transform(sequence(1, height), y -> struct(false AS asking, y, pmod(xxhash64(node), width) + 1 AS x))"
    return (
        join_aggregate(tips, grids.filter("height > 0"), "centre")
        .join(sets, "node")
        .selectExpr(
            "centre",
            "component",
            "shingles",
            f"inline(IF(component = main, array(), {queries}) || {targets})",
        )
        .groupBy("centre", "y", "x")
        .applyInArrow(
            lambda tile: minhash.connect_tile(tile, similarity), "src long, dst long"
        )
    )


def _relabel_components(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = rows.join(component_map.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        rows.columns
    )


def _with_components(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    stars = materialize(_build_stars(nodes))
    candidates = nodes.join(
        stars.selectExpr("explode(array(centre, node)) AS node").distinct(), "node"
    )
    shingled = map_texts(
        lambda: partial(minhash.full_sets, width=shingle_words), "shingles array<long>"
    )
    sets = materialize(
        texts.join(candidates, "row").select(
            "node", shingled["shingles"].alias("shingles")
        )
    )

    components = materialize(
        connected_components(materialize(_confirmed(stars, sets, similarity)))
    )
    leaves = _find_unresolved_leaves(
        _relabel_components(
            stars.selectExpr("*", "node AS component", "0L AS own"), components
        ),
        similarity,
    )
    labelled_nodes = _relabel_components(
        nodes.withColumn("component", col("node")), components
    )
    if leaves.isEmpty():
        return labelled_nodes
    leaf_edges = _links_between_tips(
        _find_unresolved_leaves(_count_exclusive_shingles(leaves, sets), similarity),
        sets,
        similarity,
    )
    return _relabel_components(
        labelled_nodes, connected_components(materialize(leaf_edges))
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return ``(row, n_shingles, component_id, kept, copies)`` for each distinct ``row_key``."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1."
        )
    bands = minhash.required_band_count(similarity, MISS_CHANCE)
    sketch = map_texts(
        lambda: partial(minhash.sketch, width=shingle_words, bands=bands),
        minhash.SKETCH_SCHEMA,
    )

    def build_groups() -> DataFrame:
        sketches = materialize(
            docs.select(row_key().alias("row"), sketch.alias("sketch")).select(
                "row", "sketch.*"
            )
        )
        first_row = F.min(
            struct(isnull("row.doc_id").alias("unnamed"), "row", "size", "buckets")
        ).alias("first")
        unique_sets = sketches.filter("size > 0").groupBy("digest").agg(first_row)
        nodes = materialize(
            unique_sets.select(
                "digest", "first.*", monotonically_increasing_id().alias("node")
            )
        )

        texts = docs.select(row_key().alias("row"), "text")
        if not sketches.groupBy("row").count().filter("count > 1").isEmpty():
            texts = texts.dropDuplicates(["row"])
        labelled = _with_components(
            nodes, texts, shingle_words, Fraction(similarity).limit_denominator(10**6)
        )
        roots = labelled.groupBy("component").agg(
            min_by("row", struct("unnamed", "row")).alias("head")
        )
        joined = sketches.join(
            join_aggregate(labelled, roots, "component").select("digest", "head"),
            "digest",
            "left",
        )
        return (
            joined.withColumn("head", coalesce("head", "row"))
            .selectExpr(
                "row",
                "size AS n_shingles",
                "head.doc_id AS component_id",
                "head = row AS kept",
            )
            .groupBy("row", "n_shingles", "component_id", "kept")
            .agg(count("*").alias("copies"))
        )

    return materialize_steps(docs.sparkSession, build_groups)


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (true for that id's row).

    Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. Two texts are linked if their full shingle
    sets, stored as 64-bit hashes, have a Jaccard similarity of at least ``similarity``.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts match nothing and are kept.
    Duplicate rows get the same result. Null ids sort last; different texts with the same id are evaluated separately.
    """
    return join_results(
        docs,
        row_key(),
        _find_duplicate_groups(docs, shingle_words, similarity).drop("copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return exactly one row per component, as kept by ``mark_near_duplicates``, with the schema of ``docs``."""
    return select_rows_by_key(
        docs, _find_duplicate_groups(docs, shingle_words, similarity).filter("kept")
    )
