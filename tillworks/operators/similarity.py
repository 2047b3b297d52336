"""Item-item cosine similarity over the customer-product purchase matrix.

Only ``product_similarity``, which returns every co-purchased pair, generates pairs for all customers. The other
operators handle skew by separating out *bulk buyers*: customers with so many distinct products that their pairs would
outnumber all others. Bounds and lookups keep the results exact. ``bulk_limit`` overrides the product count threshold
for treating a customer as a bulk buyer.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from tillworks.distributed.components import connected_components
from tillworks.distributed.joins import join_aggregate
from tillworks.distributed.ranking import top_n_per_group
from tillworks.distributed.sparse_sums import sum_cells
from tillworks.distributed.tiles import (
    co_occurrences,
    count_co_occurrences,
    find_oversized_groups,
)
from tillworks.distributed.top_scores import top_scores
from tillworks.functions.numeric import to_fixed_point
from tillworks.functions.ordering import score_desc_order
from tillworks.operators.lines import purchases
from tillworks.sources.scratch import materialize

PAIR = ("product_a", "product_b")
STRONG = 0.5
_SLACK = 1e-9

# Aggregation of a product's pairs is split into one task per this many buyers.
BUYERS_PER_PART = 1024

# A pair is scored exactly if its sketch estimate reaches this fraction of the threshold.
_SCREEN_SHARE = 0.6

# Sketches use an upper bound for buyers with more products than this. Fixed because it is part of the candidate filter.
_WIDE_BUYER = 1024


def purchase_matrix(lines: DataFrame) -> DataFrame:
    """Sum units purchased per customer and product. Returns are not subtracted, and a missing pair means 0."""
    customer_purchases = purchases(lines).filter("customer_id IS NOT NULL")
    return customer_purchases.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("units")
    )


def _with_norms(matrix: DataFrame) -> DataFrame:
    """Add each product's ``buyers`` count and squared norm (``squares``), and each entry's L2-normalized ``weight``.

    Units are integers cast to double, so sums cannot overflow and are exact in any order below 2**53.
    """
    entries = matrix.withColumn("units", col("units").cast("double"))
    norms = entries.groupBy("product_id").agg(
        expr("sum(units * units) AS squares"), count("*").alias("buyers")
    )
    return join_aggregate(entries, norms, "product_id", "left").withColumn(
        "weight", expr("units / sqrt(squares)")
    )


def _build_pair_terms(entries: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    terms = co_occurrences(entries, "customer_id", "product_id", value_cols)
    return terms.selectExpr(
        "a.product_id AS product_a", "b.product_id AS product_b", "a", "b"
    )


def _aggregate_cosines(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*PAIR).agg(
        expr(
            "least(sum(a.units * b.units) / sqrt(max(a.squares * b.squares)), 1) AS similarity"
        ),
        count("*").alias("common_buyers"),
    )


def _aggregate_sparse_cosines(terms: DataFrame, expected: int) -> DataFrame:
    """Aggregate about ``expected`` terms, with few per pair, into ``(row, item, similarity, common_buyers)``."""
    flat_terms = terms.selectExpr(
        "a.product_id AS row",
        "b.product_id AS item",
        f"ceil(a.buyers / {BUYERS_PER_PART}) AS parts",
        "a.units * b.units AS value",
        "a.squares AS squares_a",
        "b.squares AS squares_b",
    )
    return sum_cells(flat_terms, expected).selectExpr(
        "row",
        "item",
        "least(value / sqrt(squares_a * squares_b), 1) AS similarity",
        "terms AS common_buyers",
    )


def _score_all_pairs(entries: DataFrame) -> DataFrame:
    terms = _build_pair_terms(entries, ["units", "squares", "buyers"])
    term_count = count_co_occurrences(entries, "customer_id")
    return _aggregate_sparse_cosines(terms, term_count).toDF(
        *PAIR, "similarity", "common_buyers"
    )


def _score_all_neighbours(entries: DataFrame) -> DataFrame:
    """Score pairs in both directions. Mirroring before aggregation co-locates a product's neighbours in one task."""
    terms = _build_pair_terms(entries, ["units", "squares", "buyers"]).selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    similarities = _aggregate_sparse_cosines(
        terms, 2 * count_co_occurrences(entries, "customer_id")
    )
    return similarities.toDF(
        "product_id", "neighbour_id", "similarity", "common_buyers"
    )


def _score_candidate_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Score distinct ``pairs`` from materialized ``entries``, joining first on the product with fewer buyers."""
    buyer_counts = materialize(entries.groupBy("product_id").count())
    oriented_pairs = (
        pairs.join(buyer_counts.toDF("product_a", "n_a"), "product_a")
        .join(buyer_counts.toDF("product_b", "n_b"), "product_b")
        .selectExpr(
            *PAIR,
            "IF(n_a < n_b, product_a, product_b) AS rare",
            "IF(n_a < n_b, product_b, product_a) AS other",
        )
    )
    lookup = entries.select("customer_id", "product_id", struct("units", "squares"))
    pair_buyers = oriented_pairs.join(lookup.toDF("customer_id", "rare", "a"), "rare")
    return _aggregate_cosines(
        pair_buyers.join(
            lookup.toDF("customer_id", "other", "b"), ["customer_id", "other"]
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``product_id`` and ``neighbour_id``."""
    stack_expr = "stack(2, product_a, product_b, product_b, product_a) AS (product_id, neighbour_id)"
    return pairs.selectExpr(
        stack_expr, *(name for name in pairs.columns if name not in PAIR)
    )


def product_similarity(matrix: DataFrame) -> DataFrame:
    """Compute the similarity of every product pair with a common buyer, lower id first. Omitted pairs are 0."""
    return _score_all_pairs(_with_norms(materialize(matrix))).select(
        *PAIR, "similarity"
    )


class SimilarityModel(NamedTuple):
    """Compact representation of all similarities: ``pairs``, plus a vector of normalized weights per bulk buyer.

    The similarity of two products is their value in ``pairs`` plus the dot product of their bulk buyer weights, if any.
    A saved ``product_similarity`` table can be used directly: ``SimilarityModel(table)``.
    """

    pairs: DataFrame
    bulk_weights: DataFrame | None = None

    @classmethod
    def fit(cls, matrix: DataFrame, bulk_limit: int | None = None) -> "SimilarityModel":
        """Fit the model. ``matrix`` is scanned several times, so it should be materialized."""
        return cls._fit(
            _with_norms(matrix),
            find_oversized_groups(matrix, "customer_id", bulk_limit),
        )

    @classmethod
    def _fit(
        cls, entries: DataFrame, bulk_buyers: DataFrame | None
    ) -> "SimilarityModel":
        bulk_weights = None
        if bulk_buyers is not None:
            bulk_df = entries.join(bulk_buyers, "customer_id", "left_semi")
            bulk_weights = materialize(
                bulk_df.selectExpr(
                    "customer_id AS buyer_id", "product_id", "weight", "buyers"
                )
            )
            entries = entries.join(bulk_buyers, "customer_id", "left_anti")
        return cls(
            materialize(
                _score_all_pairs(entries).select(*PAIR, "similarity"), compact=True
            ),
            bulk_weights,
        )

    def best_additions(self, baskets: DataFrame, limit: int) -> DataFrame:
        """Recommend the top ``limit`` new products for each basket in ``(row, product_id, units)``, scored by the sum
        of units times similarity. Return ``(row, item, score, rank_no)`` for positive scores only.
        """
        weights = baskets.selectExpr(
            "row", "product_id AS via", "double(units) AS weight"
        )
        adjacency = symmetrize_pairs(self.pairs.select(*PAIR, "similarity")).toDF(
            "via", "item", "strength"
        )
        if self.bulk_weights is not None:
            # Each bulk buyer is an extra link: their vector is its adjacency list, weighted by the basket dot product.
            overlap = baskets.join(self.bulk_weights, "product_id").groupBy(
                "row", "buyer_id"
            )
            weights = _combine_links(weights, overlap.agg(expr("sum(units * weight)")))
            adjacency = _combine_links(
                adjacency, _prune_bulk_vectors(self.bulk_weights, limit)
            )
        excluded_items = baskets.selectExpr("row", "product_id AS item")
        return top_scores(
            weights,
            adjacency,
            excluded_items,
            limit,
            symmetric=self.bulk_weights is None,
        )


def _prune_bulk_vectors(bulk_weights: DataFrame, limit: int) -> DataFrame:
    """Drop bulk buyer vector entries that cannot rank in any top ``limit``.

    Products bought only by the same bulk buyer tie for every other customer, and ties are broken by lowest id.
    """
    top_exclusive = top_n_per_group(
        bulk_weights.filter("buyers = 1"), ["buyer_id"], ["product_id"], limit + 1
    )
    return (
        bulk_weights.filter("buyers > 1")
        .union(top_exclusive.drop("rank_no"))
        .drop("buyers")
    )


def _combine_links(product_links: DataFrame, buyer_links: DataFrame) -> DataFrame:
    """Union product and buyer links, hashing buyer ids to 64 bits to avoid collisions with product ids."""
    hashed_links = buyer_links.toDF(*product_links.columns).withColumn(
        "via", xxhash64(lit("buyer"), "via")
    )
    return product_links.union(materialize(hashed_links))


def top_similar_products(
    matrix: DataFrame, limit: int = 20, bulk_limit: int | None = None
) -> DataFrame:
    """Return each product's ``limit`` nearest neighbours, with the number of customers who bought both."""
    matrix = materialize(matrix)
    entries = _with_norms(matrix)
    bulk_buyers = find_oversized_groups(matrix, "customer_id", bulk_limit)
    if bulk_buyers is None:
        neighbours = _score_all_neighbours(entries)
    else:
        baskets = (
            matrix.select("product_id")
            .distinct()
            .selectExpr("product_id AS row", "product_id", "1 AS units")
        )
        top_items = SimilarityModel._fit(entries, bulk_buyers).best_additions(
            materialize(baskets), limit
        )
        candidates = top_items.selectExpr(
            "least(row, item) AS product_a", "greatest(row, item) AS product_b"
        ).distinct()
        neighbours = symmetrize_pairs(
            _score_candidate_pairs(candidates, materialize(entries))
        )
    nearest = top_n_per_group(
        neighbours,
        ["product_id"],
        score_desc_order("similarity", "neighbour_id"),
        limit,
    )
    return nearest.select(
        "product_id", "rank_no", "neighbour_id", "similarity", "common_buyers"
    )


def _meets_threshold(
    threshold: float, similarity: Column | str = "similarity"
) -> Column:
    return to_fixed_point(similarity) >= to_fixed_point(lit(threshold))


def _drop_low_norm_bulk_entries(
    entries: DataFrame, bulk_buyers: DataFrame | None, threshold: float
) -> DataFrame:
    """Add each product's ``bulk_norm``, and drop its bulk entries if the norm is below ``threshold``.

    Bulk buyers contribute at most the product of the two bulk norms to a similarity, so any pair that meets the
    threshold either shares a non-bulk buyer or retains the bulk entries of both products.
    """
    if bulk_buyers is None:
        return entries.selectExpr("*", "boolean(NULL) AS is_bulk", "0D AS bulk_norm")
    flagged = entries.join(
        bulk_buyers.withColumn("is_bulk", lit(True)), "customer_id", "left"
    )
    norms = flagged.groupBy("product_id").agg(
        expr("sqrt(sum(IF(is_bulk, weight * weight, 0))) AS bulk_norm")
    )
    keep_condition = f"is_bulk IS NULL OR bulk_norm >= {threshold - _SLACK}"
    return materialize(
        join_aggregate(flagged, norms, "product_id").filter(keep_condition)
    )


def _estimate_similarities(sampled_entries: DataFrame) -> DataFrame:
    """Estimate each pair's ``similarity`` from ``sampled_entries`` and return it with both bulk norms.

    ``chance`` is an entry's inclusion probability. For two entries of one customer, the joint probability is the lower.
    """
    return (
        _build_pair_terms(sampled_entries, ["weight", "chance", "bulk_norm"])
        .groupBy(*PAIR)
        .agg(
            expr(
                "least(sum(a.weight * b.weight / least(a.chance, b.chance)), 1) AS similarity"
            ),
            expr("max(a.bulk_norm) AS bulk_a"),
            expr("max(b.bulk_norm) AS bulk_b"),
        )
    )


def _may_meet_threshold(threshold: float) -> Column:
    return expr("similarity + bulk_a * bulk_b") >= threshold - _SLACK


def approximate_strong_pairs(
    matrix: DataFrame, threshold: float = STRONG, sketch_size: int = 32, seed: int = 42
) -> DataFrame:
    """Find nearly all pairs with similarity of at least ``threshold``, with exact scores and no false positives.

    Each product's sketch is a weighted sample of about ``sketch_size`` buyers, drawn with a shared hash (threshold
    sampling; Daliri et al., VLDB 2024). The search therefore scales with the number of products rather than buyers.
    """
    entries = materialize(_with_norms(materialize(matrix)))
    uniform_hash = xxhash64(lit(seed), "customer_id") / 2.0**64 + 0.5
    sketches = (
        _drop_low_norm_bulk_entries(
            entries,
            find_oversized_groups(entries, "customer_id", _WIDE_BUYER),
            threshold,
        )
        .withColumn("chance", expr(f"least({sketch_size} * weight * weight, 1)"))
        .filter(uniform_hash <= col("chance"))
    )
    candidates = (
        _estimate_similarities(sketches)
        .filter(_may_meet_threshold(_SCREEN_SHARE * threshold))
        .select(*PAIR)
    )
    return (
        _score_candidate_pairs(candidates, entries)
        .filter(_meets_threshold(threshold))
        .select(*PAIR, "similarity")
    )


class _SimilarityGraph(NamedTuple):
    """Partial counts ``(product_id, links)`` that sum to each product's degree, and connectivity-preserving edges."""

    counts: DataFrame
    edges: DataFrame


def _build_graph_from_pairs(pairs: DataFrame) -> _SimilarityGraph:
    edges = materialize(pairs.select(*PAIR))
    return _SimilarityGraph(
        symmetrize_pairs(edges).selectExpr("product_id", "1L AS links"), edges
    )


def _build_bulk_only_graph(
    bulk_entries: DataFrame, threshold: float
) -> _SimilarityGraph:
    """Build the graph of pairs that meet ``threshold`` through bulk buyers alone, without enumerating the pairs.

    Products with identical bulk buyer weights are equivalent, so each such group is collapsed into one weighted node.
    """
    fingerprints = [
        bit_xor(xxhash64(lit(seed), "customer_id", "weight")) for seed in (1, 2)
    ]
    norm = F.max("bulk_norm").alias("bulk_norm")
    members = materialize(
        bulk_entries.groupBy("product_id").agg(array(fingerprints).alias("kind"), norm)
    )
    group_aggs = F.min("product_id").alias("head"), count("*").alias("size")
    groups = materialize(members.groupBy("kind").agg(*group_aggs, norm))
    representatives = bulk_entries.join(
        groups.selectExpr("head AS product_id", "size"), "product_id"
    )
    group_pairs = (
        _build_pair_terms(materialize(representatives), ["weight", "size"])
        .groupBy(*PAIR, col("a.size").alias("size_a"), col("b.size").alias("size_b"))
        .agg(expr("sum(a.weight * b.weight) AS similarity"))
        .filter(_meets_threshold(threshold))
    )
    internal_degrees = groups.filter(
        _meets_threshold(threshold, col("bulk_norm") ** 2)
    ).selectExpr("head", "size - 1 AS links")
    partial_degrees = internal_degrees.union(
        group_pairs.selectExpr("stack(2, product_a, size_b, product_b, size_a)")
    )
    degrees = (
        partial_degrees.groupBy("head")
        .agg(F.sum("links").alias("links"))
        .join(groups.select("kind", "head"), "head")
    )
    member_degrees = materialize(
        join_aggregate(members, degrees, "kind").select("product_id", "head", "links")
    )
    edges = materialize(
        connected_components(group_pairs.select(*PAIR).toDF("src", "dst"))
    )
    return _SimilarityGraph(
        member_degrees.drop("head"), member_degrees.drop("links").union(edges)
    )


def _build_similarity_graph(
    matrix: DataFrame, threshold: float, bulk_limit: int | None
) -> _SimilarityGraph:
    entries = _with_norms(matrix)
    bulk_buyers = find_oversized_groups(matrix, "customer_id", bulk_limit)
    if bulk_buyers is None:
        return _build_graph_from_pairs(
            _score_all_pairs(entries).filter(_meets_threshold(threshold))
        )
    entries = materialize(entries)
    pruned = _drop_low_norm_bulk_entries(entries, bulk_buyers, threshold)
    non_bulk = pruned.filter("is_bulk IS NULL").withColumn("chance", lit(1.0))
    candidates = materialize(
        _estimate_similarities(non_bulk)
        .filter(_may_meet_threshold(threshold))
        .selectExpr(*PAIR, "similarity AS part")
    )
    exact_scores = _score_candidate_pairs(candidates, entries).join(
        candidates, list(PAIR)
    )
    pair_graph = _build_graph_from_pairs(
        exact_scores.filter(
            _meets_threshold(threshold)
            & ~_meets_threshold(threshold, expr("similarity - part"))
        )
    )
    return _SimilarityGraph(
        *map(
            DataFrame.union,
            pair_graph,
            _build_bulk_only_graph(pruned.filter("is_bulk"), threshold),
        )
    )


def product_families(
    matrix: DataFrame, threshold: float = STRONG, bulk_limit: int | None = None
) -> DataFrame:
    """Group sold products into families: connected components of the similarity graph, labelled by lowest id."""
    matrix = materialize(matrix)
    counts, edges = _build_similarity_graph(matrix, threshold, bulk_limit)
    members = (
        counts.union(matrix.selectExpr("product_id", "0"))
        .groupBy("product_id")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(edges.toDF("src", "dst")).toDF(
                "product_id", "component"
            ),
            "product_id",
            "left",
        )
        .withColumn("component", coalesce("component", "product_id"))
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return join_aggregate(members, families, "component").select(
        "product_id", "family_id", "family_size", "links"
    )
