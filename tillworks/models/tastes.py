"""A random-walk recommender on the customer-product purchase graph (Cooper et al., WWW 2014).

A customer's score for a product is the probability of reaching it in a three-step walk: customer -> purchased product
-> buyer of that product -> product. No product pairs are pruned, and the top scores are exact.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillworks.distributed.joins import join_aggregate
from tillworks.distributed.ranking import top_n_per_group
from tillworks.distributed.sparse_sums import sum_cells
from tillworks.distributed.tiles import (
    co_occurrences,
    count_co_occurrences,
    find_oversized_groups,
)
from tillworks.functions.numeric import to_fixed_point
from tillworks.operators.recommend import best_sellers, top_unpurchased_products
from tillworks.operators.similarity import BUYERS_PER_PART, SimilarityModel
from tillworks.sources.scratch import materialize


class RecommenderModel(NamedTuple):
    """``sellers`` holds each product's buyer count (``buyers``) and rank (``place``). ``pairs`` and ``bulk_weights``
    define a ``SimilarityModel`` in which each shared buyer contributes the inverse of their product count.
    """

    sellers: DataFrame
    pairs: DataFrame
    bulk_weights: DataFrame


def _with_customer_product_count(history: DataFrame) -> DataFrame:
    return join_aggregate(
        history,
        history.groupBy("customer_id").agg(count("*").alias("breadth")),
        "customer_id",
    )


def fit(history: DataFrame, bulk_limit: int | None = None) -> RecommenderModel:
    """Fit on a materialized purchase matrix. Bulk buyers are stored as product lists to avoid a pair explosion."""
    sellers = best_sellers(history)
    bulk_buyers = find_oversized_groups(history, "customer_id", bulk_limit)
    bulk_buyers = (
        history.select("customer_id").limit(0) if bulk_buyers is None else bulk_buyers
    )
    entries = materialize(
        _with_customer_product_count(history).join(sellers.drop("place"), "product_id"),
        compact=True,
    )
    regular_entries = entries.join(bulk_buyers, "customer_id", "left_anti")
    contributions = co_occurrences(
        regular_entries, "customer_id", "product_id", ["breadth", "buyers"]
    ).selectExpr(
        "a.product_id AS row",
        "b.product_id AS item",
        f"ceil(a.buyers / {BUYERS_PER_PART}) AS parts",
        "1 / a.breadth AS value",
    )
    pair_sums = sum_cells(
        contributions, count_co_occurrences(regular_entries, "customer_id")
    )
    pairs = pair_sums.selectExpr(
        "row AS product_a", "item AS product_b", "value AS similarity"
    )
    bulk_entries = entries.join(bulk_buyers, "customer_id", "left_semi")
    weights = bulk_entries.selectExpr(
        "customer_id AS buyer_id", "product_id", "1 / sqrt(breadth) AS weight", "buyers"
    )
    return RecommenderModel(sellers, pairs, weights)


def recommend(
    model: RecommenderModel, history: DataFrame, limit: int = 10, prior_buyers: int = 5
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased products, padding short lists with best sellers.

    ``prior_buyers`` is a smoothing term that downweights walks through products with too few buyers to be reliable.
    """
    keys = ["customer_id", "product_id"]
    first_steps = (
        _with_customer_product_count(history)
        .join(model.sellers, "product_id")
        .selectExpr(
            "customer_id AS row",
            "product_id",
            f"1 / breadth / (buyers + {prior_buyers}) AS units",
        )
    )
    similarity = SimilarityModel(
        model.pairs, None if model.bulk_weights.isEmpty() else model.bulk_weights
    )
    scored = materialize(
        similarity.best_additions(materialize(first_steps), limit).toDF(
            *keys, "score", "rank_no"
        )
    )

    fallback_history = history.join(
        scored.filter(col("rank_no") == limit), "customer_id", "left_anti"
    )
    popular = top_unpurchased_products(fallback_history, model.sellers, limit).join(
        scored, keys, "left_anti"
    )
    candidates = scored.union(
        popular.select(*keys, lit(0.0), col("rank_no") + limit)
    ).toDF(*keys, "score", "turn")
    top_products = top_n_per_group(candidates, ["customer_id"], ["turn"], limit)
    return top_products.select(
        "customer_id",
        "rank_no",
        "product_id",
        (to_fixed_point("score") / 1e9).alias("score"),
    )
