"""Product recommendations based on purchase similarity, and their evaluation against later purchases."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from tillworks.distributed.ranking import running_totals, top_n_per_group
from tillworks.distributed.sparse_sums import sum_cells
from tillworks.functions.numeric import to_fixed_point, safe_divide
from tillworks.functions.ordering import score_desc_order
from tillworks.operators.lines import purchases
from tillworks.operators.similarity import SimilarityModel
from tillworks.sources.scratch import materialize

HISTORY_CUTOFF = datetime.date(2024, 10, 1)

_PURCHASE_KEYS = ("customer_id", "product_id")
_RANKS_PER_ROW = 10_000
_PRODUCTS_PER_CHUNK = 4096


def best_sellers(matrix: DataFrame) -> DataFrame:
    """Rank products by their number of ``buyers``. ``place`` is the 1-based rank, with ties broken by lowest id."""
    counts = matrix.groupBy("product_id").agg(count("*").alias("buyers"))
    return materialize(
        running_totals(counts, [desc("buyers"), "product_id"], {"place": lit(1)})
    )


def top_unpurchased_products(
    purchased: DataFrame, ranking: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` unpurchased products in ``ranking``, by ``place``, for each customer in ``purchased``.

    A customer with k products only needs the top k + ``limit`` ranks, so the cost is linear in ``purchased``.
    """
    candidate_ranks = (
        purchased.groupBy("customer_id")
        .agg((count("*") + limit).alias("reach"))
        .withColumn("start", explode(expr(f"sequence(1, reach, {_RANKS_PER_ROW})")))
        .hint("rebalance")
        .selectExpr(
            "customer_id",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, reach))) AS place",
        )
    )
    unpurchased = candidate_ranks.join(ranking, "place").join(
        purchased, list(_PURCHASE_KEYS), "left_anti"
    )
    return top_n_per_group(unpurchased, ["customer_id"], ["place"], limit)


def _pad_with_zero_scores(
    scored: DataFrame, purchased: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Pad recommendation lists up to ``limit`` with zero-score products, lowest id first."""
    customers_at_limit = scored.filter(
        (col("rank_no") == limit) & (to_fixed_point("score") > 0)
    ).select("customer_id")
    to_pad = materialize(
        purchased.select(*_PURCHASE_KEYS).join(
            customers_at_limit, "customer_id", "left_anti"
        )
    )
    if to_pad.isEmpty():
        return scored
    ranked_by_id = running_totals(
        candidates.select("product_id").distinct(), ["product_id"], {"place": lit(1)}
    )
    padding = top_unpurchased_products(to_pad, ranked_by_id, limit).join(
        scored, list(_PURCHASE_KEYS), "left_anti"
    )
    padded = scored.select(*_PURCHASE_KEYS, "score").union(
        padding.selectExpr(*_PURCHASE_KEYS, "0D")
    )
    return top_n_per_group(
        padded, ["customer_id"], score_desc_order("score", "product_id"), limit
    )


def recommend_products(
    matrix: DataFrame,
    limit: int = 3,
    customers: DataFrame | None = None,
    model: SimilarityModel | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the ``limit`` highest-scoring unpurchased products for every buyer, or only those in ``customers``.

    A product's score is the sum of units times similarity over all of the customer's purchases; neighbour lists are not
    truncated. Pass ``model`` to use saved similarities instead of fitting, and ``candidates`` for the products they cover.
    """
    matrix = materialize(matrix, compact=True)
    purchased = (
        matrix
        if customers is None
        else materialize(matrix.join(customers, "customer_id", "left_semi"))
    )
    top_products = (model or SimilarityModel.fit(matrix)).best_additions(
        purchased.withColumnRenamed("customer_id", "row"), limit
    )
    scored = materialize(top_products.toDF(*_PURCHASE_KEYS, "score", "rank_no"))
    padded = _pad_with_zero_scores(
        scored, purchased, matrix if candidates is None else candidates, limit
    )
    return padded.select("customer_id", "rank_no", "product_id", "score")


def recommend_from_neighbours(
    matrix: DataFrame, neighbours: DataFrame, limit: int = 3
) -> DataFrame:
    """Return one row per buyer with up to ``limit`` product ids, scored using only saved neighbour lists."""
    neighbour_agg = collect_list(struct("neighbour_id", "similarity")).alias("listed")
    neighbour_lists = materialize(
        neighbours.groupBy("product_id").agg(neighbour_agg), compact=True
    )
    max_neighbours = neighbour_lists.agg(F.max(size("listed"))).first()[0] or 0
    chunk_counts = matrix.groupBy("customer_id").agg(
        ceil(count("*") / _PRODUCTS_PER_CHUNK).alias("parts")
    )
    # Score purchased products as -inf so they sort last while customers without candidates stay in the result.
    purchased_mask = (
        "array(struct(product_id AS neighbour_id, double('-inf') AS similarity))"
    )
    contributions = (
        matrix.join(
            materialize(chunk_counts.filter("parts > 1")), "customer_id", "left"
        )
        .join(neighbour_lists, "product_id", "left")
        .selectExpr(
            "customer_id AS row",
            "units",
            "parts",
            f"inline(coalesce(listed, array()) || {purchased_mask})",
        )
        .selectExpr(
            "row",
            "neighbour_id AS item",
            "coalesce(parts, 1) AS parts",
            "units * similarity AS value",
        )
    )
    scores = (
        sum_cells(contributions, matrix.count() * (max_neighbours + 1))
        .select("row", "item", "value")
        .toDF(*_PURCHASE_KEYS, "score")
    )
    return (
        top_n_per_group(
            scores, ["customer_id"], score_desc_order("score", "product_id"), limit
        )
        .groupBy("customer_id")
        .agg(
            expr(
                "sort_array(collect_list(IF(score > 0, struct(rank_no, product_id, score), NULL))) AS best"
            )
        )
        .selectExpr(
            "customer_id",
            "best.product_id AS product_ids",
            "get(best, 0).score AS best_score",
        )
    )


def recommendation_hit_rate(
    lines: DataFrame, cutoff_date: datetime.date = HISTORY_CUTOFF, limit: int = 3
) -> DataFrame:
    """Compute the share of returning customers who later buy a product recommended by similarity or by popularity.

    Both methods train only on purchases before ``cutoff_date``. They are evaluated on the returning customers who buy
    a previously unpurchased product on or after that date.
    """
    is_before_cutoff = col("order_date") < cutoff_date.isoformat()
    purchased = materialize(
        purchases(lines)
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.sum(when(is_before_cutoff, col("quantity"))).alias("units")),
        compact=True,
    )
    history = purchased.filter("units IS NOT NULL")
    holdout = purchased.filter("units IS NULL").select(*_PURCHASE_KEYS)
    has_both = expr("count(units) BETWEEN 1 AND count(*) - 1 AS has_both")
    eval_customers = materialize(
        purchased.groupBy("customer_id")
        .agg(has_both)
        .filter("has_both")
        .select("customer_id")
    )
    recommendations = {
        "similarity": recommend_products(history, limit, eval_customers),
        "popularity": top_unpurchased_products(
            history.join(eval_customers, "customer_id", "left_semi"),
            best_sellers(history),
            limit,
        ),
    }
    hits = count_distinct("customer_id").alias("hits")
    similarity, popularity = (
        df.join(holdout, list(_PURCHASE_KEYS)).agg(lit(method).alias("method"), hits)
        for method, df in recommendations.items()
    )
    hit_counts = similarity.union(popularity).withColumn(
        "customers", eval_customers.select(count("*")).scalar()
    )
    return hit_counts.select(
        "method",
        "customers",
        "hits",
        safe_divide("hits", "customers").alias("hit_rate"),
    )
