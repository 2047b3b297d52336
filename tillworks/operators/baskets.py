"""Frequent itemset mining for products bought in the same order.

Itemsets grow one product at a time. An *occurrence* records that an order contains a frequent itemset; two occurrences
in the same order that differ only in their last item form a candidate of the next size. Items are sorted by ascending
frequency, so best sellers come last and never fan out. Unlike FP-growth, this stops at a maximum itemset size and does
not hold the item list in a single process.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_repeat, col, count, count_distinct

from tillworks.distributed.joins import join_aggregate
from tillworks.distributed.tiles import co_occurrences, find_oversized_groups
from tillworks.operators.lines import completed_orders, purchases
from tillworks.sources.scratch import materialize


def _generate_extensions(occurrences: DataFrame) -> DataFrame:
    pairs = co_occurrences(occurrences, "place", "last")
    return pairs.selectExpr(
        "place.order_id", "place.stem", "a.last AS a", "b.last AS b"
    )


def _generate_candidate_itemsets(
    occurrences: DataFrame, min_orders: int, bulk_limit: int | None
) -> DataFrame:
    """Return ``(order_id, stem, a, b)`` for each potentially frequent itemset and each order containing it.

    Oversized orders are expanded into pairs only for items that appear in at least ``min_orders`` of them. Pairs with
    other items need support from regular orders to be frequent, so those candidates are generated from the regular
    orders and then looked up in the oversized ones.
    """
    oversized = find_oversized_groups(occurrences, "place", bulk_limit)
    if oversized is None:
        return _generate_extensions(occurrences)
    regular_pairs = _generate_extensions(
        occurrences.join(oversized, "place", "left_anti")
    )
    bulk = materialize(
        occurrences.join(oversized, "place", "left_semi").select(
            "place", "place.*", "last"
        )
    )
    bulk_counts = materialize(bulk.groupBy("stem", "last").count())
    bulk_pairs = _generate_extensions(
        bulk.join(
            bulk_counts.filter(col("count") >= min_orders),
            ["stem", "last"],
            "left_semi",
        )
    )
    candidates = (
        regular_pairs.groupBy("stem", "a", "b")
        .count()
        .join(bulk_counts.toDF("stem", "a", "reach_a"), ["stem", "a"])
        .join(bulk_counts.toDF("stem", "b", "reach_b"), ["stem", "b"])
        .filter(
            f"least(reach_a, reach_b) BETWEEN {min_orders} - count AND {min_orders - 1}"
        )
    )
    bulk_matches = candidates.join(
        bulk.selectExpr("order_id", "stem", "last AS a"), ["stem", "a"]
    ).join(bulk.selectExpr("order_id", "stem", "last AS b"), ["order_id", "stem", "b"])
    return regular_pairs.union(bulk_pairs).union(
        bulk_matches.select(regular_pairs.columns)
    )


def frequent_product_sets(
    order_items: DataFrame,
    orders: DataFrame,
    min_orders: int = 20,
    max_size: int = 4,
    bulk_limit: int | None = None,
) -> DataFrame:
    """Return support and lift for itemsets of 2 to ``max_size`` items in at least ``min_orders`` completed orders."""
    baskets = materialize(
        purchases(order_items)
        .select("order_id", "product_id")
        .distinct()
        .join(completed_orders(orders), "order_id", "left_semi")
    )
    frequent = (
        baskets.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_orders)
    )
    items = join_aggregate(baskets, frequent, "product_id").selectExpr(
        "order_id", "struct(orders, product_id) AS last"
    )
    order_itemsets = items.withColumn("stem", array_repeat("last", 0))

    frequent_itemsets = []
    for _ in range(max_size - 1):
        occurrences = materialize(
            order_itemsets.selectExpr("struct(order_id, stem) AS place", "last")
        )
        candidates = _generate_candidate_itemsets(
            occurrences, min_orders, bulk_limit
        ).selectExpr("order_id", "array_append(stem, a) AS stem", "b AS last")
        support_counts = candidates.groupBy("stem", "last").agg(
            count("*").alias("num_orders")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(col("num_orders") >= min_orders))
        )
        order_itemsets = candidates.join(
            frequent_itemsets[-1], ["stem", "last"], "left_semi"
        )

    return (
        reduce(DataFrame.union, frequent_itemsets)
        .withColumn("members", array_append("stem", col("last")))
        .withColumn("baskets", baskets.select(count_distinct("order_id")).scalar())
        .selectExpr(
            "sort_array(members.product_id) AS product_ids",
            "num_orders",
            "num_orders / baskets AS support",
            "aggregate(members, num_orders / baskets, (lift, member) -> lift * baskets / member.orders) AS lift",
        )
    )
