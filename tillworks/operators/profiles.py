"""Customer profiles, product scorecards, cohort retention and revenue concentration.

Each source is aggregated to one row per join key before joining, so high-volume customers and products cause no skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    months_between,
    trunc,
)

from tillworks.distributed.ranking import running_totals
from tillworks.functions.dates import month_label
from tillworks.functions.money import as_doubles, total
from tillworks.functions.numeric import safe_divide
from tillworks.functions.ordering import max_by_weight
from tillworks.operators.lines import with_category
from tillworks.sources.scratch import materialize


def _aggregate_ratings(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.groupBy(key).agg(
        count("*").alias("num_reviews"), avg("rating").alias("avg_rating")
    )


def _left_join_all(key: str, *dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, key, "left"), dfs)


def customer_profile(
    customers: DataFrame,
    segments: DataFrame,
    matrix: DataFrame,
    products: DataFrame,
    sessions: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per customer with segment, spending, top category, web activity and ratings."""
    top_categories = (
        with_category(matrix, products)
        .groupBy("customer_id", "category")
        .agg(F.sum("units").alias("units"))
        .groupBy("customer_id")
        .agg(max_by_weight("category", "units").alias("top_category"))
    )
    activity = (
        sessions.groupBy("customer_id", "device")
        .agg(count("*").alias("visits"), F.max("session_date").alias("latest"))
        .groupBy("customer_id")
        .agg(
            F.sum("visits").alias("sessions"),
            F.max("latest").alias("last_session"),
            max_by_weight("device", "visits").alias("top_device"),
        )
    )
    spending = as_doubles(
        segments.select("customer_id", "segment", "frequency", "monetary"), "monetary"
    )
    customer_attributes = customers.select("customer_id", "country")
    profile = _left_join_all(
        "customer_id",
        customer_attributes,
        spending,
        top_categories,
        activity,
        _aggregate_ratings(reviews, "customer_id"),
    )
    return profile.fillna(0, ["frequency", "monetary", "sessions", "num_reviews"])


def product_scorecard(
    products: DataFrame, lines: DataFrame, reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per product with sales, returns, margin, ratings, supplier stock and supplier cost difference."""
    sales = (
        lines.groupBy("product_id", "customer_id")
        .agg(
            expr("sum(greatest(quantity, 0)) AS sold"),
            expr("-sum(least(quantity, 0)) AS returned"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("units_sold"),
            F.sum("returned").alias("units_returned"),
            expr("count_if(sold > 0 AND customer_id IS NOT NULL) AS buyers"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    supplier_stats = catalog.groupBy(col("sku").alias("product_id")).agg(
        F.min("in_stock_units").alias("stock"),
        F.max("supplier_cost").alias("supplier_cost"),
    )
    product_attributes = products.select("product_id", "category", "cost")
    return (
        _left_join_all(
            "product_id",
            product_attributes,
            sales,
            _aggregate_ratings(reviews, "product_id"),
            supplier_stats,
        )
        .fillna(
            0, ["units_sold", "units_returned", "buyers", "net_revenue", "num_reviews"]
        )
        .selectExpr(
            "product_id",
            "category",
            "units_sold",
            "units_returned",
            "buyers",
            "net_revenue",
            "net_revenue - cost * (units_sold - units_returned) AS margin",
            "num_reviews",
            "avg_rating",
            "stock",
            "supplier_cost - cost AS cost_gap",
        )
        .transform(as_doubles, "net_revenue", "margin", "cost_gap")
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and net revenue for cohorts defined by first purchase month.

    Partitions of both windows hold at most one row per calendar month.
    """
    cohort_activity = (
        sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            total("net_revenue").cast("double").alias("net_revenue"),
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "net_revenue",
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with positive net spend by that spend and compute the cumulative share of their total."""
    spend = (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("monetary"))
    )
    spend = materialize(spend.filter("monetary > 0"))
    totals = {"rank_no": lit(1), "so_far": col("monetary")}
    return running_totals(spend, [desc("monetary"), "customer_id"], totals).select(
        "customer_id",
        col("monetary").cast("double"),
        "rank_no",
        safe_divide("so_far", spend.select(F.sum("monetary")).scalar()).alias(
            "cumulative_share"
        ),
    )
