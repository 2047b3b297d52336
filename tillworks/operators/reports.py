"""The ten sales reports.

The reports read the raw tables, so they include duplicate lines and orders of every status. "Sales" are the amounts of
lines with a positive quantity; returns are excluded, not subtracted. Null grouping keys form their own group.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    trunc,
)

from tillworks.distributed.joins import HotKeys, null_safe_join, join_group_stats
from tillworks.distributed.ranking import running_totals
from tillworks.functions.dates import month_label
from tillworks.functions.money import line_amount, round_to_cents
from tillworks.functions.numeric import (
    nan_to_null,
    safe_divide,
    round_stably,
    rounded_ratio,
)
from tillworks.sources.scratch import materialize

ACTIVE_SINCE = datetime.date(2024, 4, 1)


def _filter_sold_items(order_items: DataFrame) -> DataFrame:
    return order_items.filter("quantity > 0")


def _aggregate_sales(order_items: DataFrame, *keys: str) -> DataFrame:
    return (
        _filter_sold_items(order_items)
        .groupBy(*keys)
        .agg(F.sum(line_amount()).alias("sales"))
    )


def category_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales, order count and average order value per category. An order counts in each of its categories."""
    sold_items = _filter_sold_items(order_items)
    categories = products.select("product_id", "category")
    categorized = HotKeys(sold_items, "product_id").join(
        sold_items, categories, "product_id", "order_item_id"
    )
    per_order = _aggregate_sales(categorized, "category", "order_id")
    totals = per_order.groupBy("category").agg(
        count("order_id").alias("num_orders"), F.sum("sales").alias("sales")
    )
    return totals.select(
        "category",
        "num_orders",
        round_to_cents("sales").alias("net_revenue"),
        rounded_ratio("sales", "num_orders", 2).alias("aov"),
    )


def top_customers(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the customers with the highest lifetime spend, breaking ties by lowest id."""
    spend = (
        _aggregate_sales(order_items, "order_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(round_to_cents(F.sum("sales")).alias("lifetime_spend"))
    )
    enriched = customers.select("customer_id", "name", "city", "signup_date").join(
        spend, "customer_id"
    )
    return enriched.orderBy(desc("lifetime_spend"), "customer_id").limit(limit)


def revenue_month_over_month(
    orders: DataFrame, order_items: DataFrame, months: int = 24
) -> DataFrame:
    """Return revenue and month-over-month change for the latest months with sales. The oldest row's change is null."""
    monthly_sales = (
        _aggregate_sales(order_items, "order_id")
        .join(
            orders.select("order_id", "order_date").filter("order_date IS NOT NULL"),
            "order_id",
        )
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .orderBy(desc("month"))
        .limit(months)
    )
    return monthly_sales.withColumn(
        "previous", lag("sales").over(Window.orderBy("month"))
    ).select(
        month_label("month").alias("ym"),
        round_to_cents("sales").alias("revenue"),
        round_to_cents("previous").alias("prev_month_revenue"),
        round_to_cents(col("sales") - col("previous")).alias("mom_change"),
    )


def category_return_rate(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the return rate per category as a share of order lines, not units."""
    per_product = order_items.groupBy("product_id").agg(
        count_if(col("quantity") < 0).alias("returns"), count("*").alias("lines")
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(rounded_ratio(F.sum("returns"), F.sum("lines"), 4).alias("return_rate"))
    )


def quarterly_active_customers(
    orders: DataFrame, since: datetime.date | None = ACTIVE_SINCE, quarters: int = 3
) -> DataFrame:
    """Return customers who ordered in exactly ``quarters`` calendar quarters on or after ``since``.

    With ``since=None``, the date range is the last ``quarters`` quarters up to the latest order.
    """
    lookback_start = orders.select(
        add_months(trunc(F.max("order_date"), "quarter"), 3 - 3 * quarters)
    )
    start_date = (
        lookback_start.scalar()
        if since is None
        else lit(since.isoformat()).cast("date")
    )
    return (
        orders.filter(col("order_date") >= start_date)
        .groupBy("customer_id")
        .agg(count_distinct(trunc("order_date", "quarter")).alias("active_quarters"))
        .filter(col("active_quarters") == quarters)
    )


def top_rated_products(
    reviews: DataFrame, products: DataFrame, min_reviews: int = 15, limit: int = 10
) -> DataFrame:
    """Return the top products by rounded mean rating, requiring ``min_reviews`` and breaking ties by lowest id."""
    ratings = reviews.groupBy("product_id").agg(
        rounded_ratio(F.sum("rating"), count("rating"), 2).alias("avg_rating"),
        count("*").alias("num_reviews"),
    )
    return (
        products.select("product_id", "name", "category")
        .join(ratings.filter(col("num_reviews") >= min_reviews), "product_id")
        .orderBy(desc("avg_rating"), "product_id")
        .limit(limit)
    )


def buyer_engagement_by_device(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return mean session duration and pages viewed per device, for customers with an order of any status."""
    duration = nan_to_null("duration_minutes")
    per_customer = sessions.groupBy("customer_id", "device").agg(
        F.sum(duration).alias("minutes"),
        count(duration).alias("timed"),
        F.sum("pages_viewed").alias("pages"),
        count("pages_viewed").alias("paged"),
    )
    return (
        per_customer.join(
            orders.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        .groupBy("device")
        .agg(
            round_stably(safe_divide(F.sum("minutes"), F.sum("timed")), 2).alias(
                "avg_duration_minutes"
            ),
            round_stably(safe_divide(F.sum("pages"), F.sum("paged")), 2).alias(
                "avg_pages_viewed"
            ),
        )
    )


def product_rank_in_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by unrounded sales within each category. Ties share a rank and leave gaps."""
    product_sales = materialize(
        products.select("product_id", "category", "name").join(
            _aggregate_sales(order_items, "product_id"), "product_id"
        )
    )
    tie_counts = product_sales.groupBy("category", "sales").agg(
        count("*").alias("tied")
    )
    ranks = running_totals(
        tie_counts, [desc("sales")], {"through": col("tied")}, by=["category"]
    )
    return null_safe_join(product_sales, ranks, ["category", "sales"]).select(
        "category",
        "product_id",
        "name",
        round_to_cents("sales").alias("revenue"),
        (col("through") - col("tied") + 1).cast("int").alias("rank_in_category"),
    )


def payment_mix_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders per country and payment method, with their share of the country's orders."""
    order_counts = (
        orders.groupBy("customer_id", "payment_method")
        .count()
        .join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "payment_method")
        .agg(F.sum("count").alias("n"))
    )
    totals = order_counts.groupBy("country").agg(F.sum("n").alias("country_orders"))
    share = rounded_ratio("n", "country_orders", 3).alias("share")
    return join_group_stats(order_counts, totals, ["country"]).select(
        "country", "payment_method", "n", share
    )


def margin_by_country_category(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return gross margin per country and category. Unlike effective margin, this also applies the discount to cost."""
    sold_items = _filter_sold_items(order_items)
    customer_countries = customers.select("customer_id", "country")
    order_countries = HotKeys(orders, "customer_id").join(
        orders, customer_countries, "customer_id", "order_id"
    )
    hot_keys = HotKeys(sold_items, "product_id", "order_id")
    items_with_cost = hot_keys.join(
        sold_items,
        products.select("product_id", "category", "cost"),
        "product_id",
        "order_item_id",
    )
    margins = items_with_cost.withColumn(
        "margin", expr("quantity * (unit_price - cost) * (1 - discount)")
    )
    return (
        hot_keys.join(
            margins,
            order_countries.select("order_id", "country"),
            "order_id",
            "order_item_id",
        )
        .groupBy("country", "category")
        .agg(round_to_cents(F.sum("margin")).alias("gross_margin"))
    )
