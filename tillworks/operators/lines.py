"""Deduplicate order lines, compute their net revenue and join them to completed orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillworks.functions.dates import month_label
from tillworks.functions.money import line_amount, total

COMPLETED = "completed"

# Lines that match on these columns are duplicates, regardless of order_item_id.
LINE_DEDUP_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "discount")


def dedup_with_counts(order_items: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the lowest id and adding the occurrence count as ``copies``."""
    return order_items.groupBy(*LINE_DEDUP_COLUMNS).agg(
        F.min("order_item_id").alias("order_item_id"), count("*").alias("copies")
    )


def dedup_order_items(order_items: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the lowest id. Partial aggregation reduces duplicates before the shuffle."""
    return dedup_with_counts(order_items).select("order_item_id", *LINE_DEDUP_COLUMNS)


def line_net_revenue(order_items: DataFrame) -> DataFrame:
    """Add ``is_return`` and the exact, signed ``net_revenue``."""
    return order_items.withColumns(
        {
            "is_return": expr("coalesce(quantity < 0, false)"),
            "net_revenue": line_amount(),
        }
    )


def clean_order_items(order_items: DataFrame) -> DataFrame:
    return line_net_revenue(dedup_order_items(order_items))


def is_completed() -> Column:
    """Check whether ``status`` exactly equals ``COMPLETED``; false for null and for other spellings."""
    return col("status").eqNullSafe(COMPLETED)


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == COMPLETED)


def _completed_order_facts(orders: DataFrame) -> DataFrame:
    month = month_label("order_date").alias("order_month")
    return completed_orders(orders).select(
        "order_id", "customer_id", "order_date", month
    )


def completed_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of completed orders, with the order's customer, date and month."""
    return items.join(_completed_order_facts(orders), "order_id")


def order_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(total("net_revenue").alias("net_revenue"))


def completed_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the net revenue of each completed order that has lines.

    Aggregating first makes the join one-to-one, which avoids skew from large orders.
    """
    return order_revenue(items).join(_completed_order_facts(orders), "order_id")


def sales_from_lines(lines: DataFrame) -> DataFrame:
    """Compute the same result as :func:`completed_sales` from lines already joined to completed orders."""
    return lines.groupBy("order_id", "customer_id", "order_date", "order_month").agg(
        total("net_revenue").alias("net_revenue")
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Filter to lines with a positive quantity and a product id. Returns are excluded, not subtracted."""
    return lines.filter("quantity > 0 AND product_id IS NOT NULL")


def with_category(df: DataFrame, products: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``category`` and any ``extra_cols`` from ``products``, dropping rows without a product category."""
    return df.join(
        products.filter("category IS NOT NULL").select(
            "product_id", "category", *extra_cols
        ),
        "product_id",
    )


def line_facts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the published fact table of all completed lines. The category is null for unknown products."""
    return lines.join(
        products.select("product_id", "category"), "product_id", "left"
    ).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "order_month",
        "product_id",
        "category",
        "quantity",
        "net_revenue",
    )
