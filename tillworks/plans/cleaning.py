"""Data cleaning and validation jobs for the shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from tillworks.distributed.concurrency import run_concurrently
from tillworks.functions.money import as_doubles
from tillworks.operators import cleaning, lines, quality
from tillworks.plans.views import Source, Views
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.tables import Outputs


def impute_median(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing customer ages with the median and flag the imputed rows."""
    return cleaning.impute_median(Views(spark, source).customers)


def fill_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing customer city and gender values with "Unknown"."""
    return cleaning.fill_unknown(Views(spark, source).customers)


def clean_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write customers with missing ages median-imputed and flagged, and missing city and gender set to "Unknown"."""
    return Outputs(spark, output_dir).publish(
        "clean_customers", Views(spark, source).cleaned_customers
    )


def reviews_with_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews with non-null text, including empty strings."""
    return cleaning.reviews_with_text(Views(spark, source).reviews)


def reviews_export_reload(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export all reviews and those with text to CSV, and return the reloaded reviews, unchanged, with ``has_text``."""
    reviews = Views(spark, source).reviews
    outputs = Outputs(spark, output_dir)
    all_reviews, text_reviews = run_concurrently(
        spark,
        lambda: outputs.publish("clean_reviews_full", reviews, "csv"),
        lambda: outputs.publish(
            "clean_reviews_with_text", cleaning.reviews_with_text(reviews), "csv"
        ),
    )
    flags = text_reviews.selectExpr("review_id", "true AS has_text")
    return all_reviews.join(flags, "review_id", "left").fillna({"has_text": False})


def flag_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag products whose list price is an IQR outlier, without dropping rows or capping prices."""
    return cleaning.flag_price_outliers(Views(spark, source).products)


def merge_product_catalog(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the full outer join of products and the supplier catalog."""
    return Outputs(spark, output_dir).publish(
        "clean_products", Views(spark, source).merged_products
    )


def catalog_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return products missing from the supplier catalog and supplier SKUs with no matching product."""
    shop = Views(spark, source)
    return cleaning.catalog_mismatches(shop.products, shop.catalog)


def dedup_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate order lines that differ only by ID."""
    return lines.dedup_order_items(Views(spark, source).order_items)


def line_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Add a return flag and signed net revenue to every order line."""
    return as_doubles(
        lines.line_net_revenue(Views(spark, source).order_items), "net_revenue"
    )


def clean_order_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated order lines with a return flag and signed net revenue."""
    items = as_doubles(Views(spark, source).items, "net_revenue")
    return Outputs(spark, output_dir).publish("clean_order_items", items)


def completed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose status is exactly "completed"; only these count toward revenue."""
    return lines.completed_orders(Views(spark, source).orders)


def completed_order_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned lines of completed orders with customer, date and category, partitioned by month."""
    shop = Views(spark, source)
    facts = as_doubles(lines.line_facts(shop.lines, shop.products), "net_revenue")
    return Outputs(spark, output_dir).publish(
        "completed_order_lines", facts, partition_by="order_month"
    )


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Build a data quality report of input row counts and the rows dropped or flagged by each cleaning rule."""
    return quality.cleaning_audit(Views(spark, source))


@scratch_scope()
def validate_order_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split order lines into accepted and quarantined tables, and return one row per line and violated rule."""
    shop = Views(spark, source)
    outputs = Outputs(spark, output_dir)
    checked_items = materialize(
        quality.check_order_items(shop.order_items, shop.orders, shop.products)
    )
    is_valid = size("rules") == 0
    _, quarantined = run_concurrently(
        spark,
        lambda: outputs.publish(
            "accepted_order_items", checked_items.filter(is_valid).drop("rules")
        ),
        lambda: outputs.publish(
            "quarantined_order_items", checked_items.filter(~is_valid)
        ),
    )
    return quarantined.select("order_item_id", explode("rules").alias("rule"))
