"""Data quality reports and order line validation."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillworks.distributed.joins import HotKeys
from tillworks.functions.money import total
from tillworks.functions.text import normalize_match_key
from tillworks.operators import cleaning, legacy, lines
from tillworks.sources.shop import Shop


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = [
            F.expr(f"count_if(`{column}` IS NULL) AS `{column}`")
            for column in df.columns
        ]
        counts = df.agg(count("*").alias("row_count"), *null_counts)
        per_column = counts.unpivot("row_count", None, "column_name", "null_count")
        return per_column.select(
            lit(name).alias("table_name"), "column_name", "row_count", "null_count"
        )

    return _union_all(profile_table(name, df) for name, df in tables.items())


def _compute_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    return df.agg(*(expr.alias(name) for name, expr in aggregates.items())).unpivot(
        [], None, "metric", "value"
    )


def cleaning_audit(shop: Shop) -> DataFrame:
    """Count input rows and the rows each cleaning rule drops or flags, as ``(metric, value)`` pairs."""
    row_count = count("*")
    legacy_customers = legacy.normalize_headers(shop.legacy_customers)
    is_blank_or_test = legacy.is_blank() | legacy.is_test_account()
    emails = legacy_customers.filter(~is_blank_or_test).select(
        normalize_match_key("email").alias("email")
    )
    return _union_all(
        [
            _compute_metrics(shop.customers, customers_rows=row_count),
            _compute_metrics(shop.orders, shop_orders_rows=row_count),
            _compute_metrics(shop.catalog, supplier_catalog_rows=row_count),
            _compute_metrics(
                shop.reviews,
                reviews_rows=row_count,
                reviews_with_text=count("review_text"),
            ),
            _compute_metrics(
                cleaning.flag_price_outliers(shop.products),
                products_rows=row_count,
                price_outliers=count_if("price_outlier"),
            ),
            _compute_metrics(
                cleaning.catalog_mismatches(shop.products, shop.catalog),
                db_only_products=count_if(col("side") == "db_only"),
                catalog_only_rows=count_if(col("side") == "catalog_only"),
            ),
            _compute_metrics(
                lines.dedup_with_counts(shop.order_items),
                order_items_rows=total("copies"),
                duplicate_lines=total(col("copies") - 1),
            ),
            _compute_metrics(
                legacy.parse_mixed_dates(legacy_customers),
                legacy_customers_rows=row_count,
                unparsed_dates=row_count - count("signup_date"),
                junk_rows=count_if(is_blank_or_test),
            ),
            _compute_metrics(
                emails, repeated_emails=count("email") - count_distinct("email")
            ),
            _compute_metrics(
                legacy.count_duplicate_names(legacy_customers),
                name_duplicates=total("group_size"),
            ),
        ]
    )


def check_order_items(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every order line unchanged, with a ``rules`` array naming the validation rules it violates."""
    deduplicated = lines.dedup_order_items(order_items)
    first_occurrences = deduplicated.selectExpr("order_item_id", "true AS _first")
    excess_returns = (
        deduplicated.groupBy("order_id", "product_id")
        .agg((F.sum("quantity") < 0).alias("_excess"))
        .filter("_excess")
    )
    lookups = {
        ("order_id", "product_id"): excess_returns,
        "order_id": orders.selectExpr("order_id", "true AS _order"),
        "product_id": products.selectExpr("product_id", "true AS _product"),
    }
    hot_keys = HotKeys(order_items, "order_id", "product_id")
    flagged = order_items.join(first_occurrences, "order_item_id", "left")
    for join_key, lookup in lookups.items():
        flagged = hot_keys.join(flagged, lookup, join_key, "order_item_id", "left")
    rules = {
        "unknown_order": "_order IS NULL",
        "unknown_product": "_product IS NULL",
        "bad_quantity": "quantity IS NULL OR quantity = 0",
        "bad_price": "unit_price IS NULL OR unit_price < 0",
        "bad_discount": "discount IS NULL OR discount NOT BETWEEN 0 AND 1",
        "duplicate": "_first IS NULL",
        "excess_return": "quantity < 0 AND _excess",
    }
    violations = array_compact(
        array(*(when(F.expr(condition), name) for name, condition in rules.items()))
    )
    return flagged.select(*order_items.columns, violations.alias("rules"))
