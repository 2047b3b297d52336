"""DuckDB reference queries for the cleaning jobs."""

from tillworks.plans import legacy_sql
from tillworks.plans.views_sql import (
    AMOUNT,
    ITEMS,
    LINES,
    exact_percentiles,
    strip_whitespace,
)

_REPLACE_NULLS_WITH_UNKNOWN = (
    "REPLACE (coalesce(city, 'Unknown') AS city, coalesce(gender, 'Unknown') AS gender)"
)
_REVENUE_COLUMNS = f"coalesce(quantity < 0, false) AS is_return, CAST({AMOUNT} AS DOUBLE) AS net_revenue"

IMPUTE_MEDIAN = """
SELECT * REPLACE (coalesce(age, (SELECT median(CAST(age AS DOUBLE)) FROM customers)) AS age),
       customers.age IS NULL AS age_was_missing
FROM customers"""

FILL_UNKNOWN = f"SELECT * {_REPLACE_NULLS_WITH_UNKNOWN} FROM customers"

CLEAN_CUSTOMERS = f"SELECT * {_REPLACE_NULLS_WITH_UNKNOWN} FROM ({IMPUTE_MEDIAN})"

REVIEWS_WITH_TEXT = "SELECT * FROM reviews WHERE review_text IS NOT NULL"

REVIEWS_EXPORT_RELOAD = "SELECT *, review_text IS NOT NULL AS has_text FROM reviews"

FLAG_PRICE_OUTLIERS = f"""
SELECT products.*,
       coalesce(200 * unit_price NOT BETWEEN 5 * q[1] - 3 * q[2] AND 5 * q[2] - 3 * q[1], false) AS price_outlier
FROM products, (SELECT {exact_percentiles("products", "unit_price", "[25, 75]")} AS q)"""

MERGE_PRODUCT_CATALOG = f"""
SELECT coalesce(product_id, sku) AS product_id, name, category, subcategory, unit_price, cost, price_outlier,
       item_name AS catalog_name, dept AS catalog_category, list_price_usd AS catalog_price,
       supplier_cost AS catalog_cost, in_stock_units AS stock_units,
       CASE WHEN p.product_id IS NULL THEN 'right_only' WHEN sku IS NULL THEN 'left_only' ELSE 'both' END
           AS merge_status
FROM ({FLAG_PRICE_OUTLIERS}) p FULL JOIN supplier_catalog ON p.product_id = sku"""

CATALOG_MISMATCHES = """
SELECT 'db_only' AS side, product_id, name, category, CAST(unit_price AS DOUBLE) AS price
FROM products ANTI JOIN supplier_catalog ON product_id = sku
UNION ALL
SELECT 'catalog_only', sku, item_name, dept, list_price_usd
FROM supplier_catalog ANTI JOIN products ON product_id = sku"""

DEDUP_ORDER_ITEMS = f"SELECT * EXCLUDE (amount) FROM ({ITEMS})"

LINE_NET_REVENUE = f"SELECT *, {_REVENUE_COLUMNS} FROM order_items"

CLEAN_ORDER_ITEMS = f"SELECT *, {_REVENUE_COLUMNS} FROM ({DEDUP_ORDER_ITEMS})"

COMPLETED_ORDERS = "SELECT * FROM shop_orders WHERE status = 'completed'"

COMPLETED_ORDER_LINES = f"""
SELECT order_item_id, order_id, customer_id, order_date, order_month, product_id, category, quantity,
       CAST(amount AS DOUBLE) AS net_revenue
FROM ({LINES}) LEFT JOIN products USING (product_id)"""

_IS_BLANK_OR_TEST = f"({legacy_sql.IS_BLANK} OR {legacy_sql.IS_TEST})"
_NORMALIZED_EMAIL = f"lower({strip_whitespace('email')})"

CLEANING_AUDIT = f"""
SELECT 'customers_rows' AS metric, count(*) AS value FROM customers
UNION ALL SELECT 'products_rows', count(*) FROM products
UNION ALL SELECT 'shop_orders_rows', count(*) FROM shop_orders
UNION ALL SELECT 'order_items_rows', count(*) FROM order_items
UNION ALL SELECT 'reviews_rows', count(*) FROM reviews
UNION ALL SELECT 'legacy_customers_rows', count(*) FROM legacy_customers
UNION ALL SELECT 'supplier_catalog_rows', count(*) FROM supplier_catalog
UNION ALL SELECT 'unparsed_dates', count(*) FROM ({legacy_sql.PARSE_MIXED_DATES}) WHERE signup_date IS NULL
UNION ALL SELECT 'junk_rows', count(*) FROM ({legacy_sql.NORMALIZE_HEADERS}) WHERE {_IS_BLANK_OR_TEST}
UNION ALL SELECT 'repeated_emails', count({_NORMALIZED_EMAIL}) - count(DISTINCT {_NORMALIZED_EMAIL})
          FROM ({legacy_sql.NORMALIZE_HEADERS}) WHERE NOT {_IS_BLANK_OR_TEST}
UNION ALL SELECT 'name_duplicates', count(*) FROM ({legacy_sql.LEGACY_NAME_DUPLICATES})
UNION ALL SELECT 'reviews_with_text', count(review_text) FROM reviews
UNION ALL SELECT 'price_outliers', count(*) FROM ({FLAG_PRICE_OUTLIERS}) WHERE price_outlier
UNION ALL SELECT 'db_only_products', count(*) FROM ({CATALOG_MISMATCHES}) WHERE side = 'db_only'
UNION ALL SELECT 'catalog_only_rows', count(*) FROM ({CATALOG_MISMATCHES}) WHERE side = 'catalog_only'
UNION ALL SELECT 'duplicate_lines', count(*) FROM order_items ANTI JOIN ({ITEMS}) USING (order_item_id)"""

VALIDATE_ORDER_ITEMS = f"""
SELECT order_item_id, 'unknown_order' AS rule FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT order_item_id, 'unknown_product' FROM order_items ANTI JOIN products USING (product_id)
UNION ALL SELECT order_item_id, 'bad_quantity' FROM order_items WHERE coalesce(quantity, 0) = 0
UNION ALL SELECT order_item_id, 'bad_price' FROM order_items WHERE coalesce(unit_price, -1) < 0
UNION ALL SELECT order_item_id, 'bad_discount' FROM order_items WHERE coalesce(discount, -1) NOT BETWEEN 0 AND 1
UNION ALL SELECT order_item_id, 'duplicate' FROM order_items ANTI JOIN ({ITEMS}) USING (order_item_id)
UNION ALL SELECT order_item_id, 'excess_return' FROM order_items
          SEMI JOIN (SELECT order_id, product_id FROM ({ITEMS}) GROUP BY ALL HAVING sum(quantity) < 0)
          USING (order_id, product_id) WHERE quantity < 0"""
